"""Suggestions from models trained on the library. Models are saved to scratch space unless a path is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import learning
from pixledger.plans.discovery import train_and_score
from pixledger.queries.inputs import read_contents, read
from pixledger.schemas import CAPTIONS, CATALOG, METADATA
from pixledger.sources.scratch import new_scratch_path


def subject_classifier(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Train a bird classifier on captions labelled by folder name, and score each captioned hash in the collection."""
    examples = learning.build_subject_examples(
        read_contents(spark, location), *read(spark, location, CAPTIONS)
    )
    return train_and_score(
        examples, model_path or new_scratch_path(spark, "subject-model")
    )


def trash_suggestions(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on what users have trashed, and score each content hash by how likely it is to be discarded."""
    examples = learning.build_discard_examples(
        *read(spark, location, CATALOG, METADATA, CAPTIONS)
    )
    return train_and_score(
        examples, model_path or new_scratch_path(spark, "discard-model")
    )


def caption_albums(
    spark: SparkSession, location: str, num_albums: int = learning.NUM_ALBUMS
) -> DataFrame:
    """Cluster captioned content into albums of similar subjects."""
    return learning.caption_albums(*read(spark, location, CAPTIONS), num_albums)
