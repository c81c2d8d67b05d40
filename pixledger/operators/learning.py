"""Spark ML models over captions and camera settings: subject and discard classifiers, and album clustering."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    log2,
    size,
    substring,
    when,
)

from pixledger.functions.jsontext import extract_json_fields
from pixledger.functions.structs import expand_struct
from pixledger.functions.previews import preview_bytes
from pixledger.functions.text import contains_ignore_case, words
from pixledger.operators.captions import latest_caption
from pixledger.operators.contents import filter_by_zone
from pixledger.operators.reports import CAPTION_TERM, PATH_TERM
from pixledger.operators.skew import get_max_row_per_key
from pixledger.schemas import COLLECTION, TRASH
from pixledger.sources.scratch import materialize

NUM_ALBUMS = 20
# Hashes starting with one of these characters (about 25%) form the holdout set.
HOLDOUT_HASH_DIGITS = ("0", "1", "2", "3")

_EXIF_FEATURE_TAGS = {
    "exposure": "EXIF ExposureTime",
    "iso": "EXIF ISOSpeedRatings",
    "model": "Image Model",
}
# Feature hashing produces fixed-length vectors, so model size does not grow with the vocabulary.
_FEATURE_SLOTS, _ALBUM_SLOTS = 2**16, 2**12
_SEED = 7


def _extract_distinct_words(caption_col: str) -> Column:
    return array_sort(array_distinct(words(coalesce(caption_col, lit("")))))


def _build_examples(labelled: DataFrame, tokens: Column) -> DataFrame:
    is_holdout = substring("hash", 1, 1).isin(*HOLDOUT_HASH_DIGITS)
    return labelled.select(
        "hash", "label", is_holdout.alias("held_out"), tokens.alias("tokens")
    )


def tokenize_captions(captions: DataFrame) -> DataFrame:
    """Add a `tokens` column of distinct caption words, for scoring with a subject model."""
    return captions.withColumn("tokens", _extract_distinct_words("caption"))


def build_subject_examples(
    contents: DataFrame,
    captions: DataFrame,
    terms: Sequence[str] = (CAPTION_TERM, PATH_TERM),
) -> DataFrame:
    """Build one example per captioned hash in the collection, labelled true if any of its paths contains a term."""
    path_matches = reduce(
        or_, (contains_ignore_case("relative_path", term) for term in terms)
    )
    labelled = (
        filter_by_zone(contents, COLLECTION)
        .groupBy("hash")
        .agg(bool_or(path_matches).alias("label"))
    )
    return _build_examples(
        labelled.join(latest_caption(captions), "hash"),
        _extract_distinct_words("caption"),
    )


def build_discard_examples(
    catalog: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """Build one example per cataloged hash, labelled true if all its files are in the trash.

    Tokens combine file features and caption words. File features come from a single copy to avoid leaking the number
    or location of copies.
    """

    def log2_bucket(value: Column) -> Column:
        return floor(log2(greatest(value, lit(1))))

    metadata_features = metadata.select(
        "abs_filename",
        "hash",
        log2_bucket(preview_bytes(metadata)).alias("preview_class"),
        expand_struct(extract_json_fields("exif", _EXIF_FEATURE_TAGS)),
    )
    files = catalog.withColumn("size_class", log2_bucket(col("size"))).join(
        metadata_features, "abs_filename"
    )
    feature_cols = ["size_class", *_EXIF_FEATURE_TAGS, "preview_class"]
    labelled = get_max_row_per_key(
        files, ["hash"], feature_cols, bool_and(col("type") == TRASH).alias("label")
    )
    tokens = concat(
        array(*(concat_ws("=", lit(name), name) for name in feature_cols)),
        _extract_distinct_words("caption"),
    )
    return _build_examples(
        labelled.join(latest_caption(captions), "hash", "left"), tokens
    )


def train_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts `label` from `tokens`, excluding the holdout set.

    Duplicate examples are merged into one weighted row. One empty example per class is added as a prior, so training
    still succeeds when the data has only one class or is empty.
    """
    train_examples = examples.filter(~col("held_out")).select(
        "tokens", col("label").cast("double")
    )
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        array().alias("tokens"), col("id").alias("label")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_FEATURE_SLOTS, binary=True
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=1e-3, standardization=False, maxIter=30, tol=1e-4
    )
    weighted_examples = (
        train_examples.unionByName(prior).groupBy("tokens", "label").count()
    )
    return PipelineModel(
        [hashing_tf, classifier.fit(hashing_tf.transform(weighted_examples))]
    )


def score_examples(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace `tokens` with `score`, the predicted probability of the positive class."""
    passthrough_cols = [column for column in examples.columns if column != "tokens"]
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("score")
    )


def caption_albums(captions: DataFrame, num_albums: int = NUM_ALBUMS) -> DataFrame:
    """Cluster hashes into albums with k-means on the token sets of their latest captions.

    Captions with no tokens get a null album. Each distinct token set is clustered once, weighted by its number of
    hashes. Token sets are materialized to scratch space.
    """
    tokenized = materialize(
        tokenize_captions(latest_caption(captions)).select("hash", "tokens"),
        "word-sets",
    )
    n_words = size("tokens")
    non_empty = tokenized.filter(n_words > 0)
    if non_empty.isEmpty():
        return tokenized.select(
            "hash", n_words.alias("n_words"), lit(None).cast("int").alias("album")
        )

    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="present", numFeatures=_ALBUM_SLOTS
    )
    vectorizer = PipelineModel(
        [hashing_tf, Normalizer(inputCol="present", outputCol="features")]
    )
    # The default solver fails when there are fewer distinct token sets than clusters.
    kmeans = KMeans(k=num_albums, weightCol="count", seed=_SEED, solver="row")
    model = kmeans.fit(vectorizer.transform(non_empty.groupBy("tokens").count()))
    return model.transform(vectorizer.transform(tokenized)).select(
        "hash",
        n_words.alias("n_words"),
        when(n_words > 0, col("prediction")).alias("album"),
    )
