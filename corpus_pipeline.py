"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the full output of the previous stage and the table directory. All stages except
the last preserve the input columns, regardless of column names or null values. Texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pixledger.llm.corpus import prepare_session, read_table, materialize_and_cleanup
from pixledger.llm.languages import fit_languages, filter_by_language_score
from pixledger.llm.near_duplicates import drop_near_duplicates
from pixledger.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from pixledger.llm.queries import load_default_tokenizer, packing_layout
from pixledger.llm.repeats import remove_repeats
from pixledger.llm.secret_scan import redact_secrets
from pixledger.sources.scratch import keeping_scratch, releasing_scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those it cannot classify confidently.

    Texts that are null, empty or contain no letters are dropped, as are ties between two languages. Very long texts
    are scored across all their sections. Duplicate rows get the same result.
    """
    prepare_session(spark)
    return filter_by_language_score(docs, fit_languages(docs))


def collapse_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Texts with no words never match other documents. Rows with the same id and text are deduplicated, using the
    remaining columns as the tiebreaker.
    """
    prepare_session(spark)
    return drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of more than 50 words or at least 250 bytes, and drop documents that become empty.

    All occurrences are removed, including those within a single text or across duplicate rows. Texts that were
    already null or empty are kept.
    """
    prepare_session(spark)
    return remove_repeats(docs, length=250, words=51)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null or empty texts are unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence.

    A null or empty text becomes a single end token, and very long texts are split into full-length chunks. Duplicate
    rows are packed separately, and equal-length chunks are ordered deterministically by value. Only `doc_id` and
    `text` are read.
    """
    prepare_session(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", collapse_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    return _apply(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the token sequences for the layout produced by `run`, as (sequence_id, ids, offsets) training rows."""
    chunks_df = tokenize_into_pieces(
        _apply(spark, sf_dir, STAGES[:-1]), load_default_tokenizer(spark), end_id=0
    )
    return assemble_sequences(pack_pieces(chunks_df))


def _apply(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        with releasing_scratch():
            result = stage(spark, docs, sf_dir)
            with keeping_scratch():
                docs = materialize_and_cleanup(result, name)
    return docs
