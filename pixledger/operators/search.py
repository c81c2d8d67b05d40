"""Keyword search over the latest caption of each image."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    explode,
    log,
    row_number,
    size,
    struct,
)

from pixledger.functions.text import tokenize_search_terms, words
from pixledger.operators.captions import latest_caption
from pixledger.operators.contents import filter_by_zone
from pixledger.schemas import COLLECTION
from pixledger.sources.scratch import materialize

MAX_RESULTS = 100

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


def word_index(captions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build an inverted index of (word, hash) with term frequency and file count, for hashes that still have files."""
    file_counts = metadata.groupBy("hash").agg(count("*").alias("files"))
    return (
        latest_caption(captions)
        .join(file_counts, "hash")
        .withColumn("word", explode(words("caption")))
        .groupBy("word", "hash")
        .agg(count("*").alias("occurrences"), F.max("files").alias("files"))
    )


def compute_word_totals(index: DataFrame) -> DataFrame:
    """Aggregate the index into hash, occurrence and file counts per word."""
    return index.groupBy("word").agg(
        count("*").alias("hashes"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("files").alias("files"),
    )


def bm25(
    term_freq: Column, doc_freq: Column, doc_length: Column, corpus_stats: Column
) -> Column:
    """Compute one term's BM25 score for a caption, given a `corpus_stats` struct of `documents` and `mean_length`."""
    idf = log(1 + (corpus_stats["documents"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * doc_length / corpus_stats["mean_length"]
    )
    return idf * (_SATURATION + 1) * term_freq / (term_freq + length_norm)


def ranked_image_search(
    contents: DataFrame,
    captions: DataFrame,
    terms: Sequence[str],
    max_results: int = MAX_RESULTS,
) -> DataFrame:
    """Return the collection images whose captions best match the search terms, one per hash, ranked by BM25.

    Term frequencies are materialized to scratch space because both the corpus statistics and the scores need them.
    """
    terms_by_column = {
        f"word_{i}": term for i, term in enumerate(tokenize_search_terms(terms))
    }
    if not terms_by_column:
        raise ValueError("a search needs at least one word")

    doc_length = size("words")
    term_freqs = [
        (doc_length - size(array_remove("words", term))).alias(name)
        for name, term in terms_by_column.items()
    ]
    images = (
        filter_by_zone(contents, COLLECTION)
        .groupBy("hash")
        .agg(F.max("abs_filename").alias("abs_filename"))
    )
    tokenized = images.join(latest_caption(captions), "hash").withColumn(
        "words", words("caption")
    )
    documents = materialize(
        tokenized.select(
            "hash", "abs_filename", doc_length.alias("length"), *term_freqs
        ),
        "documents",
    )

    doc_freqs = [count_if(col(name) > 0).alias(name) for name in terms_by_column]
    stats_expr = struct(
        count("*").alias("documents"), avg("length").alias("mean_length"), *doc_freqs
    )
    corpus_stats = col("corpus")
    score = sum(
        bm25(col(name), corpus_stats[name], col("length"), corpus_stats)
        for name in terms_by_column
    )
    hits = documents.filter(sum(map(col, terms_by_column)) > 0).withColumn(
        "corpus", documents.select(stats_expr).scalar()
    )
    return best_matches(hits.withColumn("score", score), max_results)


def best_matches(scored: DataFrame, max_results: int) -> DataFrame:
    """Return (hash, rank, score, abs_filename) for the top scores. Ties at nine decimal places are broken by hash."""
    sort_order = [F.round("score", 9).desc(), "hash"]
    rank = row_number().over(Window.orderBy(*sort_order))
    return (
        scored.orderBy(*sort_order)
        .limit(max_results)
        .select("hash", rank.alias("rank"), "score", "abs_filename")
    )
