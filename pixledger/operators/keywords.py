"""An inverted index maintained incrementally from signed changes. Ranking reads only the query terms' postings.

A document is a content hash with at least one file, together with its latest caption. Postings are denormalized with
every document field that ranking needs, so a search requires no joins. When a document changes, its old postings are
appended with sign -1 and its new ones with sign 1. Storage is append-only, and readers sum the signs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from pixledger.functions.structs import let
from pixledger.functions.text import tokenize_search_terms, words
from pixledger.operators.captions import RECENCY_ORDER
from pixledger.operators.changes import consolidate_changes
from pixledger.operators.lookups import can_broadcast
from pixledger.operators.search import (
    MAX_RESULTS,
    best_matches,
    bm25,
    compute_word_totals,
)
from pixledger.schemas import COLLECTION, KEYWORD_LEDGER, WORD_INDEX

MAX_SUGGESTIONS = 10


def extract_keyword_facts(
    changes: DataFrame, only_additions: bool = False
) -> DataFrame:
    """Extract signed file and caption facts per hash. Changes to only a size or log timestamp cancel out.

    With `only_additions` (one row per file and distinct caption) nothing can cancel, so the shuffle is skipped.
    """
    facts = changes.filter(col("hash").isNotNull()).select(KEYWORD_LEDGER.columns)
    return facts if only_additions else consolidate_changes(facts)


def compute_document_changes(
    existing_facts: DataFrame | None, new_facts: DataFrame
) -> DataFrame:
    """Return signed (hash, caption, files, abs_filename) rows for the documents changed by `new_facts`.

    `existing_facts` holds all earlier facts for the same hashes, or is None on the initial build. `abs_filename` is
    the hash's maximum path in the collection, or null if it has none there. Both aggregations combine map-side, so a
    hot key such as a placeholder image does not cause skew.
    """
    counts = new_facts.withColumnRenamed("sign", "now").withColumn("before", lit(0))
    if existing_facts is not None:
        facts = counts.unionByName(
            existing_facts.withColumnRenamed("sign", "now").withColumn(
                "before", col("now")
            )
        )
        counts = facts.groupBy(*existing_facts.drop("sign").columns).agg(
            *(F.sum(c).alias(c) for c in ("before", "now"))
        )

    def aggregate_document(version: str) -> Column:
        is_present = col(version) != 0
        path = col("abs_filename")
        return struct(
            F.max(when(is_present & path.isNull(), struct(*RECENCY_ORDER)))[
                "caption"
            ].alias("caption"),
            count(when(is_present, path)).alias("files"),
            F.max(when(is_present & (col("type") == COLLECTION), path)).alias(
                "abs_filename"
            ),
        ).alias(version)

    before, after = col("before"), col("now")
    changed = (
        counts.groupBy("hash")
        .agg(aggregate_document("before"), aggregate_document("now"))
        .filter(before != after)
    )
    signed_versions = array(
        before.withField("sign", lit(-1)), after.withField("sign", lit(1))
    )
    return changed.select("hash", inline(signed_versions)).filter(
        col("caption").isNotNull() & (col("files") > 0)
    )


def _count_sorted_words(ordered: Column) -> Column:
    """Run-length encode a sorted word array as (word, occurrences, length), where `length` is the array size."""
    length = size(ordered)
    end_markers = transform(
        ordered, lambda word, i: when(~word.eqNullSafe(get(ordered, i + 1)), i + 1)
    )

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            occurrences = (end - coalesce(get(run_ends, i - 1), lit(0))).cast("long")
            return struct(
                ordered[end - 1].alias("word"),
                occurrences.alias("occurrences"),
                length.alias("length"),
            )

        return transform(run_ends, encode_run)

    return let(F.filter(end_markers, lambda end: end.isNotNull()), encode_runs)


def build_signed_postings(documents: DataFrame) -> DataFrame:
    """Return one posting per signed document and distinct caption word. Words are counted without a shuffle."""
    word_counts = let(sort_array(words("caption")), _count_sorted_words)
    return documents.select(
        "hash", "files", "abs_filename", "sign", inline(word_counts)
    )


def compute_corpus_delta(documents: DataFrame) -> tuple[int, int]:
    """Return the net change in the collection's document count and word count from the signed documents."""
    sign = col("sign")
    totals = documents.filter(col("abs_filename").isNotNull()).agg(
        F.sum(sign), F.sum(sign * size(words("caption")))
    )
    return tuple(total or 0 for total in totals.first())


def word_index(postings: DataFrame) -> DataFrame:
    """Return the current postings, equivalent to a full recompute with `search.word_index`.

    Only hashes with a retracted posting need consolidating. If these can be broadcast, no other postings are shuffled.
    """
    signed = postings.select(*WORD_INDEX.columns, "sign")
    retracted_hashes = signed.filter(col("sign") < 0).select("hash").distinct()
    if not can_broadcast(retracted_hashes):
        return consolidate_changes(signed).select(WORD_INDEX.columns)
    unchanged, changed = (
        signed.join(broadcast(retracted_hashes), "hash", how)
        for how in ("left_anti", "left_semi")
    )
    return unchanged.unionByName(consolidate_changes(changed)).select(
        WORD_INDEX.columns
    )


def get_postings_for_terms(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the collection's current postings for the words in `terms`. The filter is pushed down to the scan."""
    if not (query_words := tokenize_search_terms(terms)):
        raise ValueError("a search needs at least one word")
    return consolidate_changes(
        postings.filter(col("word").isin(query_words) & col("abs_filename").isNotNull())
    )


def rank(
    postings: DataFrame, num_documents: int, total_words: int, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the top documents by BM25, given the output of `get_postings_for_terms` and the collection's totals.

    Document frequencies are sent to the tasks as one small map, so no task receives all postings of a common word.
    """
    doc_freqs = (
        postings.groupBy("word")
        .count()
        .agg(map_from_entries(collect_list(struct("word", "count"))))
    )
    corpus = struct(
        lit(num_documents).alias("documents"),
        lit(total_words / max(num_documents, 1)).alias("mean_length"),
    )
    term_score = bm25(col("occurrences"), col("holders"), col("length"), corpus)
    with_doc_freq = postings.withColumn("holders", doc_freqs.scalar()[col("word")])
    return best_matches(
        with_doc_freq.groupBy("hash", "abs_filename").agg(
            F.sum(term_score).alias("score")
        ),
        limit,
    )


def suggest_completions(
    postings: DataFrame, prefix: str, limit: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return totals for the top words starting with `prefix` (case-insensitive), by document frequency, then word."""
    totals = compute_word_totals(
        word_index(postings.filter(col("word").startswith(prefix.lower())))
    )
    return totals.orderBy(desc("hashes"), "word").limit(limit)
