"""A character trigram index for substring search over each image's latest caption and path.

Files are hashed into shards of a few thousand and given a slot number within their shard. A posting list holds the
files of one shard that contain one trigram, so rows stay small even for a trigram that occurs in every file. A search
uses the term's rarest trigrams to find a few candidates, then verifies them against their text. An n-gram starts at
every character and is truncated at the end of the text, so one- and two-character terms are resolved by prefix match.

Entries are immutable. When a file is removed or its text changes, its slot is tombstoned (retired) and any new text
goes into a new shard. An update therefore writes only what has changed and never rewrites a posting list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from pixledger.file_kinds import IMAGE_EXTENSIONS
from pixledger.operators.captions import latest_caption
from pixledger.operators.changes import consolidate_changes, filter_by_changed_hashes
from pixledger.operators.reports import filter_collection_media
from pixledger.operators.skew import salted_join
from pixledger.schemas import GRAM_POSTINGS

NGRAM_SIZE = 3
FILES_PER_SHARD = 4096

# Probing more trigrams would add more postings to read than it would eliminate candidates.
_PROBES_PER_TERM = 3
_IMAGE_COLUMNS = ["abs_filename", "hash", "path_text"]
_CODE_BITS, _FILES_AT_ONCE = 21, 64
_NGRAM_BIT_SHIFTS = [_CODE_BITS * position for position in reversed(range(NGRAM_SIZE))]


def get_searchable_images(files: DataFrame) -> DataFrame:
    """Return (abs_filename, hash, path_text) for the collection's images, given catalog rows with their hashes."""
    return (
        filter_collection_media(files, IMAGE_EXTENSIONS)
        .withColumn("path_text", lower("relative_path"))
        .select(_IMAGE_COLUMNS)
    )


def with_caption_texts(images: DataFrame, captions: DataFrame) -> DataFrame:
    """Add each image's latest caption, if any, as the lowercase column `caption_text`."""
    latest_captions = latest_caption(captions).select(
        "hash", lower("caption").alias("caption_text")
    )
    return salted_join(
        images, latest_captions, ["hash"], "left", spread_by=["abs_filename"]
    )


def assign_shard_slots(texts: DataFrame, shard_ids: range) -> DataFrame:
    """Assign each image a `shard` from `shard_ids` and a `slot` within that shard."""
    shard = (
        shard_ids.start + pmod(xxhash64("abs_filename"), lit(len(shard_ids)))
    ).cast("int")
    slot = row_number().over(Window.partitionBy("shard").orderBy("abs_filename"))
    return texts.withColumn("shard", shard).withColumn("slot", slot)


def filter_active_entries(entries: DataFrame, retired_slots: DataFrame) -> DataFrame:
    """Return the entries whose slot has not been retired."""
    return entries.join(retired_slots, ["shard", "slot"], "left_anti")


def _get_changed_images(changes: DataFrame, sign: int) -> DataFrame:
    """Return the net removed (-1) or added (1) images. Timestamp, size and preview changes cancel out."""
    net_changes = consolidate_changes(
        changes.select("abs_filename", "type", "relative_path", "hash", "sign")
    )
    return get_searchable_images(net_changes.filter(col("sign") == sign))


def find_stale_entries(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the entries invalidated by the signed changes. `stays` is true if only the file's captions changed.

    No caption text is read.
    """
    entries = entries.select("shard", "slot", *_IMAGE_COLUMNS)
    removed_paths = _get_changed_images(changes, -1).select("abs_filename")
    recaptioned = filter_by_changed_hashes(
        entries, changes.filter(col("abs_filename").isNull())
    )
    retained = recaptioned.join(removed_paths, "abs_filename", "left_anti").withColumn(
        "stays", lit(True)
    )
    return retained.unionByName(
        entries.join(removed_paths, "abs_filename", "left_semi").withColumn(
            "stays", lit(False)
        )
    )


def find_images_to_index(stale_entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the images that need a new index entry after the changes."""
    return _get_changed_images(changes, 1).unionByName(
        stale_entries.filter("stays").select(_IMAGE_COLUMNS)
    )


def gram_postings(texts: DataFrame) -> DataFrame:
    """Build (gram, shard, files, slots) posting lists, sorted by gram so lookups skip unrelated files and row groups.

    Texts are grouped and inverted per shard. Exploding to one row per character would sort about 100 times more rows.
    """

    # These functions are nested so they are serialized with the tasks and executors need not import the package.
    def sort_and_deduplicate(
        keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (key, slot) pairs in sorted order. Each key's slots must already be ascending."""
        order = np.argsort(keys, kind="stable")
        keys, slots = keys[order], slots[order]
        is_first = (np.diff(keys, prepend=-1) != 0) | (np.diff(slots, prepend=-1) != 0)
        return keys[is_first], slots[is_first]

    def extract_ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram keys and slots. A key packs the code points, each plus 1, with 0 as end-of-text padding."""
        batch_texts = [
            text
            for pair in zip(
                batch["path_text"].to_pylist(), batch["caption_text"].to_pylist()
            )
            for text in pair
        ]
        lengths = np.array([len(text) for text in batch_texts], np.int64)
        codes = (
            np.frombuffer("".join(batch_texts).encode("utf-32-le"), "<u4").astype(
                np.int64
            )
            + 1
        )
        remaining_chars = np.repeat(lengths.cumsum(), lengths) - np.arange(len(codes))
        keys = sum(
            np.where(remaining_chars > i, np.roll(codes, -i), 0) << shift
            for i, shift in enumerate(_NGRAM_BIT_SHIFTS)
        )
        return sort_and_deduplicate(
            keys, batch["slot"].to_numpy().repeat(2).repeat(lengths)
        )

    def build_shard_postings(shard: pa.Table) -> pa.Table:
        batch_ngrams = map(
            extract_ngrams, shard.sort_by("slot").to_batches(_FILES_AT_ONCE)
        )
        keys, slots = sort_and_deduplicate(*map(np.concatenate, zip(*batch_ngrams)))
        offsets = np.flatnonzero(np.diff(keys, prepend=-1, append=-2)).astype(np.int32)
        codes = (
            keys[offsets[:-1], None] >> np.array(_NGRAM_BIT_SHIFTS)
        ) % 2**_CODE_BITS
        decoded = (codes[codes > 0] - 1).astype("<u4").tobytes().decode("utf-32-le")
        gram_ends = np.count_nonzero(codes, axis=1).cumsum().tolist()
        columns = {
            "gram": pa.array(
                [decoded[start:end] for start, end in pairwise([0, *gram_ends])],
                pa.string(),
            ),
            "shard": pa.repeat(shard["shard"][0], len(gram_ends)),
            "files": np.diff(offsets),
            "slots": pa.ListArray.from_arrays(offsets, slots),
        }
        return pa.table(columns)

    sanitized_columns = (
        make_valid_utf8(coalesce(name, lit(""))).alias(name)
        for name in ("path_text", "caption_text")
    )
    shard_groups = texts.select("shard", "slot", *sanitized_columns).groupBy("shard")
    return shard_groups.applyInArrow(
        build_shard_postings, GRAM_POSTINGS.schema.toNullable()
    ).orderBy("gram", "shard")


def find_candidate_files(postings: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return (term, shard, slot) for every file that contains a term, possibly with a few false positives."""
    if not terms or not all(terms):
        raise ValueError("a search needs at least one term, and none may be empty")
    grams_by_term = _select_rarest_ngrams(postings, list(dict.fromkeys(terms)))
    probes = [
        (term, gram, len(grams))
        for term, grams in grams_by_term.items()
        for gram in grams
    ]
    full_grams = {gram for _, gram, _ in probes if len(gram) == NGRAM_SIZE}
    prefix_filters = (
        col("gram").startswith(gram) for _, gram, _ in probes if gram not in full_grams
    )
    probe_array = array(*(struct(*map(lit, probe)) for probe in probes))
    probe_array = probe_array.cast("array<struct<term:string,probe:string,needed:int>>")
    return (
        postings.filter(reduce(or_, prefix_filters, col("gram").isin(*full_grams)))
        .select(
            "shard",
            "slots",
            inline(F.filter(probe_array, lambda x: col("gram").startswith(x["probe"]))),
        )
        .select("term", "needed", "shard", explode("slots").alias("slot"))
        .groupBy("term", "needed", "shard", "slot")
        .count()
        .filter(col("count") >= col("needed"))
        .select("term", "shard", "slot")
    )


def _select_rarest_ngrams(
    postings: DataFrame, terms: list[str]
) -> dict[str, list[str]]:
    """Map each term to its rarest trigrams, or to itself if it is too short. Reads only counts, not slot lists."""
    # Lowercase in Spark to match the indexed texts, as Python may use a different Unicode version.
    lowercase_terms = postings.sparkSession.range(0, 1, 1, 1).select(
        transform(lit(terms), lambda x: lower(x))
    )
    grams_by_term = {
        term: {
            text[start : start + NGRAM_SIZE]
            for start in range(max(len(text) - NGRAM_SIZE + 1, 1))
        }
        for term, text in zip(terms, lowercase_terms.first()[0])
    }
    term_postings = postings.filter(
        col("gram").isin(*set().union(*grams_by_term.values()))
    )
    file_counts = dict(term_postings.groupBy("gram").sum("files").collect())
    return {
        term: sorted(grams, key=lambda gram: (file_counts.get(gram, 0), gram))[
            :_PROBES_PER_TERM
        ]
        for term, grams in grams_by_term.items()
    }


def verify_matches(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (term, abs_filename, in_caption, in_path) for the candidates whose caption or path contains the term."""

    def contains_term(column: str) -> Column:
        return coalesce(col(column).contains(lower("term")), lit(False))

    match_flags = contains_term("caption_text").alias("in_caption"), contains_term(
        "path_text"
    ).alias("in_path")
    matches = candidates.join(texts, ["shard", "slot"]).select(
        "term", "abs_filename", *match_flags
    )
    return matches.filter(col("in_caption") | col("in_path"))
