"""Tests that the substring index matches a full scan while reading minimal data. Captions and paths are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from pixledger.operators.substrings import find_candidate_files, gram_postings
from pixledger.plans.changes import commit_state, start_change_feed
from pixledger.plans.discovery import (
    index_status,
    refresh_substring_index,
    search_substrings,
    update_substring_index,
)
from pixledger.schemas import (
    CAPTIONS,
    CATALOG,
    GRAM_POSTINGS,
    INDEXED_TEXTS,
    METADATA,
    RETIRED_SLOTS,
)
from pixledger.sources.folders import TableDirectory
from pixledger.sources.warehouse import Warehouse, replace_table
from tests.comparing import sort_rows, plan_of, rows, get_hash_shuffles
from tests.hardships import stopped_after
from tests.libraries import DAY_1, DAY_2, catalogued, create_df, write_library

ALPHABET = "aAb Яя\n%_\\.山\U0001f426e\u0301"
RNG = random.Random(0)


def text(length):
    return "".join(RNG.choices(ALPHABET, k=length))


CAPTIONS_BY_FILENAME = {
    f"{text(n % 9)}{n}.jpg": text(n % 40) if n % 7 else None for n in range(300)
}
CAPTIONS_BY_FILENAME |= {
    "long.jpg": "ab " * 100_000 + "Heron",
    "apart.jpg": "her ero ron",
}


def build(spark, state_dir, captions_by_filename, index):
    library = {
        CATALOG: [catalogued(f"/m/{path}") for path in captions_by_filename],
        METADATA: [(f"/m/{path}", path, None, None) for path in captions_by_filename],
        CAPTIONS: [
            (path, 1, caption, DAY_1)
            for path, caption in captions_by_filename.items()
            if caption is not None
        ],
    }
    refresh_substring_index(
        Warehouse(spark, write_library(state_dir, library)), index, shard_files=30
    )
    return index


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build(
        spark,
        tmp_path_factory.mktemp("state"),
        CAPTIONS_BY_FILENAME,
        Warehouse(spark, tmp_path_factory.mktemp("index")),
    )


def test_search_matches_full_scan_for_any_term_length_and_script(index):
    terms = {
        *ALPHABET,
        "G",
        "ON",
        ".jpg",
        "absent",
        *(text(length) for length in (2, 3, 4) for _ in range(15)),
    }
    terms |= {
        caption[-length:]
        for caption in list(CAPTIONS_BY_FILENAME.values())[36:40]
        for length in (1, 2, 3, 9, 40)
    }
    scan_results = [
        (
            term,
            f"/m/{path}",
            term.lower() in (caption or "").lower(),
            term.lower() in path.lower(),
        )
        for term in terms
        for path, caption in CAPTIONS_BY_FILENAME.items()
    ]
    assert rows(search_substrings(index, [*terms, "G"])) == sort_rows(
        row for row in scan_results if any(row[2:])
    )


def test_rare_term_search_uses_filter_pushdown_and_partition_pruning(index):
    candidates_df = find_candidate_files(index[GRAM_POSTINGS], ["ab heron"])
    assert (
        len(
            re.search(
                r"PushedFilters: \[.*In\(gram, \[(.*?)\]", plan_of(candidates_df)
            )[1].split(",")
        )
        == 3
    )
    assert "StringStartsWith(gram,ro)" in plan_of(
        find_candidate_files(index[GRAM_POSTINGS], ["RO"])
    )

    assert find_candidate_files(index[GRAM_POSTINGS], ["heron"]).count() == 2
    matches_df = search_substrings(index, ["heron"])
    assert re.search(
        r"PartitionFilters: .*shelf#\d+ (IN \(\d+,\d+\)|= \d+)", plan_of(matches_df)
    )
    assert rows(matches_df) == [("heron", "/m/long.jpg", True, False)]


def test_postings_cover_every_ngram_and_shuffle_only_by_shard(spark):
    entries = [
        (n % 2, 400 - n, text(n % 5) + "\0\U0010ffff"[: n % 3], text(n % 30) or None)
        for n in range(400)
    ]
    entries.append((2, 1, "", None))
    expected_postings = defaultdict(set)
    for shard, slot, *text_values in entries:
        for value in filter(None, text_values):
            for start in range(len(value)):
                expected_postings[value[start : start + 3], shard].add(slot)
    texts_df = spark.createDataFrame(
        entries, "shard int, slot int, path_text string, caption_text string"
    )
    postings_df = gram_postings(texts_df)
    assert [keys.partition("#")[0] for keys, _ in get_hash_shuffles(postings_df)] == [
        "shard"
    ]
    assert rows(postings_df) == sort_rows(
        (*key, len(slots), sorted(slots)) for key, slots in expected_postings.items()
    )


def test_rebuild_replaces_existing_index(spark, tmp_path):
    index = Warehouse(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="no substring index"):
        search_substrings(index, ["crane"])
    for name in ("old", "new"):
        build(spark, tmp_path / name, {f"{name}.jpg": "a crane"}, index)
    assert rows(search_substrings(index, ["crane"]), "abs_filename") == [
        ("/m/new.jpg",)
    ]
    with pytest.raises(ValueError, match="empty"):
        search_substrings(index, [""])


def build_small_library(content_hashes, captions):
    return {
        CATALOG: [catalogued(f"/m/{name}") for name in content_hashes],
        METADATA: [
            (f"/m/{name}", file_hash, None, None)
            for name, file_hash in content_hashes.items()
            if file_hash
        ],
        CAPTIONS: [
            (file_hash, 1, caption, day) for file_hash, caption, day in captions
        ],
    }


def replace_tables(state, library):
    commit_state(
        state,
        *(
            replace_table(table, create_df(state.spark, table, data))
            for table, data in library.items()
        ),
    )


def search_names_by_term(index, *terms):
    matches = rows(search_substrings(index, terms), "term", "abs_filename")
    return {
        term: "".join(path[3] for matched_term, path in matches if matched_term == term)
        for term in terms
    }


def test_incremental_update_indexes_only_changes_and_recovers_from_interruption(
    strained, tmp_path, monkeypatch
):
    content_hashes = {
        "a.jpg": "x",
        "b.jpg": "x",
        "c.jpg": "x",
        "d.jpg": "y",
        "e.jpg": None,
        "f.jpg": "z",
        "g.jpg": "z",
    }
    captions = [
        ("x", "Crane", DAY_1),
        ("x", "Heron", DAY_2),
        ("y", "stork", DAY_1),
        ("z", "swift", DAY_1),
    ]
    state = Warehouse(
        strained,
        write_library(
            tmp_path / "state", build_small_library(content_hashes, captions)
        ),
    )
    start_change_feed(state, DAY_1)
    update_substring_index(
        state,
        index := Warehouse(strained, tmp_path / "index", create=True),
        shard_files=2,
    )

    # Delete a, modify b, enrich e, change the root of g, and add an image and a video.
    del content_hashes["a.jpg"]
    content_hashes |= {"b.jpg": "z", "e.jpg": "y", "h.jpg": "x", "i.mov": "x"}
    # Delete the latest caption for x, and update the caption for y without changing its timestamp.
    library = build_small_library(
        content_hashes, [captions[0], ("y", "egret", DAY_1), captions[3]]
    )
    library[CATALOG] = [
        (*row[:4], "", "m/g.jpg") if row[0] == "/m/g.jpg" else row
        for row in library[CATALOG]
    ]
    replace_tables(state, library)

    tables_read = set()
    original_read = TableDirectory.read
    monkeypatch.setattr(
        TableDirectory,
        "read",
        lambda *args: tables_read.add(args[-1].name) or original_read(*args),
    )
    with stopped_after(0):
        update_substring_index(state, index, shard_files=2)
    for _ in range(2):
        update_substring_index(state, index, shard_files=2)
    assert not tables_read & {CATALOG.name, METADATA.name, GRAM_POSTINGS.name}
    status = index_status(index)
    assert (
        (status.entries, status.retired)
        == (index[INDEXED_TEXTS].count(), index[RETIRED_SLOTS].count())
        == (13, 6)
    )
    expected = {
        "heron": "",
        "crane": "ch",
        "stork": "",
        "egret": "de",
        "swift": "bfg",
        "m/": "g",
        ".": "bcdefgh",
    }
    assert search_names_by_term(index, *expected) == expected

    update_substring_index(state, index, shard_files=2, merge_after=1)
    assert (index[INDEXED_TEXTS].count(), index[RETIRED_SLOTS].count()) == (7, 0)
    assert search_names_by_term(index, *expected) == expected


def test_update_rebuilds_index_predating_change_feed_and_merges_mostly_retired_index(
    spark, tmp_path
):
    state = Warehouse(
        spark,
        write_library(
            tmp_path,
            build_small_library(dict.fromkeys(["a.jpg", "b.jpg", "c.jpg"]), []),
        ),
    )
    update_substring_index(state, state)
    start_change_feed(state, DAY_1)
    update_substring_index(state, state)
    replace_tables(state, build_small_library({}, []))
    replace_tables(state, build_small_library({"b.jpg": None}, []))
    update_substring_index(state, state)
    assert rows(state[INDEXED_TEXTS], "abs_filename") == [("/m/b.jpg",)]
    assert search_names_by_term(state, "jpg") == {"jpg": "b"}
