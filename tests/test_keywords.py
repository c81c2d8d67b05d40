"""Tests that incrementally updated keyword postings match a full recompute. Captions and paths are synthetic."""

import random
import re

import pytest

from pixledger.cli import main
from pixledger.operators import keywords, search
from pixledger.operators.contents import join_catalog_metadata
from pixledger.plans.changes import commit_state, start_change_feed
from pixledger.plans.keywords import (
    keyword_status,
    search_keywords,
    read_postings,
    update_keywords,
)
from pixledger.schemas import CAPTIONS, CATALOG, KEYWORD_POSTINGS, METADATA, ZONES
from pixledger.sources.folders import TableDirectory
from pixledger.sources.warehouse import Warehouse, replace_table
from tests.comparing import collect_as_dict, plan_of, rows, get_hash_shuffles
from tests.hardships import stopped_after
from tests.libraries import DAY_1, DAY_2, create_df, write_library

CAPTION_WORDS = ["heron", "Heron,", "lake", "цапля", "snow", "50", "a", "..."]


def library(files, captions):
    return {
        CATALOG: [
            (f"/m/{name}", 1, 1, zone, "/m", name)
            for name, (zone, _) in files.items()
            if zone
        ],
        METADATA: [
            (f"/m/{name}", content_hash, None, None)
            for name, (_, content_hash) in files.items()
            if content_hash
        ],
        CAPTIONS: [
            (content_hash, 1, caption, day) for content_hash, caption, day in captions
        ],
    }


def replace_tables(state, tables):
    commit_state(
        state,
        *(
            replace_table(table, create_df(state.spark, table, table_rows))
            for table, table_rows in tables.items()
        ),
    )


def generate_library_snapshots():
    """Yield snapshots with random inserts, updates and deletes of files and captions.

    About a third of the files share one content hash, and some caption rows are duplicated.
    """
    rng, files, captions = random.Random(0), {}, []
    hashes = [None, *"bcdefghijklmn", *"a" * 7]
    while True:
        files = {
            name: attributes for name, attributes in files.items() if rng.random() < 0.7
        }
        for file_id in rng.sample(range(60), 30):
            files[f"{file_id}.jpg"] = rng.choice([*ZONES, ZONES[0], None]), rng.choice(
                hashes
            )
        captions = [row for row in captions + captions[:3] if rng.random() < 0.7]
        for content_hash in rng.choices(hashes[1:], k=14):
            text = " ".join(rng.choices(CAPTION_WORDS, k=rng.randrange(7)))
            captions.append((content_hash, text, rng.choice([DAY_1, DAY_2])))
        yield library(files, captions)


def assert_matches_full_recompute(state, index):
    recomputed_df = search.word_index(state[CAPTIONS], state.light(METADATA))
    assert rows(keywords.word_index(read_postings(index))) == rows(recomputed_df)
    terms = ["HERON lake", "Цапля"]
    contents_df = join_catalog_metadata(state[CATALOG], state.light(METADATA))
    actual = rows(search_keywords(index, terms))
    expected = rows(search.ranked_image_search(contents_df, state[CAPTIONS], terms))
    assert actual and actual == [
        (content_hash, rank, pytest.approx(score), path)
        for content_hash, rank, score, path in expected
    ]


def test_index_matches_full_recompute_after_random_changes_and_compaction(
    strained, tmp_path
):
    snapshots = generate_library_snapshots()
    state = Warehouse(strained, write_library(tmp_path / "state", next(snapshots)))
    start_change_feed(state, DAY_1)
    update_keywords(
        state, index := Warehouse(strained, tmp_path / "index", create=True)
    )
    for num_commits, expected_signs in ((2, [(-1,), (1,)]), (1, [(1,)])):
        for _ in range(num_commits):
            replace_tables(state, next(snapshots))
        update_keywords(state, index, net_after=2)
        assert_matches_full_recompute(state, index)
        assert rows(read_postings(index).select("sign").distinct()) == expected_signs


def test_update_is_incremental_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    files = {f"{name}.jpg": (ZONES[0], name) for name in "abc"}
    captions = [
        ("a", "grey heron", DAY_1),
        ("b", "lake " * 50_000, DAY_1),
        ("c", "", DAY_1),
    ]
    state = Warehouse(
        spark, write_library(tmp_path / "state", library(files, captions))
    )
    start_change_feed(state, DAY_1)
    update_keywords(state, index := Warehouse(spark, tmp_path / "index", create=True))
    replace_tables(state, library(files, [*captions, ("a", "crane", DAY_2)]))

    tables_read = set()
    original_read = TableDirectory.read
    monkeypatch.setattr(
        TableDirectory,
        "read",
        lambda *args: tables_read.add(args[-1].name) or original_read(*args),
    )
    with stopped_after(0):
        update_keywords(state, index)
    for _ in range(2):
        update_keywords(state, index)
    assert not tables_read & {
        CATALOG.name,
        METADATA.name,
        CAPTIONS.name,
        KEYWORD_POSTINGS.name,
    }
    expected_postings = [
        ("crane", 1),
        ("grey", -1),
        ("grey", 1),
        ("heron", -1),
        ("heron", 1),
        ("lake", 1),
    ]
    assert rows(read_postings(index), "word", "sign") == expected_postings
    status = keyword_status(index)
    assert (status.documents, status.words, status.updates) == (3, 50_001, 1)
    assert collect_as_dict(search_keywords(index, ["heron"]), "hash", "rank") == {}
    assert re.search(
        r"PushedFilters: .*In\(word",
        plan_of(keywords.get_postings_for_terms(read_postings(index), ["a", "b"])),
    )
    assert "StringStartsWith(word,cr)" in plan_of(
        keywords.suggest_completions(read_postings(index), "Cr")
    )


def test_postings_are_built_without_shuffle_and_aggregated_without_paths(spark):
    input_rows = [
        ("a", "b a, B c b", 2, "/m/a.jpg", -1),
        ("b", "...", 1, None, 1),
        ("c", "z z", 1, None, 1),
    ]
    documents_df = spark.createDataFrame(
        input_rows,
        "hash string, caption string, files long, abs_filename string, sign long",
    )
    postings_df = keywords.build_signed_postings(documents_df)
    expected = [("a", 1, 5, -1), ("b", 3, 5, -1), ("c", 1, 5, -1), ("z", 2, 2, 1)]
    assert rows(postings_df, "word", "occurrences", "length", "sign") == expected
    assert not get_hash_shuffles(postings_df)
    active_df = keywords.word_index(
        postings_df.union(
            postings_df.filter("sign < 0").withColumn("sign", -postings_df["sign"])
        )
    )
    assert not [
        columns
        for _, columns in get_hash_shuffles(active_df)
        if "abs_filename" in columns
    ]
    assert rows(active_df) == [("z", "c", 2, 1)]


def test_cli_commands_without_change_feed(spark, tmp_path, capsys):
    files = {"a.jpg": (ZONES[0], "a"), "b.jpg": (ZONES[2], "b")}
    state_dir = write_library(
        tmp_path, library(files, [("a", "Heron", DAY_1), ("b", "heron, hedge", DAY_1)])
    )
    with pytest.raises(FileNotFoundError, match="no keyword postings"):
        main(["rank", "heron", "--state", state_dir])
    for command in (["index-keywords"], ["rank", "heron"], ["complete", "HE"]):
        main([*command, "--state", state_dir])
    output = capsys.readouterr().out
    assert "a.jpg" in output and "b.jpg" not in output and "hedge" in output
    with pytest.raises(ValueError, match="at least one word"):
        main(["rank", "...", "--state", state_dir])
