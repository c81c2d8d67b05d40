"""Tests for change feed diffs and reconciliation after out-of-band edits, using synthetic captions and paths."""

import pytest

from pixledger.cli import main
from pixledger.operators.changes import summarize_file_changes
from pixledger.plans.changes import (
    read_changes_since,
    commit_state,
    reconcile_change_feed,
    start_change_feed,
)
from pixledger.plans.keywords import search_keywords, update_keywords
from pixledger.schemas import CAPTIONS, CATALOG, COLLECTION, METADATA
from pixledger.sources.warehouse import Warehouse, replace_table
from tests.comparing import rows
from tests.libraries import DAY_1, create_df, write_library


def library(file_hashes, captions=()):
    return {
        CATALOG: [(f"/m/{name}", 7, 1, COLLECTION, "/m", name) for name in file_hashes],
        METADATA: [
            (f"/m/{name}", file_hash, None, None)
            for name, file_hash in file_hashes.items()
            if file_hash
        ],
        CAPTIONS: [(file_hash, 1, caption, DAY_1) for file_hash, caption in captions],
    }


def build_table_replacements(spark, tables):
    return [
        replace_table(table, create_df(spark, table, records))
        for table, records in tables.items()
        if records
    ]


def test_summarizes_changes_across_multiple_commits(spark, tmp_path, capsys):
    state = Warehouse(
        spark,
        write_library(
            tmp_path, library({"gone": "x", "back": "x", "edited": "x", "same": "x"})
        ),
    )
    with pytest.raises(FileNotFoundError, match="no change feed"):
        read_changes_since(state, 0)
    start_change_feed(state, DAY_1)
    for file_hashes in (
        {"edited": "y", "brief": "y"},
        {"back": "x", "edited": "z", "new": None},
    ):
        commit_state(
            state,
            *build_table_replacements(spark, library(file_hashes | {"same": "x"})),
        )
    assert rows(summarize_file_changes(read_changes_since(state, 1))) == [
        ("/m/edited", "changed", COLLECTION, 7, "x", COLLECTION, 7, "z"),
        ("/m/gone", "removed", COLLECTION, 7, "x", None, None, None),
        ("/m/new", "added", None, None, None, COLLECTION, 7, None),
    ]
    main(["changed-since", "2", "--state", str(tmp_path)])
    assert (
        "/m/brief" in (output := capsys.readouterr().out)
        and "now at version 3" in output
    )


def test_reconciliation_repairs_index_after_out_of_band_edits(spark, tmp_path):
    state = Warehouse(
        spark,
        write_library(
            tmp_path, library({"a": "x", "b": "y"}, [("x", "heron"), ("y", "crane")])
        ),
    )
    start_change_feed(state, DAY_1)
    update_keywords(state, state)
    state.commit(
        *build_table_replacements(
            spark,
            library({"b": "y", "c": "z"}, [("x", "heron"), *[("z", "heron")] * 2]),
        )
    )
    with pytest.raises(SystemExit, match="lacks 4 changes"):
        main(["reconcile-feed", "--check-only", "--state", str(tmp_path)])

    published_changes = rows(
        reconcile_change_feed(state), "hash", "abs_filename", "sign"
    )
    assert published_changes == [
        ("x", "/m/a", -1),
        ("y", None, -1),
        ("z", "/m/c", 1),
        ("z", None, 2),
    ]
    update_keywords(state, state)
    assert rows(search_keywords(state, ["heron crane"]), "abs_filename") == [("/m/c",)]
    version = state.version
    assert reconcile_change_feed(state).isEmpty() and state.version == version
