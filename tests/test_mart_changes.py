"""Tests that ledger entries for changed content hashes are aggregated once for all marts. Paths are synthetic."""

from pixledger.operators.mart_changes import (
    compute_affected_duplicates,
    get_affected_entries,
)
from pixledger.schemas import COLLECTION, MART_LEDGER
from pixledger.sources.scratch import materialize
from tests.comparing import rows, get_hash_shuffles


def test_duplicates_are_computed_without_reaggregating_affected_entries(spark):
    def build_entries_df(*signed_names):
        input_rows = [
            ("x", f"/m/{name}.jpg", COLLECTION, None, None, sign)
            for name, sign in signed_names
        ]
        return spark.createDataFrame(input_rows, MART_LEDGER.schema)

    ledger_df = build_entries_df(("a", 1), ("b", 1), ("e", 1), ("e", -1))
    changes_df = build_entries_df(("b", -1), ("c", 1), ("d", 1), ("d", -1))
    duplicates_df = compute_affected_duplicates(
        materialize(get_affected_entries(ledger_df, changes_df), "concerned")
    )
    assert not [
        keys for keys, _ in get_hash_shuffles(duplicates_df) if "abs_filename" in keys
    ]
    assert rows(duplicates_df, "abs_filename", "cnt") == [
        ("/m/a.jpg", 2),
        ("/m/c.jpg", 2),
    ]
