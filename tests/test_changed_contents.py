"""Tests for filtering ledger rows by changed content hashes."""

import pytest

from pixledger.operators.changes import filter_by_changed_hashes
from tests.comparing import rows, get_hash_shuffles
from tests.hardships import configured


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_ledger_is_not_shuffled_when_few_hashes_change(spark, how):
    ledger = spark.range(60).selectExpr(
        "CAST(nullif(id % 7, 0) AS STRING) AS hash", "id AS entry"
    )
    changes = spark.range(6).selectExpr("CAST(nullif(id % 3, 0) AS STRING) AS hash")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        filtered = filter_by_changed_hashes(ledger, changes, how)
        assert not [
            columns for _, columns in get_hash_shuffles(filtered) if "entry#" in columns
        ]
        assert rows(filtered) == rows(ledger.join(changes, "hash", how))
