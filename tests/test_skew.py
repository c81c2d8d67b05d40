"""Check that salting hot keys preserves join results and balances rows across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from pixledger.operators import skew
from tests.comparing import rows


def build_skewed_df(spark, num_rows):
    """Build a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    row_id = col("id")
    return spark.range(num_rows).select(
        "id", when(row_id % 3 == 0, 0).when(row_id % 6 != 1, row_id).alias("key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, how):
    facts = build_skewed_df(strained, 120)
    lookup = strained.range(90).select(
        floor(col("id") / 2).alias("key"), col("id").alias("payload")
    )
    assert rows(
        skew.salted_join(facts, lookup, ["key"], how, spread_by=["id"])
    ) == rows(facts.join(lookup, "key", how))


def test_salted_join_rejects_join_types_that_keep_unmatched_lookup_rows(spark):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(
            spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"]
        )


@pytest.mark.parametrize("stored", [False, True])
def test_salts_hot_and_null_keys_with_minimal_lookup_replication(spark, stored):
    num_rows = 600_000
    facts = build_skewed_df(spark, num_rows)
    lookup = spark.range(num_rows).toDF("key")
    facts, lookup = skew.salt_hot_keys(
        facts, lookup, skew.compute_salt_count(facts, ["key"], stored=stored), ["id"]
    )
    assert (
        facts.groupBy("key", skew.SLICE).count().agg(F.max("count")).first()[0]
        < 1.1 * skew.MIN_SLICE_ROWS
    )
    assert num_rows < lookup.count() < 1.001 * num_rows
