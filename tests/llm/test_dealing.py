"""Tests that groups are balanced across partitions and passed intact to the group function."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, explode, lit, spark_partition_id

from pixledger.llm.dealing import apply_to_groups, repartition_by_weight
from tests.comparing import rows


def create_groups_df(spark, sizes):
    groups = spark.createDataFrame(list(enumerate(sizes)), "key long, size int")
    return groups.select("key", explode(array_repeat(lit(1), "size")).alias("weight"))


def test_balances_skewed_groups_across_partitions(spark):
    repartitioned = repartition_by_weight(
        create_groups_df(spark, [200] * 4 + [2] * 100), "key", 200
    )
    with_partition_id = repartitioned.withColumn("task", spark_partition_id())
    row_counts = [count for _, count in rows(with_partition_id.groupBy("task").count())]
    assert (
        sum(row_counts) == 1000
        and len(row_counts) >= 4
        and max(row_counts) - min(row_counts) <= 2
    )
    assert with_partition_id.select("key", "task").distinct().count() == 104


@pytest.mark.parametrize("sizes", [[], [25_000, 1, 3, 9_999, 10_001]])
def test_groups_stay_intact_across_batch_boundaries(spark, sizes):
    def count_rows(group):
        return pa.table({"key": group["key"][:1], "size": [len(group)]})

    result = apply_to_groups(
        create_groups_df(spark, sizes), "key", 25_000, count_rows, "key long, size long"
    )
    assert rows(result) == list(enumerate(sizes))
