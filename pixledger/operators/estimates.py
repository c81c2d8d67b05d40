"""Approximate aggregates from mergeable sketches, which avoid shuffling every hash or sorting every file size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from pixledger.functions import paths
from pixledger.functions.times import utc_month

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Top-k sketches are pre-merged into this many groups so that no task receives a sketch from every input partition.
_MERGE_GROUPS = 1_024


def _build_hash_sketch() -> Column:
    # HLL sketches ignore empty strings, so apply xxhash64 first to count them too.
    return hll_sketch_agg(xxhash64("hash"), _HLL_BITS).alias("sketch")


def approx_distinct_content(contents: DataFrame) -> DataFrame:
    """Count files and estimate distinct hashes per zone, with a grand total row whose zone is null."""
    by_zone = contents.groupBy("type").agg(
        count("*").alias("files"), _build_hash_sketch()
    )
    total = by_zone.agg(
        coalesce(F.sum("files"), lit(0)).alias("files"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = by_zone.unionByName(total, allowMissingColumns=True)
    return combined.select(
        "type", "files", hll_sketch_estimate("sketch").alias("hashes")
    )


def approx_content_growth(intervals: DataFrame) -> DataFrame:
    """Count additions per month and estimate the monthly and cumulative number of distinct hashes."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month"))
    return (
        intervals.dropna(subset=["hash"])
        .groupBy(utc_month("tree_add_ts").alias("month"))
        .agg(count("*").alias("additions"), _build_hash_sketch())
        .select(
            "month",
            "additions",
            hll_sketch_estimate("sketch").alias("month_hashes"),
            hll_sketch_estimate(cumulative_sketch).alias("hashes_so_far"),
        )
    )


def approx_size_quantiles(catalog: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of file size per zone and extension."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    size_quantiles = percentile_approx(
        "size", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return catalog.groupBy(
        "type", paths.extension("abs_filename").alias("extension")
    ).agg(
        count("*").alias("files"),
        *(size_quantiles[i].alias(name) for i, name in enumerate(quantiles)),
    )


def approx_most_copied(metadata: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find the hashes that account for at least 1 / `inverse_support` of all files, in a single pass.

    The sketch never undercounts, and it overcounts by at most 27% of that threshold. There are therefore no false
    negatives, and no hash below 73% of the threshold is reported.
    """
    max_items_tracked = lit(10 * inverse_support)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("hash"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return (
        metadata.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(partial_sketch.alias("sketch"), count("*").alias("files"))
        # Group by a constant so that empty input yields no rows. A global aggregate would fail on zero sketches.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("files").alias("total_files"))
        .select(inline(top_k).alias("hash", "copies"), "total_files")
        .filter(col("copies") * inverse_support >= col("total_files"))
    )
