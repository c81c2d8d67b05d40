"""Fast approximate aggregations for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import estimates
from pixledger.queries.inputs import read_contents, read, stays
from pixledger.schemas import CATALOG, METADATA


def approx_distinct_content(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the number of distinct content hashes per zone and for the whole catalog."""
    return estimates.approx_distinct_content(read_contents(spark, location))


def approx_content_growth(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly growth in distinct content hashes, so that moves and copies do not count as growth."""
    return estimates.approx_content_growth(stays(spark, location))


def approx_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate file size quantiles per zone and extension."""
    return estimates.approx_size_quantiles(*read(spark, location, CATALOG))


def approx_most_copied(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy hitters: content, such as placeholders and stickers, copied often enough to skew other reports."""
    return estimates.approx_most_copied(*read(spark, location, METADATA))
