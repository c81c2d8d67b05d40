"""Join catalog files to their content hashes and filter by zone. Most reports start from this join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_catalog_metadata(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the catalog rows that have metadata, adding `hash` and `has_preview`. Preview bytes are not shuffled.

    Operators that take `contents` expect this table, so a job can compute it once and reuse it.
    """
    file_hashes = metadata.select(
        "abs_filename", "hash", col("preview").isNotNull().alias("has_preview")
    )
    return catalog.join(file_hashes, "abs_filename")


def filter_by_zone(df: DataFrame, zone: str) -> DataFrame:
    """Return the rows whose `type` equals `zone`."""
    return df.filter(col("type") == zone)


def filter_by_catalog_zone(df: DataFrame, catalog: DataFrame, zone: str) -> DataFrame:
    """Return the rows whose path is cataloged in `zone`."""
    return df.join(
        filter_by_zone(catalog, zone).select("abs_filename"),
        "abs_filename",
        "left_semi",
    )
