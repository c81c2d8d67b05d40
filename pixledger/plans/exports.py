"""Export the duplicates and extension marts as human-readable reports, sorted by descending count.

Each export is a numbered directory with one subdirectory of JSON Lines files per report, to be read in file name order.
Readers use the latest complete export, so they never see a partial one.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, monotonically_increasing_id, struct

from pixledger.operators import marts
from pixledger.operators.contents import join_catalog_metadata
from pixledger.schemas import CATALOG, METADATA
from pixledger.sources.filesystem import get_last_glob_match, literal, publish_bytes
from pixledger.sources.scratch import materialize
from pixledger.sources.warehouse import Warehouse

DUPLICATES_REPORT = "collection_duplicates"
EXTENSIONS_REPORT = "extension_counts"
# Each report's string columns, also used as tiebreakers for rows with equal `cnt`.
REPORTS = {
    DUPLICATES_REPORT: ("hash", "abs_filename"),
    EXTENSIONS_REPORT: ("file_type",),
}

_COMPLETE = "COMPLETE"


def sort_report(df: DataFrame, report: str) -> DataFrame:
    """Sort a report by descending count, keeping files with the same content hash together."""
    return df.orderBy(desc("cnt"), *REPORTS[report])


def export_reports(state: Warehouse, target: str) -> str:
    """Write both reports without previews, superseding the previous export, and return the new directory."""
    catalog = state[CATALOG]
    metadata = state.light(METADATA)
    last_export = get_last_glob_match(state.spark, f"{literal(target)}/export-*")
    export_dir = f"{target}/export-{int(last_export.rpartition('-')[2]) + 1 if last_export else 1:09d}"
    reports = {
        DUPLICATES_REPORT: marts.collection_duplicates(
            join_catalog_metadata(catalog, metadata), metadata
        ),
        EXTENSIONS_REPORT: marts.extension_counts(catalog),
    }
    for name, df in reports.items():
        sort_report(df.select("cnt", *REPORTS[name]), name).write.json(
            f"{export_dir}/{name}"
        )
    publish_bytes(state.spark, f"{export_dir}/{_COMPLETE}", b"")
    return export_dir


def read_report(spark: SparkSession, target: str, report: str) -> DataFrame:
    """Read a report from the latest complete export, adding each record's 1-based position as `place`."""
    if not (
        marker := get_last_glob_match(spark, f"{literal(target)}/export-*/{_COMPLETE}")
    ):
        raise FileNotFoundError(f"{target} holds no complete export")
    schema = ", ".join(
        ["cnt long", *(f"{column} string" for column in REPORTS[report])]
    )
    records = spark.read.json(literal(f"{posixpath.dirname(marker)}/{report}"), schema)
    split = struct("_metadata.file_name", "_metadata.file_block_start").alias("split")
    numbered = materialize(
        records.select("*", split, monotonically_increasing_id().alias("line")),
        "report-lines",
    )

    split_stats = numbered.groupBy("split").agg(
        count("*").alias("lines"), F.max("line").alias("last")
    )
    offsets = split_stats.select(
        "split",
        (F.sum("lines").over(Window.orderBy("split")) - col("last")).alias("shift"),
    )
    return numbered.join(offsets, "split").select(
        *records.columns, (col("line") + col("shift")).alias("place")
    )
