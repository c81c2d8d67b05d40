"""Repair stale or inconsistent data left by path-based syncs, service failures and interrupted runs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from pixledger.functions.times import instant
from pixledger.operators.marts import PREVIEW_THRESHOLD
from pixledger.operators.skew import compute_salt_count, salted_join
from pixledger.schemas import LOG

UNLISTED = "unlisted"
AMBIGUOUS = "ambiguous"
UNCHANGED = "unchanged"
RENEWED = "renewed"
CLOSED = "closed"
OPENED = "opened"
CORRECTED = "corrected"

VERSION_COLUMNS = ("size", "last_modified_ts")


def refresh_catalog_versions(media: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each catalog row's `action`, updating size and modification time when exactly one new version is listed."""
    min_max_exprs = (
        struct(*(agg_fn(column).alias(column) for column in VERSION_COLUMNS))
        for agg_fn in (F.min, F.max)
    )
    listed = (
        media.groupBy("abs_filename")
        .agg(*min_max_exprs)
        .toDF("abs_filename", "least", "greatest")
    )
    action = (
        when(col("least").isNull(), UNLISTED)
        .when(col("least") != col("greatest"), AMBIGUOUS)
        .when(col("least") == struct(*VERSION_COLUMNS), UNCHANGED)
        .otherwise(RENEWED)
    )
    new_cols = {
        name: when(action == RENEWED, col("least")[name]).otherwise(col(name))
        for name in VERSION_COLUMNS
    }
    joined = catalog.join(listed, "abs_filename", "left")
    return joined.withColumns({"action": action, **new_cols}).select(
        *catalog.columns, "action"
    )


def apply_file_versions(catalog: DataFrame, modified_files: DataFrame) -> DataFrame:
    """Update the catalog's sizes and modification times from `modified_files`, which must have one row per path."""
    listed = col("listed")
    new_cols = {
        name: when(listed.isNotNull(), listed[name]).otherwise(col(name))
        for name in VERSION_COLUMNS
    }
    versions = modified_files.select(
        "abs_filename", struct(*VERSION_COLUMNS).alias("listed")
    )
    return (
        catalog.join(versions, "abs_filename", "left")
        .withColumns(new_cols)
        .select(catalog.columns)
    )


def reset_log_entries(log: DataFrame, modified_files: DataFrame) -> DataFrame:
    """Reset the live log rows of modified files, keeping only the path and `tree_add_ts`."""
    paths = modified_files.select("abs_filename")
    reset_rows = log.join(paths, "abs_filename", "left_semi").select(
        "abs_filename", "tree_add_ts"
    )
    return log.join(paths, "abs_filename", "left_anti").unionByName(
        reset_rows, allowMissingColumns=True
    )


def repaired_log(
    catalog: DataFrame, metadata: DataFrame, log: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the corrected log row and the required `action` for each path in the catalog or the log.

    Rows whose file is no longer in the catalog are closed with a `tree_del_ts`. The rest are synced to the metadata.
    """
    files = catalog.select("abs_filename", lit(True).alias("catalogued"))
    files = files.join(
        metadata.select("abs_filename", col("hash").alias("held")),
        "abs_filename",
        "left",
    )
    now = instant(run_time)
    is_deleted = col("catalogued").isNull()
    new_ts = when(is_deleted, col("metadata_add_ts")).when(
        col("held").isNotNull(), coalesce("metadata_add_ts", now)
    )
    new_hash = when(is_deleted, col("hash")).otherwise(col("held"))
    is_same = new_ts.eqNullSafe(col("metadata_add_ts")) & new_hash.eqNullSafe(
        col("hash")
    )
    action = (
        when(is_deleted, CLOSED)
        .when(col("tree_add_ts").isNull(), OPENED)
        .when(is_same, UNCHANGED)
        .otherwise(CORRECTED)
    )
    new_cols = {
        "tree_add_ts": coalesce("tree_add_ts", now),
        "metadata_add_ts": new_ts,
        "hash": new_hash,
    }
    return (
        files.join(log, "abs_filename", "full")
        .withColumns(
            {"action": action, "tree_del_ts": when(is_deleted, now), **new_cols}
        )
        .select("abs_filename", "action", "tree_del_ts", *LOG.columns[1:])
    )


def fill_sources(facts: DataFrame) -> DataFrame:
    """Find backfill sources for files missing EXIF or a valid preview: the max same-hash path that has each value.

    `facts` is the output of `metadata_facts`. Returns (abs_filename, exif_from, preview_from) for each file with at
    least one source.
    """
    checks = {
        "exif_from": col("has_exif"),
        "preview_from": col("preview_bytes") >= PREVIEW_THRESHOLD,
    }
    candidates = facts.groupBy("hash").agg(
        *(F.max(when(cond, col("abs_filename"))).alias(c) for c, cond in checks.items())
    )
    incomplete = facts.filter(~(checks["exif_from"] & checks["preview_from"]))
    joined = salted_join(incomplete, candidates, ["hash"], spread_by=["abs_filename"])
    sources = joined.select(
        "abs_filename",
        *(when(~cond, col(name)).alias(name) for name, cond in checks.items()),
    )
    return sources.dropna(how="all", subset=list(checks))


def backfill_metadata(metadata: DataFrame, sources: DataFrame) -> DataFrame:
    """Backfill EXIF and previews from the paths found by `fill_sources`. Only the affected rows are joined."""
    filled = metadata.join(sources, "abs_filename")
    for value_col in ("exif", "preview"):
        source_col = f"{value_col}_from"
        lookup = metadata.select("abs_filename", value_col).toDF(source_col, "copied")
        lookup = lookup.join(
            sources.select(source_col).distinct(), source_col, "left_semi"
        )
        salt_count = compute_salt_count(sources, [source_col])
        filled = salted_join(
            filled,
            lookup,
            [source_col],
            "left",
            spread_by=["abs_filename"],
            slices=salt_count,
        )
        filled = filled.withColumn(value_col, coalesce("copied", value_col)).drop(
            "copied"
        )
    return metadata.join(sources, "abs_filename", "left_anti").unionByName(
        filled.select(metadata.columns)
    )
