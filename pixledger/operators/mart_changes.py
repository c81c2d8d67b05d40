"""Incremental mart updates computed from signed changes, without reading the catalog, metadata or captions.

Four marts are plain file counts, so each change adds its sign to the totals it contributes to. The other two depend
on the other files and captions with the same content hash. For those, a narrow ledger table stores all previous
changes, and only the entries whose hash changes again are reprocessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from pixledger import schemas
from pixledger.functions import paths
from pixledger.operators.changes import filter_by_changed_hashes
from pixledger.operators.marts import (
    collection_duplicates,
    build_coverage_conditions,
    with_metadata_ratio,
    join_caption_model,
)
from pixledger.schemas import MART_LEDGER, MART_TOTALS, Table


def build_ledger_entries(changes: DataFrame) -> DataFrame:
    """Select the file and caption changes that have a content hash, keeping only the columns the marts need."""
    return changes.filter(col("hash").isNotNull()).select(MART_LEDGER.columns)


def get_affected_entries(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each distinct entry for a changed hash, with its ledger count as `before` and its net change as `sign`."""
    previous = filter_by_changed_hashes(ledger, changes).withColumnRenamed(
        "sign", "before"
    )
    entries = previous.unionByName(
        build_ledger_entries(changes), allowMissingColumns=True
    )
    sum_cols = ("before", "sign")
    return entries.groupBy(*entries.drop(*sum_cols).columns).agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in sum_cols)
    )


def apply_changes_to_totals(
    totals: DataFrame, changes: DataFrame, affected: DataFrame
) -> DataFrame:
    """Return the five history marts' updated totals as (mart, item, caption_conf_id, value), dropping zeros."""
    deltas = _compute_file_deltas(changes).unionByName(
        _compute_caption_deltas(affected), allowMissingColumns=True
    )
    updated_totals = (
        deltas.unionByName(totals)
        .groupBy(*MART_TOTALS.key)
        .agg(F.sum("value").alias("value"))
    )
    return updated_totals.filter(col("value") != 0)


def _compute_file_deltas(changes: DataFrame) -> DataFrame:
    def build_key(table: Table, item: Column, condition: Column) -> Column:
        return when(
            condition, struct(lit(table.name).alias("mart"), item.alias("item"))
        )

    zone = col("type")
    in_catalog = col("type").isNotNull()
    mart_keys = array(
        *(
            build_key(schemas.COVERAGE_HISTORY, lit(name), cond)
            for name, cond in build_coverage_conditions().items()
        ),
        build_key(
            schemas.EXTENSION_HISTORY, paths.file_type("abs_filename"), in_catalog
        ),
        build_key(schemas.TOTAL_HISTORY, zone, in_catalog),
        build_key(
            schemas.PREVIEW_HISTORY, zone, in_catalog & col("preview").isNotNull()
        ),
    )
    return (
        changes.filter(col("abs_filename").isNotNull())
        .withColumn(
            "preview_bytes", when(col("hash").isNotNull(), zeroifnull("preview.bytes"))
        )
        .select(inline(mart_keys), col("sign").alias("value"))
        .filter(col("mart").isNotNull())
    )


def _compute_caption_deltas(affected: DataFrame) -> DataFrame:
    """Compute the change in file-caption pairs (copies * captions) per affected hash, zone and configuration."""

    def count_by(key: str, name: str) -> DataFrame:
        before = F.sum("before")
        counts = struct(
            before.alias("before"), (before + F.sum("sign")).alias("now")
        ).alias(name)
        return affected.filter(col(key).isNotNull()).groupBy("hash", key).agg(counts)

    pair_counts = {
        field: col("copies")[field] * col("versions")[field]
        for field in ("before", "now")
    }
    return (
        count_by("type", "copies")
        .join(count_by("caption_conf_id", "versions"), "hash")
        .select(
            lit(schemas.CAPTION_HISTORY.name),
            "type",
            "caption_conf_id",
            pair_counts["now"] - pair_counts["before"],
        )
        .toDF(*MART_TOTALS.columns)
    )


def build_history_rows(totals: DataFrame, table: Table, conf: DataFrame) -> DataFrame:
    """Build a history mart's current rows from the totals, without the timestamp column."""
    mart_totals = totals.filter(col("mart") == table.name)
    if table == schemas.COVERAGE_HISTORY:
        values = {
            name: F.sum(when(col("item") == name, col("value")))
            for name in build_coverage_conditions()
        }
        return with_metadata_ratio(
            mart_totals.agg(
                *(zeroifnull(value).alias(name) for name, value in values.items())
            )
        )
    history = mart_totals.withColumnsRenamed(
        {"item": table.columns[1], "value": table.columns[-1]}
    )
    return (
        join_caption_model(history, conf)
        if table == schemas.CAPTION_HISTORY
        else history
    )


def compute_affected_duplicates(affected: DataFrame) -> DataFrame:
    """Recompute the duplicates table's rows for the affected content hashes."""
    files = affected.filter(
        col("abs_filename").isNotNull() & (col("before") + col("sign") != 0)
    )
    return collection_duplicates(files, files)
