"""Catalog history reconstructed from the two audit logs.

Each log row is a validity interval: one continuous period during which a path was in the catalog. Open intervals are
in the live log and closed ones in the deleted log. The `stays` output column counts these intervals.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from pixledger.functions.times import instant, micros_between, utc_day, utc_month
from pixledger.operators.captions import latest_caption
from pixledger.operators.graph import resolve_chains
from pixledger.operators.ordered import compute_exact_percentiles, asof_join_forward
from pixledger.operators.skew import get_max_row_per_key

MOVE_WINDOW = timedelta(hours=1)
CAPTION_WINDOW = timedelta(hours=24)

_ACTIVITY_TIMESTAMP_COLUMNS = dict(
    added="tree_add_ts",
    enriched="metadata_add_ts",
    captioned="caption_add_ts",
    removed="tree_del_ts",
)


def union_audit_logs(log: DataFrame, deleted_log: DataFrame) -> DataFrame:
    """Union the live and deleted logs. `tree_del_ts` is null for open intervals."""
    return deleted_log.unionByName(log, allowMissingColumns=True)


def catalog_as_of(intervals: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the catalog, with the hash and caption flag set only if recorded by then."""
    as_of_ts = instant(as_of)
    is_live = col("tree_del_ts").isNull()
    active = intervals.filter(
        (col("tree_add_ts") <= as_of_ts) & (is_live | (col("tree_del_ts") > as_of_ts))
    ).withColumns(
        {
            "live": is_live,
            "hash": when(col("metadata_add_ts") <= as_of_ts, col("hash")),
            "caption_stamped": coalesce(col("caption_add_ts") <= as_of_ts, lit(False)),
        }
    )
    order_cols = ["tree_add_ts", "live", "tree_del_ts", "hash", "caption_stamped"]
    return get_max_row_per_key(active, ["abs_filename"], order_cols).drop("live")


def daily_catalog_activity(intervals: DataFrame) -> DataFrame:
    """Count additions, enrichments, removals and the running catalog size per UTC day, including inactive days.

    The logs are aggregated to one row per day first, so the unpartitioned windows process very little data.
    """
    event_days = intervals.select(
        [
            utc_day(ts_col).alias(kind)
            for kind, ts_col in _ACTIVITY_TIMESTAMP_COLUMNS.items()
        ]
    )
    daily_counts = (
        event_days.unpivot([], list(_ACTIVITY_TIMESTAMP_COLUMNS), "kind", "busy_day")
        .dropna()
        .groupBy("busy_day")
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in _ACTIVITY_TIMESTAMP_COLUMNS
            )
        )
    )
    day_window = Window.orderBy("busy_day")
    has_activity = col("day") == col("busy_day")
    return (
        daily_counts.withColumn(
            "catalog_size", F.sum(col("added") - col("removed")).over(day_window)
        )
        .withColumn(
            "quiet_until",
            coalesce(date_sub(lead("busy_day").over(day_window), 1), "busy_day"),
        )
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("quiet_until", "busy_day")))
        )
        .withColumn("day", date_add("busy_day", "offset"))
        .select(
            "day",
            *(
                when(has_activity, col(kind)).otherwise(0).alias(kind)
                for kind in _ACTIVITY_TIMESTAMP_COLUMNS
            ),
            "catalog_size",
        )
    )


def enrichment_latency(intervals: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum metadata and caption latency, by month added."""
    stages = {"metadata": "metadata_add_ts", "caption": "caption_add_ts"}
    latencies = intervals.select(
        utc_month("tree_add_ts").alias("month"),
        *(
            micros_between("tree_add_ts", ts_col).alias(stage)
            for stage, ts_col in stages.items()
        ),
    ).unpivot("month", list(stages), "stage", "wait")
    keys = ["month", "stage"]
    return (
        latencies.groupBy(*keys)
        .agg(
            count("*").alias("stays"),
            count("wait").alias("stamped"),
            F.max("wait").alias("max_us"),
        )
        .join(
            compute_exact_percentiles(
                latencies, keys, "wait", {"p50_us": 50, "p95_us": 95}
            ),
            keys,
            "left",
        )
        .select(*keys, "stays", "stamped", "p50_us", "p95_us", "max_us")
    )


def _match_removals_to_successors(
    intervals: DataFrame, tolerance: timedelta
) -> DataFrame:
    """As-of join each removal to the first subsequent addition of the same hash within `tolerance`, as `next`."""
    removals = intervals.filter(col("tree_del_ts").isNotNull()).select(
        "abs_filename", "tree_del_ts", "hash"
    )
    additions = intervals.withColumn("live", col("tree_del_ts").isNull())
    order_cols = ["tree_add_ts", "abs_filename", "live", "tree_del_ts"]
    return asof_join_forward(
        removals, additions, "hash", "tree_del_ts", order_cols, tolerance
    )


def moved_files(intervals: DataFrame, tolerance: timedelta = MOVE_WINDOW) -> DataFrame:
    """Classify each removal as moved, restored in place, deleted or unknown, and return the new path if any."""
    outcome = (
        when(col("hash").isNull(), "unknown")
        .when(col("next").isNull(), "deleted")
        .when(col("next.abs_filename") == col("abs_filename"), "restored")
        .otherwise("moved")
    )
    return _match_removals_to_successors(intervals, tolerance).select(
        "abs_filename",
        "tree_del_ts",
        "hash",
        outcome.alias("outcome"),
        col("next.abs_filename").alias("new_filename"),
        col("next.tree_add_ts").alias("new_add_ts"),
    )


def move_chains(intervals: DataFrame, tolerance: timedelta = MOVE_WINDOW) -> DataFrame:
    """Follow each removal through all later moves to the file's final path.

    Intervals with zero or negative duration are ignored, so timestamps increase along a chain and cycles cannot occur.
    """
    is_valid = col("tree_del_ts").isNull() | (col("tree_del_ts") > col("tree_add_ts"))
    links = _match_removals_to_successors(
        intervals.filter(col("hash").isNotNull() & is_valid), tolerance
    ).select(
        struct("abs_filename", "tree_del_ts").alias("node"),
        when(
            col("next").isNotNull(), struct("next.abs_filename", "next.tree_del_ts")
        ).alias("next"),
        "hash",
    )
    return resolve_chains(links).select(
        "node.*",
        "hash",
        "hops",
        col("last.abs_filename").alias("final_filename"),
        col("last.tree_del_ts").isNull().alias("is_live"),
    )


def lost_content(
    deleted_log: DataFrame, metadata: DataFrame, captions: DataFrame
) -> DataFrame:
    """Return the hashes with no remaining copy, each with its last known path and latest caption."""
    removals = deleted_log.dropna(subset=["hash"])
    last_removals = get_max_row_per_key(
        removals,
        ["hash"],
        ["tree_del_ts", "abs_filename"],
        count("*").alias("removals"),
    )
    return (
        last_removals.join(metadata.select("hash").distinct(), "hash", "left_anti")
        .join(
            latest_caption(captions, count("*").alias("caption_rows")), "hash", "left"
        )
        .select(
            "hash",
            "removals",
            col("abs_filename").alias("last_filename"),
            col("tree_del_ts").alias("last_del_ts"),
            coalesce("caption_rows", lit(0)).alias("caption_rows"),
            col("caption").alias("latest_caption"),
        )
    )


def caption_delays(
    log: DataFrame, captions: DataFrame, tolerance: timedelta = CAPTION_WINDOW
) -> DataFrame:
    """For each file captioned within `tolerance` after enrichment, return the first such caption's time and delay."""
    enriched = log.select("abs_filename", "hash", "metadata_add_ts").dropna()
    return (
        asof_join_forward(
            enriched, captions, "hash", "metadata_add_ts", ["create_ts"], tolerance
        )
        .select(*enriched.columns, col("next.create_ts").alias("caption_ts"))
        .dropna(subset=["caption_ts"])
        .withColumn("delay_us", micros_between("metadata_add_ts", "caption_ts"))
    )
