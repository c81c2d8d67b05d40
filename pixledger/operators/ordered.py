"""Order-dependent operations per key that avoid sorting all rows of a hot key in a single task.

Each operator first needs boundaries that split hot keys into range buckets; computing them eagerly runs a small job.
The buckets are then sorted independently and linked through one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pixledger.functions.times import micros_between, duration_to_micros
from pixledger.operators.skew import SLICE, compute_salt_count, salt_hot_keys
from pixledger.sources.scratch import materialize

STRETCH = "_stretch"
STRETCH_POINTS = 24_000

_MARKS_PER_STRETCH = 8


class RangeBuckets:
    """Per-key range buckets over a timestamp or numeric column, each with about `STRETCH_POINTS` distinct values.

    Boundaries follow the data distribution, so a one-minute burst is split as evenly as years of steady activity.
    They are chosen from a hash-based sample and materialized in scratch space. They affect only how work is
    partitioned, never the result.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_col: str) -> None:
        sample_index = (
            row_number().over(Window.partitionBy("_key").orderBy("point")) - 1
        )
        boundaries = (
            rows.select(
                xxhash64(*keys),
                col(order_col).cast("double"),
                xxhash64(*keys, order_col),
            )
            .toDF("_key", "point", "draw")
            .filter(col("draw") % (STRETCH_POINTS // _MARKS_PER_STRETCH) == 0)
            .dropna()
            .distinct()
            .withColumn("nth", sample_index)
            .filter((col("nth") > 0) & (col("nth") % _MARKS_PER_STRETCH == 0))
            .groupBy("_key")
            .agg(sort_array(collect_set("point")).alias("_cuts"))
        )
        self._cuts = materialize(boundaries, "cuts")
        self._same_key = xxhash64(*keys) == col("_key")
        self._most_cuts = self._cuts.agg(F.max(size("_cuts"))).first()[0] or 0

    def number(self, rows: DataFrame, order_col: str) -> DataFrame:
        """Add the bucket index `STRETCH`: the count of the key's boundaries <= `order_col`, found by binary search."""
        bucketed = rows.join(self._cuts, self._same_key, "left").withColumn(
            STRETCH, lit(0)
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            reaches_boundary = get("_cuts", col(STRETCH) + (2**bit - 1)) <= col(
                order_col
            ).cast("double")
            bucketed = bucketed.withColumn(
                STRETCH, col(STRETCH) + when(reaches_boundary, 2**bit).otherwise(0)
            )
        return bucketed.select(*rows.columns, STRETCH)

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Keep only the rows whose key spans more than one bucket."""
        return rows.join(self._cuts, self._same_key, "left_semi")


def asof_join_forward(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_columns: Sequence[str],
    tolerance: timedelta,
) -> DataFrame:
    """Forward as-of join: add the struct `next`, the key's first event from `time_col` to `time_col` + `tolerance`.

    The first of `event_columns` is the event time; the rest break ties in ascending order. Both bounds are
    inclusive, and `next` is null if no event falls within them.

    Rows and events are unioned and sorted by time, which avoids a range join. Each bucket's first event is also
    backfilled into the preceding buckets, and buckets with very many rows are salted.
    """
    event_time = event_columns[0]
    events = events.dropna(subset=[key, event_time])
    buckets = RangeBuckets(events, [key], event_time)
    events = buckets.number(events, event_time)
    first_event = F.min(struct(*event_columns)).alias("_event")
    prev_bucket = lag(STRETCH, default=0).over(Window.partitionBy(key).orderBy(STRETCH))
    backfilled = (
        events.filter(col(STRETCH) > 0)
        .groupBy(key, STRETCH)
        .agg(first_event)
        .withColumn("_served", sequence(prev_bucket, col(STRETCH) - 1))
        .select(key, explode("_served").alias(STRETCH), "_event")
    )
    right = (
        events.groupBy(key, STRETCH, event_time)
        .agg(first_event)
        .drop(event_time)
        .unionByName(backfilled)
    )
    left = buckets.number(rows, time_col)
    left, right = salt_hot_keys(
        left, right, compute_salt_count(left, [key, STRETCH]), spread_by=rows.columns
    )

    is_left_row = col("_event").isNull()
    sort_time = coalesce(col("_event")[event_time], time_col)
    desc_window = Window.partitionBy(key, STRETCH, SLICE).orderBy(
        sort_time.desc(), is_left_row
    )
    next_event = last("_event", ignorenulls=True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    within_tolerance = micros_between(
        time_col, col("_nearest")[event_time]
    ) <= duration_to_micros(tolerance)
    return (
        left.unionByName(right, allowMissingColumns=True)
        .withColumn("_nearest", next_event)
        .filter(is_left_row)
        .select(*rows.columns, when(within_tolerance, col("_nearest")).alias("next"))
    )


def add_sequence_numbers(
    rows: DataFrame, key: str, time_col: str, buckets: RangeBuckets
) -> DataFrame:
    """Add `position`, the 1-based row number within the key, and `next_time`. Times must be unique within a key."""
    bucketed = buckets.number(rows, time_col)
    key_window = Window.partitionBy(key).orderBy(STRETCH)
    bucket_summaries = (
        buckets.of_cut_keys(bucketed)
        .groupBy(key, STRETCH)
        .agg(F.count("*").alias("_rows"), F.min(time_col).alias("_first"))
        .select(
            key,
            STRETCH,
            (F.sum("_rows").over(key_window) - col("_rows")).alias("_before"),
            lead("_first").over(key_window).alias("_after"),
        )
    )
    bucket_window = Window.partitionBy(key, STRETCH).orderBy(time_col)
    return bucketed.join(bucket_summaries, [key, STRETCH], "left").select(
        *rows.columns,
        (zeroifnull("_before") + row_number().over(bucket_window)).alias("position"),
        coalesce(lead(time_col).over(bucket_window), "_after").alias("next_time"),
    )


def compute_exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value` per non-null key, with one column per entry in `percents`.

    Per-bucket row counts identify the bucket containing each target rank, so only that bucket's distinct values
    are sorted. Null values are ignored, and keys with no values are omitted.
    """
    value_counts = rows.dropna(subset=[value]).groupBy(*keys, value).count()
    bucketed = RangeBuckets(value_counts, keys, value).number(value_counts, value)
    count = col("count")

    window = Window.partitionBy(*keys)
    rank = call_function("div", col("_total") * col("_percent") + 99, lit(100))
    target_buckets = (
        bucketed.groupBy(*keys, STRETCH)
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "_total": F.sum(count).over(window),
                "_before": F.sum(count).over(window.orderBy(STRETCH)) - count,
            }
        )
        .withColumn("_percent", explode(lit(sorted(set(percents.values())))))
        .withColumn("_rank_within", greatest(rank, lit(1)) - col("_before"))
        .filter(col("_rank_within").between(1, count))
        .select(*keys, STRETCH, "_percent", "_rank_within")
    )

    reaches_rank = F.sum(count).over(
        Window.partitionBy(*keys, "_percent").orderBy(value)
    ) >= col("_rank_within")
    agg_exprs = [
        F.min(when(col("_percent") == pct, col(value))).alias(name)
        for name, pct in percents.items()
    ]
    return (
        bucketed.join(target_buckets, [*keys, STRETCH])
        .withColumn("_reached", reaches_rank)
        .filter("_reached")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )
