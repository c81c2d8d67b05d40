"""Tests for as-of joins, sequence numbers and percentiles against brute force, with hot keys in many range buckets."""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, timestamp_micros, when

from pixledger.operators import ordered
from pixledger.operators.ordered import (
    STRETCH,
    RangeBuckets,
    compute_exact_percentiles,
    asof_join_forward,
    add_sequence_numbers,
)
from tests.comparing import sort_rows, rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def table(spark, column_names, records):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names.split(), row)) for row in records])
    )


def random_timestamp(rng):
    return EPOCH + timedelta(
        hours=rng.randint(-60, 60), microseconds=rng.choice([-1, 0, 0, 1])
    )


def test_range_buckets_split_only_hot_keys_and_stay_balanced_for_bursts(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, "burst")
        .when(row_id % 3 == 1, "steady")
        .otherwise((row_id % 999).cast("string"))
    )
    time = timestamp_micros(when(key == "burst", row_id).otherwise(row_id * 10**8))
    events_df = spark.range(900_000).select(key.alias("key"), time.alias("time"))
    bucket_sizes = rows(
        RangeBuckets(events_df, ["key"], "time")
        .number(events_df, "time")
        .groupBy("key", STRETCH)
        .count()
    )
    assert max(size for _, _, size in bucket_sizes) < 3 * ordered.STRETCH_POINTS
    assert {key for key, bucket, _ in bucket_sizes if bucket} == {"burst", "steady"}


@pytest.mark.parametrize("hours", [0, 1, 24, 50])
def test_asof_join_matches_next_event_within_tolerance(strained, hours):
    rng = random.Random(hours)
    tolerance = timedelta(hours=hours)
    left_rows = [
        (n, rng.choice(["hot", "hot", "cold", "alone", None]), random_timestamp(rng))
        for n in range(300)
    ]
    events = [
        (
            rng.choice(["hot"] * 8 + ["cold", None]),
            random_timestamp(rng),
            rng.choice("abc"),
        )
        for _ in range(120)
    ]

    def find_next_event(key, time):
        candidates = [
            (ts, name)
            for event_key, ts, name in events
            if key and event_key == key and time <= ts <= time + tolerance
        ]
        return min(candidates, default=(None, None))

    join_inputs = table(strained, "n key time", left_rows), table(
        strained, "key at name", events
    )
    actual = rows(
        asof_join_forward(*join_inputs, "key", "time", ["at", "name"], tolerance),
        "n",
        "next.at",
        "next.name",
    )
    assert actual == [(n, *find_next_event(key, time)) for n, key, time in left_rows]


def test_sequence_numbers_continue_across_buckets(strained):
    rng = random.Random(0)
    times_by_key = {
        key: sorted({random_timestamp(rng) for _ in range(size)})
        for key, size in (("hot", 200), ("cold", 9))
    }
    expected = [
        (key, time, position, next_time)
        for key, sorted_times in times_by_key.items()
        for position, (time, next_time) in enumerate(
            zip(sorted_times, [*sorted_times[1:], None]), 1
        )
    ]
    events_df = table(strained, "key time", expected)
    assert rows(
        add_sequence_numbers(
            events_df, "key", "time", RangeBuckets(events_df, ["key"], "time")
        )
    ) == sort_rows(expected)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_percentiles_are_exact(request, session):
    rng = random.Random(0)
    groups = {
        "wide": [rng.randint(-(2**62), 2**62) for _ in range(101)],
        "dense": [rng.randint(-(2**25), 2**25) for _ in range(200)],
        "tied": [5] * 19 + [6],
        "single": [-7],
    }
    input_rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("only nulls", None)]
    percentiles = {"least": 0, "median": 50, "high": 95, "greatest": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[max(math.ceil(len(values) * pct / 100), 1) - 1]
                for pct in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    actual_df = compute_exact_percentiles(
        table(request.getfixturevalue(session), "key value", input_rows),
        ["key"],
        "value",
        percentiles,
    )
    assert rows(actual_df) == sort_rows(expected)
