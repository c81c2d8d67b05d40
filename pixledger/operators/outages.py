"""Distinguish service outages from file-specific failures, so that an outage adds no files to the skip list."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    row_number,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from pixledger.functions.messages import (
    METADATA_SERVICE,
    UNAVAILABLE_STATUSES,
    is_http_error,
)
from pixledger.functions.times import period_start, duration_to_micros
from pixledger.operators.skew import salted_join

BAD_HOUR_PERCENT, MIN_SUBJECTS = 80, 5

_HOUR = timedelta(hours=1)


def _is_unavailable() -> Column:
    return col("status").isNull() | col("status").isin(*UNAVAILABLE_STATUSES)


def _get_calls_with_hour(replies: DataFrame) -> DataFrame:
    return replies.select(
        "reply_id",
        "service",
        "subject",
        "status",
        period_start("replied_at", _HOUR).alias("hour"),
    )


def _join_outage_hours(calls: DataFrame, hours: DataFrame, how: str) -> DataFrame:
    return salted_join(calls, hours, ["service", "hour"], how, spread_by=["reply_id"])


def bad_hours(replies: DataFrame, min_percent: int = BAD_HOUR_PERCENT) -> DataFrame:
    """Find the hours in which a service was unavailable for at least `min_percent` percent of its calls.

    `started` is the first hour of each run of consecutive bad hours.
    """
    counts = count("*").alias("calls"), count_if(_is_unavailable()).alias("unavailable")
    hourly_counts = (
        _get_calls_with_hour(replies).distinct().groupBy("service", "hour").agg(*counts)
    )
    row_num = (
        row_number().over(Window.partitionBy("service").orderBy("hour")).cast("long")
    )
    return (
        hourly_counts.filter(100 * col("unavailable") >= min_percent * col("calls"))
        .withColumn("run", unix_micros("hour") - row_num * duration_to_micros(_HOUR))
        .withColumn("started", F.min("hour").over(Window.partitionBy("service", "run")))
        .drop("run")
    )


def outage_hours(
    replies: DataFrame, candidate_hours: DataFrame, min_subjects: int = MIN_SUBJECTS
) -> DataFrame:
    """Filter `bad_hours` to the runs that affected at least `min_subjects` distinct subjects.

    This excludes runs caused by retrying a few broken files.
    """
    failed_calls = _join_outage_hours(
        _get_calls_with_hour(replies).filter(_is_unavailable()),
        candidate_hours,
        "inner",
    )
    runs = failed_calls.groupBy("service", "started").agg(
        count_distinct("subject").alias("subjects")
    )
    return candidate_hours.join(
        runs.filter(col("subjects") >= min_subjects), ["service", "started"]
    )


def _summarize_rejections(replies: DataFrame, hours: DataFrame) -> DataFrame:
    """Per service and subject, collect the outages with a rejection and flag any rejection outside an outage."""
    rejected = _join_outage_hours(
        _get_calls_with_hour(replies).filter(is_http_error(col("status"))),
        hours,
        "left",
    )
    agg_exprs = collect_set("started").alias("outages"), bool_or(
        col("started").isNull()
    ).alias("to_blame")
    return rejected.groupBy("service", "subject").agg(*agg_exprs)


def service_outages(replies: DataFrame, hours: DataFrame) -> DataFrame:
    """Summarize each run of `outage_hours`. `spared` counts its rejected subjects never rejected outside an outage."""
    outage_only = _summarize_rejections(replies, hours).filter(~col("to_blame"))
    outage_only_counts = (
        outage_only.withColumn("started", explode("outages"))
        .groupBy("service", "started")
        .count()
    )
    outages = hours.groupBy("service", "started").agg(
        timestamp_micros(unix_micros(F.max("hour")) + duration_to_micros(_HOUR)).alias(
            "ended"
        ),
        F.sum("calls").alias("calls"),
        F.sum("unavailable").alias("unavailable"),
        F.max("subjects").alias("subjects"),
    )
    joined = outages.join(outage_only_counts, ["service", "started"], "left")
    return joined.select(*outages.columns, zeroifnull("count").alias("spared"))


def skip_list(replies: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the paths that the metadata service rejected outside its `outage_hours`."""
    rejections = _summarize_rejections(
        replies.filter(col("service") == METADATA_SERVICE), hours
    )
    return rejections.filter("to_blame").select(col("subject").alias("abs_filename"))
