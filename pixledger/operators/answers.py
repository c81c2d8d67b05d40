"""Shared helpers for the decoded responses of both services, whose `outcome` is either 'ok' or the failure reason."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from pixledger.functions.messages import OK
from pixledger.functions.times import instant


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses, which can be stored."""
    return responses.filter(col("outcome") == OK)


def filter_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the failed responses, which must be quarantined."""
    return responses.filter(col("outcome") != OK)


def summarize_run(responses: DataFrame, run_time: datetime) -> DataFrame:
    """Return a one-row run summary with the number of attempts and of stored and failed responses."""
    is_ok = col("outcome") == OK
    return responses.agg(
        instant(run_time).alias("run_ts"),
        count("*").alias("attempts"),
        count_if(is_ok).alias("stored"),
        count_if(~is_ok).alias("failed"),
    )


def get_run_failures(responses: DataFrame, run_time: datetime) -> DataFrame:
    """Return a run's failures as one row per subject, since an outage can make every request fail."""
    return filter_failed_responses(responses).withColumn("run_ts", instant(run_time))
