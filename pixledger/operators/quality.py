"""Data quality checks for the warehouse tables and external services. File-based tables enforce no constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from pixledger.functions.messages import is_http_error
from pixledger.functions.times import period_start
from pixledger.operators.skew import (
    get_max_row_per_key,
    compute_salt_count,
    salted_join,
)
from pixledger.schemas import (
    CAPTION_CONF,
    CAPTIONS,
    CATALOG,
    CONF_SELECTION,
    DELETED_LOG,
    LOG,
    METADATA,
    Table,
)

MIN_FAILURE_STREAK = 3

# Primary keys grouped with the foreign keys that reference them. Each group is checked in a single shuffle.
_COMPARED_COLUMNS = (
    {CATALOG: CATALOG.key, METADATA: METADATA.key, LOG: LOG.key},
    {
        CAPTION_CONF: CAPTION_CONF.key,
        CAPTIONS: ("caption_conf_id",),
        CONF_SELECTION: ("caption_conf_id",),
    },
    {CAPTIONS: CAPTIONS.key},
    {CONF_SELECTION: CONF_SELECTION.key},
    {DELETED_LOG: DELETED_LOG.key},
)
# Maps a table to (rule, parent table). A row violates the rule if its value is missing from the parent.
_FOREIGN_KEY_CHECKS = {
    CATALOG: ("not_logged", LOG),
    METADATA: ("orphan", CATALOG),
    LOG: ("orphan", CATALOG),
    CAPTIONS: ("orphan", CAPTION_CONF),
    CONF_SELECTION: ("orphan", CAPTION_CONF),
}


def _count_violations(
    tables: Mapping[Table, DataFrame], key_group: Mapping[Table, tuple[str, ...]]
) -> DataFrame:
    key_cols = next(iter(key_group.values()))

    def select_keys(table: Table) -> DataFrame:
        has_null = reduce(or_, map(isnull, table.required))
        return (
            tables[table]
            .select(*key_group[table], lit(table.name), has_null)
            .toDF(*key_cols, "from", "incomplete")
        )

    def count_rows(table: Table) -> Column:
        return count_if(col("from") == table.name)

    violation_exprs = {}
    for table, columns in key_group.items():
        if columns == table.key:
            violation_exprs[table, "repeated_key"] = greatest(
                count_rows(table) - 1, lit(0)
            )
            violation_exprs[table, "null_value"] = count_if(
                (col("from") == table.name) & col("incomplete")
            )
        rule, parent = _FOREIGN_KEY_CHECKS.get(table, (None, None))
        if parent in key_group:
            violation_exprs[table, rule] = when(
                (count_rows(parent) == 0) | isnull(key_cols[0]), count_rows(table)
            )

    totals = [
        struct(lit(table.name), lit(rule), zeroifnull(F.sum(col("found")[i])))
        for i, (table, rule) in enumerate(violation_exprs)
    ]
    return (
        reduce(DataFrame.unionByName, map(select_keys, key_group))
        .groupBy(*key_cols)
        .agg(array(*violation_exprs.values()).alias("found"))
        .agg(array(*totals).alias("totals"))
        .select(inline("totals").alias("table_name", "rule", "n_violations"))
    )


def constraint_violations(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count primary key, not-null and foreign key violations in the state tables, including zero counts."""
    return reduce(
        DataFrame.unionByName,
        (_count_violations(tables, key_group) for key_group in _COMPARED_COLUMNS),
    )


def audit_log_drift(
    catalog: DataFrame, metadata: DataFrame, log: DataFrame
) -> DataFrame:
    """Reconcile the live log against the catalog and metadata, returning one row per path and issue."""
    sources = [
        catalog.select("abs_filename", lit(True).alias("catalogued")),
        metadata.select("abs_filename", col("hash").alias("metadata_hash")),
        log.select(
            "abs_filename",
            isnotnull("metadata_add_ts").alias("stamped"),
            col("hash").alias("log_hash"),
        ),
    ]
    # Two full outer joins would shuffle twice; a union followed by a groupBy shuffles once.
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    merged = unioned.groupBy("abs_filename").agg(
        *(F.max(column).alias(column) for column in unioned.columns[1:])
    )

    in_catalog, in_metadata, in_log = (
        isnotnull(column) for column in ("catalogued", "metadata_hash", "stamped")
    )
    issues = {
        "not_logged": in_catalog & ~in_log,
        "not_catalogued": in_log & ~in_catalog,
        "stamp_missing": in_metadata & ~col("stamped"),
        "metadata_missing": col("stamped") & ~in_metadata,
        "hash_differs": col("log_hash") != col("metadata_hash"),
    }
    issue_expr = explode(array(*(when(cond, issue) for issue, cond in issues.items())))
    return merged.select(
        "abs_filename", issue_expr.alias("issue"), "log_hash", "metadata_hash"
    ).dropna(subset=["issue"])


def persistent_failures(
    replies: DataFrame, min_streak: int = MIN_FAILURE_STREAK
) -> DataFrame:
    """Find subjects whose latest `min_streak` or more calls to a service all timed out or returned an HTTP error."""
    keys = ["service", "subject"]
    calls = replies.select(*keys, "replied_at", "reply_id", "status")
    is_failure = col("status").isNull() | is_http_error(col("status"))
    sort_key = struct("replied_at", "reply_id")
    last_success = (
        calls.filter(~is_failure)
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("last_success"))
    )
    failures = calls.filter(is_failure).distinct()
    salt_count = compute_salt_count(calls.filter(is_failure), keys)
    streaks = salted_join(
        failures, last_success, keys, "left", spread_by=["reply_id"], slices=salt_count
    ).filter(col("last_success").isNull() | (sort_key > col("last_success")))
    agg_exprs = (
        count("*").alias("failures"),
        F.min("replied_at").alias("first_failed_at"),
    )
    return (
        get_max_row_per_key(
            streaks, keys, ["replied_at", "reply_id", "status"], *agg_exprs
        )
        .filter(col("failures") >= min_streak)
        .withColumnsRenamed({"replied_at": "last_failed_at", "status": "last_status"})
        .select(*keys, "failures", "first_failed_at", "last_failed_at", "last_status")
    )


def service_health(replies: DataFrame) -> DataFrame:
    """Aggregate calls, timeouts, errors and latency per service and hour.

    Replies are deduplicated by `reply_id`. Supports batch and streaming input.
    """
    return (
        replies.select("reply_id", "service", "replied_at", "status", "elapsed_ms")
        .dropDuplicates(["reply_id"])
        .groupBy(
            "service",
            period_start("replied_at", timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(col("status").isNull()).alias("timeouts"),
            count_if(is_http_error(col("status"))).alias("errors"),
            avg("elapsed_ms").alias("mean_ms"),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )
