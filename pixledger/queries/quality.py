"""Data quality checks for the warehouse and health checks for external services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import quality
from pixledger.queries.inputs import read
from pixledger.schemas import CATALOG, LOG, METADATA, SERVICE_REPLIES, STATE_TABLES


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each unique key, not-null and foreign key constraint on the state tables."""
    return quality.constraint_violations(
        dict(zip(STATE_TABLES, read(spark, location, *STATE_TABLES)))
    )


def _table_constraints_sql(table: str, key_columns: str, required_columns: str) -> str:
    return f"""
        ('{table}', 'repeated_key', (SELECT count(*) - count(DISTINCT row({key_columns})) FROM {table})),
        ('{table}', 'null_value', (SELECT count(*) - count({required_columns.replace(",", " ||")}) FROM {table}))"""


def _foreign_key_constraint_sql(
    table: str, rule: str, parent_table: str, join_condition: str
) -> str:
    return f"('{table}', '{rule}', (SELECT count(*) FROM {table} ANTI JOIN {parent_table} {join_condition}))"


CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT * FROM (VALUES
    {_table_constraints_sql("core_tree", "abs_filename", "abs_filename, size, last_modified_ts, type, base_path, relative_path")},
    {_table_constraints_sql("core_metadata", "abs_filename", "abs_filename, hash")},
    {_table_constraints_sql("core_caption", "hash, create_ts", "hash, caption_conf_id, caption, create_ts")},
    {_table_constraints_sql("caption_conf", "id", "id, model, prompt")},
    {_table_constraints_sql("caption_conf_selection", "selection_ts", "selection_ts, caption_conf_id")},
    {_table_constraints_sql("core_log", "abs_filename", "abs_filename, tree_add_ts")},
    {_table_constraints_sql("core_deleted_log", "abs_filename, tree_del_ts", "abs_filename, tree_del_ts, tree_add_ts")},
    {_foreign_key_constraint_sql("core_metadata", "orphan", "core_tree", "USING (abs_filename)")},
    {_foreign_key_constraint_sql("core_log", "orphan", "core_tree", "USING (abs_filename)")},
    {_foreign_key_constraint_sql("core_caption", "orphan", "caption_conf", "ON id = caption_conf_id")},
    {_foreign_key_constraint_sql("caption_conf_selection", "orphan", "caption_conf", "ON id = caption_conf_id")},
    {_foreign_key_constraint_sql("core_tree", "not_logged", "core_log", "USING (abs_filename)")}
) AS rules (table_name, rule, n_violations)
"""


def audit_log_drift(spark: SparkSession, location: str) -> DataFrame:
    """Find paths where the live audit log is inconsistent with the catalog or the metadata."""
    return quality.audit_log_drift(*read(spark, location, CATALOG, METADATA, LOG))


AUDIT_LOG_DRIFT_SQL = """
WITH issues (abs_filename, issue) AS (
    SELECT abs_filename, 'not_logged' FROM core_tree ANTI JOIN core_log USING (abs_filename)
    UNION ALL SELECT abs_filename, 'not_catalogued' FROM core_log ANTI JOIN core_tree USING (abs_filename)
    UNION ALL SELECT abs_filename, 'stamp_missing' FROM core_log SEMI JOIN core_metadata USING (abs_filename)
        WHERE metadata_add_ts IS NULL
    UNION ALL SELECT abs_filename, 'metadata_missing' FROM core_log ANTI JOIN core_metadata USING (abs_filename)
        WHERE metadata_add_ts IS NOT NULL
    UNION ALL SELECT abs_filename, 'hash_differs' FROM core_log JOIN core_metadata USING (abs_filename)
        WHERE core_log.hash != core_metadata.hash
)
SELECT abs_filename, issue, core_log.hash AS log_hash, core_metadata.hash AS metadata_hash
FROM issues LEFT JOIN core_log USING (abs_filename) LEFT JOIN core_metadata USING (abs_filename)
"""


def persistent_failures(
    spark: SparkSession, location: str, min_streak: int = quality.MIN_FAILURE_STREAK
) -> DataFrame:
    """Find skip list candidates: files and content hashes whose latest `min_streak` recorded replies all failed."""
    return quality.persistent_failures(
        *read(spark, location, SERVICE_REPLIES), min_streak
    )


PERSISTENT_FAILURES_SQL = """
SELECT service, subject, count(*) AS failures, min(replied_at) AS first_failed_at, max(replied_at) AS last_failed_at,
       last(status ORDER BY replied_at, reply_id) AS last_status
FROM (
    FROM (SELECT DISTINCT * FROM service_replies)
    QUALIFY count(*) FILTER (status < 400)
        OVER (PARTITION BY service, subject ORDER BY replied_at DESC, reply_id DESC) = 0
)
GROUP BY service, subject HAVING failures >= 3
"""
