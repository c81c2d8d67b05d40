"""Queries for current and historical data mart metrics."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from pixledger import schemas
from pixledger.functions.times import instant
from pixledger.operators import marts
from pixledger.operators.skew import salted_join
from pixledger.plans import marts as jobs
from pixledger.plans.exports import REPORTS, export_reports, read_report
from pixledger.queries.inputs import (
    RUN_TIME,
    read_contents,
    read,
    create_scratch_branch,
    create_scratch_warehouse,
)
from pixledger.queries.subqueries import COLLECTION_FILES, FILE_TYPE, RUN_TIME_SQL
from pixledger.schemas import (
    CAPTION_CONF,
    CAPTIONS,
    CATALOG,
    DUPLICATES,
    EXTENSION_HISTORY,
    METADATA,
)
from pixledger.sources.scratch import new_scratch_path
from pixledger.sources.warehouse import Warehouse


def coverage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return file counts per zone and metadata coverage metrics."""
    catalog, metadata = read(spark, location, CATALOG, METADATA)
    return marts.coverage_counts(catalog, marts.metadata_facts(metadata))


COVERAGE_COUNTS_SQL = """
WITH zones AS (
    SELECT count(*) FILTER (type = 'archive') AS a, count(*) FILTER (type = 'collection') AS c,
           count(*) FILTER (type = 'trash') AS t
    FROM core_tree
), described AS (
    SELECT count(*) AS metadata_total, count(*) FILTER (bytes < 100) AS metadata_nopreview,
           count(*) FILTER (tags = '{}') AS metadata_noexif,
           count(*) FILTER (tags != '{}' AND bytes > 100) AS metadata_full
    FROM (SELECT ifnull(octet_length(preview), 0) AS bytes, ifnull(exif, '{}') AS tags FROM core_metadata)
)
SELECT a AS known_files_archive, c AS known_files_collection, t AS known_files_trash, a + c + t AS known_files_total,
       metadata_total / nullif(a + c, 0) AS metadata_ratio, described.*
FROM zones POSITIONAL JOIN described
"""


def extension_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count catalogued files per extension."""
    return marts.extension_counts(*read(spark, location, CATALOG))


EXTENSION_COUNTS_SQL = (
    f"SELECT {FILE_TYPE} AS file_type, count(*) AS cnt FROM core_tree GROUP BY ALL"
)


def total_count_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Count catalogued files per zone."""
    return marts.total_count_by_type(*read(spark, location, CATALOG))


TOTAL_COUNT_BY_TYPE_SQL = "SELECT type, count(*) AS count FROM core_tree GROUP BY ALL"


def preview_count_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Count files with a preview per zone."""
    return marts.preview_count_by_type(read_contents(spark, location))


PREVIEW_COUNT_BY_TYPE_SQL = """
SELECT type, count(preview) AS count FROM core_tree NATURAL JOIN core_metadata GROUP BY ALL HAVING count(preview) > 0
"""


def caption_count_by_type(spark: SparkSession, location: str) -> DataFrame:
    """Count captions per zone and configuration, once for each copy of the captioned image."""
    return marts.caption_count_by_type(
        read_contents(spark, location), *read(spark, location, CAPTIONS, CAPTION_CONF)
    )


CAPTION_COUNT_BY_TYPE_SQL = """
SELECT type, caption_conf_id, model, count(*) AS count
FROM core_tree NATURAL JOIN core_metadata NATURAL JOIN core_caption JOIN caption_conf ON id = caption_conf_id
GROUP BY ALL
"""


def collection_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return every file whose hash occurs more than once in the collection, as stored in the duplicates table."""
    warehouse = create_scratch_branch(spark, location)
    jobs.refresh_marts(warehouse, warehouse, datetime.now(UTC), [DUPLICATES])
    return warehouse[DUPLICATES]


COLLECTION_DUPLICATES_SQL = f"""
SELECT abs_filename, hash, preview, count(type) OVER (PARTITION BY hash) AS cnt, false AS "delete"
FROM core_metadata LEFT JOIN {COLLECTION_FILES} USING (abs_filename) QUALIFY cnt > 1
"""


def export_mart_reports(spark: SparkSession, location: str) -> DataFrame:
    """Export the duplicate and extension reports as text and read them back. Tied extensions share a rank."""
    output_path = new_scratch_path(spark, "reports")
    export_reports(Warehouse(spark, location), output_path)
    duplicates, extensions = (
        read_report(spark, output_path, name).withColumn("report", lit(name))
        for name in REPORTS
    )
    min_ranks = extensions.groupBy("cnt").agg(F.min("place").alias("place"))
    extensions = salted_join(
        extensions.drop("place"), min_ranks, ["cnt"], spread_by=["file_type"]
    )
    item = coalesce("abs_filename", "file_type").alias("item")
    return duplicates.unionByName(extensions, allowMissingColumns=True).select(
        "report", item, "hash", "cnt", "place"
    )


EXPORT_MART_REPORTS_SQL = f"""
SELECT 'collection_duplicates' AS report, abs_filename AS item, hash, cnt,
       row_number() OVER (ORDER BY cnt DESC, hash, abs_filename) AS place
FROM ({COLLECTION_DUPLICATES_SQL})
UNION ALL SELECT 'extension_counts', file_type, NULL, cnt, rank() OVER (ORDER BY cnt DESC) FROM ({EXTENSION_COUNTS_SQL})
"""


def append_extension_history(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run appending the current extension counts to the history table, and return the full history."""
    warehouse = create_scratch_branch(spark, location)
    jobs.refresh_marts(warehouse, warehouse, run_time, [EXTENSION_HISTORY])
    return warehouse[EXTENSION_HISTORY]


APPEND_EXTENSION_HISTORY_SQL = f"""
SELECT * FROM files_and_types UNION ALL BY NAME SELECT {RUN_TIME_SQL} AS ts, * FROM ({EXTENSION_COUNTS_SQL})
"""


def refresh_marts(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run two hourly refreshes into empty marts, and return the row count and control total per mart and run."""
    source = Warehouse(spark, location)
    target = create_scratch_warehouse(spark)
    next_run_time = run_time + timedelta(hours=1)
    for refresh_time in (run_time, next_run_time):
        jobs.refresh_marts(source, target, refresh_time)
    summary_specs = {
        "coverage_counts": (
            target[schemas.COVERAGE_HISTORY],
            F.sum("known_files_total"),
        ),
        "extension_counts": (target[EXTENSION_HISTORY], F.sum("cnt")),
        "total_count_by_type": (target[schemas.TOTAL_HISTORY], F.sum("count")),
        "preview_count_by_type": (target[schemas.PREVIEW_HISTORY], F.sum("count")),
        "caption_count_by_type": (target[schemas.CAPTION_HISTORY], F.sum("count")),
        "collection_duplicates": (
            target[DUPLICATES].withColumn("ts", instant(next_run_time)),
            count_distinct("hash"),
        ),
    }
    summaries = (
        df.groupBy(lit(mart).alias("mart"), "ts").agg(
            count("*").alias("n_rows"), total_expr.alias("total")
        )
        for mart, (df, total_expr) in summary_specs.items()
    )
    return reduce(DataFrame.unionByName, summaries)


REFRESH_MARTS_SQL = f"""
WITH figures (mart, hours, n_rows, total) AS (
    SELECT 'coverage_counts', [0, 1], count(*), sum(known_files_total) FROM ({COVERAGE_COUNTS_SQL})
    UNION ALL SELECT 'extension_counts', [0, 1], count(*), sum(cnt) FROM ({EXTENSION_COUNTS_SQL})
    UNION ALL SELECT 'total_count_by_type', [0, 1], count(*), sum(count) FROM ({TOTAL_COUNT_BY_TYPE_SQL})
    UNION ALL SELECT 'preview_count_by_type', [0, 1], count(*), sum(count) FROM ({PREVIEW_COUNT_BY_TYPE_SQL})
    UNION ALL SELECT 'caption_count_by_type', [0, 1], count(*), sum(count) FROM ({CAPTION_COUNT_BY_TYPE_SQL})
    UNION ALL SELECT 'collection_duplicates', [1], count(*), count(DISTINCT hash) FROM ({COLLECTION_DUPLICATES_SQL})
)
SELECT mart, {RUN_TIME_SQL} + to_hours(unnest(hours)) AS ts, n_rows, total::BIGINT AS total FROM figures
WHERE n_rows > 0
"""


def extension_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the month-over-month change in the recorded file count per extension."""
    return marts.extension_trend(*read(spark, location, EXTENSION_HISTORY))


EXTENSION_TREND_SQL = """
SELECT *, closing_cnt - lag(closing_cnt) OVER (PARTITION BY file_type ORDER BY month) AS change
FROM (
    SELECT file_type, date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month, count(DISTINCT ts) AS runs,
           first(cnt ORDER BY ts DESC, cnt DESC) AS closing_cnt
    FROM files_and_types WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
"""


def enrichment_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count the files at each enrichment stage, up to captioning, per library root."""
    return marts.enrichment_funnel(*read(spark, location, CATALOG, METADATA, CAPTIONS))


ENRICHMENT_FUNNEL_SQL = """
SELECT base_path, type, count(*) AS files, count(*) FILTER (stage = 1) AS too_large,
       count(*) FILTER (stage = 2) AS awaiting_metadata, count(*) FILTER (stage = 3) AS no_preview,
       count(*) FILTER (stage = 4) AS awaiting_caption, count(*) FILTER (stage = 5) AS captioned
FROM (
    SELECT *, CASE WHEN hash IS NULL THEN if(size >= 1000000000, 1, 2)
                   WHEN hash IN (SELECT hash FROM core_caption) THEN 5
                   ELSE if(preview IS NULL, 3, 4) END AS stage
    FROM core_tree LEFT JOIN core_metadata USING (abs_filename)
)
GROUP BY ALL
"""
