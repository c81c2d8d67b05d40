"""Queries for external service call logging, outage recovery and outage detection."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from pixledger.functions.jsontext import parse_json_map
from pixledger.functions.messages import CAPTION_SERVICE, METADATA_SERVICE
from pixledger.operators import captions, metadata
from pixledger.plans import enrich, repair
from pixledger.queries.captions import GENERATE_CAPTIONS_SQL
from pixledger.queries.inputs import RUN_TIME, create_scratch_branch
from pixledger.queries.metadata import EXTRACT_METADATA_SQL
from pixledger.schemas import CAPTIONS, CATALOG, METADATA, SERVICE_REPLIES
from pixledger.sources.calling import CallPolicy
from pixledger.sources.scratch import materialize
from pixledger.sources.services import live_service
from pixledger.sources.transports import (
    make_flaky_transport,
    offline_caption_model,
    offline_metadata_service,
    offline_outage,
)
from pixledger.sources.warehouse import clear_table

# The offline services need no backoff between retries.
_DRY_RUN_POLICY = CallPolicy(tries=3, pause=0.0, outage_calls=100)


def record_service_calls(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the metadata and caption backlogs against the offline services and return the recorded calls."""
    warehouse = create_scratch_branch(spark, location)
    caption_conf = enrich.get_active_caption_conf(warehouse)
    existing_reply_ids = warehouse[SERVICE_REPLIES].select("reply_id").distinct()
    metadata_service = live_service(offline_metadata_service)
    caption_service = live_service(offline_caption_model)
    metadata_results = metadata.extract_metadata(
        metadata.metadata_backlog(warehouse[CATALOG], warehouse.light(METADATA)),
        metadata_service,
    )
    uncaptioned = warehouse.previews.fetch(
        captions.caption_backlog(warehouse.light(METADATA), warehouse[CAPTIONS])
    )
    caption_results = captions.generate_captions(
        uncaptioned, caption_conf, caption_service
    )
    for service_name, results in (
        (METADATA_SERVICE, metadata_results),
        (CAPTION_SERVICE, caption_results),
    ):
        warehouse.commit(
            *enrich.record_calls(
                warehouse, service_name, materialize(results, "answers")
            )
        )

    response_key = when(col("service") == METADATA_SERVICE, "hash").otherwise(
        "response"
    )
    response_value = when(
        col("status") == 200, parse_json_map("body")[response_key]
    ).alias("answer")
    new_calls = warehouse[SERVICE_REPLIES].join(
        existing_reply_ids, "reply_id", "left_anti"
    )
    has_elapsed_time = isnotnull("elapsed_ms").alias("timed")
    return new_calls.select(
        "service",
        "subject",
        "caption_conf_id",
        "status",
        response_value,
        "reply_id",
        has_elapsed_time,
    )


# Omits `reply_id` because its values are arbitrary.
RECORDED_CALLS_SQL = f"""
SELECT service, subject, caption_conf_id,
       CASE WHEN error IS NULL THEN 200 WHEN error != 'timeout' THEN 500 END AS status,
       answer, status IS NOT NULL AS timed
FROM (
    SELECT 'caption' AS service, hash AS subject, caption_conf_id, caption AS answer, error
    FROM ({GENERATE_CAPTIONS_SQL})
    UNION ALL SELECT 'metadata', abs_filename, NULL, hash, error FROM ({EXTRACT_METADATA_SQL})
)
"""


def enrich_through_outage(
    spark: SparkSession,
    location: str,
    run_time: datetime = RUN_TIME,
    policy: CallPolicy = _DRY_RUN_POLICY,
) -> DataFrame:
    """Dry-run enrichment with both services down, then flaky; return each subject's call counts and stored result."""
    warehouse = create_scratch_branch(spark, location)
    calls_per_run = []
    transports_by_run_time = {
        run_time: (offline_outage, offline_outage),
        run_time
        + timedelta(hours=1): (
            make_flaky_transport(offline_caption_model),
            make_flaky_transport(offline_metadata_service),
        ),
    }
    for current_run_time, transports in transports_by_run_time.items():
        warehouse.commit(clear_table(SERVICE_REPLIES))
        caption_service, metadata_service = (
            live_service(transport, calls_per_task=1, policy=policy)
            for transport in transports
        )
        # Update captions first so that both backlogs are computed from the tables as they were before the run.
        enrich.update_captions(warehouse, caption_service, current_run_time)
        enrich.update_metadata(warehouse, metadata_service, current_run_time)
        calls_per_run.append(
            warehouse[SERVICE_REPLIES].withColumn(
                "in_outage", lit(current_run_time == run_time)
            )
        )

    count_conditions = {"outage_calls": col("in_outage"), "tries": ~col("in_outage")}
    hashes = warehouse.light(METADATA).select(
        lit(METADATA_SERVICE), "abs_filename", "hash"
    )
    stored_results = hashes.union(
        warehouse[CAPTIONS].select(lit(CAPTION_SERVICE), "hash", "caption")
    )
    return (
        DataFrame.union(*calls_per_run)
        .groupBy("service", "subject")
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(
            stored_results.toDF("service", "subject", "answer"),
            ["service", "subject"],
            "left",
        )
    )


# Omits `outage_calls` because the calls made during the outage go to arbitrary subjects.
CALLS_AFTER_OUTAGE_SQL = f"""
SELECT 'metadata' AS service, abs_filename AS subject, (strlen(abs_filename) % 3 + 1)::INT AS tries, hash AS answer
FROM ({EXTRACT_METADATA_SQL})
UNION ALL
SELECT 'caption', hash, (octet_length(preview) % 3 + 1)::INT, caption
FROM ({GENERATE_CAPTIONS_SQL}) JOIN core_metadata USING (hash, abs_filename)
"""


def service_outages(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run a skip list rebuild and return each service's outage periods."""
    return repair.refresh_skip_list(create_scratch_branch(spark, location))


SERVICE_OUTAGES_SQL = """
WITH calls AS (
    SELECT DISTINCT *, date_trunc('hour', replied_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS slot,
           coalesce(status BETWEEN 502 AND 504, true) AS down
    FROM service_replies
), bad AS (
    SELECT service, slot, slot - to_hours(row_number() OVER (PARTITION BY service ORDER BY slot)) AS run
    FROM calls GROUP BY service, slot HAVING 5 * count(*) FILTER (down) >= 4 * count(*)
), inside AS (
    FROM calls JOIN bad USING (service, slot)
    QUALIFY count(DISTINCT subject) FILTER (down) OVER (PARTITION BY service, run) >= 5
), blamed AS (
    SELECT DISTINCT service, subject, true AS to_blame FROM calls ANTI JOIN inside USING (reply_id) WHERE status >= 400
)
SELECT service, min(slot) AS started, max(slot) + to_hours(1) AS ended, count(*) AS calls,
       count(*) FILTER (down) AS unavailable, count(DISTINCT subject) FILTER (down) AS subjects,
       count(DISTINCT subject) FILTER (status >= 400 AND to_blame IS NULL) AS spared
FROM inside LEFT JOIN blamed USING (service, subject) GROUP BY service, run
"""
