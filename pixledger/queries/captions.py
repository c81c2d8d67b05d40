"""Queries for caption backlogs, caption history and captioning dry runs."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixledger.functions.messages import CAPTION_SERVICE, call_error_label
from pixledger.functions.times import instant
from pixledger.operators import captions
from pixledger.operators.answers import summarize_run, filter_valid_responses
from pixledger.plans import enrich
from pixledger.queries.inputs import (
    RUN_TIME,
    read,
    create_scratch_branch,
    apply_and_fetch_previews,
)
from pixledger.queries.subqueries import (
    LATEST_CAPTION_REPLIES,
    RUN_TIME_SQL,
    SELECTED_CONF_ID,
    latest_captions_sql,
    uncaptioned_hashes_sql,
)
from pixledger.schemas import (
    CAPTION_CONF,
    CAPTIONS,
    CONF_SELECTION,
    LOG,
    METADATA,
    SERVICE_REPLIES,
)
from pixledger.sources.scratch import materialize
from pixledger.sources.services import Service, live_service, recorded_service
from pixledger.sources.transports import offline_caption_model
from pixledger.sources.warehouse import Warehouse


def caption_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return each uncaptioned content hash with one preview to send to the model."""
    return apply_and_fetch_previews(
        spark, location, captions.caption_backlog, METADATA, CAPTIONS
    )


CAPTION_BACKLOG_SQL = f"SELECT * FROM {uncaptioned_hashes_sql()}"


def caption_backlog_page(
    spark: SparkSession, location: str, page_size: int = captions.PAGE_SIZE
) -> DataFrame:
    """Return the next page of the caption backlog."""
    get_page = partial(captions.caption_backlog_page, page_size=page_size)
    return apply_and_fetch_previews(spark, location, get_page, METADATA, CAPTIONS)


CAPTION_BACKLOG_PAGE_SQL = f"""
SELECT *, (SELECT count(preview) FROM core_metadata ANTI JOIN core_caption USING (hash)) >= 5 AS has_more_pages
FROM {uncaptioned_hashes_sql()} ORDER BY hash LIMIT 5
"""


def recaption_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return content hashes that have captions, but none from the currently selected configuration."""
    return apply_and_fetch_previews(
        spark, location, captions.recaption_backlog, METADATA, CAPTIONS, CONF_SELECTION
    )


RECAPTION_BACKLOG_SQL = f"""
SELECT hash, abs_filename, preview, caption_conf_id AS last_conf_id, create_ts AS last_caption_ts
FROM core_metadata JOIN {latest_captions_sql()} USING (hash)
WHERE preview IS NOT NULL AND {SELECTED_CONF_ID} IS NOT NULL
  AND hash NOT IN (SELECT hash FROM core_caption WHERE caption_conf_id = {SELECTED_CONF_ID})
QUALIFY abs_filename = max(abs_filename) OVER (PARTITION BY hash)
"""


def latest_caption(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest caption for each content hash."""
    latest = captions.latest_caption(*read(spark, location, CAPTIONS))
    return latest.select("hash", "caption", "caption_conf_id", "create_ts")


LATEST_CAPTION_SQL = (
    f"SELECT hash, caption, caption_conf_id, create_ts FROM {latest_captions_sql()}"
)


def caption_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return the caption history per content hash, with each version's number and the time it was superseded."""
    return captions.caption_versions(*read(spark, location, CAPTIONS))


CAPTION_VERSIONS_SQL = """
SELECT hash, create_ts, caption, caption_conf_id,
       row_number() OVER history AS version, lead(create_ts) OVER history AS superseded_ts
FROM (
    FROM core_caption
    QUALIFY row_number() OVER (PARTITION BY hash, create_ts ORDER BY caption_conf_id DESC, caption DESC) = 1
)
WINDOW history AS (PARTITION BY hash ORDER BY create_ts)
"""


def caption_conf_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count captions by their recorded configuration and the configuration selected when they were created."""
    return captions.caption_conf_audit(
        *read(spark, location, CAPTIONS, CONF_SELECTION, CAPTION_CONF)
    )


CAPTION_CONF_AUDIT_SQL = """
SELECT chosen.caption_conf_id AS selected_conf_id, made.caption_conf_id, model, count(*) AS captions,
       count(DISTINCT hash) AS hashes, min(create_ts) AS first_ts, max(create_ts) AS last_ts
FROM core_caption AS made
ASOF LEFT JOIN caption_conf_selection AS chosen ON create_ts >= selection_ts
LEFT JOIN caption_conf ON id = made.caption_conf_id
GROUP BY ALL
"""


def compare_caption_models(spark: SparkSession, location: str) -> DataFrame:
    """Compute the mean Jaccard word similarity for each pair of configurations, over the images both captioned."""
    return captions.compare_caption_models(
        *read(spark, location, CAPTIONS, CAPTION_CONF)
    )


COMPARE_CAPTION_MODELS_SQL = r"""
WITH newest AS (
    SELECT hash, caption_conf_id, model, list_distinct(regexp_extract_all(lower(caption), '[\pL\p{Nd}]+')) AS words
    FROM core_caption LEFT JOIN caption_conf ON id = caption_conf_id
    QUALIFY row_number() OVER (PARTITION BY hash, caption_conf_id ORDER BY create_ts DESC, caption DESC) = 1
)
SELECT a.caption_conf_id AS conf_a, b.caption_conf_id AS conf_b, a.model AS model_a, b.model AS model_b,
       count(*) AS hashes,
       avg(coalesce(len(list_intersect(a.words, b.words)) / nullif(list_unique(a.words || b.words), 0), 1))
           AS mean_agreement,
       avg(len(a.words)) AS mean_words_a, avg(len(b.words)) AS mean_words_b
FROM newest AS a JOIN newest AS b ON a.hash = b.hash AND a.caption_conf_id < b.caption_conf_id GROUP BY ALL
"""


def backfill_caption_stamps(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the backfill of `caption_add_ts` in the live log for every copy of a captioned image."""
    log = enrich.backfill_caption_stamps(create_scratch_branch(spark, location))
    return log.select("abs_filename", "caption_add_ts", "backfilled")


BACKFILL_CAPTION_STAMPS_SQL = """
WITH firsts AS (
    SELECT abs_filename, min(create_ts) AS first_ts FROM core_metadata JOIN core_caption USING (hash) GROUP BY ALL
), flagged AS (
    SELECT *, caption_add_ts IS NULL AND first_ts IS NOT NULL AS backfilled
    FROM core_log LEFT JOIN firsts USING (abs_filename)
)
SELECT abs_filename, if(backfilled, greatest(tree_add_ts, first_ts), caption_add_ts) AS caption_add_ts, backfilled
FROM flagged
"""


def _run_caption_attempts(
    warehouse: Warehouse, model: Service | None = None
) -> DataFrame:
    """Call the model once per backlog item and decode the responses. Replays recorded responses by default."""
    conf = enrich.get_active_caption_conf(warehouse)
    backlog = materialize(
        captions.caption_backlog(warehouse.light(METADATA), warehouse[CAPTIONS]),
        "caption-backlog",
    )
    model = model or recorded_service(warehouse[SERVICE_REPLIES], CAPTION_SERVICE)
    responses = captions.generate_captions(
        warehouse.previews.attach(backlog), conf, model
    )
    return captions.decode_captions(materialize(responses, "answers"), backlog)


def generate_captions(
    spark: SparkSession, location: str, model: Service | None = None
) -> DataFrame:
    """Call the model (the offline one by default) once per uncaptioned hash and return each caption or error."""
    model = model or live_service(offline_caption_model, calls_per_task=1)
    return _run_caption_attempts(Warehouse(spark, location), model).select(
        "hash",
        "abs_filename",
        "caption_conf_id",
        "caption",
        call_error_label(col("outcome"), col("body")).alias("error"),
    )


GENERATE_CAPTIONS_SQL = f"""
SELECT hash, abs_filename, id AS caption_conf_id,
       if(octet_length(preview) >= 100, model || ':' || md5(preview), NULL) AS caption,
       if(octet_length(preview) < 100, 'http_error', NULL) AS error
FROM {uncaptioned_hashes_sql()} JOIN caption_conf ON id = {SELECTED_CONF_ID}
"""

_ATTEMPTS = f"""(
    SELECT hash, abs_filename, {SELECTED_CONF_ID} AS caption_conf_id, caption,
           if(caption IS NULL, NULL, {RUN_TIME_SQL}) AS create_ts
    FROM {uncaptioned_hashes_sql()} LEFT JOIN {LATEST_CAPTION_REPLIES} USING (hash)
)"""


def caption_append(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full caption table as it would be after a run using the recorded responses."""
    warehouse = Warehouse(spark, location)
    return captions.append_captions(
        warehouse[CAPTIONS],
        filter_valid_responses(_run_caption_attempts(warehouse)),
        run_time,
    )


CAPTION_APPEND_SQL = f"""
SELECT * FROM core_caption
UNION ALL BY NAME SELECT * EXCLUDE (abs_filename) FROM {_ATTEMPTS} WHERE caption IS NOT NULL
"""


def log_stamp_caption(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the full live log as it would be after a captioning run using the recorded responses."""
    warehouse = Warehouse(spark, location)
    return captions.set_log_caption_timestamps(
        warehouse[LOG],
        filter_valid_responses(_run_caption_attempts(warehouse)),
        run_time,
    )


LOG_STAMP_CAPTION_SQL = f"""
SELECT core_log.* REPLACE (coalesce(create_ts, caption_add_ts) AS caption_add_ts)
FROM core_log LEFT JOIN {_ATTEMPTS} USING (abs_filename)
"""


def caption_run_summary(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count the attempted, stored and failed captions for a dry run using the recorded responses."""
    return summarize_run(_run_caption_attempts(Warehouse(spark, location)), run_time)


CAPTION_RUN_SUMMARY_SQL = f"""
SELECT {RUN_TIME_SQL} AS run_ts, count(*) AS attempts, count(caption) AS stored, count(*) - count(caption) AS failed
FROM {_ATTEMPTS}
"""


def update_captions(
    spark: SparkSession, location: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Dry-run the captioning job using the recorded responses and return each backlog item with its stored result."""
    warehouse = create_scratch_branch(spark, location)
    attempts = enrich.update_captions(
        warehouse,
        recorded_service(warehouse[SERVICE_REPLIES], CAPTION_SERVICE),
        run_time,
    )
    new_captions = warehouse[CAPTIONS].filter(col("create_ts") == instant(run_time))
    return (
        attempts.select("hash", "abs_filename", "caption_conf_id")
        .join(new_captions, ["hash", "caption_conf_id"], "left")
        .join(
            warehouse[LOG].select("abs_filename", "caption_add_ts"),
            "abs_filename",
            "left",
        )
        .select(
            "hash",
            "abs_filename",
            "caption_conf_id",
            "caption",
            "create_ts",
            "caption_add_ts",
        )
    )


UPDATE_CAPTIONS_SQL = f"""
SELECT attempt.*, caption_add_ts FROM {_ATTEMPTS} AS attempt LEFT JOIN ({LOG_STAMP_CAPTION_SQL}) USING (abs_filename)
"""
