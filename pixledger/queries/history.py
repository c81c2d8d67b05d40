"""Historical queries over the audit logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pixledger.operators import history
from pixledger.queries.inputs import RUN_TIME, read, stays
from pixledger.queries.subqueries import ALL_LOG_ROWS, latest_captions_sql
from pixledger.schemas import CAPTIONS, DELETED_LOG, METADATA

_NEW_YEAR = RUN_TIME.replace(month=1)
_NEW_YEAR_SQL = f"TIMESTAMPTZ '{_NEW_YEAR.isoformat()}'"


def catalog_as_of(
    spark: SparkSession, location: str, moment: datetime = _NEW_YEAR
) -> DataFrame:
    """Return a point-in-time view of the catalog, with each file's enrichment status as of `moment`."""
    return history.catalog_as_of(stays(spark, location), moment)


CATALOG_AS_OF_SQL = f"""
SELECT abs_filename, tree_add_ts, tree_del_ts, if(metadata_add_ts <= {_NEW_YEAR_SQL}, hash, NULL) AS hash,
       (caption_add_ts <= {_NEW_YEAR_SQL}) IS TRUE AS caption_stamped
FROM {ALL_LOG_ROWS} WHERE tree_add_ts <= {_NEW_YEAR_SQL} AND (tree_del_ts > {_NEW_YEAR_SQL}) IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY abs_filename ORDER BY tree_add_ts DESC, tree_del_ts DESC NULLS FIRST) = 1
"""


def daily_catalog_activity(spark: SparkSession, location: str) -> DataFrame:
    """Count files added, enriched, captioned and removed per day, with the running catalog size."""
    return history.daily_catalog_activity(stays(spark, location))


DAILY_CATALOG_ACTIVITY_SQL = f"""
WITH dated AS (SELECT (COLUMNS('_ts$') AT TIME ZONE 'UTC')::DATE FROM {ALL_LOG_ROWS}),
days AS (
    SELECT unnest(generate_series(min(least(*COLUMNS(*))), max(greatest(*COLUMNS(*))), INTERVAL 1 DAY))::DATE AS day
    FROM dated
), counted AS (
    SELECT day, (SELECT count(*) FROM dated WHERE tree_add_ts = day) AS added,
           (SELECT count(*) FROM dated WHERE metadata_add_ts = day) AS enriched,
           (SELECT count(*) FROM dated WHERE caption_add_ts = day) AS captioned,
           (SELECT count(*) FROM dated WHERE tree_del_ts = day) AS removed
    FROM days
)
SELECT *, (sum(added - removed) OVER (ORDER BY day))::BIGINT AS catalog_size FROM counted
"""


def enrichment_latency(spark: SparkSession, location: str) -> DataFrame:
    """Compute metadata and caption latency percentiles, grouped by the month each file was added."""
    return history.enrichment_latency(stays(spark, location))


ENRICHMENT_LATENCY_SQL = f"""
SELECT month, stage, count(*) AS stays, count(wait) AS stamped,
       list_sort(list(wait))[(50 * count(wait) + 99) // 100] AS p50_us,
       list_sort(list(wait))[(95 * count(wait) + 99) // 100] AS p95_us, max(wait) AS max_us
FROM (
    SELECT date_trunc('month', tree_add_ts AT TIME ZONE 'UTC')::DATE AS month, unnest(['metadata', 'caption']) AS stage,
           epoch_us(unnest([metadata_add_ts, caption_add_ts])) - epoch_us(tree_add_ts) AS wait
    FROM {ALL_LOG_ROWS}
)
GROUP BY month, stage
"""


def moved_files(spark: SparkSession, location: str) -> DataFrame:
    """Classify each removal as moved, restored, deleted or unknown, with the destination path if there is one."""
    return history.moved_files(stays(spark, location))


_SUCCESSORS = """
    SELECT gone.abs_filename, gone.tree_del_ts, gone.hash,
           come.abs_filename AS new_filename, come.tree_add_ts AS new_add_ts, come.tree_del_ts AS new_del_ts
    FROM stays AS gone LEFT JOIN stays AS come
        ON gone.hash = come.hash AND epoch_us(come.tree_add_ts) - epoch_us(gone.tree_del_ts) BETWEEN 0 AND 3600000000
    WHERE gone.tree_del_ts IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY gone.abs_filename, gone.tree_del_ts ORDER BY new_add_ts, new_filename, new_del_ts NULLS LAST
    )
"""
MOVED_FILES_SQL = f"""
WITH stays AS {ALL_LOG_ROWS}
SELECT abs_filename, tree_del_ts, hash,
       CASE WHEN hash IS NULL THEN 'unknown' WHEN new_filename IS NULL THEN 'deleted'
            WHEN new_filename = abs_filename THEN 'restored' ELSE 'moved' END AS outcome,
       new_filename, new_add_ts
FROM ({_SUCCESSORS})
"""


def move_chains(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each removed path to its final location by following all subsequent moves."""
    return history.move_chains(stays(spark, location))


MOVE_CHAINS_SQL = f"""
WITH RECURSIVE stays AS (FROM {ALL_LOG_ROWS} WHERE hash IS NOT NULL AND (tree_del_ts > tree_add_ts) IS NOT FALSE),
steps AS MATERIALIZED ({_SUCCESSORS}),
walk AS (
    SELECT abs_filename, tree_del_ts, hash, 0::BIGINT AS hops, abs_filename AS path, tree_del_ts AS until FROM steps
    UNION ALL
    SELECT walk.abs_filename, walk.tree_del_ts, walk.hash, hops + 1, new_filename, new_del_ts
    FROM walk JOIN steps ON steps.abs_filename = path AND steps.tree_del_ts = until WHERE new_filename IS NOT NULL
)
SELECT abs_filename, tree_del_ts, hash, hops, path AS final_filename, until IS NULL AS is_live
FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY abs_filename, tree_del_ts)
"""


def lost_content(spark: SparkSession, location: str) -> DataFrame:
    """Return content hashes with no remaining copy in the catalog, with their last path and latest caption."""
    return history.lost_content(*read(spark, location, DELETED_LOG, METADATA, CAPTIONS))


LOST_CONTENT_SQL = f"""
SELECT hash, removals, last_filename, last_del_ts,
       (SELECT count(*) FROM core_caption WHERE core_caption.hash = lost.hash) AS caption_rows,
       caption AS latest_caption
FROM (
    SELECT hash, count(*) AS removals, last(abs_filename ORDER BY tree_del_ts, abs_filename) AS last_filename,
           max(tree_del_ts) AS last_del_ts
    FROM core_deleted_log ANTI JOIN core_metadata USING (hash) WHERE hash IS NOT NULL GROUP BY hash
) AS lost
LEFT JOIN {latest_captions_sql()} USING (hash)
"""
