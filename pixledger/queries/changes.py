"""Dry runs of the jobs that consume the change feed, replaying all snapshots in order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from pixledger import schemas
from pixledger.functions.times import from_micros, instant
from pixledger.operators.changes import summarize_file_changes
from pixledger.operators.keywords import word_index
from pixledger.operators.marts import build_coverage_conditions
from pixledger.operators.reports import CAPTION_TERM
from pixledger.operators.search import compute_word_totals
from pixledger.plans import marts
from pixledger.plans.changes import read_changes_since, start_change_feed
from pixledger.plans.discovery import search_substrings, update_substring_index
from pixledger.plans.ingest import read_listings
from pixledger.plans.keywords import read_postings, update_keywords
from pixledger.plans.refresh import Stages, full_refresh
from pixledger.plans.sync import sync_catalog
from pixledger.queries.inputs import (
    RUN_TIME,
    build_replay_services,
    create_scratch_branch,
    create_scratch_warehouse,
)
from pixledger.queries.search import SAMPLE_TERMS
from pixledger.queries.subqueries import (
    FILE_TYPE,
    LATEST_CAPTION_REPLIES,
    LATEST_METADATA_REPLIES,
    LISTING_ROWS,
    MEDIA_ROWS,
    SELECTED_CONF_ID,
    latest_captions_sql,
)
from pixledger.queries.sync import CATALOG_INSERT_SQL, REMOVED_FILES_SQL
from pixledger.sources.scratch import new_scratch_path
from pixledger.sources.warehouse import Warehouse, clear_table
from pixledger.streaming.changes import (
    compact_received_changes,
    watch_album,
    watch_changes,
)
from pixledger.streaming.sink import Sink
from pixledger.streaming.source import stream_table


def _iter_snapshots(listing: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    for (micros,) in sorted(
        listing.select(unix_micros("snapshot_time")).dropna().distinct().collect()
    ):
        yield from_micros(micros), listing.filter(
            col("snapshot_time") == instant(from_micros(micros))
        )


def _apply_snapshots(
    warehouse: Warehouse, stages: Stages, after_each: Callable[[], None] = lambda: None
) -> None:
    """Run a full refresh per snapshot, oldest first, using its timestamp and the recorded service responses."""
    for snapshot_time, snapshot in _iter_snapshots(read_listings(warehouse)):
        full_refresh(
            warehouse,
            snapshot,
            *build_replay_services(warehouse),
            snapshot_time,
            stages=stages,
        )
        after_each()


# CTEs for each path's state after every snapshot (step 0 is the initial state) and the step that added each caption.
_SNAPSHOT_REPLAY_CTES = f"""
WITH RECURSIVE snapshots AS (
    SELECT ts, row_number() OVER (ORDER BY ts) AS step FROM (SELECT DISTINCT snapshot_time AS ts FROM {LISTING_ROWS})
), listed AS MATERIALIZED (
    SELECT abs_filename, snapshot_time AS ts, count(*) AS ways, min(type) AS zone, min(relative_path) AS listed_path,
           list(DISTINCT [size, last_modified_ts]) AS versions
    FROM {MEDIA_ROWS} GROUP BY ALL
), answers AS MATERIALIZED (
    SELECT abs_filename, struct_pack(hash, exif, preview) AS answer FROM {LATEST_METADATA_REPLIES} WHERE outcome = 'ok'
), states AS (
    SELECT 0::BIGINT AS step, abs_filename, type, relative_path, [size, last_modified_ts] AS version,
           if(hash IS NULL, NULL, struct_pack(hash, exif, preview)) AS described,
           tree_add_ts IS NOT NULL AS logged, struct_pack(log_hash, metadata_add_ts) AS stamp
    FROM (SELECT DISTINCT abs_filename FROM listed) FULL JOIN core_tree USING (abs_filename)
    FULL JOIN core_metadata USING (abs_filename)
    FULL JOIN (SELECT * EXCLUDE (hash), hash AS log_hash FROM core_log) USING (abs_filename)
    UNION ALL
    SELECT step + 1, abs_filename, new_type, if(added, listed_path, relative_path), new_version,
           if(enriched, answer, if(cleared, NULL, described)), new_logged,
           CASE WHEN enriched AND new_logged THEN struct_pack(log_hash := answer.hash, metadata_add_ts := ts)
                WHEN NOT (added OR cleared) THEN stamp END
    FROM (
        SELECT states.*, ts, answer, listed_path,
               type IS NULL AND ways IS NOT DISTINCT FROM 1 AS added,
               type IS NOT NULL AND ways IS NULL AS removed,
               type IS NOT NULL AND coalesce(len(versions) = 1 AND versions[1] != version, false) AS renewed,
               removed OR renewed AS cleared,
               added OR logged AND NOT removed AS new_logged,
               if(added, zone, if(removed, NULL, type)) AS new_type,
               if(added OR renewed, versions[1], version) AS new_version,
               new_type IS NOT NULL AND new_version[1] < 1000000000 AND (cleared OR described IS NULL)
                   AND answer IS NOT NULL AS enriched
        FROM states JOIN snapshots ON snapshots.step = states.step + 1
        LEFT JOIN listed USING (abs_filename, ts) LEFT JOIN answers USING (abs_filename)
    )
), files AS (
    SELECT step, abs_filename, type, relative_path, version[1] AS size, described.*, stamp.* FROM states
), last_files AS (
    FROM files WHERE step = (SELECT count(*) FROM snapshots)
), captions AS (
    SELECT hash, caption_conf_id, caption, create_ts, 0 AS since FROM core_caption
    UNION ALL
    SELECT hash, {SELECTED_CONF_ID}, min(caption), min(ts), min(step)
    FROM files JOIN snapshots USING (step) JOIN {LATEST_CAPTION_REPLIES} USING (hash) ANTI JOIN core_caption USING (hash)
    WHERE preview IS NOT NULL AND caption IS NOT NULL GROUP BY hash
)"""


def sync_differences(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run a sync and derive each changed file's old and new zone, size and hash from the change feed alone."""
    warehouse = create_scratch_branch(spark, location)
    start_change_feed(warehouse, RUN_TIME)
    start_version = warehouse.version
    sync_catalog(warehouse, read_listings(warehouse), RUN_TIME)
    return summarize_file_changes(read_changes_since(warehouse, start_version))


SYNC_DIFFERENCES_SQL = f"""
SELECT abs_filename, 'removed' AS action, type AS old_type, size AS old_size, hash AS old_hash,
       NULL::VARCHAR AS new_type, NULL::BIGINT AS new_size, NULL::VARCHAR AS new_hash
FROM core_tree SEMI JOIN ({REMOVED_FILES_SQL}) USING (abs_filename) LEFT JOIN core_metadata USING (abs_filename)
UNION ALL
SELECT abs_filename, 'added', NULL, NULL, hash, type, size, hash
FROM ({CATALOG_INSERT_SQL}) ANTI JOIN core_tree USING (abs_filename) LEFT JOIN core_metadata USING (abs_filename)
"""


def stream_removals(spark: SparkSession, location: str) -> DataFrame:
    """Stream all changes, including deletes and updates, and return the final duplicate counts and caption delays."""
    warehouse = create_scratch_branch(spark, location)
    start_change_feed(warehouse, RUN_TIME)
    _apply_snapshots(warehouse, Stages(renew=True, marts=False))
    sink = Sink(create_scratch_warehouse(spark), new_scratch_path(spark, "progress"))
    watch_changes(
        stream_table(spark, warehouse.location, schemas.CHANGES), sink
    ).awaitTermination()

    duplicates = sink.tables[schemas.DUPLICATE_COUNTS].withColumn(
        "monitor", lit("duplicates")
    )
    delays = sink.tables[schemas.CAPTION_DELAYS].withColumn(
        "monitor", lit("caption_delay")
    )
    metric_cols = (
        *schemas.DUPLICATE_COUNTS.columns[1:],
        *schemas.CAPTION_DELAYS.columns[2:],
    )
    return duplicates.unionByName(delays, allowMissingColumns=True).select(
        "monitor", "hash", "abs_filename", *metric_cols
    )


STREAM_REMOVALS_SQL = f"""
{_SNAPSHOT_REPLAY_CTES}
SELECT 'duplicates' AS monitor, hash, NULL::VARCHAR AS abs_filename, count(*) AS cnt,
       min(last_files.abs_filename) AS first_filename, (sum(size) - max(size))::BIGINT AS extra_bytes
FROM last_files WHERE type = 'collection' AND hash IS NOT NULL GROUP BY hash HAVING cnt > 1
UNION ALL BY NAME
SELECT 'caption_delay' AS monitor, log_hash AS hash, abs_filename, metadata_add_ts, min(create_ts) AS caption_ts,
       min(epoch_us(create_ts) - epoch_us(metadata_add_ts)) AS delay_us
FROM last_files JOIN captions ON captions.hash = log_hash
WHERE epoch_us(create_ts) - epoch_us(metadata_add_ts) BETWEEN 0 AND 86400000000
GROUP BY log_hash, abs_filename, metadata_add_ts
"""


def maintain_marts(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run incremental mart maintenance for each snapshot and return all history rows and the final duplicates."""
    warehouse = create_scratch_branch(spark, location)
    warehouse.commit(*map(clear_table, schemas.MART_TABLES))
    start_change_feed(warehouse, RUN_TIME)
    marts.maintain_marts(warehouse, warehouse, run_time=None)
    _apply_snapshots(warehouse, Stages(renew=True))

    last_run = warehouse.last_run(schemas.DUPLICATES.name)
    duplicates = (
        warehouse[schemas.DUPLICATES]
        .withColumn("ts", instant(last_run or RUN_TIME))
        .filter(lit(last_run is not None))
    )
    coverage = warehouse[schemas.COVERAGE_HISTORY].unpivot(
        ["ts", "metadata_ratio"], [*build_coverage_conditions()], "name", "n"
    )
    mart_specs = {
        "coverage_counts": (coverage, "name", "n"),
        "extension_counts": (warehouse[schemas.EXTENSION_HISTORY], "file_type", "cnt"),
        "total_count_by_type": (warehouse[schemas.TOTAL_HISTORY], "type", "count"),
        "preview_count_by_type": (warehouse[schemas.PREVIEW_HISTORY], "type", "count"),
        "caption_count_by_type": (warehouse[schemas.CAPTION_HISTORY], "type", "count"),
        "collection_duplicates": (duplicates, "abs_filename", "cnt"),
    }
    mart_dfs = (
        df.withColumnsRenamed({item_col: "item", value_col: "value"}).withColumn(
            "mart", lit(mart)
        )
        for mart, (df, item_col, value_col) in mart_specs.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), mart_dfs
    ).select(
        "mart",
        "ts",
        "item",
        "value",
        "metadata_ratio",
        "caption_conf_id",
        "model",
        "hash",
        "preview",
    )


MAINTAIN_MARTS_SQL = f"""
{_SNAPSHOT_REPLAY_CTES}, dated AS (
    SELECT *, ifnull(octet_length(preview), 0) AS bytes, ifnull(exif, '{{}}') != '{{}}' AS tagged
    FROM snapshots LEFT JOIN files USING (step)
), coverage AS (
    SELECT ts, count(*) FILTER (type = 'archive') AS known_files_archive,
           count(*) FILTER (type = 'collection') AS known_files_collection,
           count(*) FILTER (type = 'trash') AS known_files_trash,
           known_files_archive + known_files_collection + known_files_trash AS known_files_total,
           count(hash) AS metadata_total, count(hash) FILTER (bytes < 100) AS metadata_nopreview,
           count(hash) FILTER (NOT tagged) AS metadata_noexif,
           count(hash) FILTER (tagged AND bytes > 100) AS metadata_full,
           metadata_total / nullif(known_files_archive + known_files_collection, 0) AS metadata_ratio
    FROM dated GROUP BY ts
)
SELECT 'coverage_counts' AS mart, ts, item, value, metadata_ratio
FROM (UNPIVOT coverage ON COLUMNS(* EXCLUDE (ts, metadata_ratio)) INTO NAME item VALUE value)
UNION ALL BY NAME
SELECT 'extension_counts' AS mart, ts, {FILE_TYPE} AS item, count(*) AS value
FROM dated WHERE type IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'total_count_by_type' AS mart, ts, type AS item, count(*) AS value FROM dated WHERE type IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'preview_count_by_type' AS mart, ts, type AS item, count(*) AS value
FROM dated WHERE type IS NOT NULL AND preview IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'caption_count_by_type' AS mart, ts, type AS item, count(*) AS value, caption_conf_id, model
FROM dated JOIN captions USING (hash) JOIN caption_conf ON id = caption_conf_id
WHERE type IS NOT NULL AND since <= step GROUP BY ALL
UNION ALL BY NAME
SELECT 'collection_duplicates' AS mart, ts, abs_filename AS item,
       count(*) FILTER (type = 'collection') OVER (PARTITION BY hash) AS value, hash, preview
FROM last_files JOIN snapshots USING (step) WHERE hash IS NOT NULL QUALIFY value > 1
"""


def compact_change_ledgers(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run compaction of the mart ledger after all snapshots and return the remaining file and caption rows."""
    warehouse = create_scratch_branch(spark, location)
    start_change_feed(warehouse, RUN_TIME)
    marts.maintain_marts(warehouse, warehouse, run_time=None)
    _apply_snapshots(warehouse, Stages(renew=True, marts=False))
    marts.maintain_marts(warehouse, warehouse, run_time=None)
    marts.compact_mart_ledger(warehouse)
    return (
        warehouse[schemas.MART_LEDGER].drop("preview").withColumnRenamed("sign", "cnt")
    )


COMPACT_CHANGE_LEDGERS_SQL = f"""
{_SNAPSHOT_REPLAY_CTES}
SELECT hash, abs_filename, type, NULL::BIGINT AS caption_conf_id, 1::BIGINT AS cnt
FROM last_files WHERE hash IS NOT NULL
UNION ALL BY NAME
SELECT hash, caption_conf_id, count(*) AS cnt FROM captions GROUP BY ALL
"""


def maintain_substring_index(
    spark: SparkSession, location: str, terms: Sequence[str] = SAMPLE_TERMS
) -> DataFrame:
    """Incrementally update the substring index after each snapshot, then search it for images matching each term."""
    warehouse = create_scratch_branch(spark, location)
    index = create_scratch_warehouse(spark)
    start_change_feed(warehouse, RUN_TIME)
    update_substring_index(warehouse, index)
    _apply_snapshots(
        warehouse,
        Stages(renew=True, marts=False),
        lambda: update_substring_index(warehouse, index),
    )
    return search_substrings(index, terms)


MAINTAIN_SUBSTRING_INDEX_SQL = f"""
{_SNAPSHOT_REPLAY_CTES}, pictures AS (
    SELECT *, unnest({list(SAMPLE_TERMS)}) AS term FROM last_files LEFT JOIN {latest_captions_sql("captions")} USING (hash)
    WHERE type = 'collection'
      AND lower(string_split(relative_path, '.')[-1]) IN ('gif', 'heic', 'jpeg', 'jpg', 'nef', 'png', 'rw2')
)
SELECT term, abs_filename, coalesce(contains(lower(caption), lower(term)), false) AS in_caption,
       contains(lower(relative_path), lower(term)) AS in_path
FROM pictures WHERE in_caption OR in_path
"""


def maintain_word_index(spark: SparkSession, location: str) -> DataFrame:
    """Incrementally update the keyword postings after each snapshot and return the final totals per word."""
    warehouse = create_scratch_branch(spark, location)
    index = create_scratch_warehouse(spark)
    start_change_feed(warehouse, RUN_TIME)
    update_keywords(warehouse, index)
    _apply_snapshots(
        warehouse,
        Stages(renew=True, marts=False),
        lambda: update_keywords(warehouse, index),
    )
    return compute_word_totals(word_index(read_postings(index)))


MAINTAIN_WORD_INDEX_SQL = rf"""
{_SNAPSHOT_REPLAY_CTES}, split AS (
    SELECT hash, regexp_extract_all(lower(caption), '[\pL\p{{Nd}}]+') AS words FROM {latest_captions_sql("captions")}
)
SELECT word, count(DISTINCT hash) AS hashes, count(DISTINCT (hash, place)) AS occurrences,
       count(DISTINCT abs_filename) AS files
FROM (SELECT hash, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
JOIN last_files USING (hash) GROUP BY word
"""


def stream_album(
    spark: SparkSession, location: str, term: str = CAPTION_TERM
) -> DataFrame:
    """Return a saved search's album after all snapshots, maintained by a stream that resumes after compaction."""
    warehouse = create_scratch_branch(spark, location)
    sink = Sink(create_scratch_warehouse(spark), new_scratch_path(spark, "progress"))

    def process_available_changes() -> None:
        watch_album(
            stream_table(spark, warehouse.location, schemas.CHANGES), term, sink
        ).awaitTermination()

    start_change_feed(warehouse, RUN_TIME)
    process_available_changes()
    compact_received_changes(warehouse, sink.tables)
    _apply_snapshots(warehouse, Stages(renew=True, marts=False))
    process_available_changes()
    return sink.tables[schemas.ALBUM]


STREAM_ALBUM_SQL = f"""
{_SNAPSHOT_REPLAY_CTES}
SELECT abs_filename, hash, caption, create_ts FROM last_files JOIN {latest_captions_sql("captions")} USING (hash)
WHERE type = 'collection' AND contains(lower(caption), 'bird')
"""
