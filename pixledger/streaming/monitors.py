"""Streaming jobs that each incrementally maintain one table.

No job sets a watermark: late rows are never dropped, so results do not depend on arrival order or on
micro-batch boundaries. Each job returns its running query.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from pixledger import schemas
from pixledger.functions.text import contains_ignore_case
from pixledger.functions.times import period_start, duration_to_micros
from pixledger.operators.answers import filter_failed_responses, filter_valid_responses
from pixledger.operators.captions import latest_caption
from pixledger.operators.contents import filter_by_catalog_zone, filter_by_zone
from pixledger.operators.duplicates import duplicate_counts
from pixledger.operators.history import CAPTION_WINDOW, caption_delays
from pixledger.operators.listings import filter_media
from pixledger.operators.metadata import (
    decode_metadata,
    last_reply_per_path,
    metadata_replies,
)
from pixledger.operators.quality import service_health
from pixledger.operators.skew import salted_join
from pixledger.operators.sync import new_files
from pixledger.sources.scratch import materialize
from pixledger.sources.warehouse import (
    TableChange,
    append_rows,
    merge_rows,
    replace_table,
    upsert_rows,
)
from pixledger.streaming.sink import Sink


def _aggregate_by_path(sightings: DataFrame) -> DataFrame:
    aggregations = {"first_seen": F.min, "last_seen": F.max, "max_size": F.max}
    return sightings.groupBy("abs_filename").agg(
        *(agg(column).alias(column) for column, agg in aggregations.items())
    )


def watch_new_files(
    listing: DataFrame, catalog: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `unknown_files`: listed media paths missing from the catalog, with their first and last seen times.

    Merging minima and maxima is idempotent, so the target table serves as the state.
    """
    seen_at = col("snapshot_time")
    return sink.start(
        filter_media(listing).withColumns(
            {"first_seen": seen_at, "last_seen": seen_at, "max_size": col("size")}
        ),
        lambda unknown_files: [
            merge_rows(schemas.UNKNOWN_FILES, unknown_files, _aggregate_by_path)
        ],
        condense=lambda batch: new_files(_aggregate_by_path(batch), catalog),
    )


def watch_duplicates(
    metadata: DataFrame, catalog: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain `duplicate_counts` from an append-only metadata stream. To handle deletes, use `watch_changes`."""
    sizes = materialize(
        filter_by_zone(catalog, schemas.COLLECTION).select(
            "abs_filename", "type", "size"
        ),
        "collection",
    )
    counts = duplicate_counts(
        metadata.select("abs_filename", "hash").distinct().join(sizes, "abs_filename")
    )
    return sink.start(
        counts, lambda updated: [upsert_rows(schemas.DUPLICATE_COUNTS, updated)]
    )


def watch_service_health(replies: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain hourly `service_health`. The state retains every reply id, since a duplicate may arrive at any time."""
    return sink.start(
        service_health(replies),
        lambda updated: [upsert_rows(schemas.SERVICE_HEALTH, updated)],
    )


def watch_saved_search(
    captions: DataFrame, catalog: DataFrame, metadata: DataFrame, term: str, sink: Sink
) -> StreamingQuery:
    """Maintain `album`: collection files whose latest caption contains `term`. A newer caption can remove a file.

    Matching captions are also persisted, so after a restart the album picks up new copies of already matched images.
    """
    files = materialize(
        filter_by_catalog_zone(
            metadata.select("abs_filename", "hash"), catalog, schemas.COLLECTION
        ),
        "files",
    )

    def build_changes(latest: DataFrame) -> list[TableChange]:
        unchanged = sink.tables[schemas.ALBUM_CAPTIONS].join(
            latest, "hash", "left_anti"
        )
        matching = unchanged.unionByName(
            latest.filter(contains_ignore_case("caption", term)).select(
                unchanged.columns
            )
        )
        album = salted_join(files, matching, ["hash"], spread_by=["abs_filename"])
        return [
            replace_table(schemas.ALBUM_CAPTIONS, matching),
            replace_table(schemas.ALBUM, album),
        ]

    return sink.start(latest_caption(captions), build_changes)


def watch_metadata_replies(replies: DataFrame, sink: Sink) -> StreamingQuery:
    """Merge each path's latest valid reply into `replied_metadata` and quarantine failures in `unusable_replies`.

    The target table serves as the state, which keeps previews out of the state store.
    """

    def build_changes(decoded: DataFrame) -> list[TableChange]:
        return [
            merge_rows(
                schemas.REPLIED_METADATA,
                filter_valid_responses(decoded),
                last_reply_per_path,
            ),
            upsert_rows(
                schemas.UNUSABLE_REPLIES, filter_failed_responses(decoded).distinct()
            ),
        ]

    return sink.start(decode_metadata(metadata_replies(replies)), build_changes)


def _get_events_to_rematch(
    stored: DataFrame, incoming: DataFrame, within: timedelta
) -> DataFrame:
    """Return stored files that could match an incoming caption, plus candidate captions for those and incoming files.

    Time is bucketed into periods no shorter than `within`, so a file's caption falls in the same period or the next.
    """
    duration = max(within, timedelta(hours=1))
    period = unix_micros(period_start("event_ts", duration))
    # Pushing the time bounds down to the scan lets it skip appended data outside the range.
    min_ts, max_ts = (unix_micros(agg("event_ts")) for agg in (F.min, F.max))
    bounds = min_ts - 2 * duration_to_micros(duration), max_ts + 2 * duration_to_micros(
        duration
    )
    stored = stored.filter(
        col("event_ts").between(
            *(incoming.select(timestamp_micros(n)).scalar() for n in bounds)
        )
    )
    affected = (
        incoming.withColumn("step", explode(lit([-1, 0, 1])))
        .groupBy(
            "hash",
            (period + col("step").cast("long") * duration_to_micros(duration)).alias(
                "period"
            ),
        )
        .agg((F.min("step") < 1).alias("has_files"))
    )
    candidates = salted_join(
        stored.withColumn("period", period),
        affected,
        ["hash", "period"],
        spread_by=stored.columns,
    )
    return candidates.filter(col("has_files") | col("abs_filename").isNull()).select(
        stored.columns
    )


def watch_caption_delay(
    log: DataFrame, captions: DataFrame, sink: Sink, within: timedelta = CAPTION_WINDOW
) -> StreamingQuery:
    """Maintain `caption_delays`: each file's delay from enrichment to captioning, whichever event arrives first.

    A stream-stream join would hold all files of a skewed hash in one state partition and pair each with every
    caption. Instead, both event types are persisted (captions with a null path), and each batch rematches the files
    close in time to its events. A new caption can only create a match or replace it with an earlier one.
    """
    file_events = log.select(
        "hash", col("metadata_add_ts").alias("event_ts"), "abs_filename"
    ).dropna()
    caption_events = captions.select("hash", col("create_ts").alias("event_ts"))

    def build_changes(incoming: DataFrame) -> list[TableChange]:
        events = _get_events_to_rematch(
            sink.tables[schemas.ENRICHMENT_EVENTS], incoming, within
        ).unionByName(incoming)
        is_file = col("abs_filename").isNotNull()
        delays = caption_delays(
            events.filter(is_file).withColumnRenamed("event_ts", "metadata_add_ts"),
            events.filter(~is_file).withColumnRenamed("event_ts", "create_ts"),
            within,
        )
        return [
            append_rows(schemas.ENRICHMENT_EVENTS, incoming),
            upsert_rows(
                schemas.CAPTION_DELAYS, materialize(delays.distinct(), "delays")
            ),
        ]

    return sink.start(
        file_events.unionByName(caption_events, allowMissingColumns=True), build_changes
    )
