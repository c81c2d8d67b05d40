"""Consume the change feed so that deleted and updated files are retracted from the streaming output tables.

Spark's streaming aggregations cannot retract a row from a minimum or a match. Received changes are therefore persisted
in a table, and each micro-batch recomputes the content hashes it affects. Summing signs is commutative and every change
carries its commit version, so results do not depend on arrival order, batch boundaries or replays.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, sha2, struct, when
from pyspark.sql.streaming import StreamingQuery

from pixledger import schemas
from pixledger.functions.text import contains_ignore_case
from pixledger.operators.captions import latest_caption
from pixledger.operators.changes import (
    consolidate_changes,
    filter_by_changed_hashes,
    replace_contents,
)
from pixledger.operators.duplicates import duplicate_counts
from pixledger.operators.history import CAPTION_WINDOW, caption_delays
from pixledger.operators.skew import salted_join
from pixledger.schemas import COLLECTION, NETTED_CHANGES, RECEIVED_CHANGES, Table
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.tables import single_row
from pixledger.sources.warehouse import (
    TableChange,
    Warehouse,
    append_rows,
    combine_rows,
    replace_table,
)
from pixledger.streaming.sink import Sink

_COPY = "copy"
_STAMP = "stamp"
_CAPTION = "caption"


class _ContentState(NamedTuple):
    """Current state of a set of content hashes: their collection files, log timestamps and captions."""

    copies: DataFrame
    stamps: DataFrame
    captions: DataFrame


def _split_changes_by_hash(feed_df: DataFrame) -> DataFrame:
    """Explode each change into single-hash entries, since a file's logged hash can differ from its own."""

    def build_entry(
        kind: str, condition: Column, hash_column: str, **overrides: Column
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "hash": col(hash_column),
            "size": lit(None),
            "event_ts": lit(None),
        } | overrides
        typed_fields = (
            value.cast(RECEIVED_CHANGES.schema[name].dataType).alias(name)
            for name, value in fields.items()
        )
        return when(condition, struct(*typed_fields))

    metadata_add_ts = col("metadata_add_ts")
    create_ts = col("create_ts")
    entries = array(
        build_entry(_COPY, col("type") == COLLECTION, "hash", size=col("size")),
        build_entry(
            _STAMP, metadata_add_ts.isNotNull(), "logged_hash", event_ts=metadata_add_ts
        ),
        build_entry(_CAPTION, create_ts.isNotNull(), "hash", event_ts=create_ts),
    )
    passthrough_columns = (
        "version",
        "sign",
        "abs_filename",
        "caption_conf_id",
        "caption",
    )
    return feed_df.select(*passthrough_columns, inline(entries)).dropna(subset=["hash"])


def _get_compacted_version(tables: Warehouse) -> int:
    row = tables[NETTED_CHANGES].first()
    return row.version if row else 0


def _get_active_entries(received_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return entries of the given kinds with a positive net sign, after deduplicating replayed changes."""
    # Both aggregations group by these columns, so they share one shuffle. Entries for a skewed placeholder hash are
    # still spread across partitions.
    partitioned_df = received_df.filter(col("kind").isin(*kinds)).repartition(
        "hash", "abs_filename", "event_ts", "caption"
    )
    # A retraction that arrives out of order stays negative until the matching insert arrives.
    return consolidate_changes(partitioned_df.distinct().drop("version")).filter(
        col("sign") > 0
    )


def _start_incremental_query(
    feed_df: DataFrame,
    sink: Sink,
    derive_tables: Callable[[_ContentState], Mapping[Table, DataFrame]],
    kinds: Sequence[str],
) -> StreamingQuery:
    """Start a query that replaces the rows for each micro-batch's affected hashes with the output of `derive_tables`.

    All changes are persisted, but only the entry `kinds` that `derive_tables` reads are consolidated.
    """

    def build_table_changes(batch_df: DataFrame) -> list[TableChange]:
        received_df = filter_by_changed_hashes(
            sink.tables[RECEIVED_CHANGES], batch_df
        ).unionByName(batch_df)
        active_df = materialize(_get_active_entries(received_df, kinds), "standing")
        copies_df, timestamps_df, captions_df = (
            active_df.filter(col("kind") == kind) for kind in (_COPY, _STAMP, _CAPTION)
        )
        state = _ContentState(
            copies_df.withColumn("type", lit(COLLECTION)),
            timestamps_df.withColumnRenamed("event_ts", "metadata_add_ts"),
            captions_df.withColumnRenamed("event_ts", "create_ts"),
        )
        replace_affected_rows = partial(replace_contents, changes=batch_df)
        derived_changes = (
            combine_rows(table, df, replace_affected_rows)
            for table, df in derive_tables(state).items()
        )
        return [append_rows(RECEIVED_CHANGES, batch_df), *derived_changes]

    return sink.start(
        _split_changes_by_hash(
            feed_df.filter(col("version") > _get_compacted_version(sink.tables))
        ),
        build_table_changes,
    )


def watch_changes(
    feed_df: DataFrame, sink: Sink, caption_window: timedelta = CAPTION_WINDOW
) -> StreamingQuery:
    """Keep `duplicate_counts` and `caption_delays` in sync with the source state by streaming its change feed."""

    def derive_tables(state: _ContentState) -> dict[Table, DataFrame]:
        return {
            schemas.DUPLICATE_COUNTS: duplicate_counts(state.copies),
            schemas.CAPTION_DELAYS: caption_delays(
                state.stamps, state.captions, caption_window
            ),
        }

    # The text is only needed to distinguish captions with the same timestamp, so its digest is sufficient.
    return _start_incremental_query(
        feed_df.withColumn("caption", sha2("caption", 256)),
        sink,
        derive_tables,
        (_COPY, _STAMP, _CAPTION),
    )


def watch_album(feed_df: DataFrame, term: str, sink: Sink) -> StreamingQuery:
    """Stream the change feed to maintain `album`, the collection files whose latest caption contains `term`.

    A file is removed from the album when it is deleted, edited, or gets a newer caption without the term. If that
    caption is retracted, the previous one applies again. Each location is bound to the term it was first started with.
    """
    term_row = sink.tables[schemas.ALBUM_TERM].first()
    if not term_row:
        sink.tables.commit(
            replace_table(schemas.ALBUM_TERM, single_row(sink.tables.spark, term=term))
        )
    elif term_row.term != term:
        raise ValueError(
            f"{sink.tables.location} holds the album for {term_row.term!r}; give {term!r} its own location"
        )

    def derive_tables(state: _ContentState) -> dict[Table, DataFrame]:
        files_df = state.copies.select("abs_filename", "hash").distinct()
        matching_captions_df = latest_caption(state.captions).filter(
            contains_ignore_case("caption", term)
        )
        return {
            schemas.ALBUM: salted_join(
                files_df, matching_captions_df, ["hash"], spread_by=["abs_filename"]
            )
        }

    return _start_incremental_query(feed_df, sink, derive_tables, (_COPY, _CAPTION))


@releasing_scratch()
def compact_received_changes(source: Warehouse, tables: Warehouse) -> None:
    """Compact a stopped stream's received changes so that they scale with the library's size rather than its history.

    Compacted changes can no longer be deduplicated individually, so the stream ignores their versions from then on.
    Compaction therefore stops before the first version that has not been fully received, based on the source's feed.
    """
    if RECEIVED_CHANGES not in tables:
        return
    last_compacted_version = _get_compacted_version(tables)
    received_df = materialize(tables[RECEIVED_CHANGES].distinct(), "received")
    published_df = _split_changes_by_hash(
        source.announcements(schemas.CHANGES, after=last_compacted_version)
    )
    incomplete_versions_df = (
        published_df.groupBy("version")
        .count()
        .subtract(received_df.groupBy("version").count())
    )
    (first_incomplete_version,) = incomplete_versions_df.agg(F.min("version")).first()
    cutoff_version = (
        first_incomplete_version - 1
        if first_incomplete_version
        else max(source.version, last_compacted_version)
    )

    is_complete = col("version") <= cutoff_version
    compacted_df = consolidate_changes(
        received_df.filter(is_complete).withColumn("version", lit(cutoff_version))
    )
    tables.commit(
        replace_table(
            RECEIVED_CHANGES, compacted_df.unionByName(received_df.filter(~is_complete))
        ),
        replace_table(NETTED_CHANGES, single_row(tables.spark, version=cutoff_version)),
    )
