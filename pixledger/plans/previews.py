"""Idempotent maintenance jobs that populate and garbage-collect the preview store."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from pixledger.functions.times import instant
from pixledger.plans.changes import commit_state
from pixledger.schemas import PREVIEW_TABLES, PREVIEWS, PURGED_PREVIEWS
from pixledger.sources.scratch import materialize
from pixledger.sources.warehouse import Warehouse, append_rows, replace_table


def store_previews(state: Warehouse) -> None:
    """Copy previews still held in externally supplied tables into the preview store, deduplicating them.

    The warehouse then no longer depends on those tables, and any number of previews can be fetched without shuffling
    the rest.
    """
    if state.previews.given:
        commit_state(
            state,
            *(
                replace_table(table, state[table])
                for table in PREVIEW_TABLES
                if table in state
            ),
        )
        state.forget_given_previews()


def purge_previews(state: Warehouse, run_time: datetime) -> DataFrame:
    """Delete unreferenced previews from the store, and record and return their `preview_id` and `preview_bytes`.

    This is the only job that rewrites previews, so run it rarely. It also compacts the store's small files and imports
    previews from externally supplied tables. The old directory is retained for readers of earlier versions.
    """
    store_previews(state)
    references = (
        state.light(table).select(col("preview.id").alias("preview_id"))
        for table in PREVIEW_TABLES
    )
    referenced_ids = reduce(DataFrame.union, references)
    store = state.previews
    unused = store.stored(referenced_ids, "left_anti").select(
        "preview_id", length("preview").cast("long")
    )
    unused = materialize(unused.toDF("preview_id", "preview_bytes"), "unused-previews")
    if not unused.isEmpty():
        audit_change = append_rows(
            PURGED_PREVIEWS, unused.withColumn("run_ts", instant(run_time))
        )
        state.commit(
            replace_table(PREVIEWS, store.stored(referenced_ids)), audit_change
        )
    return unused
