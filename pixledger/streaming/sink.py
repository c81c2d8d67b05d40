"""Streaming sink that writes to warehouse tables with one commit per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.warehouse import TableChange, Warehouse


@dataclass(frozen=True)
class Sink:
    """The target warehouse, checkpoint location and trigger interval of a streaming job.

    Without an `interval` such as '5 minutes', the job processes all available data and then stops.
    """

    tables: Warehouse
    progress: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        changes: Callable[[DataFrame], Iterable[TableChange]],
        condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Start a query that applies `condense` to each batch of new or updated rows and commits its `changes`.

        Spark replays an interrupted batch on restart, so each commit records its batch id and replays are skipped.
        The condensed batch is materialized first, so the stream's stateful operators run exactly once.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.progress
        )
        writer = writer.foreachBatch(
            lambda batch, batch_id: self._apply(condense(batch), batch_id, changes)
        )
        return writer.trigger(**trigger).start()

    @releasing_scratch()
    def _apply(
        self,
        batch: DataFrame,
        batch_id: int,
        changes: Callable[[DataFrame], Iterable[TableChange]],
    ) -> None:
        spark = self.tables.spark
        batch_key = (
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')} {batch_id}"
        )
        # Adaptive execution is disabled in a stateful stream's session, so read the batch in the caller's session.
        self.tables.commit(
            *changes(materialize(batch, "batch", session=spark)), batch=batch_key
        )
