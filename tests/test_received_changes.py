"""Tests for the cost of processing a change feed micro-batch."""

from pixledger.schemas import ALBUM, CHANGES, RECEIVED_CHANGES
from pixledger.sources.warehouse import Warehouse
from pixledger.streaming import changes
from pixledger.streaming.sink import Sink
from pixledger.streaming.source import stream_table
from tests.comparing import rows, get_hash_shuffles
from tests.test_change_feed import copies


def test_album_aggregates_only_copy_and_caption_changes_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    warehouse, _ = copies(spark, tmp_path / "state")
    calls = []
    original_materialize = changes.materialize

    def spy_materialize(df, label):
        calls.append((len(get_hash_shuffles(df)), set(rows(df, "kind"))))
        return original_materialize(df, label)

    monkeypatch.setattr(changes, "materialize", spy_materialize)
    sink = Sink(
        Warehouse(spark, tmp_path / "tables", create=True), str(tmp_path / "progress")
    )
    changes.watch_album(
        stream_table(spark, warehouse.location, CHANGES), "heron", sink
    ).awaitTermination()
    assert calls == [(1, {("caption",), ("copy",)})]
    assert rows(sink.tables[ALBUM], "abs_filename") == [("/m/h1.jpg",), ("/m/h2.jpg",)]
    assert sink.tables[RECEIVED_CHANGES].count() == 11
