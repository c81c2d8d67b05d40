"""Tests for the optional jobs, using synthetic libraries and hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from pixledger import schemas
from pixledger.operators.quality import audit_log_drift
from pixledger.plans import exports, repair
from pixledger.plans.ingest import import_rows, read_listings
from pixledger.queries.services import RECORDED_CALLS_SQL, record_service_calls
from pixledger.schemas import CATALOG, LOG, METADATA, SERVICE_REPLIES, TOTAL_HISTORY
from pixledger.sources.warehouse import Warehouse, append_rows
from tests.comparing import assert_matches_sql, rows
from tests.libraries import (
    DAY_1,
    DAY_4,
    make_edge_case_library,
    catalogued,
    create_df,
    write_library,
)

HOUR = timedelta(hours=1)


def test_repairs_remove_drift_and_write_nothing_on_rerun(spark, awkward, tmp_path):
    warehouse = Warehouse(spark, awkward).branch(tmp_path)
    files_per_run = []
    for _ in range(2):
        repair.requeue_modified_files(warehouse, read_listings(warehouse), DAY_4)
        repair.fill_metadata_from_copies(warehouse)
        repair.repair_audit_log(warehouse, DAY_4)
        files_per_run.append(sorted(tmp_path.rglob("*")))
    assert files_per_run[0] == files_per_run[1]
    assert audit_log_drift(
        warehouse[CATALOG], warehouse[METADATA], warehouse[LOG]
    ).isEmpty()


def test_outage_requires_80_percent_failure_rate_and_five_subjects(spark, tmp_path):
    statuses_by_hour = {
        0: dict(a=503, b=502, c=504, d=None, fine=200),
        1: dict(e=503),
        3: dict(b=503, f=503, g=503, h=503),
        5: dict(i=None, j=None, k=None, m=None, n=None, broken=500, fine=200),
    }
    calls = [
        (path, DAY_1 + hour * HOUR, status)
        for hour, statuses in statuses_by_hour.items()
        for path, status in statuses.items()
    ]
    replies = [
        (n, "metadata", path, None, replied_at, status, 1, None)
        for n, (path, replied_at, status) in enumerate(calls)
    ]
    warehouse = Warehouse(
        spark, write_library(tmp_path, {SERVICE_REPLIES: replies + replies[4:5]})
    )
    assert rows(repair.refresh_skip_list(warehouse)) == [
        ("metadata", DAY_1, DAY_1 + 2 * HOUR, 6, 5, 5, 3)
    ]
    assert rows(warehouse[schemas.SKIP_LIST]) == [
        ("b",),
        ("broken",),
        ("f",),
        ("g",),
        ("h",),
    ]


def test_recorded_calls_get_unused_ids(spark, awkward):
    calls = record_service_calls(spark, awkward)
    row_count = assert_matches_sql(calls.drop("reply_id"), awkward, RECORDED_CALLS_SQL)
    assert (
        len(
            set(rows(calls, "reply_id"))
            - {reply[:1] for reply in make_edge_case_library()[SERVICE_REPLIES]}
        )
        == row_count
        > 0
    )


def test_second_export_replaces_first(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_library(tmp_path / "state", {CATALOG: [catalogued("/m/a.gif")]})
    )
    exports.export_reports(warehouse, str(tmp_path))
    warehouse.commit(
        append_rows(
            CATALOG,
            create_df(spark, CATALOG, map(catalogued, ["/m/a.png", "/m/b.png"])),
        )
    )
    exports.export_reports(warehouse, str(tmp_path))
    assert rows(exports.read_report(spark, str(tmp_path), "extension_counts")) == [
        (1, "gif", 2),
        (2, "png", 1),
    ]
    text = "".join(
        file.read_text()
        for file in sorted(tmp_path.glob("export-*2/extension_counts/*.json"))
    )
    assert [json.loads(line)["file_type"] for line in text.splitlines()] == [
        "png",
        "gif",
    ]


def test_import_renames_columns_validates_types_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    source_rows = [(3, "trash", DAY_1), (3, "trash", DAY_1), (None, "trash", None)]
    source_df = spark.createDataFrame(
        source_rows, "count int, type string, now timestamp"
    )
    for renames in ({}, {"now": "ts", "typo": "x"}, {"now": "type", "type": "ts"}):
        with pytest.raises(ValueError, match=TOTAL_HISTORY.name):
            import_rows(warehouse, source_df, TOTAL_HISTORY, renames)
    assert not any(tmp_path.iterdir())
    for _ in range(2):
        import_rows(warehouse, source_df, TOTAL_HISTORY, {"now": "ts"})
    assert rows(warehouse[TOTAL_HISTORY]) == [row[::-1] for row in source_rows]
