"""Tests for listing ingestion and database import/export. Records are synthetic, some deliberately malformed."""

import csv

import pytest

from pixledger.plans.ingest import export_tables, import_table, load_listing
from pixledger.schemas import CATALOG, LISTINGS, MALFORMED_LISTING_ROWS, STATE_TABLES
from pixledger.sources import csv_records
from pixledger.sources.warehouse import Warehouse
from tests.comparing import sort_rows, rows
from tests.hardships import configured
from tests.libraries import DAY_1, make_edge_case_library, create_df, listed

TRASH_LISTING = LISTINGS["trash"]
CSV_HEADER = ",".join(TRASH_LISTING.columns)
EDGE_CASE_RECORDS = make_edge_case_library()[LISTINGS["collection"]] + [
    listed(path, DAY_1.replace(microsecond=1))
    for path in ("/m/", "#first", '"', " ", "a\rb", "\\", "null")
]


@pytest.fixture
def state(spark, tmp_path):
    return Warehouse(spark, tmp_path / "state", create=True)


def round_trip_csv(state, directory, records, line_end):
    with open(directory / "listing.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [TRASH_LISTING.columns, *records]
        )
    load_listing(state, str(directory / "listing.csv"), "csv", "trash")
    return rows(state[TRASH_LISTING])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_edge_case_paths(state, tmp_path, line_end):
    records = [
        *EDGE_CASE_RECORDS,
        listed("/m/a\r", DAY_1),
        listed("/m/a\r\n", DAY_1),
        ("a", 1, 2, DAY_1, "/m", "b\r"),
    ]
    assert round_trip_csv(state, tmp_path, records, line_end) == sort_rows(records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parallel_csv_read_handles_splits_inside_quoted_fields(
    spark, state, tmp_path, line_end
):
    embedded_csv = "\n".join(
        ['a,1,2,2025-06-27,/m,"r"', "", "b,1,2,2025-06-27,/m,r", CSV_HEADER] * 60
    )
    records = [
        *EDGE_CASE_RECORDS[:250],
        listed(embedded_csv, DAY_1),
        listed('"\n' * 900, DAY_1),
        *EDGE_CASE_RECORDS[-50:],
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert round_trip_csv(state, tmp_path, records, line_end) == sort_rows(records)
        assert (
            csv_records._read_lines_with_quote_state(spark, f"{tmp_path}/listing.csv")
            .select("split")
            .distinct()
            .count()
            > 20
        )


def test_quote_errors_are_isolated_and_line_ending_is_inferred_from_header(
    strained, state, tmp_path
):
    paths = [
        '5" disk',
        "after a bare quote",
        '"closed" early',
        '"never closed',
        "after an open quote",
    ]
    lines = [
        CSV_HEADER,
        *(f"{path},1,2,2025-06-27 02:00:00,/m,ends in\r" for path in paths),
    ]
    (tmp_path / "listing.csv").write_bytes("\n".join(lines).encode())
    load_listing(state, str(tmp_path / "listing.csv"), "csv", "trash")
    assert rows(state[TRASH_LISTING]) == [
        (paths[n], 1, 2, DAY_1, "/m", "ends in\r") for n in (0, 1, 4)
    ]
    assert rows(state[MALFORMED_LISTING_ROWS], "raw_record") == [
        (line,) for line in lines[3:5]
    ]


def test_malformed_records_are_quarantined_with_parsed_fields(state, tmp_path):
    lines = [
        "ok,1,2,{t},/m,r",
        "size,1,n/a,{t},/m,r",
        "blank,,2,{t},/m,r",
        "time,1,2,noon,/m,r",
    ]
    lines += ["short,1", "long,1,2,{t},/m,r,x"]
    (tmp_path / "listing.csv").write_text(
        "\n".join([CSV_HEADER, *lines]).format(t="2025-06-27 02:00:00")
    )
    for zone in ("trash", "archive", "trash"):
        load_listing(state, str(tmp_path / "listing.csv"), "csv", zone)

    assert rows(state[TRASH_LISTING]) == [("ok", 1, 2, DAY_1, "/m", "r")]
    quarantine_df = state[MALFORMED_LISTING_ROWS]
    assert rows(quarantine_df.groupBy("type").count()) == [("archive", 5), ("trash", 5)]
    assert rows(quarantine_df.filter("type = 'trash'"), *TRASH_LISTING.columns[:4]) == [
        ("blank", None, 2, DAY_1),
        ("long", 1, 2, DAY_1),
        ("short", 1, None, None),
        ("size", 1, None, DAY_1),
        ("time", 1, 2, None),
    ]
    assert ("short,1",) in rows(quarantine_df, "raw_record")


def test_swapped_columns_fail_the_load(state, tmp_path):
    swapped_header = CSV_HEADER.replace(
        "last_modified_ts,size", "size,last_modified_ts"
    )
    (tmp_path / "listing.csv").write_text(f"{swapped_header}\na,2,1,2025-06-27,/m,r")
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_listing(state, str(tmp_path / "listing.csv"), "csv", "trash")
    assert TRASH_LISTING not in state


@pytest.mark.parametrize("file_format", ["json", "orc", "parquet"])
def test_non_csv_formats_load_valid_rows_and_quarantine_incomplete_rows(
    spark, state, tmp_path, file_format
):
    valid = listed("/m/ё\n.jpg", DAY_1)
    incomplete = listed("/m/b.jpg", DAY_1, size=None)
    create_df(spark, TRASH_LISTING, [valid, incomplete]).write.format(file_format).save(
        str(tmp_path / "files")
    )
    load_listing(state, str(tmp_path / "files"), file_format, "trash")
    assert rows(state[TRASH_LISTING]) == [valid]
    assert rows(state[MALFORMED_LISTING_ROWS], *TRASH_LISTING.columns) == [incomplete]
