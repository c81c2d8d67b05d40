"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, pmod, sqrt, when, xxhash64

from pixledger.operators.estimates import approx_most_copied
from pixledger.queries import estimates
from pixledger.schemas import CATALOG, DELETED_LOG, LOG, METADATA
from tests.comparing import rows
from tests.libraries import read_rows


@pytest.fixture(params=["large_sample", "awkward", "blank"])
def location(request):
    return request.getfixturevalue(request.param)


def approx_distinct_hashes(hashes):
    return pytest.approx(len(set(hashes)), rel=0.05, abs=2)


def test_distinct_content(spark, location):
    zones = {row["abs_filename"]: row["type"] for row in read_rows(location, CATALOG)}
    hashes_by_zone = defaultdict(list, {None: []})
    for row in read_rows(location, METADATA):
        if row["abs_filename"] in zones:
            hashes_by_zone[zones[row["abs_filename"]]].append(row["hash"])
            hashes_by_zone[None].append(row["hash"])
    actual = {
        zone: counts
        for zone, *counts in rows(estimates.approx_distinct_content(spark, location))
    }
    assert actual == {
        zone: [len(hashes), approx_distinct_hashes(hashes)]
        for zone, hashes in hashes_by_zone.items()
    }


def test_content_growth(spark, location):
    hashes_by_month = defaultdict(list)
    seen_hashes = set()
    expected = []
    for row in read_rows(location, LOG) + read_rows(location, DELETED_LOG):
        if row["hash"] is not None:
            hashes_by_month[row["tree_add_ts"].date().replace(day=1)].append(
                row["hash"]
            )
    for month, hashes in sorted(hashes_by_month.items()):
        seen_hashes.update(hashes)
        expected.append(
            (
                month,
                len(hashes),
                approx_distinct_hashes(hashes),
                approx_distinct_hashes(seen_hashes),
            )
        )
    assert rows(estimates.approx_content_growth(spark, location)) == expected


def test_size_quantiles(spark, location):
    groups = defaultdict(list)
    for row in sorted(read_rows(location, CATALOG), key=lambda row: row["size"]):
        _, dot, extension = row["abs_filename"].rpartition("/")[2].rpartition(".")
        groups[row["type"], extension.lower() if dot else ""].append(row["size"])
    actual = rows(estimates.approx_size_quantiles(spark, location))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(sizes)) for key, sizes in groups.items()
    )
    for zone, extension, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = math.ceil((probability + 0.005) * n)
            assert size in groups[zone, extension][min_rank - 1 : max_rank]


def assert_frequent_hashes(actual, exact_counts):
    total = exact_counts.total()
    assert {
        content_hash for content_hash, n in exact_counts.items() if n >= total / 1000
    } <= {row[0] for row in actual}
    for content_hash, estimate, total_files in actual:
        assert (
            exact_counts[content_hash]
            >= total / 2000
            >= abs(estimate - exact_counts[content_hash])
        )
        assert total_files == total


def test_most_copied(spark, location):
    exact_counts = Counter(row["hash"] for row in read_rows(location, METADATA))
    assert_frequent_hashes(
        rows(estimates.approx_most_copied(spark, location)), exact_counts
    )


def test_most_copied_when_sketches_overflow(spark):
    row_id = col("id")
    hash_col = when(
        row_id % 2 == 0, floor(sqrt(pmod(xxhash64(row_id), lit(640_000))))
    ).otherwise(-row_id)
    files = spark.range(0, 800_000, 1, 12).select(hash_col.cast("string").alias("hash"))
    actual = rows(approx_most_copied(files))
    assert actual
    assert_frequent_hashes(actual, Counter(files.toArrow()["hash"].to_pylist()))
