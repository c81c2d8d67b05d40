"""Query plan tests for what keeps large libraries fast: column pruning, predicate pushdown and minimal shuffles."""

import re

import pytest

from pixledger.operators.captions import caption_backlog, recaption_backlog
from pixledger.operators.history import lost_content
from pixledger.operators.reports import collection_images
from pixledger.plans.layout import publish_bucketed
from pixledger.plans.views import build_report_views
from pixledger.queries import (
    captions,
    duplicates,
    history,
    inputs,
    marts,
    quality,
    reports,
    sync,
)
from pixledger.schemas import (
    CAPTIONS,
    CATALOG,
    CONF_SELECTION,
    DELETED_LOG,
    EXTENSION_HISTORY,
    METADATA,
)
from pixledger.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, plan_of, get_hash_shuffles
from tests.hardships import configured

SELECTIVE_REPORTS = [
    captions.caption_backlog,
    captions.recaption_backlog,
    reports.image_search,
    reports.collection_missing_caption,
    marts.collection_duplicates,
]


def test_reports_are_lazy_and_avoid_python_udfs_and_nested_loop_joins(
    strained, tmp_path
):
    # These dummy files are not valid Parquet, so any eager read would fail.
    for table in (CATALOG, METADATA, CAPTIONS, EXTENSION_HISTORY):
        (tmp_path / f"{table.name}.parquet").write_text("no Parquet")
    for view in build_report_views(Warehouse(strained, tmp_path)).values():
        assert "Scan parquet" in plan_of(view)
        assert not re.search(
            r"Cartesian|NestedLoop|Python|InArrow|InPandas|Window", plan_of(view)
        )


@pytest.mark.parametrize(
    "query",
    [
        marts.caption_count_by_type,
        duplicates.zone_overlap,
        duplicates.directory_rollup,
        sync.pending_moves,
    ],
)
def test_hash_queries_prune_preview_and_exif_columns(spark, sample, query):
    assert not re.search(r"ReadSchema: .*(preview|exif)", plan_of(query(spark, sample)))


@pytest.mark.parametrize("query", SELECTIVE_REPORTS)
def test_input_previews_are_scanned_once_without_shuffle_for_small_selections(
    spark, sample, query
):
    result_df = query(spark, sample)
    assert len(re.findall(r"ReadSchema: .*preview:binary", plan_of(result_df))) == 1
    assert not get_hash_shuffles(result_df)


@pytest.mark.parametrize("query", SELECTIVE_REPORTS)
def test_input_preview_scans_use_bloom_filter_for_large_selections(
    strained, sample, query
):
    with configured(
        strained,
        {
            "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
        },
    ):
        nodes = plan_of(query(strained, sample)).split("\n\n")
    filters = [
        node
        for scan, node in zip(nodes, nodes[1:])
        if re.search("ReadSchema: .*preview:binary", scan)
    ]
    assert filters and all("might_contain" in node for node in filters)


@pytest.mark.parametrize("query", [reports.collection_images, *SELECTIVE_REPORTS])
def test_input_previews_are_shuffled_only_once_by_path(strained, sample, query):
    [keys] = [
        keys
        for keys, columns in get_hash_shuffles(query(strained, sample))
        if "preview#" in columns
    ]
    assert keys.startswith(("abs_filename", "preview_id"))


def test_bucketed_tables_avoid_shuffling_previews(strained, awkward, tmp_path):
    state = Warehouse(strained, awkward).branch(tmp_path)
    for num_buckets in (2, 4):
        bucketed_tables = publish_bucketed(state, "bucketed_", num_buckets)
    gallery_df = collection_images(
        bucketed_tables[CATALOG], bucketed_tables[METADATA], state[CAPTIONS]
    )
    assert not [
        columns
        for _, columns in get_hash_shuffles(gallery_df)
        if "preview#" in columns or "rel_filename#" in columns
    ]
    assert_matches_sql(gallery_df, awkward, reports.COLLECTION_IMAGES_SQL)


@pytest.mark.parametrize(
    "query", [sync.change_summary, quality.audit_log_drift, history.catalog_as_of]
)
def test_multi_table_comparisons_use_one_shuffle(strained, sample, query):
    assert len(get_hash_shuffles(query(strained, sample))) == 1


@pytest.mark.parametrize(
    ("operator", "tables"),
    [
        (caption_backlog, [METADATA, CAPTIONS]),
        (recaption_backlog, [METADATA, CAPTIONS, CONF_SELECTION]),
        (lost_content, [DELETED_LOG, METADATA, CAPTIONS]),
    ],
)
def test_partial_aggregation_precedes_every_shuffle_by_content_hash(
    strained, sample, operator, tables
):
    nodes = plan_of(operator(*inputs.read(strained, sample, *tables))).split("\n\n")
    shuffle_inputs = [
        upstream
        for upstream, node in zip(nodes, nodes[1:])
        if "hashpartitioning(hash#" in node
    ]
    assert shuffle_inputs and all(
        "Aggregate" in shuffle_input for shuffle_input in shuffle_inputs
    )


def test_filters_are_pushed_down_to_scan(spark, sample):
    assert "EqualTo(type,collection)" in plan_of(
        reports.collection_videos(spark, sample)
    )
    pushed_filters = re.findall(
        r"PushedFilters: .*", plan_of(inputs.read_latest_media(spark, sample))
    )
    assert (
        sum(
            "EqualTo(snapshot_time" in line and "Not(EqualTo(size,0))" in line
            for line in pushed_filters
        )
        == 3
    )


def test_gallery_parses_exif_once_and_only_when_selected(spark, sample):
    gallery_df = reports.collection_images(spark, sample)
    assert plan_of(gallery_df).count("from_json") == 1
    assert "exif" not in plan_of(gallery_df.select("abs_filename", "latest_caption"))
