"""SQL interface to the warehouse: tables and reports exposed as temp views over a single version."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from pixledger import schemas
from pixledger.operators import cameras, reports
from pixledger.operators.captions import (
    current_caption_conf,
    current_selection,
    latest_caption,
)
from pixledger.operators.listings import (
    filter_media,
    deduplicate_listing,
    union_zone_listings,
)
from pixledger.sources.warehouse import Warehouse


def build_report_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the nine reports keyed by view name. Each is evaluated lazily, when it is queried."""
    catalog = warehouse[schemas.CATALOG]
    metadata = warehouse.light(schemas.METADATA)
    captions = warehouse[schemas.CAPTIONS]
    attach_previews = warehouse.previews.attach
    return {
        "camera_stats": cameras.camera_stats(metadata),
        "collection_camera_stats": cameras.collection_camera_stats(catalog, metadata),
        "directories_by_count": reports.directories_by_count(catalog),
        "collection_images": reports.collection_images(
            catalog, warehouse[schemas.METADATA], captions
        ),
        "image_search": attach_previews(
            reports.image_search(catalog, metadata, captions)
        ),
        "collection_missing_caption": attach_previews(
            reports.collection_missing_caption(catalog, metadata, captions)
        ),
        "collection_no_preview": reports.collection_no_preview(catalog, metadata),
        "collection_videos": reports.collection_videos(catalog),
        "unexpected_file_types": reports.unexpected_file_types(
            warehouse[schemas.EXTENSION_HISTORY], catalog
        ),
    }


def _build_helper_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    selection = warehouse[schemas.CONF_SELECTION]
    listing = union_zone_listings(
        **{zone: warehouse[table] for zone, table in schemas.LISTINGS.items()}
    )
    return {
        "latest_caption": latest_caption(warehouse[schemas.CAPTIONS]),
        "current_selection": current_selection(selection),
        "current_caption_conf": current_caption_conf(
            warehouse[schemas.CAPTION_CONF], selection
        ),
        "media_listing": deduplicate_listing(filter_media(listing)),
    }


def publish_views(warehouse: Warehouse) -> list[str]:
    """Register all tables, helper views and reports as temp views, and return the report names.

    History tables also expose their `run_date` partition column; filtering on it enables partition pruning.
    """
    tables = {table.name: warehouse.partitioned(table) for table in schemas.ALL_TABLES}
    report_views = build_report_views(warehouse)
    for name, df in (tables | _build_helper_views(warehouse) | report_views).items():
        df.createOrReplaceTempView(name)
    return list(report_views)


def run_sql(
    warehouse: Warehouse, sql: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Run SQL against the published views. Values for `:name` or `?` placeholders are bound, never interpolated."""
    publish_views(warehouse)
    return warehouse.spark.sql(
        sql,
        args=dict(parameters) if isinstance(parameters, Mapping) else list(parameters),
    )
