"""Shared query inputs: table readers, and the scratch warehouses and default run time used for dry runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pixledger.functions.messages import CAPTION_SERVICE, METADATA_SERVICE
from pixledger.operators.contents import join_catalog_metadata
from pixledger.operators.history import union_audit_logs
from pixledger.operators.listings import filter_media, get_latest_snapshot
from pixledger.plans.ingest import read_listings
from pixledger.schemas import (
    CATALOG,
    DELETED_LOG,
    LOG,
    METADATA,
    SERVICE_REPLIES,
    Table,
)
from pixledger.sources.scratch import new_scratch_path
from pixledger.sources.services import Service, recorded_service
from pixledger.sources.warehouse import Warehouse

# Dry runs default to a fixed timestamp so that their results are comparable.
RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)


def read(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read tables from the same warehouse version, with preview references instead of preview bytes."""
    warehouse = Warehouse(spark, location)
    return [warehouse.light(table) for table in tables]


def apply_and_fetch_previews(
    spark: SparkSession,
    location: str,
    transform: Callable[..., DataFrame],
    *tables: Table,
) -> DataFrame:
    """Apply a transform to tables read with preview references, then fetch previews for the resulting rows."""
    warehouse = Warehouse(spark, location)
    return warehouse.previews.fetch(transform(*map(warehouse.light, tables)))


def build_replay_services(warehouse: Warehouse) -> list[Service]:
    """Build metadata and caption services that replay the recorded replies."""
    return [
        recorded_service(warehouse[SERVICE_REPLIES], name)
        for name in (METADATA_SERVICE, CAPTION_SERVICE)
    ]


def listing(spark: SparkSession, location: str) -> DataFrame:
    """Read the listing rows of all three zones."""
    return read_listings(Warehouse(spark, location))


def read_latest_media(spark: SparkSession, location: str) -> DataFrame:
    """Read the media rows of the latest snapshot."""
    return filter_media(get_latest_snapshot(listing(spark, location)))


def read_contents(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalogued files with their content hashes."""
    return join_catalog_metadata(*read(spark, location, CATALOG, METADATA))


def stays(spark: SparkSession, location: str) -> DataFrame:
    """Return the union of the live and deleted audit logs."""
    return union_audit_logs(*read(spark, location, LOG, DELETED_LOG))


def create_scratch_branch(spark: SparkSession, location: str) -> Warehouse:
    """Create a scratch branch of the warehouse that a job can modify without affecting the original."""
    return Warehouse(spark, location).branch(new_scratch_path(spark, "branch"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse for a job's output."""
    return Warehouse(spark, new_scratch_path(spark, "tables"), create=True)
