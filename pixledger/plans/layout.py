"""Occasional compaction and bucketing jobs that reduce scans and shuffles in frequent jobs and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pixledger.schemas import CATALOG, LOG, METADATA, Table
from pixledger.sources.warehouse import Warehouse, replace_table


def compact_table(state: Warehouse, table: Table) -> None:
    """Compact a table and its appends into one directory sorted by key, so that key lookups skip most files."""
    sort_columns = table.key or table.columns[:1]
    state.commit(replace_table(table, state.light(table).orderBy(*sort_columns)))


def publish_bucketed(
    state: Warehouse, prefix: str, num_buckets: int
) -> dict[Table, DataFrame]:
    """Publish identically bucketed and sorted copies of the path-keyed tables to the Spark catalog, and return them.

    Nearly every report joins these tables by path. Bucketing avoids the shuffle in that join, which pays off when one
    version is queried many times. Each call writes to a new directory and repoints the table names to it.
    """
    output_dir = f"{state.location}/bucketed/{uuid.uuid4().hex}"
    bucketed_tables = {}
    for table in (CATALOG, METADATA, LOG):
        name = prefix + table.name
        # Replacing a managed table would delete its files.
        if (
            state.spark.catalog.tableExists(name)
            and state.spark.catalog.getTable(name).tableType != "EXTERNAL"
        ):
            raise ValueError(f"{name} exists and is not an external table")
        writer = (
            state[table]
            .repartition(num_buckets, *table.key)
            .write.bucketBy(num_buckets, *table.key)
            .sortBy(*table.key)
        )
        writer.saveAsTable(
            name, format="parquet", mode="overwrite", path=f"{output_dir}/{table.name}"
        )
        bucketed_tables[table] = state.spark.table(name)
    return bucketed_tables
