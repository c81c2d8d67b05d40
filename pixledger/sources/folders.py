"""Read and append to the Parquet directories that store table data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from pixledger.schemas import Table
from pixledger.sources.filesystem import exists, literal
from pixledger.sources.tables import read_directories

# As fast as the default codec, which cannot compress hexadecimal hashes.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_APPEND_COLUMN = "append"


@dataclass(frozen=True)
class TableDirectory:
    """A data directory and the appends in it that are visible to readers.

    Directories written by jobs are partitioned by `append=<n>`, then by the table's partition column. The first
    `appends` partitions are visible, except the `skipped` ones orphaned by interrupted jobs. If `appends` is None, all
    files are visible. `buckets` is set for preview store directories.
    """

    path: str
    appends: int | None = None
    skipped: tuple[int, ...] = ()
    buckets: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the visible rows, with the table's columns followed by its partition column, if any."""
        if self.appends is None:
            return with_partition_column(
                read_directories(spark, [self.path], table), table
            )
        partition_fields = (
            [StructField(table.partition.name, table.partition.kind)]
            if table.partition
            else []
        )
        schema = StructType(
            [
                *table.schema,
                StructField(_APPEND_COLUMN, IntegerType()),
                *partition_fields,
            ]
        )
        is_visible = col(_APPEND_COLUMN) < self.appends
        if self.skipped:
            is_visible &= ~col(_APPEND_COLUMN).isin(*self.skipped)
        return (
            spark.read.schema(schema)
            .parquet(literal(self.path))
            .filter(is_visible)
            .drop(_APPEND_COLUMN)
        )

    def append(self, df: DataFrame, table: Table) -> TableDirectory:
        """Write `df` to the next unused append partition and return a TableDirectory that includes it."""
        append_id = self.appends
        while exists(
            df.sparkSession, path := f"{self.path}/{_APPEND_COLUMN}={append_id}"
        ):
            append_id += 1
        partition_columns = [table.partition.name] if table.partition else []
        with_partition_column(df, table).write.options(**COMPRESSION_OPTIONS).parquet(
            path, partitionBy=partition_columns
        )
        return replace(
            self,
            appends=append_id + 1,
            skipped=(*self.skipped, *range(self.appends, append_id)),
        )


def with_partition_column(df: DataFrame, table: Table) -> DataFrame:
    """Add the table's partition column, if it has one."""
    return (
        df.withColumn(table.partition.name, expr(table.partition.formula))
        if table.partition
        else df
    )
