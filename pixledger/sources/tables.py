"""Helpers for building DataFrames that match a declared table schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pixledger.schemas import Table
from pixledger.sources.filesystem import literal


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema that the optimizer can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in table.schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def read_directories(
    spark: SparkSession, paths: Sequence[str], table: Table
) -> DataFrame:
    """Read Parquet directories with the table's schema and column order. The result is empty if there are no paths."""
    if not paths:
        return empty_table(spark, table)
    df = spark.read.schema(table.schema).parquet(*map(literal, paths))
    return df if df.columns == table.columns else df.select(table.columns)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in table.schema
        ]
    )


def pad_missing_columns(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to the table's schema, filling missing columns with nulls."""
    return conform_to_schema(
        empty_table(df.sparkSession, table).unionByName(df, allowMissingColumns=True),
        table,
    )


def single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals. Unlike `createDataFrame`, this does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        *(lit(value).alias(name) for name, value in values.items())
    )
