"""Read the crawler's listing files, stored in one directory per zone."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    get,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pixledger.functions.structs import expand_struct, let
from pixledger.schemas import LISTINGS, Table
from pixledger.sources.csv_records import read_records, parse_record_fields
from pixledger.sources.filesystem import literal

# Options for writing listings. RFC 4180 quoting preserves any path, including line breaks and surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

FORMATS = ("csv", "json", "orc", "parquet")

_PERMISSIVE_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "raw_record",
    "timeZone": "UTC",
}


def read_listing(
    spark: SparkSession, directory: str, file_format: str, zone: str
) -> DataFrame:
    """Read one row per listing record, adding `type`, `source_file` and `malformed` to the listing schema.

    A field that is missing or cannot be cast becomes null and marks the record as malformed. Other fields keep their
    values, and `raw_record` holds the unparsed text. Spark parses only the JSON fields that a query references, so
    select all columns or materialize the result before relying on `raw_record`.

    Large files are read in parallel in every format, unless they use whole-file compression.
    """
    if file_format not in FORMATS or zone not in LISTINGS:
        raise ValueError(
            f"expected a format of {FORMATS} and a zone of {tuple(LISTINGS)}"
        )
    table = LISTINGS[zone]
    if file_format == "csv":
        parsed = let(
            parse_record_fields(col("record")),
            lambda fields: _cast_fields(fields, table),
        )
        records_df = _drop_headers(
            read_records(spark, directory).select(expand_struct(parsed), "source_file"),
            table.columns,
        )
    else:
        schema = StructType([*table.schema, StructField("raw_record", StringType())])
        records_df = (
            spark.read.format(file_format)
            .schema(schema)
            .options(**_PERMISSIVE_READ_OPTIONS)
            .load(literal(directory))
        )
        records_df = records_df.withColumn("source_file", col("_metadata.file_path"))
    is_malformed = reduce(or_, map(isnull, table.required), isnotnull("raw_record"))
    return records_df.select(
        lit(zone).alias("type"), "*", is_malformed.alias("malformed")
    )


def _cast_fields(fields: Column, table: Table) -> Column:
    """Cast CSV fields to a struct of the table's types, setting `raw_record` if they do not match the schema."""

    def cast_field(text: Column, data_type: DataType) -> Column:
        if isinstance(data_type, TimestampType):
            # A plain cast would interpret timestamps without a time zone in the session time zone.
            return from_csv(text, "time timestamp", {"timeZone": "UTC"})["time"]
        return text.try_cast(data_type)

    def with_raw_record(values: Column) -> Column:
        is_malformed = reduce(
            or_,
            (values[name].isNull() for name in table.columns),
            size(fields) > len(table.columns),
        )
        return values.withField("raw_record", when(is_malformed, col("record")))

    values = (
        cast_field(get(fields, index), field.dataType).alias(field.name)
        for index, field in enumerate(table.schema)
    )
    return let(struct(*values), with_raw_record)


def _drop_headers(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop header rows. A reordered header raises an error, which catches a crawler swapping the integer columns."""
    header_names = split(regexp_replace("raw_record", r'[\s"\ufeff]', ""), ",")
    header_error = raise_error(
        concat(
            lit("CSV header does not conform to the listing schema in "), "source_file"
        )
    )
    is_record = when(header_names == lit(columns), False).when(
        sort_array(header_names) == lit(sorted(columns)), header_error
    )
    return records_df.filter(is_record.otherwise(True))
