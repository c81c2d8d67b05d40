"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes, which is why Spark's built-in reader uses a single
task for such a file. This module scans each split under both possible start states and records the end state for each.
A prefix scan over these small per-split summaries then resolves the actual start states.

This amounts to a quote parity scan, except that quotes in the middle of an unquoted field are ignored. One malformed
record therefore does not invert the quote state for the rest of the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from pixledger.sources.filesystem import literal
from pixledger.sources.scratch import materialize

# RFC 4180: a quoted field, excluding its closing quote. Embedded quotes are escaped by doubling.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'

_SPLIT_KEY = ["source_file", "split"]
# Possible start states of a line, split or file, mapped to whether the state is inside quotes.
_START_QUOTE_STATES = {"outside": False, "inside": True}


def read_records(spark: SparkSession, directory: str) -> DataFrame:
    """Return (source_file, record) for each CSV record in a directory, including headers, without line endings.

    CRLF endings are detected from each file's first line. Empty lines are skipped. If a quote is still open at the end
    of a file, each line from that quote onward becomes a record. Lines are materialized to scratch storage first.
    """
    lines_df = materialize(_read_lines_with_quote_state(spark, directory), "csv-lines")
    resolved_df = lines_df.join(
        materialize(_resolve_split_start_states(lines_df), "csv-splits"), _SPLIT_KEY
    )

    starts_in_quotes = _select_by_start_state("before")
    ends_in_quotes = _select_by_start_state("after")
    record_number = (
        col("earlier_records")
        + _select_by_start_state("ends")
        + ends_in_quotes.cast("int")
    )
    resolved_df = resolved_df.withColumns(
        {
            "number": record_number,
            "alone": ~(starts_in_quotes | ends_in_quotes)
            | (record_number > col("records")),
        }
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "value")))
    multiline_df = resolved_df.filter(~col("alone")).groupBy(
        "source_file", "crlf", "number"
    )
    multiline_df = multiline_df.agg(
        array_join(sorted_lines["value"], "\n").alias("value")
    ).drop("number")

    value = col("value")
    has_cr_ending = value.endswith('"\r') | (col("crlf") & value.endswith("\r"))
    record = (
        when(has_cr_ending, left(value, length(value) - 1))
        .otherwise(value)
        .alias("record")
    )
    records_df = (
        resolved_df.filter("alone").select(multiline_df.columns).union(multiline_df)
    )
    return records_df.select("source_file", record).filter(col("record") != "")


def parse_record_fields(record: Column) -> Column:
    """Split a record into untrimmed field values. A quoted field that does not end with its closing quote is null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(~field.startswith('"'), field).when(
            field.rlike(rf'\A{_OPEN_QUOTED_FIELD_PATTERN}"\z'), unescaped
        )

    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f'({_OPEN_QUOTED_FIELD_PATTERN}"|[^,]*+),'), 1
    )
    return transform(fields, unquote)


def _read_lines_with_quote_state(spark: SparkSession, directory: str) -> DataFrame:
    """Read lines with their `before` and `after` quote state and running count of record `ends`, per split start state."""
    lines_df = spark.read.text(literal(directory), lineSep="\n").select(
        col("_metadata.file_path").alias("source_file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
        col("value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("after_outside"),
        concat(lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN).alias("after_inside"),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line")
    state_columns = {}
    for start, in_quotes in _START_QUOTE_STATES.items():
        state_columns[f"before_{start}"] = lag(
            f"after_{start}", default=in_quotes
        ).over(split_window)
        state_columns[f"ends_{start}"] = count_if(~col(f"after_{start}")).over(
            _cumulative_window(split_window)
        )
    return _compose_state_transitions(lines_df, split_window).withColumns(state_columns)


def _resolve_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute `starts_inside` and `earlier_records` per split, with the file's total `records` and line ending."""
    ends_in_cr = col("value").endswith("\r") & ~col("after_outside")
    end_state_columns = [
        f"{name}_{start}" for name in ("after", "ends") for start in _START_QUOTE_STATES
    ]
    splits_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        min_by(ends_in_cr, "line").alias("crlf"),
        *(max_by(name, "line").alias(name) for name in end_state_columns),
    )
    file_window = Window.partitionBy("source_file").orderBy("split")
    splits_df = _compose_state_transitions(splits_df, file_window).withColumn(
        "starts_inside", lag("after_outside", default=False).over(file_window)
    )
    record_count = _select_by_start_state("ends")
    return splits_df.select(
        *_SPLIT_KEY,
        "starts_inside",
        (F.sum(record_count).over(file_window) - record_count).alias("earlier_records"),
        F.sum(record_count).over(Window.partitionBy("source_file")).alias("records"),
        first("crlf").over(file_window).alias("crlf"),
    )


def _compose_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Convert `after_<start>` from a per-row state transition to the cumulative transition up to that row.

    A transition preserves, flips or sets the state, so the result is the last state set with all later flips applied.
    """
    after_outside = col("after_outside")
    after_inside = col("after_inside")
    flip_parity = col("odd")
    last_set = last(
        when(after_outside == after_inside, after_outside != flip_parity),
        ignorenulls=True,
    ).over(_cumulative_window(window))
    return (
        transitions_df.withColumn(
            "odd",
            count_if(after_outside & ~after_inside).over(_cumulative_window(window)) % 2
            == 1,
        )
        .withColumns(
            {
                f"after_{start}": coalesce(last_set, lit(in_quotes)) != flip_parity
                for start, in_quotes in _START_QUOTE_STATES.items()
            }
        )
        .drop("odd")
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _select_by_start_state(prefix: str) -> Column:
    return when(col("starts_inside"), col(f"{prefix}_inside")).otherwise(
        col(f"{prefix}_outside")
    )
