"""Skew-resistant joins and per-key aggregations, for data where one key holds a large share of the rows.

One placeholder image can make up a third of a library, so a plain join of files to any table keyed by hash produces a
straggler task. Adaptive query execution does not help when the other side is an aggregate, as it nearly always is here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pixledger.functions.structs import let
from pixledger.sources.scratch import materialize

SLICE = "_slice"
BUCKETS = 2**16
MIN_SLICE_ROWS = 25_000


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the `columns` of each key's maximum row, comparing by those columns in order, plus any `extra_aggs`.

    Unlike a ranking window, this allows partial aggregation, so each task shuffles only one row per key.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("_best"), *extra_aggs
    )
    return aggregated.select(*keys, "_best.*", *aggregated.columns[len(keys) + 1 :])


def compute_salt_count(
    df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int | None = None,
    stored: bool = False,
) -> Column:
    """Return the number of salt values a row's key needs, based on its frequency in `df`. Nearly all keys need 1.

    Keys are counted in `BUCKETS` hash buckets, so the shuffle is tiny and tasks receive at most that many integers,
    regardless of input size. Each salt value covers about `rows_per_salt` rows (default `MIN_SLICE_ROWS`), but at least
    four times the average bucket size, so only hot keys are split. The result can be used on any table whose keys have
    the same names and types. If `stored` is true, the counts are materialized now rather than recomputed by each job.
    """
    min_rows = rows_per_salt or MIN_SLICE_ROWS
    bucket = pmod(F.hash(*keys), lit(BUCKETS))
    bucket_counts = map_from_entries(
        collect_list(when(col("count") > min_rows, struct("bucket", "count")))
    )
    target_rows = col("size")

    def to_salt_count_array(hot_buckets: Column) -> Column:
        bucket_ids = sequence(lit(0), array_max(map_keys(hot_buckets)))
        return transform(
            bucket_ids,
            lambda bucket_id: ceil(hot_buckets[bucket_id] / target_rows).cast("int"),
        )

    salt_counts = (
        df.groupBy(bucket.alias("bucket"))
        .count()
        .agg(
            bucket_counts.alias("counts"),
            greatest(lit(min_rows), F.sum("count") * 4 / BUCKETS).alias("size"),
        )
        .select(
            let(
                map_filter("counts", lambda _, count: count > target_rows),
                to_salt_count_array,
            ).alias("slices")
        )
    )
    if stored:
        salt_counts = materialize(salt_counts, "slices")
    return coalesce(get(salt_counts.scalar(), bucket), lit(1))


def salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, slices: Column, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column `SLICE` to both sides of a join, given each key's salt count in `slices`.

    Rows with a hot key are salted by a hash of `spread_by`, which is deterministic across task retries,
    and the key's lookup rows are replicated for each salt value. All other keys get salt 0.
    """
    return (
        rows.withColumn(SLICE, pmod(xxhash64(*spread_by), slices).cast("int")),
        lookup.withColumn(SLICE, explode(sequence(lit(0), slices - 1))),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Return the same result as `rows.join(lookup, keys, how)`, salting the hot keys of `rows` across many tasks.

    If `rows` is expensive to compute twice, pass `slices` from `compute_salt_count` on a cheaper table with the same
    hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat unmatched lookup rows once per slice"
        )
    rows, lookup = salt_hot_keys(
        rows,
        lookup,
        compute_salt_count(rows, keys) if slices is None else slices,
        spread_by,
    )
    return rows.join(lookup, [*keys, SLICE], how).drop(SLICE)
