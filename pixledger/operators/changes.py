"""Signed change records: rows deleted by a commit have sign -1, and rows inserted by it have sign 1.

A file change denormalizes the catalog, metadata and log columns for its path, so consumers of the change feed do not
need those tables. An update is a delete plus an insert. A caption change has no path, and its sign counts identical
captions. Signs can be summed in any order, and summing all changes so far gives the current state.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from pixledger.operators.lookups import can_broadcast
from pixledger.operators.marts import has_exif
from pixledger.operators.skew import salted_join
from pixledger.schemas import CAPTIONS

_union_all = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` over otherwise identical rows, dropping those that net to 0."""
    value_cols = changes.drop("sign").columns
    return (
        changes.groupBy(*value_cols)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )


def build_signed_facts(
    catalog: DataFrame, metadata: DataFrame, log: DataFrame, sign: int
) -> DataFrame:
    """Union the three tables' file attributes, one signed row per input row, for `compute_file_changes`."""
    path_col = "abs_filename"
    facts = [
        catalog.select(path_col, "type", "size", "relative_path"),
        metadata.select(path_col, "hash", "preview", has_exif().alias("has_exif")),
        log.select(path_col, col("hash").alias("logged_hash"), "metadata_add_ts"),
    ]
    return _union_all(facts).withColumn("sign", lit(sign))


def aggregate_file_facts(facts: DataFrame) -> DataFrame:
    """Merge the output of `build_signed_facts` into one row per path and sign."""
    agg_exprs = [
        F.max(column).alias(column)
        for column in facts.drop("abs_filename", "sign").columns
    ]
    return (
        facts.repartition("abs_filename")
        .groupBy("abs_filename", "sign")
        .agg(*agg_exprs)
    )


def compute_file_changes(
    facts: Sequence[DataFrame], affected_paths: DataFrame | None = None
) -> DataFrame:
    """Compute file changes from the before and after outputs of `build_signed_facts`.

    If only `affected_paths` can have changed, pass them to avoid shuffling any other rows.
    """
    all_facts = _union_all(facts)
    if affected_paths is not None:
        all_facts = all_facts.join(
            affected_paths.select("abs_filename"), "abs_filename", "left_semi"
        )
    # Both aggregations group by the path, so they share one shuffle.
    return consolidate_changes(aggregate_file_facts(all_facts))


def compute_caption_changes(
    added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute the net changes from added and, optionally, removed caption rows."""
    signed_dfs = [(added, 1)] if removed is None else [(added, 1), (removed, -1)]
    return consolidate_changes(
        _union_all(
            [
                df.select(*CAPTIONS.columns, lit(sign).alias("sign"))
                for df, sign in signed_dfs
            ]
        )
    )


def find_missing_changes(current: DataFrame, published: DataFrame) -> DataFrame:
    """Return the changes needed to reconcile the `published` changes with the `current` rows. Columns must match."""
    return consolidate_changes(
        current.unionByName(published.withColumn("sign", -col("sign")))
    )


def summarize_file_changes(changes: DataFrame) -> DataFrame:
    """Return the old and new values for each path whose zone, size or hash differs after consecutive changes.

    `action` is 'added' or 'removed' if the path entered or left the catalog, and 'changed' otherwise. Files with no
    net change, such as those added and then removed, are omitted.
    """
    tracked_cols = "type", "size", "hash"
    is_file_change = (
        col("abs_filename").isNotNull() & coalesce("type", "hash").isNotNull()
    )
    net_changes = consolidate_changes(
        changes.filter(is_file_change)
        .select("abs_filename", *tracked_cols, "sign")
        .repartition("abs_filename")
    )
    sign_filters = {"old": col("sign") < 0, "new": col("sign") > 0}
    value_exprs = {
        f"{prefix}_{column}": when(condition, col(column))
        for prefix, condition in sign_filters.items()
        for column in tracked_cols
    }
    files = net_changes.groupBy("abs_filename").agg(
        *(F.max(expr).alias(name) for name, expr in value_exprs.items())
    )
    existed_before = col("old_type").isNotNull()
    exists_after = col("new_type").isNotNull()
    action = (
        when(exists_after & ~existed_before, "added")
        .when(existed_before & ~exists_after, "removed")
        .otherwise("changed")
    )
    return files.select("abs_filename", action.alias("action"), *value_exprs)


def filter_by_changed_hashes(
    rows: DataFrame, changes: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose hash appears in `changes`, or the remaining rows if `how` is 'left_anti'.

    The changed hashes are sized eagerly. A small set is broadcast to avoid a shuffle; otherwise a salted join handles skew.
    """
    hashes = changes.select("hash").distinct()
    if not rows.isEmpty() and can_broadcast(hashes):
        return rows.join(broadcast(hashes), "hash", how)
    return salted_join(rows, hashes, ["hash"], how, spread_by=rows.columns)


def replace_contents(
    stored: DataFrame, rows: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return `stored` with all rows whose hash appears in `changes` replaced by `rows`."""
    return filter_by_changed_hashes(stored, changes, "left_anti").unionByName(rows)
