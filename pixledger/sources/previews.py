"""Content-addressed preview store: previews are deduplicated by digest and stored separately from table rows.

Previews are immutable and account for nearly all of a warehouse's size. Tables therefore hold only references, so
deleting or updating rows never rewrites a preview. The store is append-only and needs no transactions: previews
orphaned by an interrupted job are unreferenced, and the next purge removes them.

The store is bucketed by digest. A fetch shuffles the requested digests to the buckets instead of shuffling the stored
previews, so shuffle volume scales with the result size, however many previews are requested. Buckets that contain no
requested digest are pruned.

Previews in an externally supplied source table stay inline until `store_previews` migrates them, and are looked up by
path. Spark broadcasts small sets of paths and uses a runtime filter for larger ones, but above roughly ten million
paths it shuffles those previews.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from pixledger.functions.previews import preview_id
from pixledger.operators.skew import salted_join
from pixledger.schemas import PREVIEWS
from pixledger.sources import filesystem
from pixledger.sources.folders import TableDirectory
from pixledger.sources.scratch import materialize
from pixledger.sources.tables import empty_table

_ID_COLUMN = "preview_id"


def _build_bucket_glob(ids_df: DataFrame, num_buckets: int) -> str:
    """Build a glob for the bucket files that can contain the given IDs.

    Relies on Spark including the bucket ID in each file name. Collects at most `num_buckets` rows.
    """
    bucket_ids = [
        f"{bucket_id:05d}"
        for (bucket_id,) in ids_df.select(pmod(F.hash(_ID_COLUMN), lit(num_buckets)))
        .distinct()
        .collect()
    ]
    return (
        "*" if len(bucket_ids) == num_buckets else "*_{" + ",".join(bucket_ids) + "}.*"
    )


class PreviewStore:
    """Previews held in the store's bucketed directories and in source tables that are still referenced."""

    def __init__(
        self,
        spark: SparkSession,
        folders: Sequence[TableDirectory],
        bucket_globs: Mapping[int, str] | None = None,
    ) -> None:
        """`bucket_globs` optionally maps a directory's bucket count to a glob restricting which files are read."""
        self.spark = spark
        self._opened = bucket_globs or {}
        self.given = [directory for directory in folders if not directory.buckets]
        self.bucketed = [directory for directory in folders if directory.buckets]

    def fetch(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and resolve its preview references to bytes. Requires an `abs_filename` column."""
        materialized_df = materialize(df, "chosen-files")
        ids_df = (
            materialized_df.filter(col("preview.source").isNull())
            .select(col("preview.id").alias(_ID_COLUMN))
            .dropna()
        )
        bucket_globs = {
            num_buckets: _build_bucket_glob(ids_df, num_buckets)
            for num_buckets in {directory.buckets for directory in self.bucketed}
        }
        return PreviewStore(
            self.spark, self.given + self.bucketed, bucket_globs
        ).attach(materialized_df)

    def attach(self, df: DataFrame) -> DataFrame:
        """Lazy variant of `fetch` for stored rows and views. Scans `df` several times and reads all buckets."""
        reference = col("preview")
        keyed_df = df.withColumn(_ID_COLUMN, reference["id"])
        dfs = [
            df.filter(reference.isNull()).withColumn(
                "preview", lit(None).cast("binary")
            )
        ]
        for directory in self.given:
            table_name = posixpath.basename(directory.path).removesuffix(".parquet")
            dfs.append(
                keyed_df.filter(reference["source"] == table_name)
                .drop("preview")
                .join(self._read_given(directory), _ID_COLUMN)
            )
        if self.bucketed:
            store_refs_df = keyed_df.filter(
                reference.isNotNull() & reference["source"].isNull()
            ).drop("preview")
            # Placeholder previews are hot keys: read each once, then replicate it to the tasks that hold its files.
            dfs.append(
                salted_join(
                    store_refs_df,
                    self.stored(store_refs_df),
                    [_ID_COLUMN],
                    "left",
                    spread_by=["abs_filename"],
                )
            )
        return reduce(DataFrame.union, (part_df.select(df.columns) for part_df in dfs))

    def stored(
        self, ids_df: DataFrame | None = None, how: str = "left_semi"
    ) -> DataFrame:
        """Return stored (preview_id, preview) rows, optionally filtered to `ids_df` ('left_anti' excludes them)."""
        dfs = [empty_table(self.spark, PREVIEWS)]
        for directory in self.bucketed:
            previews_df = self._read(directory)
            if ids_df is not None:
                # A shuffle hash join streams the previews, whereas a sort-merge join would have to sort them.
                distinct_ids_df = (
                    ids_df.select(_ID_COLUMN)
                    .distinct()
                    .repartition(directory.buckets, _ID_COLUMN)
                    .hint("shuffle_hash")
                )
                previews_df = previews_df.join(distinct_ids_df, _ID_COLUMN, how)
            dfs.append(previews_df)
        return reduce(DataFrame.union, dfs)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return (preview_id, preview) for each distinct inline preview in `df` that is not yet stored."""
        incoming_df = df.filter(col("preview").isNotNull()).select(
            preview_id().alias(_ID_COLUMN), "preview"
        )
        new_df = incoming_df.dropDuplicates([_ID_COLUMN])
        for directory in self.bucketed:
            new_df = new_df.join(
                self._read(directory).select(_ID_COLUMN), _ID_COLUMN, "left_anti"
            )
        return new_df

    def new_folder(self, path: str) -> TableDirectory:
        """Create an empty directory with one bucket per shuffle partition, since that setting is tuned to the data."""
        filesystem.make_directory(self.spark, path)
        config_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return TableDirectory(
            path, buckets=min(int(self.spark.conf.get(key)) for key in config_keys)
        )

    def write(self, previews_df: DataFrame, directory: TableDirectory) -> None:
        """Append (preview_id, preview) rows to a bucketed directory, writing at most one file per bucket."""
        with self._declared(directory) as table_name:
            previews_df.repartition(directory.buckets, _ID_COLUMN).write.insertInto(
                table_name
            )

    def _read_given(self, directory: TableDirectory) -> DataFrame:
        reader = self.spark.read.schema("abs_filename string, preview binary")
        return reader.parquet(filesystem.literal(directory.path)).select(
            col("abs_filename").alias(_ID_COLUMN), "preview"
        )

    def _read(self, directory: TableDirectory) -> DataFrame:
        with self._declared(directory) as table_name:
            return self.spark.read.option(
                "pathGlobFilter", self._opened.get(directory.buckets, "*")
            ).table(table_name)

    @contextmanager
    def _declared(self, directory: TableDirectory) -> Iterator[str]:
        """Temporarily register the directory as an external table, as Spark gets bucket specs only from the catalog."""
        table_name = f"pixledger_previews_{uuid.uuid4().hex}"
        location = (
            filesystem.literal(directory.path).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_ID_COLUMN} string, preview binary) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({_ID_COLUMN}) INTO {directory.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
