"""A directory of Parquet tables with atomic multi-table commits.

Parquet cannot be updated in place, and a sync changes four tables at once. A job therefore writes new directories and
then publishes one small commit pointer listing the active ones. Spark lists their files as it does for any table.

    <location>/<table>.parquet                 externally supplied source table, partitioned or not (optional)
    <location>/data/<table>/<id>/append=<n>/   full table snapshot and each subsequent append; immutable
    <location>/data/previews/<id>/             previews referenced by the warehouse-managed tables
    <location>/inboxes/<table>/<id>/           files that running tasks append directly to a table
    <location>/versions/<n>.json               commit pointer, whose size does not grow with the number of runs
    <location>/feeds/<table>/<n>/              rows that version n published to streaming consumers

An interrupted job leaves only directories that no pointer references. Each location supports one writer at a time.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pixledger.functions.previews import (
    source_table_reference,
    has_inline_previews,
    preview_store_reference,
)
from pixledger.functions.times import from_micros, to_micros
from pixledger.schemas import PREVIEW_TABLES, PREVIEWS, Table
from pixledger.sources import filesystem
from pixledger.sources.folders import (
    COMPRESSION_OPTIONS,
    TableDirectory,
    with_partition_column,
)
from pixledger.sources.previews import PreviewStore
from pixledger.sources.tables import conform_to_schema, empty_table, read_directories


@dataclass(frozen=True)
class TableChange:
    """A write to one table within a commit. Create instances with the factory functions below.

    Previews can be references into the same warehouse or inline bytes, which are moved to its preview store. Rows with
    inline previews are evaluated twice, so they must be deterministic.
    """

    table: Table
    kind: Literal["append", "replace", "announce"]
    rows: DataFrame | None
    combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None


def append_rows(table: Table, rows: DataFrame) -> TableChange:
    """Append rows without reading the existing data."""
    return TableChange(table, "append", rows)


def replace_table(table: Table, rows: DataFrame) -> TableChange:
    """Overwrite the entire table."""
    return TableChange(table, "replace", rows)


def clear_table(table: Table) -> TableChange:
    """Truncate the table."""
    return TableChange(table, "replace", None)


def publish_rows(table: Table, rows: DataFrame) -> TableChange:
    """Publish rows to the table's feed for streaming consumers once the commit succeeds."""
    return TableChange(table, "announce", rows)


def combine_rows(
    table: Table, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
) -> TableChange:
    """Overwrite the table with `combine(existing, new)`. Both inputs hold preview references rather than bytes."""
    return TableChange(table, "replace", rows, combine)


def upsert_rows(table: Table, rows: DataFrame) -> TableChange:
    """Insert rows, replacing any existing rows with the same key."""
    keys_df = rows.select(*table.key)
    return combine_rows(
        table,
        rows,
        lambda existing_df, new_df: existing_df.join(
            keys_df, keys_df.columns, "left_anti"
        ).unionByName(new_df),
    )


def merge_rows(
    table: Table, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
) -> TableChange:
    """Merge rows into the table, using `combine` to reduce new and matching existing rows to one row per key."""
    keys_df = rows.select(*table.key).distinct()

    def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        candidates_df = existing_df.join(
            keys_df, keys_df.columns, "left_semi"
        ).unionByName(new_df)
        return existing_df.join(keys_df, keys_df.columns, "left_anti").unionByName(
            combine(candidates_df)
        )

    return combine_rows(table, rows, merge)


@dataclass(frozen=True)
class _CommitPointer:
    """Metadata for one warehouse version.

    `latest` holds each job's most recent run, `finished` the runs completed by this commit, and `origins` the
    locations and versions that this warehouse was branched from.
    """

    number: int
    base: str
    folders: dict[str, list[TableDirectory]] = field(default_factory=dict)
    latest: dict[str, int] = field(default_factory=dict)
    origins: dict[str, int] = field(default_factory=dict)
    finished: dict[str, int] = field(default_factory=dict)
    announced: dict[str, str] = field(default_factory=dict)
    batch: str | None = None

    @staticmethod
    def parse(text: str) -> _CommitPointer:
        fields = json.loads(text)
        for directories in fields["folders"].values():
            directories[:] = [
                TableDirectory(**directory | {"skipped": tuple(directory["skipped"])})
                for directory in directories
            ]
        return _CommitPointer(**fields)

    def next(
        self, runs: Mapping[str, datetime] | None = None, batch: str | None = None
    ) -> _CommitPointer:
        finished = {job: to_micros(run_ts) for job, run_ts in (runs or {}).items()}
        latest = self.latest | {
            job: max(micros, self.latest.get(job, micros))
            for job, micros in finished.items()
        }
        return _CommitPointer(
            self.number + 1,
            self.base,
            dict(self.folders),
            latest,
            self.origins,
            finished,
            {},
            batch,
        )


class Warehouse:
    """A versioned set of tables at one location. DataFrames stay pinned to the version they were read from."""

    def __init__(
        self, spark: SparkSession, location: str, *, create: bool = False
    ) -> None:
        """Open the latest version. With `create`, treat a missing location as an empty warehouse instead of raising."""
        self.spark = spark
        self.location = filesystem.qualify_path(spark, str(location))
        self._pointer = _CommitPointer(0, self.location)
        if latest_pointer_path := filesystem.get_last_glob_match(
            spark, f"{filesystem.literal(self.location)}/versions/*.json"
        ):
            self._pointer = _CommitPointer.parse(
                filesystem.read_text(spark, latest_pointer_path)
            )
        elif not create and not filesystem.exists(spark, self.location):
            raise FileNotFoundError(self.location)

    def __getitem__(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A table that was never written is empty."""
        source_dfs, managed_dfs = self._parts(table)
        if table.has_previews and managed_dfs:
            managed_dfs = [self.previews.attach(self._united(managed_dfs, table))]
        df = self._united(source_dfs + managed_dfs, table)
        return df.drop(table.partition.name) if table.partition else df

    def __contains__(self, table: Table) -> bool:
        """Return whether the table has ever been written, even if it is empty."""
        return table.name in self._pointer.folders or bool(self._folders(table))

    def light(self, table: Table) -> DataFrame:
        """Read a table with any previews as references instead of bytes. Use `previews.fetch` to resolve them."""
        if not table.has_previews:
            return self[table]
        source_dfs, managed_dfs = self._parts(table)
        source_ref_dfs = [
            df.withColumn("preview", source_table_reference(table.name))
            for df in source_dfs
        ]
        return self._united(source_ref_dfs + managed_dfs, table.light)

    def partitioned(self, table: Table) -> DataFrame:
        """Read a table including its partition column, if any. Filtering on that column enables partition pruning."""
        if not table.partition:
            return self[table]
        source_dfs, managed_dfs = self._parts(table)
        return self._united(source_dfs + managed_dfs, table)

    def announcements(self, table: Table, after: int) -> DataFrame:
        """Read the table's feed from version `after` (exclusive) through the current version."""
        self._release_feeds()
        feed_dirs = (
            self._feed_folder(table, version)
            for version in range(after + 1, self.version + 1)
        )
        return read_directories(
            self.spark,
            [
                feed_dir
                for feed_dir in feed_dirs
                if filesystem.exists(self.spark, feed_dir)
            ],
            table,
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._pointer.number

    @property
    def previews(self) -> PreviewStore:
        """A store covering every preview that the tables can reference."""
        source_dirs = [
            TableDirectory(self.given_path(table))
            for table in PREVIEW_TABLES
            if self.given_path(table) in self.folders(table)
        ]
        return PreviewStore(
            self.spark,
            list(
                dict.fromkeys(
                    source_dirs + self._pointer.folders.get(PREVIEWS.name, [])
                )
            ),
        )

    def given_path(self, table: Table) -> str:
        """Return the path where external programs write the source table."""
        return f"{self._pointer.base}/{table.name}.parquet"

    def feed_path(self, table: Table) -> str:
        """Return the root path of the table's feed, which holds published rows in one directory per commit."""
        return f"{self.location}/feeds/{table.name}"

    def folders(self, table: Table) -> list[str]:
        """Return the table's active directories: the source table, one per branch origin, and this location's own."""
        return [directory.path for directory in self._folders(table)]

    def has_run(self, job: str, run_ts: datetime) -> bool:
        """Return whether this run was committed. Runs older than the job's latest are looked up in earlier pointers."""
        run_micros = to_micros(run_ts)
        latest_micros = self._pointer.latest.get(job)
        if latest_micros is None or run_micros >= latest_micros:
            return run_micros == latest_micros
        for location, version in (
            self._pointer.origins | {self.location: self.version}
        ).items():
            reader = self.spark.read.schema("number long, finished map<string,long>")
            pointers_df = reader.json(filesystem.literal(f"{location}/versions"))
            if not pointers_df.filter(
                (col("number") <= version) & (col("finished")[job] == run_micros)
            ).isEmpty():
                return True
        return False

    def last_run(self, job: str) -> datetime | None:
        """Return the timestamp of the job's latest committed run, if any."""
        return (
            from_micros(self._pointer.latest[job])
            if job in self._pointer.latest
            else None
        )

    def branch(self, location: str) -> Warehouse:
        """Create a shallow clone by copying the pointer, so a dry run can modify tables without affecting these."""
        branch = Warehouse(self.spark, location, create=True)
        origins = self._pointer.origins | (
            {self.location: self.version} if self.version else {}
        )
        branch._publish(replace(self._pointer, announced={}, origins=origins))
        return branch

    def commit(
        self,
        *changes: TableChange,
        runs: Mapping[str, datetime] | None = None,
        batch: str | None = None,
        follow_up: Callable[[Warehouse], Iterable[TableChange]] = lambda after: (),
    ) -> None:
        """Write the changes concurrently, then commit them atomically along with the completed job `runs`.

        `follow_up` receives the staged warehouse and returns additional changes for the same commit. A commit with the
        same `batch` name as the previous one is treated as a streaming replay and skipped.
        """
        change_keys = [
            (change.table.name, change.kind == "announce") for change in changes
        ]
        if len(set(change_keys)) < len(change_keys):
            raise ValueError(f"a commit takes one change per table, got {change_keys}")
        self._release_feeds()
        if batch and batch == self._pointer.batch:
            return
        staged = copy.copy(self)
        staged._pointer = self._pointer.next(runs, batch)
        staged._stage(list(changes))
        staged._stage(list(follow_up(staged)))
        self._publish(staged._pointer)
        self._release_feeds()

    def inbox(self, table: Table) -> str:
        """Return a landing directory whose files are immediately visible in the table, until the table is cleared."""
        if not self._pointer.folders.get(table.name):
            filesystem.make_directory(
                self.spark,
                path := f"{self.location}/inboxes/{table.name}/{uuid.uuid4().hex}",
            )
            self._point(table, [TableDirectory(path)])
        return self.folders(table)[-1]

    def forget_given_previews(self) -> None:
        """Stop resolving previews from the source tables. Call this only once no row references them."""
        self._point(PREVIEWS, self.previews.bucketed)

    def _folders(self, table: Table) -> list[TableDirectory]:
        if table.name in self._pointer.folders:
            return list(self._pointer.folders[table.name])
        return (
            [TableDirectory(self.given_path(table))]
            if filesystem.exists(self.spark, self.given_path(table))
            else []
        )

    def _parts(self, table: Table) -> tuple[list[DataFrame], list[DataFrame]]:
        """Read the source directory (inline previews) and the warehouse-managed directories (preview references)."""
        directories = self._folders(table)
        source_path = self.given_path(table)
        return (
            [
                directory.read(self.spark, table)
                for directory in directories
                if directory.path == source_path
            ],
            [
                directory.read(self.spark, table.light)
                for directory in directories
                if directory.path != source_path
            ],
        )

    def _united(self, dfs: list[DataFrame], table: Table) -> DataFrame:
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else with_partition_column(empty_table(self.spark, table), table)
        )

    def _stage(self, changes: list[TableChange]) -> None:
        """Write the changes and record their directories in the uncommitted pointer."""
        preview_table_dfs = [
            change.rows
            for change in changes
            if change.table.has_previews and change.kind != "announce"
        ]
        if preview_table_dfs:
            store = self.previews
            self._pointer.folders[PREVIEWS.name] = store.given + store.bucketed
            if inline_preview_dfs := [
                df.select("preview")
                for df in preview_table_dfs
                if df is not None and has_inline_previews(df)
            ]:
                changes.append(
                    append_rows(
                        PREVIEWS,
                        store.missing(reduce(DataFrame.union, inline_preview_dfs)),
                    )
                )
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        for change, future in zip(changes, futures):
            if change.kind == "announce":
                self._pointer.announced[
                    self._feed_folder(change.table, self.version)
                ] = future.result()[0].path
            else:
                self._pointer.folders[change.table.name] = future.result()

    def _write(self, change: TableChange) -> list[TableDirectory]:
        """Write a change and return the table's resulting directories."""
        table, df = change.table, change.rows
        new_path = f"{self.location}/data/{table.name}/{uuid.uuid4().hex}"
        if df is None:
            return []
        if change.kind == "announce":
            conform_to_schema(df, table).write.options(**COMPRESSION_OPTIONS).parquet(
                new_path
            )
            return [TableDirectory(new_path)]

        retained_dirs = self._folders(table) if change.kind == "append" else []
        target_dir = (
            retained_dirs.pop()
            if retained_dirs
            and retained_dirs[-1].path.startswith(f"{self.location}/data/{table.name}/")
            else None
        )
        if table == PREVIEWS:
            store = self.previews
            store.write(df, target_dir := target_dir or store.new_folder(new_path))
            return [*retained_dirs, target_dir]
        if table.has_previews and has_inline_previews(df):
            df = df.withColumn("preview", preview_store_reference())
        if change.combine:
            df = change.combine(self.light(table), conform_to_schema(df, table.light))
        return [
            *retained_dirs,
            (target_dir or TableDirectory(new_path, appends=0)).append(
                conform_to_schema(df, table.light), table
            ),
        ]

    def _feed_folder(self, table: Table, version: int) -> str:
        return f"{self.feed_path(table)}/{version:012d}"

    def _point(self, table: Table, directories: list[TableDirectory]) -> None:
        self._release_feeds()
        self._publish(
            replace(
                self._pointer.next(),
                folders=self._pointer.folders | {table.name: directories},
            )
        )

    def _publish(self, pointer: _CommitPointer) -> None:
        path = f"{self.location}/versions/{pointer.number:012d}.json"
        filesystem.publish_bytes(self.spark, path, json.dumps(asdict(pointer)).encode())
        self._pointer = pointer

    def _release_feeds(self) -> None:
        """Move committed feed data from staging to the feed directories. If a job is interrupted, the next one does."""
        for feed_dir, staging_dir in self._pointer.announced.items():
            try:
                if filesystem.exists(self.spark, staging_dir):
                    filesystem.rename(self.spark, staging_dir, feed_dir)
            except FileExistsError:
                # A concurrent feed reader may already have moved the directory.
                if not filesystem.exists(self.spark, feed_dir):
                    raise
