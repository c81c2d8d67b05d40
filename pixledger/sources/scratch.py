"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from pixledger.sources.filesystem import literal, locate

_cleanup_stacks: ContextVar[tuple[ExitStack, ...]] = ContextVar(
    "releasing_blocks", default=()
)


def _get_shared_directory(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to one in the Spark warehouse that all executors can also reach."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under a per-application directory that is safe to delete once the application ends."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_directory(spark).rstrip('/')}/pixledger-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    *,
    partition_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> DataFrame:
    """Eagerly write the rows to a new scratch directory and read them back, using `session` if provided.

    This truncates the lineage, allows column pruning for each consumer, and gives the planner accurate size statistics.
    """
    spark = session or rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    if stacks := _cleanup_stacks.get():
        fs, hadoop_path = locate(spark, path)
        stacks[-1].callback(lambda: fs.delete(hadoop_path, True))
    return spark.read.schema(rows.schema).parquet(literal(path))


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the directories that `materialize` created within the block or decorated job."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(
            _cleanup_stacks.reset,
            _cleanup_stacks.set((*_cleanup_stacks.get(), cleanup_stack)),
        )
        yield


@contextmanager
def keeping_scratch() -> Iterator[None]:
    """Exempt data materialized here from the innermost `releasing_scratch` cleanup, so that scope can return it."""
    token = _cleanup_stacks.set(_cleanup_stacks.get()[:-1])
    try:
        yield
    finally:
        _cleanup_stacks.reset(token)


class RollingCheckpoint:
    """Checkpoints for an iteratively computed DataFrame. Each one is deleted once the next has been written."""

    def __init__(self, label: str) -> None:
        self._label, self._current = label, ExitStack()
        if stacks := _cleanup_stacks.get():
            stacks[-1].callback(lambda: self._current.close())

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next checkpoint. The final one is cleaned up with the enclosing scratch scope."""
        next_stack = ExitStack()
        token = _cleanup_stacks.set((next_stack,))
        try:
            checkpoint_df = materialize(rows, self._label)
        finally:
            _cleanup_stacks.reset(token)
        self._current.close()
        self._current = next_stack
        return checkpoint_df
