"""Outside services as DataFrame transformations.

A service takes one row per question, with the `subject` asked about and the `request` text. It returns the same rows
with `status` and `body` in place of the request. The status is null where no reply came. A service that really calls
out adds the other columns of `schemas.LIVE_ANSWER`, and the jobs then record its calls. If it finds the other side
down, it leaves out the questions that it no longer asked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, xxhash64
from pyspark.sql.types import StructType

from pixledger.schemas import LIVE_RESPONSE_SCHEMA, Table
from pixledger.sources.calling import (
    NO_RETRY_POLICY,
    ServiceCaller,
    CallPolicy,
    fetch_and_write_responses,
)
from pixledger.sources.tables import pad_missing_columns
from pixledger.sources.transports import Transport, http_transport

Service = Callable[[DataFrame], DataFrame]

CALLS_PER_TASK = 4
METADATA_TIME_LIMIT = 60.0
CAPTION_TIME_LIMIT = 300.0
USUAL_POLICY = CallPolicy()

# With this version of Hadoop's committer, a task's files appear when the task ends, not when the whole job does.
_COMMIT_EACH_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def repartition_evenly(
    rows: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Spread rows evenly over exactly so many tasks, by default one per core, for work that bytes do not measure.

    Partitioning by the bare key would be dropped after a join on it, and adaptive execution would then merge tasks.
    """
    return rows.repartition(
        tasks or rows.sparkSession.sparkContext.defaultParallelism, xxhash64(key)
    )


@dataclass(frozen=True)
class _LiveService:
    transport: Transport
    tasks: int | None
    calls_per_task: int
    policy: CallPolicy

    def __call__(self, requests: DataFrame) -> DataFrame:
        dealt, new_caller = self._dealt(requests)
        schema = StructType([*requests.drop("request").schema, *LIVE_RESPONSE_SCHEMA])
        return dealt.mapInArrow(
            lambda batches: map(new_caller().answer, batches), schema
        )

    def deliver(self, requests: DataFrame, folder: str, portion: int) -> None:
        (dealt, new_caller), job = self._dealt(requests), uuid.uuid4().hex

        def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fetch_and_write_responses(
                new_caller(),
                batches,
                folder,
                f"{job}-{TaskContext.get().partitionId():06d}",
                portion,
            )
            return iter(())

        # A repeated task sees the same order, but each job another, so subjects that always fail cannot block the rest.
        ordered = dealt.sortWithinPartitions(xxhash64(lit(job), "subject"), "subject")
        ordered.mapInArrow(publish, "nothing int").write.format("noop").mode(
            "append"
        ).save()

    def _dealt(
        self, requests: DataFrame
    ) -> tuple[DataFrame, Callable[[], ServiceCaller]]:
        wanted = self.tasks or requests.sparkSession.sparkContext.defaultParallelism
        tasks = min(wanted, self.policy.most_tasks(self.calls_per_task))
        new_caller = partial(
            ServiceCaller, self.transport, self.policy.share(tasks), self.calls_per_task
        )
        return repartition_evenly(requests, "subject", tasks), new_caller


def live_service(
    transport: Transport,
    tasks: int | None = None,
    calls_per_task: int = CALLS_PER_TASK,
    policy: CallPolicy = NO_RETRY_POLICY,
) -> Service:
    """Call a transport from the executors under a policy, at most `tasks` times `calls_per_task` calls at once.

    Each task gets an equal share of the policy's limits, so a low outage limit also means fewer tasks. A call without
    a reply has neither status nor duration. Its body says whether it ran out of time or failed otherwise, and why. A
    retried task repeats the calls whose answers were not stored, so a service must tolerate that.
    """
    return _LiveService(transport, tasks, calls_per_task, policy)


def write_service_responses(
    service: Service, requests: DataFrame, folder: str, table: Table, portion: int
) -> None:
    """Ask all questions in one pass whose tasks add their answers to a folder, so that a stop loses few of them.

    The tasks of a live service do so after each `portion` of subjects, and need a folder that PyArrow can reach: a
    mounted one, or one in HDFS, S3 or GCS. Those of other services do so when they end.
    """
    if isinstance(service, _LiveService):
        service.deliver(requests, folder, portion)
    else:
        pad_missing_columns(service(requests), table).write.options(
            **_COMMIT_EACH_TASK
        ).parquet(folder, mode="append")


def http_metadata_service(
    url: str,
    time_limit: float = METADATA_TIME_LIMIT,
    tasks: int | None = None,
    policy: CallPolicy = USUAL_POLICY,
) -> Service:
    """A metadata service that takes GET requests with a JSON body."""
    return live_service(http_transport(url, "GET", time_limit), tasks, policy=policy)


def http_caption_model(
    url: str,
    time_limit: float = CAPTION_TIME_LIMIT,
    tasks: int | None = None,
    policy: CallPolicy = USUAL_POLICY,
) -> Service:
    """A vision model's generate endpoint, which takes POST requests. Each task keeps one picture in flight."""
    return live_service(
        http_transport(url, "POST", time_limit), tasks, calls_per_task=1, policy=policy
    )


def recorded_service(replies: DataFrame, name: str) -> Service:
    """Answer each question with the last recorded reply of the named service, instead of calling it again."""

    def ask(requests: DataFrame) -> DataFrame:
        questions = requests.drop("request")
        last = max_by(struct("status", "body"), struct("replied_at", "reply_id"))
        answers = (
            replies.filter(col("service") == name)
            .groupBy(*questions.columns)
            .agg(last.alias("last"))
        )
        return questions.join(answers, questions.columns, "left").select(
            *questions.columns, "last.*"
        )

    return ask
