"""Per-task service calls with rate limiting, retries on transient failures and a circuit breaker for outages."""

from __future__ import annotations

import math
import random
import re
import sys
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.functions.messages import CALL_FAILED, TIMEOUT, UNAVAILABLE_STATUSES
from pixledger.schemas import LIVE_RESPONSE_SCHEMA

_RETRYABLE_STATUSES = (None, *UNAVAILABLE_STATUSES)
_RESPONSE_ARROW_SCHEMA = to_arrow_schema(LIVE_RESPONSE_SCHEMA)

# Serialize this module with task closures so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class CallPolicy:
    """Retry, rate limit and circuit breaker settings for a service, applied across all tasks of a run.

    Each subject is attempted up to `tries` times, retrying on no response or status 502, 503 or 504. Any other status
    is final, even an error. `pause` is the initial backoff in seconds and doubles with each retry. At most
    `outage_calls` calls are sent to a service that is down. None disables a limit.
    """

    tries: int = 3
    pause: float = 1.0
    calls_per_second: float | None = None
    outage_calls: int | None = 1000

    def __post_init__(self) -> None:
        if (
            self.tries < 1
            or self.pause < 0
            or (self.calls_per_second is not None and self.calls_per_second <= 0)
        ):
            raise ValueError(
                f"expected at least one try, no negative pause and a positive rate: {self}"
            )

    def most_tasks(self, calls_per_task: int) -> float:
        """Return how many tasks can share the outage limit if each must tolerate twice its in-flight subjects failing."""
        if self.outage_calls is None:
            return math.inf
        if self.outage_calls < (min_calls := 2 * calls_per_task * self.tries):
            raise ValueError(
                f"fewer than {min_calls} calls cannot tell an outage from a few subjects that always fail"
            )
        return self.outage_calls // min_calls

    def share(self, tasks: int) -> CallPolicy:
        """Return a per-task policy. Limits are split evenly so that they hold globally without coordination."""
        rate = self.calls_per_second
        outage_limit = self.outage_calls
        return replace(
            self,
            calls_per_second=rate and rate / tasks,
            outage_calls=outage_limit and outage_limit // tasks,
        )


NO_RETRY_POLICY = CallPolicy(tries=1, outage_calls=None)


class ServiceCaller:
    """Calls a service under a per-task policy, halting permanently after too many consecutive retryable failures."""

    def __init__(
        self,
        transport: Callable[[str], tuple[int, str]],
        policy: CallPolicy,
        threads: int,
    ) -> None:
        self._transport = transport
        self._policy = policy
        self._threads = threads
        # Lower the failure threshold: when one thread trips the breaker, each other thread may have a call in flight.
        self._patience = (
            policy.outage_calls - (threads - 1) if policy.outage_calls else math.inf
        )
        self._lock = threading.Lock()
        self._halt = threading.Event()
        self._failures, self._next_turn = 0, -math.inf

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        """Send a batch of requests and return the attempted rows, with `request` replaced by the response columns."""
        with ThreadPoolExecutor(self._threads) as pool:
            responses = list(
                (pool.map if self._threads > 1 else map)(
                    self._ask, requests["request"].to_pylist()
                )
            )
        sent_batch = requests.drop_columns("request").filter(
            pa.array(map(bool, responses), pa.bool_())
        )
        response_batch = pa.RecordBatch.from_pylist(
            list(filter(None, responses)), _RESPONSE_ARROW_SCHEMA
        )
        return pa.record_batch(
            sent_batch.columns + response_batch.columns,
            sent_batch.column_names + response_batch.column_names,
        )

    def _ask(self, request: str) -> dict | None:
        attempts = []
        while len(attempts) < self._policy.tries and self._wait_for_turn(len(attempts)):
            attempts.append(self._call(request))
            if attempts[-1]["status"] not in _RETRYABLE_STATUSES:
                break
        return (
            attempts[-1] | {"earlier": attempts[:-1], "halted": self._halt.is_set()}
            if attempts
            else None
        )

    def _wait_for_turn(self, failed_attempts: int) -> bool:
        """Wait for the retry backoff and the rate limit. Return False immediately if the task has halted."""
        if failed_attempts:
            # Add jitter so that calls that failed together do not retry at the same time.
            self._halt.wait(
                self._policy.pause * 2 ** (failed_attempts - 1) * random.uniform(1, 1.5)
            )
        if rate := self._policy.calls_per_second:
            with self._lock:
                scheduled_time = max(self._next_turn, time.monotonic())
                self._next_turn = scheduled_time + 1 / rate
            self._halt.wait(scheduled_time - time.monotonic())
        return not self._halt.is_set()

    def _call(self, request: str) -> dict:
        start_time = time.monotonic()
        try:
            status, body = self._transport(request)
            elapsed_ms = round(1000 * (time.monotonic() - start_time))
        except Exception as exc:
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            status, body, elapsed_ms = (
                None,
                f"{TIMEOUT if timed_out else CALL_FAILED}: {exc!r}",
                None,
            )
        with self._lock:
            self._failures = self._failures + 1 if status in _RETRYABLE_STATUSES else 0
            if self._failures >= self._patience:
                self._halt.set()
        return {
            "status": status,
            "body": body,
            "replied_at": time.time_ns() // 1000,
            "elapsed_ms": elapsed_ms,
        }


def fetch_and_write_responses(
    caller: ServiceCaller,
    batches: Iterable[pa.RecordBatch],
    output_dir: str,
    file_prefix: str,
    portion: int,
) -> None:
    """Send requests in chunks of up to `portion` rows and write each chunk's responses to one Parquet file.

    Files are published atomically and named by chunk index. A task rerun with the same requests and `file_prefix`
    therefore skips completed chunks, and stays halted if it had halted before.
    """
    filesystem, path = _resolve_filesystem(output_dir)
    for chunk_index, requests in enumerate(_split_batches(batches, portion)):
        file_path = f"{path}/{file_prefix}-{chunk_index:09d}.parquet"
        if filesystem.get_file_info(file_path).is_file:
            responses = pq.read_table(
                file_path, columns=["halted"], filesystem=filesystem, partitioning=None
            )
        else:
            responses = pa.table(caller.answer(requests))
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            pq.write_table(responses, temp_path, filesystem=filesystem)
            filesystem.move(temp_path, file_path)
        if any(responses["halted"].to_pylist()):
            return


def _split_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if local_match := re.fullmatch(r"file:(?://)?(/.*)", uri, re.DOTALL):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
