"""Tests for rate limiting, retries and circuit breaking within a single task, using fake services."""

import time
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pixledger.sources.calling import (
    ServiceCaller,
    CallPolicy,
    fetch_and_write_responses,
)


class ScriptedTransport:
    """Fake transport that returns the given statuses in order, then repeats the last. None simulates a timeout."""

    def __init__(self, *statuses):
        self.statuses = list(statuses)
        self.asked = []
        self.times = []

    def __call__(self, request):
        self.asked.append(request)
        self.times.append(time.monotonic())
        status = self.statuses.pop(0) if len(self.statuses) > 1 else self.statuses[0]
        if not isinstance(status, int):
            raise status or TimeoutError
        return status, request


def make_request_batch(count):
    subjects = [str(i) for i in range(count)]
    return pa.record_batch({"subject": subjects, "request": subjects})


def test_retries_only_transient_errors():
    transport = ScriptedTransport(None, 502, 200, 500, 404, 503, 504, 503, 200)
    responses = (
        ServiceCaller(transport, CallPolicy(pause=0), threads=1)
        .answer(make_request_batch(5))
        .to_pylist()
    )
    attempts = [
        [call["status"] for call in (*response["earlier"], response)]
        for response in responses
    ]
    assert attempts == [[None, 502, 200], [500], [404], [503, 504, 503], [200]]
    assert not any(response["halted"] for response in responses)


def test_retries_use_exponential_backoff():
    transport = ScriptedTransport(503)
    ServiceCaller(transport, CallPolicy(tries=4, pause=0.02), threads=1).answer(
        make_request_batch(1)
    )
    delays = [later - earlier for earlier, later in pairwise(transport.times)]
    assert all(
        delay >= min_delay
        for delay, min_delay in zip(delays, [0.02, 0.04, 0.08], strict=True)
    )


def test_threads_share_per_task_rate_limit():
    transport = ScriptedTransport(200)
    start_time = time.monotonic()
    ServiceCaller(
        transport, CallPolicy(calls_per_second=400).share(tasks=4), threads=4
    ).answer(make_request_batch(30))
    assert all(
        call_time >= start_time + i / 100
        for i, call_time in enumerate(sorted(transport.times))
    )


@pytest.mark.parametrize("threads", [1, 4])
def test_outage_halts_task_within_call_limit(threads):
    transport = ScriptedTransport(*[200] * 10, None)
    responses = (
        ServiceCaller(transport, CallPolicy(pause=0, outage_calls=25), threads)
        .answer(make_request_batch(1000))
        .to_pylist()
    )
    assert 10 + 25 - threads < len(transport.asked) <= 10 + 25
    assert sum(1 + len(response["earlier"]) for response in responses) == len(
        transport.asked
    )
    assert any(response["halted"] for response in responses)


def test_non_retryable_and_transient_errors_do_not_trip_circuit_breaker():
    transport = ScriptedTransport(*[503, 503, 500] * 50)
    assert (
        len(
            ServiceCaller(
                transport, CallPolicy(pause=0, outage_calls=6), threads=1
            ).answer(make_request_batch(50))
        )
        == 50
    )


def test_rejects_invalid_policies():
    with pytest.raises(ValueError, match="at least one try"):
        CallPolicy(tries=0)
    with pytest.raises(ValueError, match="cannot tell an outage"):
        CallPolicy(outage_calls=23).most_tasks(calls_per_task=4)


def test_retried_task_skips_published_chunks_and_stays_halted(tmp_path):
    def run_task(transport):
        caller = ServiceCaller(
            transport, CallPolicy(tries=1, outage_calls=3), threads=1
        )
        fetch_and_write_responses(
            caller, [make_request_batch(50)], f"file:{tmp_path}", "task", portion=10
        )
        return [int(subject) for subject in transport.asked]

    with pytest.raises(KeyboardInterrupt):
        run_task(ScriptedTransport(*[200] * 25, KeyboardInterrupt))
    assert run_task(ScriptedTransport(*[200] * 12, 503)) == list(range(20, 35))
    assert run_task(ScriptedTransport(200)) == []
    assert sorted(map(int, pq.read_table(tmp_path)["subject"].to_pylist())) == list(
        range(35)
    )
