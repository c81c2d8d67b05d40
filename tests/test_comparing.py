"""Tests for capturing query plans from multiple threads, as happens when a commit writes tables concurrently."""

import re
from concurrent.futures import ThreadPoolExecutor

from tests.comparing import plan_of


def test_plan_capture_is_thread_safe(spark):
    names = [f"column_{i}" for i in range(32)]
    dfs = [spark.range(1).toDF(name) for name in names]
    with ThreadPoolExecutor(8) as pool:
        plans = list(pool.map(plan_of, dfs))
    assert [set(re.findall(r"column_\d+", plan)) for plan in plans] == [
        {name} for name in names
    ]
