"""Helpers to evaluate an expensive expression, such as JSON parsing, only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, no matter how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns. A null struct produces all nulls.

    With a plain projection, the optimizer would inline the whole expression into every downstream filter on a field.
    Using a generator blocks that predicate pushdown.
    """
    return inline(array(struct))
