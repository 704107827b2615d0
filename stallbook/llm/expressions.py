"""Column expressions shared by the operators that run entirely in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and once per array element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def regexp_find_all(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression."""
    return regexp_extract_all(text, lit(pattern), 0)


def map_windows(
    items: Column, width: int, function: Callable[[Column], Column]
) -> Column:
    """Apply ``function`` to the 0-based start index of each sliding window of ``width`` items."""
    window_starts = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(window_starts, lambda _, index: function(index))


def nested_literal(value: list, ddl: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), ddl)
