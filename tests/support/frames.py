"""Helpers for collecting and comparing DataFrames, inspecting query plans and overriding Spark configuration."""

import re
from collections import Counter
from contextlib import contextmanager
from itertools import takewhile

import duckdb

from stallbook import Store
from stallbook.session import run_concurrently
from stallbook.sources.schemas import EXPORT_SCHEMAS, EXPORT_NAMES


def rows(frame, *columns) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = map(tuple, (frame.select(*columns) if columns else frame).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual, expected, label="") -> None:
    """Assert that two collections contain the same rows, ignoring order but counting duplicates."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{label}: extra {extra[:3]}, missing {missing[:3]}"


def assert_matches_sql(frame, sql: str, export_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB query on the same export."""
    with duckdb.connect() as conn:
        for table in EXPORT_SCHEMAS:
            name = EXPORT_NAMES.get(table, table)
            conn.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
        actual = conn.from_arrow(frame.toArrow())
        expected = conn.sql(sql)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert_same_rows(actual.fetchall(), expected.fetchall())


def stored(spark, store_dir: str) -> dict[str, Counter]:
    """Return each table in a store as a Counter of row reprs, for order-independent comparison."""
    store = Store(spark, store_dir)
    contents = run_concurrently(
        spark, [store.read(table).collect for table in store.tables]
    )
    return {
        table: Counter(map(repr, table_rows))
        for table, table_rows in zip(store.tables, contents)
    }


def executed_plan(frame) -> str:
    """Execute the DataFrame and return its final physical plan as a string."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def find_subplans(plan: str, operator: str) -> list[str]:
    """Return the subplan below each occurrence of an operator in a plan string."""

    def get_depth(line: str) -> int:
        return re.match("[ :+-]*", line).end()

    lines = plan.splitlines()
    return [
        "\n".join(
            takewhile(
                lambda next_line: get_depth(next_line) > get_depth(line),
                lines[index + 1 :],
            )
        )
        for index, line in enumerate(lines)
        if operator in line
    ]


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
