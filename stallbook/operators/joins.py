"""Join helpers that support skew join optimization and avoid shuffling large tables where possible."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from stallbook.operators.sizing import is_small
from stallbook.sources.scratch import materialize

# Maximum number of distinct IDs to broadcast, checked against an actual row count.
BROADCAST_IDS = 1_000_000


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a one-row-per-key aggregate onto ``rows``, matching null keys as ``groupBy`` does.

    A plain join would reuse the aggregate's partitioning, and adaptive query execution can split a hot key
    only when both sides come directly from a shuffle. The null-safe comparison forces a separate
    shuffle of ``summary``.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has unique, non-null keys and may be far larger than ``rows``.

    A left join cannot broadcast its left side, so the table is prefiltered with a semi join, which can
    broadcast the keys. A small batch then needs one table scan and no shuffle of the table. ``keys_from``
    is an optional DataFrame with the same keys that is cheaper to recompute than ``rows``.
    """
    return attach(
        rows,
        _semi_join(table, rows if keys_from is None else keys_from, keys),
        keys,
        "left",
    )


def unseen(rows: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` on non-null keys against ``seen``, a history table that may be far larger."""
    return attach(
        rows, _semi_join(seen.select(*keys), rows, keys).distinct(), keys, "left_anti"
    )


def _semi_join(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    if is_small(table):
        return table
    return table.join(rows.select(*keys).distinct(), list(keys), "left_semi")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the ``key`` values in ``rows`` before a join that may shuffle it.

    Only the distinct IDs are broadcast through the driver, and only up to ``BROADCAST_IDS`` of them,
    regardless of Spark's size estimate for ``rows``.
    """
    if is_small(table):
        return table
    ids = materialize(rows.select(key).distinct())
    return table.join(
        broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("merge"),
        key,
        "left_semi",
    )


def broadcast_only_if_small(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of a table or its aggregates, unless the table has few rows.

    Spark estimates size from compressed bytes, so it would otherwise broadcast millions of highly compressed
    rows through the driver for every join.
    """
    return table if is_small(table) else table.hint("merge")


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two DataFrames. Neither may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows. Neither may contain duplicates."""
    return symmetric_difference(left, right).isEmpty()


def filter_to_key_range(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the range between the minimum and maximum ``key`` in ``rows``.

    The predicate is pushed down to the Parquet scan, which skips most of a history table written in batches.
    """
    if is_small(table):
        return table
    return table.filter(col(key).between(*rows.select(F.min(key), F.max(key)).first()))
