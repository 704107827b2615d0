"""Hot key detection and skew-aware operators that process hot groups separately."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct

from stallbook.operators.joins import attach
from stallbook.operators.sizing import is_small
from stallbook.session import get_rows_per_block, get_shuffle_partitions

SLOTS_PER_TASK = 16


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the rows of hot groups, or None if there are none.

    A group is hot if it is larger than both a block and half the average shuffle partition, so there are
    at most twice as many hot groups as partitions. Rows are counted per hash bucket, which needs minimal
    shuffling, and per key only within oversized buckets. If ``keys`` is empty, all rows form one group.
    """
    if is_small(df):
        return None
    if not keys:
        return lit(True) if df.count() > get_rows_per_block(df.sparkSession) else None
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.expr(
        f"pmod(xxhash64({', '.join(keys)}), {num_partitions * SLOTS_PER_TASK})"
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        get_rows_per_block(df.sparkSession),
        sum(bucket_sizes.values()) // (2 * num_partitions),
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not hot_buckets:
        return None
    hot_keys = (
        df.filter(bucket.isin(hot_buckets))
        .groupBy(*keys)
        .count()
        .filter(f"count > {threshold}")
        .select(*keys)
    )
    key_literals = [
        struct(*map(lit, row)).cast(hot_keys.schema.toNullable())
        for row in hot_keys.collect()
    ]
    return (
        bucket.isin(hot_buckets) & struct(*keys).isin(key_literals)
        if key_literals
        else None
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: dict[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to an unordered window.

    Non-skewed groups use one shuffle and a window. Hot groups are aggregated and their totals, one row
    per hot key, are broadcast to avoid shuffling their rows. ``sized_by`` is an optional DataFrame with
    the same keys that is cheaper to count than ``df``.
    """
    is_hot = find_hot_keys(df if sized_by is None else sized_by, keys)
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in agg_exprs.items()}
    if is_hot is None:
        return df.withColumns(window_exprs)
    hot_rows = df.filter(is_hot)
    hot_totals = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return (
        df.filter(~is_hot)
        .withColumns(window_exprs)
        .unionByName(attach(hot_rows, broadcast(hot_totals), keys))
    )


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left-join ``parents`` to ``children``, handling join key skew in ``children``.

    Spark can split a hot key on either side of an inner join, but not on the right of a left join. Hot
    keys are known to have children, so an inner join gives the same result for them.
    """
    is_hot = find_hot_keys(children.filter(f"{key} is not null"), [key])
    if is_hot is None:
        return parents.join(children, key, "left")
    non_skewed = parents.filter(~is_hot).join(children.filter(~is_hot), key, "left")
    return non_skewed.unionByName(
        parents.filter(is_hot).join(children.filter(is_hot), key)
    )
