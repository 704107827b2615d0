"""Skew-tolerant row numbers and running aggregates over ordered groups."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    least,
    monotonically_increasing_id,
    row_number,
    shiftright,
    zeroifnull,
)

from stallbook.operators.hot_keys import find_hot_keys
from stallbook.operators.joins import attach
from stallbook.session import get_rows_per_block
from stallbook.sources.scratch import materialize

POSITION = "_position"
BLOCK = "_block"

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed per block and then merged.

    ``of_rows`` aggregates ordered rows, ``of_block`` aggregates a whole block regardless of row order, and
    ``of_blocks`` aggregates an ordered column of per-block results. ``merge`` combines the result for all
    preceding blocks (null if there are none) with the result within the current block.
    """

    of_rows: Column
    of_block: Column
    of_blocks: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


def latest(expression: str) -> RunningAggregate:
    """Return the last non-null value of a SQL expression. Wrap it in a struct to propagate nulls too."""
    last = partial(F.last, ignorenulls=True)
    last_in_block = expr(
        f"max_by({expression}, if({expression} is null, null, {POSITION}))"
    )
    return RunningAggregate(
        last(expr(expression)),
        last_in_block,
        last,
        lambda prev, curr: coalesce(curr, prev),
    )


def running_min(expression: str) -> RunningAggregate:
    """Return the running minimum of a SQL expression."""
    minimum = expr(f"min({expression})")
    return RunningAggregate(minimum, minimum, F.min, least)


def running_count_if(condition: str) -> RunningAggregate:
    """Return the running count of rows that satisfy a SQL condition."""
    count = expr(f"count_if({condition})")
    return RunningAggregate(
        count, count, F.sum, lambda prev, curr: zeroifnull(prev) + curr
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over totally ordered groups that avoid sending a hot key to a single task.

    Non-skewed groups use standard windows. Hot groups are range-partitioned, sorted and assigned
    positions, then processed in blocks. Only one partial aggregate per block is passed between blocks.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Group rows by ``keys``, or into a single group if ``keys`` is empty. ``order`` must not have ties.

        ``sized_by`` is used to detect hot keys: a DataFrame with the same keys that is cheaper to count than ``df``.
        """
        is_hot = find_hot_keys(df if sized_by is None else sized_by, keys)
        if is_hot is None:
            return cls(keys, order, df)
        sorted_hot = (
            df.filter(is_hot)
            .repartitionByRange(*keys, *order)
            .sortWithinPartitions(*keys, *order)
        )
        # Range boundaries are resampled on every execution, so positions are only stable once materialized.
        positioned = materialize(
            sorted_hot.withColumn(POSITION, monotonically_increasing_id())
        )
        return cls(keys, order, df.filter(~is_hot), positioned)

    @property
    def rows(self) -> DataFrame:
        """The rows of all groups, including any columns added so far."""
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(POSITION))
        )

    def hot_blocks(self) -> DataFrame:
        """Return the rows of hot groups with a block number that increases in sort order."""
        return self.hot.withColumn(
            BLOCK, expr(f"{POSITION} div {get_rows_per_block(self.hot.sparkSession)}")
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply a function that filters rows or adds columns, preserving the grouping."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_columns(self, **expressions: str) -> "OrderedGroups":
        """Add or replace columns, given as SQL expressions."""
        columns = {name: expr(expression) for name, expression in expressions.items()}
        return self.transform(lambda df: df.withColumns(columns))

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group. Must be called before any rows are filtered out."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        ordinary = self.ordinary.withColumn(
            name, row_number().over(window).cast("bigint")
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        # Positions are consecutive within a range partition, so one offset per hot key and partition
        # converts them to row numbers. In total there are at most three offsets per shuffle partition.
        segment_keys = [*self.keys, "_partition"]
        hot = self.hot.withColumn("_partition", shiftright(POSITION, _ROW_BITS))
        segment_stats = hot.groupBy(*segment_keys).agg(
            expr("count(*) as _rows"), F.max(POSITION).alias("_last")
        )
        cumulative_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy("_partition")
        )
        offsets = segment_stats.select(
            *segment_keys, (cumulative_count - F.col("_last")).alias("_shift")
        )
        numbered = attach(hot, broadcast(offsets), segment_keys).withColumn(
            name, expr(f"{POSITION} + _shift")
        )
        return replace(
            self, ordinary=ordinary, hot=numbered.drop("_partition", "_shift")
        )

    def with_totals(self, **totals: Column) -> "OrderedGroups":
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        ordinary = self.ordinary.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot_totals = self.hot.groupBy(*self.keys).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        return replace(
            self,
            ordinary=ordinary,
            hot=attach(self.hot, broadcast(hot_totals), self.keys),
        )

    def with_preceding(self, **aggs: RunningAggregate) -> "OrderedGroups":
        """Add running aggregates over the preceding rows in each group, excluding the current row."""

        def apply_window(window: WindowSpec) -> dict[str, Column]:
            return {name: agg.of_rows.over(window) for name, agg in aggs.items()}

        ordinary = self.ordinary.withColumns(
            apply_window(_preceding_rows_window(self.keys, self.order))
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary)

        hot = self.hot_blocks()
        block_keys = [*self.keys, BLOCK]
        preceding_blocks = _preceding_rows_window(self.keys, [BLOCK])
        carry_cols = {name: f"_carried_{name}" for name in aggs}
        carries = (
            hot.groupBy(*block_keys)
            .agg(*(agg.of_block.alias(carry_cols[name]) for name, agg in aggs.items()))
            .withColumns(
                {
                    col: aggs[name].of_blocks(col).over(preceding_blocks)
                    for name, col in carry_cols.items()
                }
            )
        )
        joined = attach(
            hot.withColumns(
                apply_window(_preceding_rows_window(block_keys, [POSITION]))
            ),
            carries,
            block_keys,
        )
        merged = {
            name: agg.merge(F.col(carry_cols[name]), F.col(name))
            for name, agg in aggs.items()
        }
        return replace(
            self,
            ordinary=ordinary,
            hot=joined.withColumns(merged).drop(BLOCK, *carry_cols.values()),
        )


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
