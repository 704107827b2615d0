"""Running balances in which a step can be rejected.

A rejected step leaves the balance unchanged, so a window sum is not sufficient: with 5 in stock,
deductions of 4, 3 and 1 are accepted, rejected and accepted.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, zeroifnull

from stallbook.operators import balance_kernels
from stallbook.operators.balance_kernels import chain_blocks, summarize_block, walk
from stallbook.operators.joins import attach
from stallbook.operators.ordered import BLOCK, POSITION, OrderedGroups
from stallbook.sources.schemas import to_ddl
from stallbook.sources.scratch import materialize

# Serialize the kernels with each task, so executors need only NumPy and PyArrow installed.
cloudpickle.register_pickle_by_value(balance_kernels)

_SUMMARY_SCHEMA = {
    "is_curve": "boolean",
    "inputs": "array<bigint>",
    "outputs": "array<bigint>",
}


def with_running_balance(
    groups: OrderedGroups, *, opening: str, floor: str, delta: str
) -> DataFrame:
    """Add ``balance_before``: the group's running balance before each row is applied.

    The keyword arguments are SQL expressions. A group starts at ``opening``, and has null balances if that is
    null. A row adds ``delta`` unless the balance is below its ``floor``; rows without a floor always
    apply, and rows with one may only subtract.

    Groups with no rejected steps use a running sum; only the others are scanned sequentially in Python.
    Hot groups are split into blocks across tasks. Each block is reduced, in parallel, to a function
    from entry balance to exit balance. Composing those functions gives each block its actual entry
    balance, and the blocks are then scanned in parallel as well.
    """
    step_exprs = {
        "_opening": opening,
        "_floor": floor,
        "_delta": f"coalesce({delta}, 0)",
    }
    groups = groups.with_columns(
        **{name: f"cast({expr} as bigint)" for name, expr in step_exprs.items()}
    )
    result = _walk(groups.ordinary, groups.keys, groups.order)
    if groups.hot is not None:
        hot = groups.hot_blocks()
        block_keys = [*groups.keys, BLOCK]
        with_openings = attach(
            hot.drop("_opening"), _compute_entry_balances(hot, groups.keys), block_keys
        )
        result = result.unionByName(
            _walk(with_openings, block_keys, [POSITION]).drop(BLOCK, POSITION)
        )
    return result.drop(*step_exprs)


def _walk(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys).orderBy(*order)
    preceding_sum = F.sum("_delta").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_balances = rows.withColumn(
        "balance_before", col("_opening") + zeroifnull(preceding_sum)
    )
    any_rejected = F.expr("bool_or((balance_before < _floor and _delta != 0) is true)")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged = with_balances.withColumn("_contested", any_rejected.over(full_window))
    # The window already colocates each group in one partition, and both branches reuse that shuffle.
    rows_to_scan = (
        flagged.filter("_contested")
        .select(*rows.columns)
        .sortWithinPartitions(*keys, *order)
    )
    scanned = rows_to_scan.mapInArrow(
        partial(walk, keys=keys), to_ddl(dict(with_balances.dtypes))
    )
    return flagged.filter("not _contested").drop("_contested").unionByName(scanned)


def _compute_entry_balances(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    labels = [*keys, BLOCK, "_opening"]
    label_types = dict(hot.select(*labels).dtypes)
    blocks = materialize(_compute_entry_bounds(hot, keys))
    # A block with no rejections even at its minimum entry balance only adds a constant offset.
    offsets = blocks.filter("not _contested").selectExpr(
        *labels, "true", "array(0L)", "array(_net)"
    )
    entry_bounds = blocks.filter("_contested").select(
        *keys, BLOCK, "_lowest", "_highest"
    )
    return (
        attach(
            hot.select(*labels, POSITION, "_floor", "_delta"),
            entry_bounds,
            [*keys, BLOCK],
        )
        .groupBy(*keys, BLOCK)
        .applyInArrow(
            lambda block: summarize_block(block, labels, POSITION),
            to_ddl(label_types | _SUMMARY_SCHEMA),
        )
        .union(offsets)
        .repartition(*keys)
        .sortWithinPartitions(*keys, BLOCK)
        .mapInArrow(partial(chain_blocks, keys=keys, block=BLOCK), to_ddl(label_types))
    )


def _compute_entry_bounds(hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per block with ``_lowest`` and ``_highest`` bounds on its entry balance, using only running sums.

    The lower bound assumes every rejected step reduces the balance to its minimum. The upper bound assumes each is
    rejected with the balance just below its floor. For stock, the bounds differ by less than one deduction.
    """
    running_delta = F.sum("_delta").over(
        Window.partitionBy(*keys, BLOCK).orderBy(POSITION)
    )
    agg_exprs = (
        "min(_opening) as _opening",
        "sum(_delta) as _net",
        "min(_moved) as _dip",
        "max(if(_delta < 0, _floor - 1 - _moved, null)) as _stuck",
        "max(if(_delta < 0, _floor + _delta - _moved, null)) as _needed",
        "least(min(_floor + _delta), 0) as _landing",
        "sum(if(_floor is null, least(_delta, 0), 0)) as _forced",
    )
    blocks = (
        hot.withColumn("_moved", running_delta)
        .groupBy(*keys, BLOCK)
        .agg(*map(F.expr, agg_exprs))
    )
    group_window = Window.partitionBy(*keys)
    preceding = group_window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    min_balance = least("_opening", F.min("_landing").over(group_window)) + F.sum(
        "_forced"
    ).over(group_window)
    prior_net = col("_before")
    return (
        blocks.withColumn("_before", zeroifnull(F.sum("_net").over(preceding)))
        .withColumn(
            "_lowest",
            prior_net
            + greatest(
                "_opening", min_balance - F.expr("min(_before + _dip)").over(preceding)
            ),
        )
        .withColumn(
            "_highest",
            prior_net
            + greatest("_opening", F.expr("max(_stuck - _before)").over(preceding)),
        )
        .withColumn(
            "_contested", F.expr("(_opening is not null and _lowest < _needed) is true")
        )
    )
