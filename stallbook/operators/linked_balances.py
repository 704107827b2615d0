"""Running balances across multiple accounts, in which a step may depend on whether an earlier one was applied.

For example, a cancellation releases stock only if the order was accepted, and that stock may in turn allow a later
order to be accepted. Evaluating both in the same scan takes one pass, regardless of the dependency chain's length.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, first, zeroifnull

from stallbook.operators import balance_kernels
from stallbook.operators.balance_kernels import walk_linked
from stallbook.operators.joins import attach, union_by_name
from stallbook.operators.ordered import BLOCK, POSITION, OrderedGroups
from stallbook.session import get_rows_per_block
from stallbook.sources.schemas import to_ddl
from stallbook.sources.scratch import materialize

cloudpickle.register_pickle_by_value(balance_kernels)

# Block size multiplier for hot groups, chosen so that scanning a block takes about as long as starting a pass.
BLOCK_FACTOR = 16

_RESULT_SCHEMA = {"balance_before": "bigint", "taken": "boolean"}


def with_linked_balance(groups: OrderedGroups, account: Sequence[str]) -> DataFrame:
    """Add ``balance_before`` and ``taken`` (whether the step was applied) to each group's steps, and update ``met``.

    The ``account`` columns identify a balance within a group. Each step has these columns, all bigint except ``met``:

    - ``opening``: the account's opening balance. If null, none of the account's steps are applied.
    - ``delta``: the amount to add. The step is not applied if this is 0, or if the balance is below its ``floor``.
    - ``label``: an optional identifier that later steps in the group can reference.
    - ``needs``: the label of an earlier step, if any, that must have been applied for this one to apply.
    - ``met``: whether that dependency was applied. The input value is used only if the dependency is not in the input.

    Hot groups are split into blocks that are scanned in parallel using estimated results of the preceding blocks,
    iterating until the estimates converge. This takes one pass if no step is rejected, and at worst one pass per block.
    """
    result = _walk(groups.ordinary, groups.keys, groups.order, account)
    if groups.hot is None:
        return result
    block_size = BLOCK_FACTOR * get_rows_per_block(groups.hot.sparkSession)
    blocks = groups.with_row_number(BLOCK).hot.withColumn(
        BLOCK, F.expr(f"({BLOCK} - 1) div {block_size}")
    )
    return result.unionByName(
        _solve_blocks_iteratively(blocks, groups.keys, account).drop(BLOCK, POSITION)
    )


def _walk(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    account: Sequence[str],
) -> DataFrame:
    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.mapInArrow(
        partial(walk_linked, keys=keys, account=account),
        to_ddl(dict(rows.dtypes) | _RESULT_SCHEMA),
    )


def _solve_blocks_iteratively(
    blocks: DataFrame, keys: Sequence[str], account: Sequence[str]
) -> DataFrame:
    """Rescan each block until it converges: its own estimates are correct and all preceding blocks have converged."""
    all_applied = blocks.withColumns(
        {"balance_before": col("floor"), "taken": F.expr("delta != 0")}
    )
    pending = _update_estimates(all_applied, keys, account)
    converged = []
    while True:
        scanned = materialize(
            _walk(pending.select(*blocks.columns), [*keys, BLOCK], [POSITION], account)
        )
        estimates = _update_estimates(scanned, keys, account)
        # Safe to broadcast: at most one row per hot group, and at most two hot groups per shuffle partition.
        first_invalid = broadcast(
            materialize(
                estimates.filter("_was_wrong")
                .groupBy(*keys)
                .agg(F.min(BLOCK).alias("_doubt"))
            )
        )
        converged.append(
            attach(scanned, first_invalid, keys, "left")
            .filter(f"({BLOCK} >= _doubt) is not true")
            .drop("_doubt")
        )
        if first_invalid.isEmpty():
            return union_by_name(converged)
        pending = attach(estimates, first_invalid, keys).filter(f"{BLOCK} >= _doubt")


def _update_estimates(
    scanned: DataFrame, keys: Sequence[str], account: Sequence[str]
) -> DataFrame:
    """Re-estimate ``opening`` and ``met`` from the preceding blocks' results, flagging changes in ``_was_wrong``."""
    account_block_keys = [*keys, *account, BLOCK]
    agg_exprs = (
        "min(opening) as opening",
        "sum(if(taken, delta, 0)) as net",
        "any(balance_before < floor) as ran_out",
    )
    preceding = (
        Window.partitionBy(*keys, *account)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A block that depletes the account ends at about the same balance from any opening; others only add an offset.
    base_balance = coalesce(
        F.expr("last(if(ran_out, opening - before, null), true)").over(preceding),
        first("opening").over(preceding),
    )
    openings = (
        scanned.groupBy(*account_block_keys)
        .agg(*map(F.expr, agg_exprs))
        .withColumn("before", zeroifnull(F.sum("net").over(preceding)))
        .select(
            *account_block_keys,
            coalesce(base_balance + col("before"), "opening").alias("_opening"),
        )
    )
    outcomes = scanned.filter("label is not null").selectExpr(
        *keys, "label as needs", "taken as _met"
    )
    dependent_steps = attach(
        scanned.filter("needs is not null"), outcomes, [*keys, "needs"], "left"
    )
    update_exprs = {
        "opening": "_opening",
        "met": "coalesce(_met, met)",
        "_was_wrong": "opening != _opening or met != _met",
    }
    rows = attach(
        union_by_name([scanned.filter("needs is null"), dependent_steps]),
        openings,
        account_block_keys,
    )
    return rows.withColumns({name: F.expr(expr) for name, expr in update_exprs.items()})
