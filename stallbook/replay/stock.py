"""Build each inventory row's history from orders, movements, restocks and stock counts.

Each update to an inventory row is a *step* that adds ``change * times``. ``times`` is 2 when a request
both adjusts stock directly and inserts a row that triggers the same adjustment again.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stallbook.lifecycle import inventory as movements
from stallbook.lifecycle import placement
from stallbook.lifecycle.contest import Contest
from stallbook.maintenance.alerts import STOCK_COUNT, build_low_stock_alerts
from stallbook.maintenance.stock_rules import with_first_warehouse_flag
from stallbook.operators.balances import with_running_balance
from stallbook.operators.hot_keys import find_hot_keys
from stallbook.operators.joins import attach, broadcast_only_if_small, union_by_name
from stallbook.operators.linked_balances import with_linked_balance
from stallbook.operators.ordered import OrderedGroups, latest
from stallbook.sources.changes import Update
from stallbook.sources.requests import filter_by_action
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop

_REQUEST_COLUMNS = ("seq", "requested_at", "action", "product_id")
_STEP_ORDER = ["seq", "is_echo", "warehouse_id"]
_IS_STOCK_COUNT = f"action = '{STOCK_COUNT}'"
_STATE_AFTER = "struct(balance_after as balance, threshold)"


def prepare_inventory(shop: Shop) -> DataFrame:
    """Return the inventory, to be broadcast only if small, for the roughly ten joins made per batch."""
    return broadcast_only_if_small(shop["inventory"])


def compute_stock_history(
    log: DataFrame, priced: DataFrame, restocks: DataFrame, inventory: DataFrame
) -> Contest:
    """Return the resolved ``Contest``, with ``balance_before`` and ``balance_after`` for every step."""
    steps = union_by_name(
        [
            _build_request_steps(log, priced, inventory),
            build_restock_steps(restocks, inventory),
        ]
    )
    return Contest.settle(materialize(steps), _walk_stock)


def compute_linked_stock_history(
    log: DataFrame, priced: DataFrame, restocks: DataFrame, inventory: DataFrame
) -> Contest:
    """Like ``compute_stock_history``, but apply a restock with ``needs`` set only if that order request is accepted."""
    steps = union_by_name(
        [
            _build_request_steps(log, priced, inventory),
            build_restock_steps(restocks, inventory),
        ]
    )
    linked_steps = steps.withColumns(
        {"needs": expr("if(is_echo, seq, needs)"), "met": lit(False)}
    )
    add_opening_balances = (
        _with_stored_opening_balances
        if filter_by_action(log, STOCK_COUNT).isEmpty()
        else _with_opening_balances
    )
    return Contest.settle(
        materialize(linked_steps), partial(_walk_products, add_opening_balances)
    )


def build_restock_steps(restocks: DataFrame, inventory: DataFrame) -> DataFrame:
    """Expand each restock into one step per warehouse that stocks the product."""
    return attach(
        restocks.drop("order_id"), _get_initial_states(inventory), ["product_id"]
    )


def get_request_balances(steps: DataFrame, action: str) -> DataFrame:
    """Return ``seq``, ``stocked`` and the prior balance and threshold for ``action`` requests that match an inventory row."""
    direct_steps = steps.filter(f"action = '{action}' and is_echo is null")
    return direct_steps.selectExpr(
        "seq", "balance_before", "old_threshold as reorder_threshold", "true as stocked"
    )


def build_step_alerts(steps: DataFrame) -> DataFrame:
    """Build low-stock alerts. A step applied twice reports the balance at which it crossed the threshold."""
    intermediate_balance = "balance_before + change"
    return build_low_stock_alerts(
        steps.withColumns(
            {
                "old_qty": col("balance_before"),
                "current_qty": expr(
                    f"if(times = 2 and balance_after < {intermediate_balance} and {intermediate_balance} < threshold, {intermediate_balance}, balance_after)"
                ),
            }
        )
    )


def update_closing_stock(steps: DataFrame) -> Update:
    """Build the update that sets each inventory row to the balance and threshold of its latest step."""
    final_states = steps.groupBy(*STOCK_KEY).agg(
        expr("max_by(balance_after, seq) as balance"),
        expr("max_by(threshold, seq) as threshold"),
    )
    return Update(
        "inventory",
        final_states,
        {"quantity_available": "balance", "reorder_threshold": "threshold"},
        STOCK_KEY,
    )


def _build_request_steps(
    log: DataFrame, priced: DataFrame, inventory: DataFrame
) -> DataFrame:
    initial_states = _get_initial_states(inventory)
    steps = [
        priced.selectExpr(
            *placement.CONTENTION_COLUMNS,
            "requested_at",
            "action",
            "if(viable, quantity, null) as floor",
            "if(viable, -quantity, 0L) as change",
            "1 as times",
        ),
        filter_by_action(log, movements.ACTION).selectExpr(
            *_REQUEST_COLUMNS,
            "warehouse_id",
            f"{movements.REQUIRED_STOCK} as floor",
            f"{movements.STOCK_DELTA} as change",
            "1 as times",
        ),
        filter_by_action(log, STOCK_COUNT),
    ]
    multiplier = expr(f"if(action = '{placement.ACTION}' and is_first, 2, times)")
    viable_orders = priced.filter("viable").selectExpr(
        *_REQUEST_COLUMNS,
        "warehouse_id as ordered_from",
        "-quantity as change",
        "1 as times",
        "true as is_echo",
    )
    first_warehouse_deductions = attach(
        viable_orders, initial_states.filter("is_first"), ["product_id"]
    ).filter("ordered_from != warehouse_id")
    return union_by_name(
        [
            attach(union_by_name(steps), initial_states, STOCK_KEY).withColumn(
                "times", multiplier
            ),
            first_warehouse_deductions.drop("ordered_from"),
        ]
    )


def _get_initial_states(inventory: DataFrame) -> DataFrame:
    state_expr = "struct(cast(quantity_available as bigint) as balance, reorder_threshold as threshold) as state_before"
    return with_first_warehouse_flag(inventory.selectExpr(*STOCK_KEY, state_expr))


def _walk_stock(steps: DataFrame, closings: DataFrame) -> DataFrame:
    # For non-skewed products, one shuffle co-locates all warehouses and one pass computes their balances.
    is_hot_key = find_hot_keys(steps, ["product_id"])
    dependency_columns = {"needs": expr("if(is_echo, seq, null)"), "met": lit(False)}
    non_skewed_steps = (
        steps if is_hot_key is None else steps.filter(~is_hot_key)
    ).withColumns(dependency_columns)
    with_cutoffs = non_skewed_steps.join(closings, "coupon_id", "left").repartition(
        "product_id"
    )
    with_opening = _derive_opening_balances(
        OrderedGroups(STOCK_KEY, ["seq"], with_cutoffs)
    )
    balances = _compute_linked_balances(
        OrderedGroups(["product_id"], _STEP_ORDER, with_opening)
    ).drop(*dependency_columns)
    return (
        balances
        if is_hot_key is None
        else balances.unionByName(
            _compute_warehouse_balances(steps.filter(is_hot_key), closings)
        )
    )


def _compute_warehouse_balances(steps: DataFrame, closings: DataFrame) -> DataFrame:
    # An order is also deducted from its product's first warehouse, regardless of where it was placed. The other
    # warehouses never depend on the first, so their balances are computed before it.
    with_opening = materialize(_with_opening_balances(steps))
    segment_keys = [*STOCK_KEY, "counted_at"]
    first_warehouse, other_warehouses = (
        OrderedGroups.of(with_opening.filter(condition), segment_keys, ["seq"])
        for condition in ("is_first", "not is_first")
    )
    other_balances = materialize(_walk(other_warehouses, closings, skip="false"))
    accepted_orders = other_balances.filter(
        "viable and balance_after < balance_before"
    ).selectExpr("seq", "true as sold")
    first_with_sales = first_warehouse.transform(
        lambda df: df.join(accepted_orders, "seq", "left")
    )
    balances = other_balances.unionByName(
        _walk(first_with_sales, closings, skip="is_echo and sold is null").drop("sold")
    )
    return balances.withColumn("state_after", expr(_STATE_AFTER))


def _walk_products(
    opened: Callable[[DataFrame], DataFrame], steps: DataFrame, closings: DataFrame
) -> DataFrame:
    # Cancelling an order from one warehouse restocks all of them, so a product's warehouses are processed together.
    with_cutoffs = opened(steps).join(closings, "coupon_id", "left")
    return _compute_linked_balances(
        OrderedGroups.of(with_cutoffs, ["product_id"], _STEP_ORDER, sized_by=steps)
    )


def _compute_linked_balances(products: OrderedGroups) -> DataFrame:
    balance_inputs = {
        "delta": "if(seq > closes_at, 0, coalesce(change * times, 0))",
        "label": "if(viable, seq, null)",
    }
    balances = with_linked_balance(
        products.with_columns(**balance_inputs, floor="bigint(floor)"),
        ["warehouse_id", "counted_at"],
    )
    return (
        balances.withColumn(
            "balance_after",
            expr(
                f"if({_IS_STOCK_COUNT}, quantity, balance_before + if(taken, delta, 0))"
            ),
        )
        .withColumn("state_after", expr(_STATE_AFTER))
        .drop(*balance_inputs, "opening", "closes_at", "taken")
    )


def _with_stored_opening_balances(steps: DataFrame) -> DataFrame:
    thresholds = dict.fromkeys(
        ["old_threshold", "threshold"], col("state_before.threshold")
    )
    return steps.withColumns(
        {"counted_at": lit(0), "opening": col("state_before.balance")} | thresholds
    )


def _with_opening_balances(steps: DataFrame) -> DataFrame:
    return _derive_opening_balances(OrderedGroups.of(steps, STOCK_KEY, ["seq"]))


def _derive_opening_balances(stock_groups: OrderedGroups) -> DataFrame:
    # A stock count overwrites the row, so the segments between counts are independent of each other.
    last_count = latest(
        f"if({_IS_STOCK_COUNT}, struct(seq, quantity, threshold), null)"
    )
    return (
        stock_groups.with_preceding(counted=last_count)
        .with_columns(
            counted_at="counted.seq",
            opening="if(counted is null, state_before.balance, counted.quantity)",
            old_threshold="if(counted is null, state_before.threshold, counted.threshold)",
        )
        .with_columns(threshold=f"if({_IS_STOCK_COUNT}, threshold, old_threshold)")
        .rows.drop("counted")
    )


def _walk(segments: OrderedGroups, closings: DataFrame, skip: str) -> DataFrame:
    with_cutoffs = segments.transform(lambda df: df.join(closings, "coupon_id", "left"))
    with_cutoffs = with_cutoffs.with_columns(
        delta=f"if(seq > closes_at or {skip}, 0, change * times)"
    )
    balance_after = f"if({_IS_STOCK_COUNT}, quantity, balance_before + if(balance_before < floor, 0, delta))"
    balances = with_running_balance(
        with_cutoffs, opening="opening", floor="floor", delta="delta"
    )
    return balances.withColumn("balance_after", expr(balance_after)).drop(
        "opening", "delta", "closes_at"
    )
