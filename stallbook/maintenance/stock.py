"""Jobs that update stock balances and the movement ledger from order lines, returns and cancellations.

Both these batch jobs and their streaming counterpart commit balances and the ledger together, so either
can use the ledger to identify events that have already been processed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.maintenance.stock_rules import (
    ITEM_INSERTED,
    RETURN_INSERTED,
    STATUS_CANCELLED,
    StockRule,
    adjust_stock,
    compute_cancellation_totals,
    build_cancelled_lines,
    compute_line_totals,
    filter_unlogged_events,
    build_returned_lines,
    build_sold_lines,
)
from stallbook.operators.joins import union_by_name
from stallbook.sources.changes import Append, Change
from stallbook.sources.requests import get_cancellations
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source


def deduct_stock_for_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduct each new order line from its product's first warehouse, and log the movement.

    There is no stock check, so balances can go negative. Returns the totals per inventory row.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_sales(shop, shop["order_items"]))
    return _get_cumulative_totals(shop, ITEM_INSERTED, "-change as units_deducted")


def restock_for_returns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restock each newly returned line at every warehouse of its product, and log the movement at the first.

    Returns the totals per inventory row.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_returns(shop, shop["returns"], shop["order_items"]))
    return _get_cumulative_totals(shop, RETURN_INSERTED, "change as units_restored")


def restock_for_cancellations(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restore stock at every warehouse whenever an order's status changes to cancelled, and log the movements.

    Returns the totals per inventory row.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_cancellations(shop, shop["request_log"], shop["order_items"]))
    return _get_cumulative_totals(shop, STATUS_CANCELLED, "change as units_restored")


def plan_sales(shop: Shop, items: DataFrame) -> list[Change]:
    """Build the changes that deduct stock and log movements for order lines not yet in the ledger."""
    lines = build_sold_lines(filter_unlogged_events(shop, items, "id", ITEM_INSERTED))
    return _plan_stock_changes(shop, ITEM_INSERTED, lines, compute_line_totals(lines))


def plan_returns(shop: Shop, returns: DataFrame, items: DataFrame) -> list[Change]:
    """Build the changes that restore stock and log movements for returns not yet in the ledger."""
    lines = build_returned_lines(
        filter_unlogged_events(shop, returns, "id", RETURN_INSERTED), items
    )
    return _plan_stock_changes(shop, RETURN_INSERTED, lines, compute_line_totals(lines))


def plan_cancellations(
    shop: Shop, request_log: DataFrame, items: DataFrame
) -> list[Change]:
    """Build the changes that restore stock and log movements for cancellations not yet in the ledger."""
    events = filter_unlogged_events(
        shop, get_cancellations(request_log), "seq", STATUS_CANCELLED
    )
    return _plan_stock_changes(
        shop,
        STATUS_CANCELLED,
        build_cancelled_lines(events, items),
        compute_cancellation_totals(events, items),
    )


def reconcile_stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run all sales, returns and cancellations, and report the drift between balances and the ledger.

    They drift because a return is restocked at every warehouse but logged at one, and because a
    cancellation logs every line but restores only one per product.
    """
    shop = Shop.open(spark, source)
    inventory = shop["inventory"]
    items = shop["order_items"]
    totals_by_rule = {
        ITEM_INSERTED: compute_line_totals(items),
        RETURN_INSERTED: compute_line_totals(
            build_returned_lines(shop["returns"], items)
        ),
        STATUS_CANCELLED: compute_cancellation_totals(
            get_cancellations(shop["request_log"]), items
        ),
    }
    adjustments = union_by_name(
        rule.effects(totals, inventory) for rule, totals in totals_by_rule.items()
    )
    return _with_adjustment_totals(
        inventory, adjustments, "change", "logged_change"
    ).selectExpr(
        *STOCK_KEY,
        "change as balance_change",
        "logged_change as ledger_change",
        "change - logged_change as drift",
        "quantity_available + change as closing_quantity",
    )


def _plan_stock_changes(
    shop: Shop, rule: StockRule, lines: DataFrame, totals: DataFrame
) -> list[Change]:
    inventory = shop.near("inventory", totals)
    adjustments = materialize(rule.effects(totals, inventory))
    return [
        adjust_stock(adjustments),
        Append("stock_movements", rule.movements(lines, inventory)),
        Append("stock_adjustments", adjustments),
    ]


def _get_cumulative_totals(shop: Shop, rule: StockRule, units_expr: str) -> DataFrame:
    adjustments = shop["stock_adjustments"].filter(f"cause = '{rule.cause}'")
    totals = _with_adjustment_totals(
        shop["inventory"], adjustments, "change", "movements_logged"
    )
    return totals.selectExpr(
        *STOCK_KEY, units_expr, "movements_logged", "quantity_available"
    )


def _with_adjustment_totals(
    inventory: DataFrame, adjustments: DataFrame, *columns: str
) -> DataFrame:
    totals = adjustments.groupBy(*STOCK_KEY).agg(
        *(expr(f"sum({name}) as {name}") for name in columns)
    )
    return inventory.join(totals, STOCK_KEY, "left").fillna(0, list(columns))
