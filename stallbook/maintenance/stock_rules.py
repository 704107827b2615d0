"""Rules that derive stock adjustments and ledger movements from sales, returns and cancellations.

The rules operate on *event lines*: order lines with the ``source_id`` of the sale, return or cancellation
that triggered the movement. A product's first warehouse is its lowest ``warehouse_id``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stallbook.functions.text import render_template
from stallbook.operators.joins import attach, filter_to_key_range, unseen
from stallbook.sources.changes import Update
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.shop import Shop

_LINE_COLUMNS = ("id as order_item_id", "order_id", "product_id", "quantity")


@dataclass(frozen=True)
class StockRule:
    """Stock adjustment and logging rule for one event type.

    Lines are logged at the product's first warehouse unless ``logs_everywhere`` is set. Lines for products
    without inventory are skipped unless ``logs_unstocked`` is set, which logs them with a null warehouse.
    """

    cause: str
    movement_type: str
    note: str
    logs_everywhere: bool = False
    logs_unstocked: bool = False

    def movements(
        self, lines: DataFrame, inventory: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Build ledger rows for the given event lines, passing through ``extra_columns``."""
        if self.logs_everywhere:
            warehouse_lines = lines.join(inventory.select(*STOCK_KEY), "product_id")
        else:
            how = "left" if self.logs_unstocked else "inner"
            warehouse_lines = attach(
                lines, get_first_warehouses(inventory), ["product_id"], how
            )
        return warehouse_lines.withColumn(
            "note", render_template(self.note)
        ).selectExpr(
            *STOCK_KEY,
            f"'{self.movement_type}' as movement_type",
            "quantity",
            "note",
            f"'{self.cause}' as cause",
            "source_id",
            "order_item_id",
            *extra_columns,
        )

    def effects(self, totals: DataFrame, inventory: DataFrame) -> DataFrame:
        """Compute ``change``, ``logged_change`` and ``movements_logged`` per inventory row of the products in ``totals``.

        Stock is deducted from the first warehouse only, but restored in full at every warehouse.
        """
        is_outbound = self.movement_type == "stock_out"
        log_condition = "true" if self.logs_everywhere else "is_first"
        return with_first_warehouse_flag(
            inventory.join(totals, "product_id")
        ).selectExpr(
            f"'{self.cause}' as cause",
            *STOCK_KEY,
            "if(is_first, -units, 0) as change" if is_outbound else "units as change",
            f"if({log_condition}, {-1 if is_outbound else 1} * logged_units, 0) as logged_change",
            f"if({log_condition}, lines, 0) as movements_logged",
        )


# Rules triggered by a row-level change alone.
ITEM_INSERTED = StockRule(
    "item_inserted", "stock_out", "Auto deducted for order item id {source_id}"
)
RETURN_INSERTED = StockRule(
    "return_inserted", "returned", "Auto restored for return id {source_id}"
)
STATUS_CANCELLED = StockRule(
    "status_cancelled",
    "stock_in",
    "Restored due to cancelled order id {order_id}",
    logs_everywhere=True,
)

# Rules applied directly by an accepted request.
CANCEL_ORDER = StockRule(
    "cancel_order",
    "stock_in",
    "Order cancelled — order id {order_id}",
    logs_unstocked=True,
)
PROCESS_RETURN = StockRule(
    "process_return", "returned", "Return id {source_id}", logs_unstocked=True
)


def get_first_warehouses(
    inventory: DataFrame, alias: str = "warehouse_id"
) -> DataFrame:
    """Return each stocked product's lowest warehouse ID in a column named ``alias``."""
    return inventory.groupBy("product_id").agg(expr(f"min(warehouse_id) as {alias}"))


def with_first_warehouse_flag(inventory: DataFrame) -> DataFrame:
    """Add ``is_first`` to flag each product's first warehouse. Each window partition has one row per warehouse."""
    first_warehouse_id = F.min("warehouse_id").over(Window.partitionBy("product_id"))
    return inventory.withColumn("is_first", col("warehouse_id") == first_warehouse_id)


def build_sold_lines(items: DataFrame) -> DataFrame:
    """Build event lines for newly inserted order lines."""
    return items.selectExpr("id as source_id", *_LINE_COLUMNS)


def build_returned_lines(returns: DataFrame, items: DataFrame) -> DataFrame:
    """Build event lines for returns (``id``, ``order_item_id``) that have a matching order line."""
    events = returns.selectExpr("id as source_id", "order_item_id")
    return events.join(items.selectExpr(*_LINE_COLUMNS), "order_item_id")


def build_cancelled_lines(cancellations: DataFrame, items: DataFrame) -> DataFrame:
    """Build event lines by joining each cancellation (``seq``, ``order_id``) to every line of its order."""
    return cancellations.selectExpr("seq", "seq as source_id", "order_id").join(
        items.selectExpr(*_LINE_COLUMNS), "order_id"
    )


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sold or returned event lines into ``units``, ``logged_units`` and ``lines`` per product."""
    units_expr = "sum(coalesce(quantity, 0))"
    return lines.groupBy("product_id").agg(
        expr(f"{units_expr} as units"),
        expr(f"{units_expr} as logged_units"),
        expr("count(*) as lines"),
    )


def compute_restock_totals(lines: DataFrame, *event_keys: str) -> DataFrame:
    """Aggregate like ``compute_line_totals``, per cancelled order, restocking only each product's lowest-ID line."""
    return lines.groupBy(*event_keys, "product_id").agg(
        expr("min_by(coalesce(quantity, 0L), order_item_id) as units"),
        expr("sum(coalesce(quantity, 0)) as logged_units"),
        expr("count(*) as lines"),
    )


def compute_cancellation_totals(
    cancellations: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute per-product totals, multiplying by each order's cancellation count to avoid join fan-out."""
    cancellation_counts = cancellations.groupBy("order_id").agg(
        expr("count(*) as times")
    )
    lines = attach(items.selectExpr(*_LINE_COLUMNS), cancellation_counts, ["order_id"])
    agg_exprs = (
        expr(f"sum(times * {name}) as {name}")
        for name in ("units", "logged_units", "lines")
    )
    return (
        compute_restock_totals(lines, "order_id", "times")
        .groupBy("product_id")
        .agg(*agg_exprs)
    )


def adjust_stock(adjustments: DataFrame) -> Update:
    """Build an update that adds ``change`` per inventory row, or at every warehouse if there is no warehouse column."""
    keys = [key for key in STOCK_KEY if key in adjustments.columns]
    net_changes = (
        adjustments.groupBy(*keys)
        .agg(expr("sum(change) as change"))
        .filter("change != 0")
    )
    return Update(
        "inventory",
        net_changes,
        {"quantity_available": "quantity_available + change"},
        keys,
    )


def filter_unlogged_events(
    shop: Shop, events: DataFrame, key: str, rule: StockRule
) -> DataFrame:
    """Return the events whose ``key`` is not yet recorded as a ledger ``source_id`` for this rule."""
    ledger = shop.near(
        "stock_movements",
        events.selectExpr(f"'{rule.cause}' as cause", f"{key} as source_id"),
    )
    logged_keys = ledger.filter(f"cause = '{rule.cause}'").selectExpr(
        f"source_id as {key}"
    )
    return unseen(events, filter_to_key_range(logged_keys, events, key), [key])
