"""Cancel orders within the cancellation window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.lifecycle.outcomes import (
    NOT_FOUND,
    accept_first_valid,
    read_request_log,
    mark_refunded,
    select_order_fields,
    read_pruned_orders,
    pending,
    record_outcomes,
    read_outcomes,
)
from stallbook.maintenance.stock_rules import (
    CANCEL_ORDER,
    adjust_stock,
    build_cancelled_lines,
    compute_restock_totals,
)
from stallbook.operators.joins import look_up, union_by_name
from stallbook.sources.changes import Append, Update
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "cancel_order"
WINDOW_HOURS = 24

# Rejection reasons in order of precedence. Elapsed time is truncated to hours, so 24:59 is within the window.
REJECTION_RULES = {
    NOT_FOUND: "created_at is null",
    f"Cannot cancel — {WINDOW_HOURS} hour window has passed": (
        f"requested_at >= created_at + interval {WINDOW_HOURS + 1} hours"
    ),
    "Order is already cancelled": "status = 'cancelled'",
    "Cannot cancel a delivered order": "status = 'delivered'",
}

_EFFECT_COLUMNS = ("movements_logged", "payments_refunded", "units_restored")


def cancel_orders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    restock_once: bool = False,
) -> DataFrame:
    """Cancel the requested orders and return each request's outcome with its movement, refund and restock counts.

    An accepted request restores stock at every warehouse, logs one movement per line and marks all of
    the order's payments as refunded, regardless of status. With ``restock_once``, each line is restocked only at
    its product's first warehouse, which keeps balances consistent with the ledger.
    """
    shop = Shop.for_update(spark, source, output)
    pending_requests = pending(shop, ACTION)
    requests = look_up(
        pending_requests,
        select_order_fields(read_pruned_orders(shop, pending_requests)),
        ["order_id"],
    )
    outcomes = accept_first_valid(
        requests,
        "order_id",
        REJECTION_RULES,
        ("status", "cancelled"),
        read_request_log(shop, ACTION),
    )
    outcomes = materialize(
        outcomes.select("seq", "action", "order_id", "accepted", "reason")
    )

    accepted = outcomes.filter("accepted").select("seq", "order_id")
    lines = materialize(
        build_cancelled_lines(accepted, shop.near("order_items", accepted))
    )
    inventory = shop.near("inventory", lines)
    movements = CANCEL_ORDER.movements(lines, inventory)
    if restock_once:
        stock_deltas = movements.selectExpr(
            "source_id", *STOCK_KEY, "quantity as change"
        )
    else:
        stock_deltas = compute_restock_totals(lines, "source_id").withColumnRenamed(
            "units", "change"
        )
    restocks = stock_deltas.join(inventory, STOCK_KEY if restock_once else "product_id")
    payments = shop["payments"].join(accepted, "order_id")
    shop.commit(
        [
            record_outcomes(ACTION, _with_effects(outcomes, lines, payments, restocks)),
            Update(
                "orders",
                accepted.selectExpr("order_id as id"),
                {"status": "'cancelled'"},
            ),
            adjust_stock(stock_deltas),
            Append("stock_movements", movements),
            mark_refunded(payments),
        ]
    )
    return read_outcomes(
        shop, ACTION, "order_id", "accepted", "reason", *_EFFECT_COLUMNS
    )


def _with_effects(
    outcomes: DataFrame, lines: DataFrame, payments: DataFrame, restocks: DataFrame
) -> DataFrame:
    effects = union_by_name(
        [
            lines.selectExpr("source_id as seq", "1 as movements_logged"),
            payments.selectExpr("seq", "1 as payments_refunded"),
            restocks.filter("quantity_available is not null").selectExpr(
                "source_id as seq", "change as units_restored"
            ),
        ]
    )
    totals = effects.groupBy("seq").agg(
        *(expr(f"sum({name}) as {name}") for name in _EFFECT_COLUMNS)
    )
    return outcomes.join(totals, "seq", "left").fillna(0, list(_EFFECT_COLUMNS))
