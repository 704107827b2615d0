"""Replay the request log, applying each batch of evaluated requests in a single commit."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stallbook.lifecycle import cancellation, delivery, placement, refunds, returns
from stallbook.lifecycle import inventory as movements
from stallbook.lifecycle.coupons import quote_discounts, with_coupon
from stallbook.lifecycle.outcomes import (
    INVALID,
    NOT_FOUND,
    OUTCOMES_TABLE,
    mark_refunded,
    record_outcomes,
    validate_requests,
)
from stallbook.maintenance import stock_rules
from stallbook.maintenance.alerts import STOCK_COUNT
from stallbook.maintenance.invoices import build_invoices
from stallbook.operators.batches import split_key_ranges
from stallbook.operators.joins import filter_to_key_range, union_by_name, unseen
from stallbook.replay.orders import (
    STATUS_CHANGE,
    update_final_order_status,
    get_items_to_restock,
    filter_cancellation_transitions,
)
from stallbook.replay.payments import refunded_payments
from stallbook.replay.settlement import (
    AfterSalesOutcome,
    SalesOutcome,
    settle,
    with_placed_orders,
)
from stallbook.replay.stock import (
    update_closing_stock,
    build_step_alerts,
    get_request_balances,
    prepare_inventory,
)
from stallbook.session import small_broadcasts
from stallbook.sources.changes import Append, Change
from stallbook.sources.requests import filter_by_action
from stallbook.sources.schemas import (
    ACTION_COLUMNS,
    ID,
    LEDGER_SCHEMAS,
    STOCK_KEY,
    conform_to_schema,
)
from stallbook.sources.scratch import materialize, scratch_scope
from stallbook.sources.shop import Shop, Source

_RESULT_COLUMNS = (
    "seq",
    "action",
    "accepted",
    "reason",
    "message",
    "order_id",
    "payment_id",
    "return_id",
)
_COUNT_COLUMNS = ("stock_change", "movements", "invoices", "alerts")

# SQL expressions that derive a request's effects from its stored outcome.
EFFECTS = (
    f"case action when '{placement.ACTION}' then order_id when '{returns.ACTION}' then return_id end as new_id",
    f"if(accepted, if(action = '{placement.ACTION}', total_amount, coalesce(refund_amount, discount)), null) as amount",
    *_COUNT_COLUMNS,
)


def replay_request_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    batch_rows: int = 100_000_000,
) -> DataFrame:
    """Replay the full mixed log in ``seq`` order against shared tables, and return each request's outcome.

    Trigger rules apply in addition to each request's direct effects: stock moves twice for a placed, cancelled
    or returned order, new payments are invoiced, and an alert is raised when stock crosses its threshold.
    A status change is validated against the order's status at that point, not the logged ``old_status``.

    Each outcome includes the ``new_id`` of the order or return created, the ``amount`` charged, refunded or quoted,
    the net ``stock_change`` across all warehouses, and the number of ``movements``, ``invoices`` and ``alerts``
    written. Requests are committed with all their effects in batches of about ``batch_rows``. A rerun resumes from
    the last commit.
    """
    shop = Shop.for_update(spark, source, output)
    replay_in_batches(
        shop, shop["request_log"], OUTCOMES_TABLE, plan_replay, batch_rows
    )
    return read_replay_outcomes(shop)


def replay_in_batches(
    shop: Shop,
    log: DataFrame,
    outcomes_table: str,
    plan_batch: Callable[[Shop, DataFrame], list[Change]],
    batch_rows: int,
) -> None:
    """Batch requests not yet in ``outcomes_table`` by ``seq`` range, and commit the changes ``plan_batch`` returns."""
    with small_broadcasts(shop.spark):
        pending = filter_unprocessed_requests(shop, log, outcomes_table)
        if pending_count := pending.count():
            for batch_filter in split_key_ranges(
                pending, "seq", ceil(pending_count / batch_rows)
            ):
                with scratch_scope(shop.spark):
                    shop.commit(plan_batch(shop, pending.filter(batch_filter)))


def filter_unprocessed_requests(
    shop: Shop, log: DataFrame, outcomes_table: str = OUTCOMES_TABLE
) -> DataFrame:
    """Return the log rows that have no stored outcome yet."""
    return unseen(
        log, filter_to_key_range(shop.near(outcomes_table, log), log, "seq"), ["seq"]
    )


def read_replay_outcomes(shop: Shop) -> DataFrame:
    """Return each processed request's outcome, the IDs it referenced or created, and its effects."""
    return shop[OUTCOMES_TABLE].selectExpr(*_RESULT_COLUMNS, *EFFECTS)


def plan_replay(shop: Shop, log: DataFrame) -> list[Change]:
    """Evaluate requests of any action type and return the changes to commit."""
    requests = deduplicate_requests(log)
    changes, outcomes = plan_settlement_changes(
        shop, log, requests, *settle(shop, requests)
    )
    return [*changes, Append(OUTCOMES_TABLE, outcomes)]


def deduplicate_requests(log: DataFrame) -> DataFrame:
    """Deduplicate requests with a known action and materialize them, partitioned by action for partition pruning."""
    return materialize(
        log.filter(col("action").isin(*ACTION_COLUMNS)).distinct(),
        partition_by="action",
    )


def plan_settlement_changes(
    shop: Shop,
    log: DataFrame,
    requests: DataFrame,
    sales: SalesOutcome,
    after_sales: AfterSalesOutcome,
) -> tuple[list[Change], DataFrame]:
    """Return the table changes for the evaluated requests, and the outcome of every request in ``log``."""
    steps = sales.contest.steps
    unknown = (
        log.filter(~col("action").isin(*ACTION_COLUMNS))
        .select("seq", "action")
        .distinct()
    )
    changes = [
        *_plan_placement_changes(shop, sales),
        *_plan_order_changes(shop, sales.placed, after_sales),
        *_plan_stock_changes(shop, requests, steps),
        Append(OUTCOMES_TABLE, _build_quotes(shop, requests, sales.contest.closings)),
        Append(
            OUTCOMES_TABLE,
            validate_requests(unknown, {INVALID: "true"}).withColumn(
                "message", lit("Unknown action")
            ),
        ),
    ]

    def union_appends(table: str) -> DataFrame:
        return union_by_name(
            conform_to_schema(change.rows, LEDGER_SCHEMAS[table] | {"seq": ID})
            for change in changes
            if change.table == table
        )

    stock_movements = materialize(union_appends("stock_movements"))
    stock_deltas = steps.selectExpr(
        "seq",
        "coalesce(balance_after, 0) - coalesce(balance_before, 0) as stock_change",
    )
    effects = [
        stock_deltas.filter("stock_change != 0"),
        stock_movements.selectExpr("seq", "1 as movements"),
        union_appends("invoices").selectExpr("seq", "1 as invoices"),
        union_appends("inventory_alerts").selectExpr("seq", "1 as alerts"),
    ]
    totals = (
        union_by_name(effects)
        .groupBy("seq")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    outcomes = (
        union_appends(OUTCOMES_TABLE)
        .drop(*_COUNT_COLUMNS)
        .join(totals, "seq", "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
    other_changes = [
        change
        for change in changes
        if change.table not in (OUTCOMES_TABLE, "stock_movements")
    ]
    return [*other_changes, Append("stock_movements", stock_movements)], outcomes


def _plan_placement_changes(shop: Shop, sales: SalesOutcome) -> list[Change]:
    inserts_by_table = placement.build_insert_rows(sales.placed)
    sold_items = sales.placed.selectExpr(
        "seq", "order_item_id as source_id", "order_item_id", "product_id", "quantity"
    )
    stock_deductions = stock_rules.ITEM_INSERTED.movements(
        sold_items, prepare_inventory(shop), "seq"
    )
    return [
        record_outcomes(placement.ACTION, union_by_name([sales.placed, sales.refused])),
        *(Append(table, df) for table, df in inserts_by_table.items()),
        placement.increment_coupon_usage(shop["coupons"], sales.placed),
        Append("stock_movements", stock_deductions),
        Append("invoices", build_invoices(sales.placed, "seq")),
    ]


def _plan_order_changes(
    shop: Shop, placed_orders: DataFrame, after_sales: AfterSalesOutcome
) -> list[Change]:
    history = after_sales.history
    returned = after_sales.returned
    inventory = prepare_inventory(shop)
    _, all_items, payments = with_placed_orders(shop, placed_orders)
    restock_items = get_items_to_restock(history, all_items)
    cancel_requests = history.filter(f"action = '{cancellation.ACTION}'")
    lines_by_rule = {
        stock_rules.CANCEL_ORDER: stock_rules.build_cancelled_lines(
            cancel_requests.filter("accepted"), restock_items
        ),
        stock_rules.STATUS_CANCELLED: stock_rules.build_cancelled_lines(
            filter_cancellation_transitions(history), restock_items
        ),
        stock_rules.PROCESS_RETURN: returns.to_event_lines(returned),
        stock_rules.RETURN_INSERTED: returns.to_event_lines(returned),
    }
    return [
        record_outcomes(cancellation.ACTION, cancel_requests),
        record_outcomes(STATUS_CHANGE, history.filter(f"action = '{STATUS_CHANGE}'")),
        record_outcomes(refunds.ACTION, after_sales.refunds),
        record_outcomes(delivery.ACTION, after_sales.deliveries),
        record_outcomes(
            returns.ACTION,
            returns.outcomes(history.filter(f"action = '{returns.ACTION}'"), returned),
        ),
        update_final_order_status(history),
        mark_refunded(refunded_payments(payments, history, after_sales.fates)),
        Append("returns", returns.build_return_rows(returned)),
        Append("refunds", refunds.build_refund_rows(returned)),
        Append(
            "refunds", refunds.build_refund_rows(after_sales.refunds.filter("accepted"))
        ),
        Append("invoices", delivery.invoices(after_sales.deliveries)),
        *(
            Append("stock_movements", rule.movements(lines, inventory, "seq"))
            for rule, lines in lines_by_rule.items()
        ),
    ]


def _plan_stock_changes(shop: Shop, log: DataFrame, steps: DataFrame) -> list[Change]:
    def join_balances(action: str) -> DataFrame:
        return filter_by_action(log, action).join(
            get_request_balances(steps, action), "seq", "left"
        )

    movement_outcomes = movements.with_movement_verdict(join_balances(movements.ACTION))
    return [
        record_outcomes(movements.ACTION, movement_outcomes),
        record_outcomes(
            STOCK_COUNT,
            validate_requests(
                join_balances(STOCK_COUNT), {NOT_FOUND: "stocked is null"}
            ),
        ),
        update_closing_stock(steps),
        Append("stock_movements", movements.build_movement_rows(movement_outcomes)),
        Append("inventory_alerts", build_step_alerts(steps)),
    ]


def _build_quotes(shop: Shop, log: DataFrame, coupon_cutoffs: DataFrame) -> DataFrame:
    requests = with_coupon(filter_by_action(log, "apply_coupon"), shop["coupons"]).join(
        coupon_cutoffs, "coupon_id", "left"
    )
    return quote_discounts(
        requests.withColumn("uses_left", expr("if(seq > closes_at, 0, uses_left)"))
    )
