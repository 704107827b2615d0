"""Compute the outcomes for a batch of the mixed request log before anything is written."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stallbook.lifecycle import cancellation, placement, returns
from stallbook.lifecycle.contest import Contest
from stallbook.maintenance.stock_rules import (
    build_cancelled_lines,
    compute_restock_totals,
)
from stallbook.operators.joins import attach, symmetric_difference, union_by_name
from stallbook.replay.orders import (
    get_items_to_restock,
    order_history,
    filter_cancellation_transitions,
)
from stallbook.replay.payments import (
    evaluate_delivery_requests,
    evaluate_refund_requests,
    match_returns_to_payments,
    resolve_payment_refunds,
)
from stallbook.replay.stock import (
    get_request_balances,
    build_restock_steps,
    compute_stock_history,
    prepare_inventory,
)
from stallbook.session import run_concurrently
from stallbook.sources.requests import filter_by_action
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop

ORDER_TABLES = ("orders", "order_items", "payments")


@dataclass(frozen=True)
class SalesOutcome:
    """Results of allocating stock and coupons to order placement requests."""

    contest: Contest
    placed: DataFrame
    refused: DataFrame


@dataclass(frozen=True)
class AfterSalesOutcome:
    """Results of the requests made against existing orders."""

    history: DataFrame
    fates: DataFrame
    refunds: DataFrame
    deliveries: DataFrame
    returned: DataFrame


def settle(shop: Shop, log: DataFrame) -> tuple[SalesOutcome, AfterSalesOutcome]:
    """Evaluate deduplicated requests of all action types as if they ran sequentially.

    Order histories determine restocks, and stock determines which orders are placed. The dependency is only
    circular when a request references an order placed in the same batch; see ``_resolve_new_order_references``.
    """
    priced = materialize(
        placement.price_orders(shop, filter_by_action(log, placement.ACTION))
    )
    orders, items, payments = with_placed_orders(shop, None)
    history = order_history(log, orders, items, payments)
    tasks = [
        partial(_settle_sales, shop, log, priced, history, items),
        partial(after_sales_of, shop, history, payments),
    ]
    sales, after_sales = run_concurrently(shop.spark, tasks)
    if not _references_placed_orders(history, sales.placed):
        return sales, after_sales
    sales, history = _resolve_new_order_references(shop, log, priced, history, sales)
    return sales, after_sales_of(
        shop, history, with_placed_orders(shop, sales.placed)[-1]
    )


def with_placed_orders(shop: Shop, placed: DataFrame | None) -> list[DataFrame]:
    """Return orders, lines and payments with rows for ``placed`` appended. Only new orders have a ``placed_seq``."""
    tables = {table: shop[table] for table in ORDER_TABLES}
    tables["orders"] = tables["orders"].withColumn(
        "placed_seq", expr("cast(null as bigint)")
    )
    if placed is None:
        return list(tables.values())
    new_rows = placement.build_insert_rows(placed)
    return [union_by_name([df, new_rows[table]]) for table, df in tables.items()]


def resolve_sales(shop: Shop, priced: DataFrame, contest: Contest) -> SalesOutcome:
    """Accept or reject priced orders using the allocation in ``contest``, and assign ids to those accepted."""
    balances = get_request_balances(contest.steps, placement.ACTION)
    return SalesOutcome(
        contest, *placement.decide_orders(shop, priced, balances, contest.closings)
    )


def after_sales_of(
    shop: Shop, history: DataFrame, payments: DataFrame
) -> AfterSalesOutcome:
    """Resolve payment outcomes for the order histories and assign return ids."""
    payment_refunds = resolve_payment_refunds(history, payments)
    returns_with_ids = returns.assign_return_ids(
        shop, materialize(match_returns_to_payments(history, payment_refunds))
    )
    return AfterSalesOutcome(
        history,
        payment_refunds,
        refunds=materialize(evaluate_refund_requests(history, payment_refunds)),
        deliveries=materialize(evaluate_delivery_requests(history, payment_refunds)),
        returned=returns.with_warehouse(returns_with_ids, prepare_inventory(shop)),
    )


def compute_restocks(history: DataFrame, items: DataFrame) -> DataFrame:
    """Compute, per request and product, the quantity restocked at each warehouse (``change``) and its multiplier (``times``)."""
    request_columns = ("seq", "requested_at", "action", "order_id")
    accepted = history.filter("accepted")
    cancellation_events = accepted.filter(f"action = '{cancellation.ACTION}'").union(
        filter_cancellation_transitions(history)
    )
    cancellations = cancellation_events.groupBy(*request_columns).agg(
        expr("count(*) as times")
    )
    restock_totals = compute_restock_totals(
        build_cancelled_lines(cancellations, items), "source_id"
    )
    cancellation_restocks = cancellations.join(
        restock_totals.selectExpr("source_id as seq", "product_id", "units as change"),
        "seq",
    )
    return_restocks = accepted.filter(f"action = '{returns.ACTION}'").selectExpr(
        *request_columns, "product_id", "coalesce(quantity, 0) as change", "2 as times"
    )
    return union_by_name([cancellation_restocks, return_restocks])


def _settle_sales(
    shop: Shop, log: DataFrame, priced: DataFrame, history: DataFrame, items: DataFrame
) -> SalesOutcome:
    restocks = compute_restocks(history, get_items_to_restock(history, items))
    return resolve_sales(
        shop,
        priced,
        compute_stock_history(log, priced, restocks, prepare_inventory(shop)),
    )


def _resolve_new_order_references(
    shop: Shop,
    log: DataFrame,
    priced: DataFrame,
    history: DataFrame,
    sales: SalesOutcome,
) -> tuple[SalesOutcome, DataFrame]:
    """Revise the initial pass, which ignored orders placed in this batch, until the referenced orders converge.

    Each iteration re-evaluates only requests whose orders changed in the previous one, recomputes balances only for
    products whose restocks changed, and reassigns ids only to later orders. The correct prefix of the log therefore
    grows with every iteration. The shop's tables are read only before the loop.
    """
    max_ids = {
        table: shop[table].selectExpr("coalesce(max(id), 0)").first()[0]
        for table in ORDER_TABLES
    }
    is_new_order = f"order_id > {max_ids['orders']}"
    # Order and payment ids increment together, so a new payment's order id is a fixed offset from its own id.
    target_order_id = f"coalesce(order_id, try_add(payment_id, {max_ids['orders'] - max_ids['payments']})) as order_id"
    dependent_requests = materialize(
        log.join(
            history.selectExpr("seq", target_order_id)
            .filter(is_new_order)
            .toDF("seq", "meant"),
            "seq",
        )
    )
    # A new order that reuses a deleted order's id inherits its orphaned lines and payments.
    orphans = Shop(shop.spark).with_tables(
        orders=shop["orders"].limit(0),
        order_items=materialize(shop["order_items"].filter(is_new_order)),
        payments=materialize(shop["payments"].filter(is_new_order)),
    )
    product_ids = union_by_name(
        df.select("product_id")
        for df in (priced.filter("viable"), orphans["order_items"])
    ).distinct()
    inventory = materialize(
        attach(shop["inventory"], product_ids, ["product_id"], "left_semi")
    )

    previous_orders = sales.placed.limit(0)
    revised_history = history.limit(0)
    restocks = compute_restocks(revised_history, orphans["order_items"])
    while True:
        referenced_orders = materialize(
            sales.placed.join(
                dependent_requests.selectExpr("meant as order_id").distinct(),
                "order_id",
            )
        )
        changed_order_ids = symmetric_difference(
            previous_orders, referenced_orders
        ).selectExpr("order_id as meant")
        affected_requests = materialize(
            dependent_requests.join(changed_order_ids, "meant", "left_semi")
        )
        if affected_requests.isEmpty():
            break
        orders, items, payments = with_placed_orders(orphans, referenced_orders)
        history_updates = order_history(affected_requests, orders, items, payments)
        previous_orders = referenced_orders
        revised_history = materialize(
            union_by_name(
                [
                    revised_history.join(affected_requests, "seq", "left_anti"),
                    history_updates,
                ]
            )
        )
        previous_restocks = restocks
        restocks = materialize(
            union_by_name(
                [
                    previous_restocks.join(affected_requests, "seq", "left_anti"),
                    compute_restocks(history_updates, items),
                ]
            )
        )
        changed_keys = materialize(
            symmetric_difference(previous_restocks, restocks).select(
                "seq", "product_id"
            )
        )
        (start,) = changed_keys.selectExpr("min(seq)").first()
        if start is None:
            break
        steps = build_restock_steps(
            restocks.join(changed_keys, changed_keys.columns, "left_semi"), inventory
        )
        sales = _revise_sales_from(
            start, sales, sales.contest.revised(changed_keys, steps), priced, max_ids
        )
    return sales, materialize(
        union_by_name(
            [history.join(revised_history, "seq", "left_anti"), revised_history]
        )
    )


def _revise_sales_from(
    start: int,
    sales: SalesOutcome,
    contest: Contest,
    priced: DataFrame,
    max_ids: dict[str, int],
) -> SalesOutcome:
    """Keep the sales with ``seq`` before ``start`` and recompute the rest from the revised ``contest``."""
    placed, rejected = (
        df.filter(f"seq < {start}") for df in (sales.placed, sales.refused)
    )
    placed_count = placed.count()
    single_row = priced.sparkSession.range(1, numPartitions=1)
    max_id_tables = {
        table: single_row.selectExpr(f"{max_id + placed_count}L as id")
        for table, max_id in max_ids.items()
    }
    remaining_inputs = (
        df.filter(f"seq >= {start}")
        for df in (priced, get_request_balances(contest.steps, placement.ACTION))
    )
    revised_placed, revised_rejected = placement.decide_orders(
        max_id_tables, *remaining_inputs, contest.closings
    )
    return SalesOutcome(
        contest,
        placed.unionByName(revised_placed),
        rejected.unionByName(revised_rejected),
    )


def _references_placed_orders(history: DataFrame, placed: DataFrame) -> bool:
    matches = (
        placed.join(history.select(key).distinct(), key, "left_semi")
        for key in ("order_id", "payment_id")
    )
    return not union_by_name(matches).isEmpty()
