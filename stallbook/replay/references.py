"""Resolve requests that reference an order by ``placed_seq``, the ``seq`` of the request that placed it.

The dependency is circular: whether the order exists depends on stock, and stock depends on what these requests restock.
However, a request's effect on an existing order depends only on the other requests for that order. Each order's history
is therefore computed once, speculatively assuming it is placed, and its restocks enter the product's running balance as
steps conditional on that placement. Ids are assigned afterwards.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stallbook.lifecycle import placement
from stallbook.lifecycle.outcomes import OUTCOMES_TABLE
from stallbook.lifecycle.refunds import select_payment_fields
from stallbook.operators.joins import (
    attach,
    symmetric_difference,
    filter_to_key_range,
    look_up,
    union_by_name,
)
from stallbook.operators.ordered import OrderedGroups, latest
from stallbook.replay.orders import order_history
from stallbook.replay.settlement import (
    ORDER_TABLES,
    AfterSalesOutcome,
    SalesOutcome,
    after_sales_of,
    compute_restocks,
    resolve_sales,
    with_placed_orders,
)
from stallbook.replay.stock import (
    compute_linked_stock_history,
    build_restock_steps,
    prepare_inventory,
)
from stallbook.session import run_concurrently
from stallbook.sources.requests import filter_by_action
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop

FOLLOWUP_OUTCOMES = "followup_outcomes"

_ID_COLUMNS = ("order_id", "order_item_id", "payment_id")


def settle_references(
    shop: Shop, log: DataFrame, references: DataFrame
) -> tuple[SalesOutcome, AfterSalesOutcome, DataFrame]:
    """Evaluate deduplicated follow-up requests as if they ran sequentially.

    ``references`` holds the ``seq`` and ``placed_seq`` of each request that references a placement. They are returned
    with their resolved ids, excluding those that do not match a previously placed order.
    """
    priced, stored_refs = run_concurrently(
        shop.spark,
        [
            lambda: materialize(
                placement.price_orders(shop, filter_by_action(log, placement.ACTION))
            ),
            lambda: materialize(
                attach(
                    references,
                    _read_stored_placements(shop, references),
                    ["placed_seq"],
                )
            ),
        ],
    )
    (existing_history, existing_restocks), (
        speculative_history,
        speculative_restocks,
    ) = run_concurrently(
        shop.spark,
        [
            partial(_build_existing_order_histories, shop, log, stored_refs),
            partial(_build_speculative_histories, shop, log, priced),
        ],
    )
    inventory = prepare_inventory(shop)
    orphaned_lines = _find_orphaned_lines(shop)
    assumed_restocks = materialize(
        union_by_name([existing_restocks, speculative_restocks])
    )
    contest = compute_linked_stock_history(log, priced, assumed_restocks, inventory)

    # One pass is enough unless a new order inherits orphaned lines or shares its seq with a stored placement.
    while True:
        sales = resolve_sales(shop, priced, contest)
        new_history = materialize(_with_assigned_ids(speculative_history, sales.placed))
        items = union_by_name(
            [orphaned_lines, placement.build_insert_rows(sales.placed)["order_items"]]
        )
        expected_restocks = union_by_name(
            [
                existing_restocks.join(new_history, "seq", "left_anti"),
                compute_restocks(new_history, items).drop("order_id"),
            ]
        )
        mismatched_keys = materialize(
            symmetric_difference(
                expected_restocks,
                _filter_effective_restocks(assumed_restocks, sales.placed),
            ).select("seq", "product_id")
        )
        if mismatched_keys.isEmpty():
            break
        corrected_restocks = expected_restocks.join(
            mismatched_keys, mismatched_keys.columns, "left_semi"
        )
        assumed_restocks = materialize(
            union_by_name(
                [
                    assumed_restocks.join(
                        mismatched_keys, mismatched_keys.columns, "left_anti"
                    ),
                    corrected_restocks,
                ]
            )
        )
        contest = contest.revised(
            mismatched_keys, build_restock_steps(corrected_restocks, inventory)
        )

    history = union_by_name(
        [existing_history.join(new_history, "seq", "left_anti"), new_history]
    )
    new_refs = attach(
        references.filter("placed_seq < seq"),
        _get_accepted_placements(sales.placed),
        ["placed_seq"],
    )
    resolved = union_by_name([stored_refs.join(new_refs, "seq", "left_anti"), new_refs])
    return (
        sales,
        after_sales_of(
            shop, materialize(history), with_placed_orders(shop, sales.placed)[-1]
        ),
        resolved,
    )


def with_statuses(
    shop: Shop, resolved: DataFrame, sales: SalesOutcome, after_sales: AfterSalesOutcome
) -> DataFrame:
    """Return each resolved reference's ``seq`` and ids, with the order and payment status right after the request."""
    orders, _, payments = with_placed_orders(shop, sales.placed)
    requests = materialize(
        resolved.join(after_sales.history.select("seq", "sets_status"), "seq", "left")
    )
    with_order = look_up(
        requests, orders.selectExpr("id as order_id", "status"), ["order_id"]
    )
    with_payment = look_up(
        with_order,
        select_payment_fields(payments).drop("order_id"),
        ["payment_id"],
        keys_from=requests,
    )
    with_refund = attach(
        with_payment, after_sales.fates.drop("order_id"), ["payment_id"], "left"
    )
    requests_by_order = OrderedGroups.of(
        with_refund, ["order_id"], ["seq"], sized_by=requests
    )
    return requests_by_order.with_preceding(
        last_set=latest("sets_status")
    ).rows.selectExpr(
        "seq",
        "order_id as placed_order_id",
        "order_item_id as placed_item_id",
        "payment_id as placed_payment_id",
        "coalesce(sets_status, last_set, status) as order_status",
        "if(refunded_by <= seq, 'refunded', payment_status) as payment_status",
    )


def _get_accepted_placements(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(f"action = '{placement.ACTION}' and accepted").selectExpr(
        "seq as placed_seq", *_ID_COLUMNS
    )


def _read_stored_placements(shop: Shop, references: DataFrame) -> DataFrame:
    """Read the committed ids of the referenced placements. If both logs match, keep the later (higher) ids."""
    referenced_seqs = references.selectExpr("placed_seq as seq").distinct()
    outcomes = union_by_name(
        _get_accepted_placements(shop.near(table, referenced_seqs))
        for table in (OUTCOMES_TABLE, FOLLOWUP_OUTCOMES)
    )
    matched = outcomes.join(
        referenced_seqs.toDF("placed_seq"), "placed_seq", "left_semi"
    )
    return matched.groupBy("placed_seq").agg(
        *(F.max(column).alias(column) for column in _ID_COLUMNS)
    )


def _build_existing_order_histories(
    shop: Shop, log: DataFrame, resolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the history and restocks of all order-related requests, assuming this batch places no orders."""
    orders, items, payments = with_placed_orders(shop, None)
    orders = filter_to_key_range(orders, resolved.selectExpr("order_id as id"), "id")
    items, payments = (
        filter_to_key_range(df, resolved, "order_id") for df in (items, payments)
    )
    history = order_history(
        log.drop(*_ID_COLUMNS).join(resolved.drop("placed_seq"), "seq", "left"),
        orders,
        items,
        payments,
    )
    return history, compute_restocks(history, items).drop("order_id")


def _build_speculative_histories(
    shop: Shop, log: DataFrame, priced: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the history and restocks assuming every viable order is placed, using its ``seq`` as a placeholder id."""
    viable_orders = priced.filter("viable").withColumns(
        dict.fromkeys(_ID_COLUMNS, col("seq"))
    )
    followups = attach(
        log.filter("placed_seq < seq"),
        viable_orders.selectExpr("seq as placed_seq"),
        ["placed_seq"],
    )
    empty_shop = Shop(shop.spark).with_tables(
        **{table: shop[table].limit(0) for table in ORDER_TABLES}
    )
    orders, items, payments = with_placed_orders(empty_shop, viable_orders)
    history = order_history(
        followups.withColumns(dict.fromkeys(_ID_COLUMNS, col("placed_seq"))),
        orders,
        items,
        payments,
    )
    return history, compute_restocks(history, items).withColumnRenamed(
        "order_id", "needs"
    )


def _find_orphaned_lines(shop: Shop) -> DataFrame:
    """Find orphaned lines of deleted orders that a new order would inherit by reusing the order id."""
    (max_order_id,) = shop["orders"].selectExpr("coalesce(max(id), 0)").first()
    return shop["order_items"].filter(f"order_id > {max_order_id}")


def _with_assigned_ids(speculative_history: DataFrame, placed: DataFrame) -> DataFrame:
    """Keep the speculative histories of placed orders and replace placeholder ids with the assigned ids."""
    assigned_ids = _get_accepted_placements(placed).withColumnsRenamed(
        {column: f"true_{column}" for column in _ID_COLUMNS}
    )
    id_exprs = {
        column: expr(f"nvl2({column}, true_{column}, null)") for column in _ID_COLUMNS
    }
    return (
        attach(speculative_history, assigned_ids, ["placed_seq"])
        .withColumns(id_exprs)
        .select(*speculative_history.columns)
    )


def _filter_effective_restocks(restocks: DataFrame, placed: DataFrame) -> DataFrame:
    confirmed_restocks = attach(
        restocks.filter("needs is not null"),
        placed.selectExpr("seq as needs"),
        ["needs"],
    )
    return (
        restocks.filter("needs is null").unionByName(confirmed_restocks).drop("needs")
    )
