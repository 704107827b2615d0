"""Order placement against shared inventory and usage-limited coupons."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.functions.money import AMOUNT_TYPE, MAX_AMOUNT
from stallbook.functions.text import render_template
from stallbook.lifecycle.contest import Contest
from stallbook.lifecycle.coupons import calculate_discount, with_coupon
from stallbook.lifecycle.outcomes import (
    INVALID,
    NOT_FOUND,
    passes,
    pending,
    record_outcomes,
    read_outcomes,
    with_new_ids,
    validate_requests,
)
from stallbook.maintenance.stock_rules import adjust_stock
from stallbook.operators.balances import with_running_balance
from stallbook.operators.joins import look_up, union_by_name
from stallbook.operators.ordered import OrderedGroups
from stallbook.sources.changes import Append, Change, Upsert
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sources.scratch import materialize
from stallbook.sources.shop import Shop, Source

ACTION = "place_order"
MOVEMENT_NOTE = "Order placed — order id {order_id}"

# Rejection reasons and their SQL conditions, in order of precedence.
REJECTION_RULES = {
    INVALID: "customer_id is null or quantity is null or quantity < 1",
    NOT_FOUND: "balance_before is null or base_price is null",
    "Not enough stock available": "balance_before < quantity",
    "Coupon is invalid or expired": "has_bad_coupon or seq > closes_at",
    "Order total is below coupon minimum value": "is_below_minimum",
    "Overflow": "is_too_large",
}

# The columns of a priced order needed to resolve contention for stock and coupons.
CONTENTION_COLUMNS = ("seq", *STOCK_KEY, "quantity", "viable", "coupon_id", "uses_left")

_INTERMEDIATE_COLUMNS = (
    "viable",
    "uses_left",
    "has_bad_coupon",
    "is_below_minimum",
    "is_too_large",
    "balance_before",
    "closes_at",
)


def place_orders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Process each pending order request atomically and return every request's outcome.

    An accepted request inserts an order, its line item, a payment, a stock movement and any coupon usage, and
    decrements stock and remaining coupon uses. A rejected request changes nothing, so it never blocks a later one.
    An order whose amounts do not fit the column type is rejected as an overflow.
    """
    shop = Shop.for_update(spark, source, output)
    shop.commit(plan_placements(shop, pending(shop, ACTION)))
    return read_outcomes(shop, ACTION, "accepted", "reason", "order_id", "total_amount")


def plan_placements(shop: Shop, requests: DataFrame) -> list[Change]:
    """Validate order requests and return the changes to commit."""
    stock = shop["inventory"].select(*STOCK_KEY, "quantity_available")
    priced = materialize(
        look_up(price_orders(shop, requests), stock, STOCK_KEY, keys_from=requests)
    )
    steps = priced.selectExpr(
        *CONTENTION_COLUMNS,
        "struct(cast(quantity_available as bigint) as balance) as state_before",
    )
    allocation = Contest.settle(steps, _walk_orders)
    placed, rejected = decide_orders(
        shop, priced, allocation.steps, allocation.closings
    )
    return [
        record_outcomes(ACTION, union_by_name([placed, rejected])),
        adjust_stock(placed.selectExpr(*STOCK_KEY, "-quantity as change")),
        increment_coupon_usage(shop["coupons"], placed),
        *(Append(table, df) for table, df in build_insert_rows(placed).items()),
    ]


def price_orders(shop: Shop, requests: DataFrame) -> DataFrame:
    """Add prices, coupon checks and ``viable``: whether the order is valid, ignoring stock and coupon contention."""
    products = shop["products"].selectExpr(
        "id as product_id", "seller_id", "base_price"
    )
    no_contention_defaults = {
        "balance_before": col("quantity"),
        "closes_at": col("seq"),
    }
    return (
        with_coupon(look_up(requests, products, ["product_id"]), shop["coupons"])
        .withColumn("gross", expr("base_price * quantity"))
        .withColumn("discount", calculate_discount("gross"))
        .withColumn("net", expr("gross - coalesce(discount, 0)"))
        .selectExpr(
            *requests.drop("coupon_code").columns,
            "seller_id",
            "base_price",
            "coupon_id",
            "uses_left",
            "coupon_code is not null and (expires_at > requested_at and uses_left > 0) is not true as has_bad_coupon",
            "gross < min_order_value as is_below_minimum",
            f"greatest(abs(gross), abs(discount), abs(net)) > {MAX_AMOUNT} as is_too_large",
            f"try_cast(net as {AMOUNT_TYPE}) as total_amount",
        )
        .withColumns(no_contention_defaults)
        .withColumn("viable", expr(passes(REJECTION_RULES)))
        .drop(*no_contention_defaults)
    )


def decide_orders(
    tables: Shop | Mapping[str, DataFrame],
    priced: DataFrame,
    balances: DataFrame,
    closings: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split requests into placed orders (with new order, line item and payment ids) and rejected requests.

    ``balances`` holds each request's ``balance_before``, and ``closings`` the ``seq`` at which each coupon was
    exhausted. New ids continue from the maximum ids in ``tables``.
    """
    joined = priced.join(balances.select("seq", "balance_before"), "seq", "left").join(
        closings, "coupon_id", "left"
    )
    validated = materialize(
        validate_requests(joined, REJECTION_RULES).drop(*_INTERMEDIATE_COLUMNS)
    )
    placed = with_new_ids(
        validated.filter("accepted"),
        order_id=tables["orders"],
        order_item_id=tables["order_items"],
        payment_id=tables["payments"],
    )
    return materialize(placed), validated.filter("not accepted").select(
        "seq", "action", "accepted", "reason"
    )


def gateway_reference(payment_id: str) -> Column:
    """Build a reference of ``TXN`` plus nine digits that is deterministic across job retries."""
    return expr(f"'TXN' || (100000000 + pmod(xxhash64({payment_id}), 900000000))")


def build_insert_rows(placed: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to insert for placed orders, keyed by table name."""
    return {
        "orders": placed.selectExpr(
            "order_id as id",
            "customer_id",
            "address_id as shipping_address_id",
            "'confirmed' as status",
            "total_amount",
            "requested_at as created_at",
            "coupon_id",
            "seq as placed_seq",
        ),
        "order_items": placed.selectExpr(
            "order_item_id as id",
            "order_id",
            "product_id",
            "seller_id",
            "quantity",
            "base_price as unit_price",
        ),
        "payments": placed.selectExpr(
            "payment_id as id", "order_id", "method", "'success' as status"
        ).withColumn("gateway_reference", gateway_reference("id")),
        "stock_movements": placed.withColumn(
            "note", render_template(MOVEMENT_NOTE)
        ).selectExpr(
            *STOCK_KEY,
            "'stock_out' as movement_type",
            "quantity",
            "note",
            "action as cause",
            "seq as source_id",
            "order_item_id",
            "seq",
        ),
        "coupon_usage": placed.filter("coupon_id is not null").select(
            "coupon_id", "customer_id", "order_id"
        ),
    }


def increment_coupon_usage(coupons: DataFrame, placed: DataFrame) -> Upsert:
    """Build the upsert that increments ``used_count`` for the coupons used by placed orders."""
    usage_counts = placed.groupBy(expr("coupon_id as id")).count()
    return Upsert(
        "coupons",
        coupons.join(usage_counts, "id").withColumn(
            "used_count", expr("used_count + count")
        ),
    )


def _walk_orders(steps: DataFrame, closings: DataFrame) -> DataFrame:
    groups = OrderedGroups.of(steps, STOCK_KEY, ["seq"])
    groups = groups.transform(lambda df: df.join(closings, "coupon_id", "left"))
    delta = "if(viable and (seq > closes_at) is not true, -quantity, 0)"
    balances = with_running_balance(
        groups,
        opening="state_before.balance",
        floor="if(viable, quantity, null)",
        delta=delta,
    )
    state_after = f"struct(balance_before + if(balance_before >= quantity, {delta}, 0) as balance)"
    return balances.withColumn("state_after", expr(state_after)).drop("closes_at")
