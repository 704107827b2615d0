"""Check each report's handling of ties and nulls against hand-computed results for a small dataset."""

from decimal import Decimal

from stallbook.plans.registry import JOBS
from stallbook.reports.sellers import sellers_above_avg_revenue
from tests.support.exports import make_records
from tests.support.frames import assert_same_rows, rows

# Users 1 and 2 share a name, 3 is a former seller and 4 has no name. IDs of 90 and above refer to deleted rows.
SHOP_TABLES = {
    "users": make_records(
        "id role business_name email",
        (1, "seller", "Acme", "one"),
        (2, "seller", "Acme", "two"),
        (3, "customer", "Bolt", "three"),
        (4, "seller", None, "four"),
        (5, "customer", None, "five"),
        (6, "customer", None, "six"),
        (7, None, None, "seven"),
        (8, "customer", None, "eight"),
    ),
    "categories": make_records("id name", ("a", "Same"), ("b", "Same")),
    "products": make_records(
        "id seller_id name brand_name base_price category_ids",
        (1, 1, "Cup", "X", 5, ["a", "a", "b", "gone"]),
        (2, 1, "Cup", None, 5, ["a"]),
        (3, 1, "Pot", "X", None, ["a"]),
        (4, 1, "Pan", "X", 9, []),
        (5, 4, "Jar", "X", 1, ["a"]),
        (6, 3, "Lid", "X", 2, None),
    ),
    "orders": make_records(
        "id customer_id status total_amount created_at coupon_id",
        (1, 5, "delivered", 10, "2025-12-31 23:59", 1),
        (2, 5, "delivered", 20, "2026-01-01 00:01", None),
        (3, 5, None, 7, "2026-01-01 00:01", None),
        (4, 6, "delivered", 30, "2026-03-02", None),
        (5, 8, "cancelled", 1, "2026-04-01", 2),
        (6, 1, "delivered", None, "2026-04-01", None),
        (7, 90, "delivered", 99, "2026-04-01", None),
    ),
    "order_items": make_records(
        "id order_id product_id seller_id quantity unit_price",
        (1, 1, 1, 1, 3, 10),
        (2, 1, 2, 2, 1, 0),
        (3, 2, 1, 1, 1, 10),
        (4, 2, 2, 2, 2, 10),
        (5, 2, 90, 3, 1, 5),
        (6, 4, 2, 1, 3, 10),
        (7, 4, 3, 2, None, 10),
        (8, 5, 4, 3, 1, 15),
        (9, 7, 1, None, 1, 10),
        (10, 90, 5, 4, 1, 1),
    ),
    "coupons": make_records("id used_count", (1, 0), (2, 0), (3, 9)),
    "payments": make_records(
        "id order_id status attempts",
        (
            1,
            1,
            "failed",
            [{"attempt_number": 1, "status": "success"}, None, {"attempt_number": 1}],
        ),
        (2, 1, "success", [{"attempt_number": 2}]),
        (3, 2, "failed", []),
        (4, 7, "failed", [{"attempt_number": 3}]),
    ),
    "returns": make_records(
        "id order_id order_item_id customer_id refunds",
        (1, 1, 1, 6, [{"amount": Decimal(2)}, None, {"amount": Decimal(2)}]),
        (2, 4, 1, 6, [None]),
        (3, 2, 5, 5, None),
    ),
    "feedback": make_records(
        "id kind product_id stars",
        (1, "rating", 1, 1),
        (2, "rating", 1, 2),
        (3, "rating", 1, 2),
        (4, "rating", 1, None),
        (5, "review", 1, 5),
        (6, "rating", 2, 1),
        (7, "review", 3, 1),
        (8, "rating", 5, 1),
        (9, "rating", 90, None),
    ),
    "inventory": make_records(
        "product_id warehouse_id quantity_available reorder_threshold",
        (1, 1, 5, 5),
        (1, 2, -2, 2**31 - 1),
        (2, 1, None, 5),
        (90, 1, 0, 5),
    ),
    "cart_items": make_records(
        "id cart_id product_id added_at",
        (1, 1, 1, "2026-03-01"),
        (2, 1, 1, "2026-03-01"),
        (3, 1, 1, None),
        (4, 1, 2, None),
    ),
}

# Report name -> (options, columns to check, all expected rows), with "-" for null.
EXPECTED = {
    "product_catalog": ({}, "product_id category_id", "1 a; 1 b; 3 a"),
    "customers_without_orders": ({}, "customer_id", "3"),
    "seller_product_counts": ({}, "seller_id total_products", "1 4; 2 0"),
    "order_sellers": (
        {},
        "order_id seller_name",
        "1 Acme; 2 Acme; 2 Bolt; 4 Acme; 5 Bolt",
    ),
    "products_ordered": ({}, "id", "1; 2; 3; 4; 5"),
    "products_never_ordered": ({}, "id", "6"),
    "top_priced_per_seller": (
        {},
        "seller_id price_rank product_id",
        "1 1 4; 1 2 1; 1 3 2; 3 1 6",
    ),
    "unused_coupons": ({}, "id", "3"),
    "failed_payment_orders": ({}, "payment_id attempt_number", "1 1; 1 1"),
    "product_rating_summary": (
        {},
        "id total_reviews total_ratings avg_rating",
        "1 1 4 1.67; 2 0 1 1.00; 3 1 0 -; 4 0 0 -; 5 0 1 1.00; 6 0 0 -",
    ),
    # Delivered revenue is 70, 20 and 5, and 10 without a seller.
    "sellers_above_avg_revenue": (
        {},
        "seller_id total_revenue platform_avg",
        "1 70.00 26.25",
    ),
    "repeat_customers": ({"more_than": 1}, "customer_id completed_orders", "5 2"),
    "returns_with_refunds": (
        {},
        "return_id customer_email refund_amount",
        "1 six 2.00; 1 six 2.00; 2 six -",
    ),
    "one_star_sellers": ({}, "seller_email product_with_1star", "one Cup"),
    "sellers_by_unique_customers": (
        {"n": 1},
        "seller_id customer_rank unique_customers",
        "1 1 2; 2 1 2; 3 1 2",
    ),
    # Revenue for products 1 to 5 is 50, 50, null, 15 and 1.
    "category_product_rank": (
        {},
        "category_id product_id revenue_rank",
        "a 1 1; a 2 1; a 5 3; a 3 4; b 1 1",
    ),
    "category_top_products": (
        {"n": 2},
        "category_id product_id revenue_rank",
        "a 1 1; a 2 1; b 1 1",
    ),
    "product_revenue_quartiles": (
        {},
        "product_id revenue_quartile",
        "1 1; 2 1; 4 2; 5 3; 3 4",
    ),
    "category_top_sellers": (
        {},
        "category_id seller_id category_revenue seller_rank",
        "a 1 70.00 1; a 2 20.00 2; b 1 40.00 1",
    ),
    "seller_revenue_percentile": (
        {},
        "seller_id percentile_rank",
        "1 100.00; 2 0.00; 3 0.00",
    ),
    "customer_order_sequence": (
        {},
        "order_id order_sequence",
        "1 1; 2 2; 3 3; 4 1; 5 1; 6 1",
    ),
    "customer_order_span": (
        {},
        "order_id total_orders",
        "1 3; 2 3; 3 3; 4 1; 5 1; 6 1",
    ),
    "customer_order_gaps": (
        {},
        "order_id days_until_next_order",
        "1 1; 2 0; 3 -; 4 -; 5 -; 6 -",
    ),
    "customer_spend_rank": (
        {},
        "customer_id lifetime_spend spend_rank",
        "5 30.00 1; 6 30.00 1; 1 - 2",
    ),
    "order_line_share": (
        {},
        "order_item_id pct_of_order",
        "1 100.00; 2 0.00; 3 33.33; 4 66.67; 6 100.00; 7 -; 8 100.00; 9 100.00; 10 100.00",
    ),
    "monthly_revenue_view": (
        {},
        "seller_id order_month monthly_revenue",
        "1 2025-12 30.00; 1 2026-01 10.00; 1 2026-03 30.00; 2 2025-12 0.00; 2 2026-01 20.00; 2 2026-03 -;"
        "3 2026-01 5.00; 3 2026-04 15.00",
    ),
    "seller_running_revenue": (
        {},
        "seller_id running_total",
        "1 30.00; 1 40.00; 1 70.00; 2 0.00; 2 20.00; 2 20.00; 3 5.00; 3 20.00",
    ),
    "seller_revenue_change": (
        {},
        "seller_id revenue_change",
        "1 -; 1 -20.00; 1 20.00; 2 -; 2 20.00; 2 -; 3 -; 3 10.00",
    ),
    "seller_revenue_growth": (
        {},
        "seller_id growth_percentage",
        "1 -; 1 -66.67; 1 200.00; 2 -; 2 -; 2 -; 3 -; 3 200.00",
    ),
    "seller_revenue_drops": ({}, "seller_id order_month change", "1 2026-01 -20.00"),
    "seller_best_month": (
        {},
        "seller_id order_month",
        "1 2025-12; 1 2026-03; 2 2026-01; 3 2026-04",
    ),
    "cumulative_daily_orders": (
        {},
        "order_date cumulative_orders",
        "2025-12-31 1; 2026-01-01 3; 2026-03-02 4; 2026-04-01 7",
    ),
    "dedupe_cart_items": ({}, "product_id cart_item_id", "1 2; 2 4"),
    "product_avg_ratings": (
        {},
        "product_id avg_rating total_ratings",
        "1 1.67 4; 2 1.00 1; 5 1.00 1; 90 - 1",
    ),
    "low_stock_view": (
        {},
        "product_id warehouse_id units_below_threshold",
        "1 2 2147483649",
    ),
    "customer_order_history_view": (
        {},
        "order_id payment_status refund_amount",
        "1 failed 2.00; 1 failed 2.00; 1 success 2.00; 1 success 2.00; 2 failed -; 3 - -; 4 - -; 5 - -; 6 - -",
    ),
}


def test_reports_match_hand_computed_results(spark, export, for_each):
    input_dir = export(**SHOP_TABLES)

    def check_report(name: str) -> None:
        options, columns, expected = EXPECTED[name]
        actual = rows(JOBS[name](spark, input_dir, **options), *columns.split())
        formatted_rows = (
            ["-" if value is None else str(value) for value in row] for row in actual
        )
        assert_same_rows(formatted_rows, map(str.split, expected.split(";")), name)

    for_each(EXPECTED, check_report)


def test_platform_total_exceeding_amount_precision_does_not_overflow(spark, export):
    order_items = make_records(
        "id seller_id unit_price",
        (1, 1, 5_400_000),
        (2, 3, 6_300_000),
        order_id=1,
        quantity=10**9,
    )
    input_dir = export(
        users=SHOP_TABLES["users"],
        orders=SHOP_TABLES["orders"],
        order_items=order_items,
    )
    assert rows(sellers_above_avg_revenue(spark, input_dir)) == [
        (3, "Bolt", 63 * 10**14, 585 * 10**13)
    ]
