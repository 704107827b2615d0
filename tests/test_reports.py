"""Hand-computed edge cases for report logic, plus query plan checks."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from stallbook import Shop
from stallbook.lifecycle.refunds import refund_payments
from stallbook.plans.listings import DISPLAY_ORDER, get_first_page, sort_for_display
from stallbook.plans.registry import JOBS
from stallbook.reports import (
    carts,
    catalog,
    customers,
    dashboard,
    orders,
    product_sales,
    sellers,
    trends,
)
from tests.support.exports import log, make_records
from tests.support.frames import executed_plan, rows

USERS = make_records("id", (1,), (2,), (3,), role="customer", business_name="Stall")
PRODUCTS = make_records("id name", (1, "one"), (2, "two"), (3, "three"), base_price=10)


def assign_ids(records: list[dict]) -> list[dict]:
    return [{"id": row_id} | row for row_id, row in enumerate(records, 1)]


def test_price_must_exceed_unrounded_category_average(spark, export):
    prices = make_records(
        "base_price",
        ("10.00",),
        ("10.01",),
        ("10.01",),
        (None,),
        category_ids=["a", "a"],
    )
    export_dir = export(products=assign_ids(prices), categories=[{"id": "a"}])
    actual = rows(
        catalog.products_above_category_avg(spark, export_dir),
        "id",
        "category_avg_price",
    )
    assert actual == [(2, Decimal("10.01")), (3, Decimal("10.01"))]


def test_category_paths_respect_separator_and_max_length(spark, export):
    tree = make_records(
        "id parent_id name",
        ("a", None, "A"),
        ("b", "a", "🛒"),
        ("c", "b", "C"),
        ("x", "x", "X"),
    )
    result_df = catalog.category_paths(
        spark, export(categories=tree), separator="/", max_length=4
    )
    assert rows(result_df, "depth", "full_path") == [
        (0, "A"),
        (1, "A/🛒"),
        (2, "A/🛒/"),
    ]


def test_excludes_customers_active_in_every_lookback_month(spark, export):
    order_days = [
        (1, "05-20"),
        (2, "04-15"),
        (2, "06-01"),
        (2, "04-14"),
        (3, "04-20"),
        (3, "05-20"),
        (3, "06-10"),
    ]
    order_records = assign_ids(
        [
            {"customer_id": customer_id, "created_at": f"2025-{day}"}
            for customer_id, day in order_days
        ]
    )
    export_dir = export(users=USERS, orders=order_records)
    result_df = customers.monthly_active_customers(
        spark, export_dir, as_of=datetime(2025, 6, 15), months=2
    )
    assert rows(result_df, "customer_id") == [(2,)]


def test_distinct_order_span_returns_one_row_per_customer(spark, messy):
    per_order_df = customers.customer_order_span(spark, messy).drop("order_id")
    assert rows(customers.customer_order_span(spark, messy, distinct=True)) == rows(
        per_order_df.distinct()
    )


def test_best_products_keep_ties_and_summary_table_breaks_ties(spark, export):
    line_items = make_records(
        "product_id quantity", (2, 5), (1, 5), (3, 4), order_id=1, seller_id=1
    )
    export_dir = export(
        users=USERS, products=PRODUCTS, order_items=assign_ids(line_items)
    )
    assert rows(sellers.seller_best_products(spark, export_dir), "product_id") == [
        (1,),
        (2,),
    ]
    assert rows(dashboard.top_products_per_seller(spark, export_dir)) == [(1, 1, "one")]


def test_months_and_days_without_sales_are_skipped(spark, export):
    order_records = make_records(
        "created_at total_amount",
        ("2026-01-31 23:59:59", 10),
        ("2026-03-01", 30),
        customer_id=1,
    )
    line_items = make_records(
        "order_id unit_price", (1, 100), (2, 150), product_id=1, seller_id=1, quantity=1
    )
    export_dir = export(
        users=USERS,
        orders=assign_ids(order_records),
        order_items=assign_ids(line_items),
    )
    growth = rows(
        trends.seller_revenue_growth(spark, export_dir),
        "order_month",
        "growth_percentage",
    )
    assert growth == [("2026-01", None), ("2026-03", 50)]
    daily_revenue = rows(trends.rolling_daily_revenue(spark, export_dir))
    assert daily_revenue == [(date(2026, 1, 31), 10, 10), (date(2026, 3, 1), 30, 20)]


def test_rank_improvers_are_compared_with_every_earlier_month(spark, export):
    order_records = make_records(
        "created_at", ("2026-01-20",), ("2026-02-20",), ("2026-03-10",), customer_id=1
    )
    sales = [
        (order_id, product_id, quantity)
        for order_id in (1, 2, 3)
        for product_id, quantity in ((1, 2 * order_id - 1), (8, 2), (9, 4))
    ]
    line_items = assign_ids(make_records("order_id product_id quantity", *sales))
    export_dir = export(
        products=PRODUCTS, orders=assign_ids(order_records), order_items=line_items
    )
    result_df = product_sales.product_rank_improvers(spark, export_dir)
    assert rows(result_df, "previous_rank", "current_rank") == [(2, 1), (3, 1), (3, 2)]


def test_platform_average_weights_customers_equally_and_rounds_half_up(spark, export):
    # The three per-customer means (10.003..., 10.003... and 10.008...) average exactly 10.005.
    totals = [
        (customer_id, total)
        for customer_id in (1, 2)
        for total in ("10", "10", "10.01")
    ]
    totals += [(3, "10")] * 5 + [(3, "10.05")]
    order_records = make_records(
        "customer_id total_amount", *totals, status="delivered", created_at="2026-01-01"
    )
    result_df = customers.customer_aov_vs_platform(
        spark, export(users=USERS, orders=assign_ids(order_records))
    )
    assert set(rows(result_df, "platform_avg_order_value")) == {(Decimal("10.01"),)}


def test_seller_rating_is_weighted_by_line_count_not_quantity(spark, export):
    line_items = make_records(
        "product_id quantity",
        (1, 1),
        (1, 1),
        (1, 1),
        (2, 9),
        (3, 1),
        order_id=1,
        seller_id=1,
    )
    export_dir = export(
        users=USERS,
        products=PRODUCTS,
        orders=[{"id": 1}],
        order_items=assign_ids(line_items),
        feedback=assign_ids(
            make_records("product_id stars", (1, 5), (2, 1), kind="rating")
        ),
    )
    assert rows(dashboard.seller_dashboard_view(spark, export_dir)) == [
        (1, "Stall", 1, None, 4, "two")
    ]


def test_cart_report_time_boundaries(spark, export):
    cart_items = make_records(
        "cart_id cart_created_at added_at",
        (1, "2026-03-14 12:00:00", "2026-03-14 13:00:00"),
        (2, "2026-03-14 11:59:59", "2026-03-14 13:00:01"),
        user_id=1,
        product_id=1,
    )
    order = {"id": 1, "customer_id": 1, "created_at": "2026-03-14 13:00:00"}
    export_dir = export(
        users=USERS,
        products=PRODUCTS,
        orders=[order],
        cart_items=assign_ids(cart_items),
    )
    assert rows(
        carts.abandoned_cart_view(spark, export_dir), "cart_id", "cart_age_days"
    ) == [(2, 1)]
    assert rows(carts.unconverted_cart_items(spark, export_dir), "cart_item_id") == [
        (2,)
    ]


def test_reports_include_refunds_committed_after_export(spark, export, output):
    exported_refunds = [{"amount": Decimal(2)}]
    export_dir = export(
        users=USERS,
        products=PRODUCTS,
        orders=[{"id": 1, "customer_id": 1, "created_at": "2026-01-01"}],
        order_items=[{"id": 1, "order_id": 1, "product_id": 1}],
        payments=[{"id": 1, "order_id": 1, "status": "success"}],
        returns=make_records(
            "id refunds",
            (1, exported_refunds),
            (2, None),
            order_id=1,
            order_item_id=1,
            customer_id=1,
        ),
        request_log=log(
            {"action": "refund_payment", "payment_id": 1, "return_id": 1, "amount": 5}
        ),
    )
    refund_payments(spark, export_dir, output)
    result_df = orders.returns_with_refunds(spark, Shop.open(spark, export_dir, output))
    assert rows(result_df, "return_id", "refund_amount") == [(1, 2), (1, 5), (2, None)]


def test_first_page_is_top_k_of_full_report(spark, sample):
    report_df = customers.repeat_customers(spark, sample)
    page_df = get_first_page("repeat_customers", report_df)
    assert (
        page_df.collect()
        == sorted(
            report_df.collect(),
            key=lambda row: (-row.completed_orders, row.customer_id),
        )[:50]
    )
    assert "TakeOrderedAndProject" in executed_plan(page_df)


def test_reports_run_in_the_jvm_without_cross_joins(spark, messy, for_each):
    def check_plan(name):
        plan = (
            sort_for_display(name, JOBS[name](spark, messy))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert not re.search("CartesianProduct|NestedLoopJoin|Python|InArrow", plan)

    for_each(DISPLAY_ORDER, check_plan)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("category_product_rank", "unit_price"),
        ("seller_revenue_percentile", "unit_price"),
        ("customer_spend_rank", "total_amount"),
    ],
)
def test_ranking_scans_the_large_table_once(spark, sample, name, column):
    final_plan = executed_plan(JOBS[name](spark, sample)).split("== Initial Plan ==")[0]
    assert len(re.findall(rf"FileScan parquet \[[^\]]*{column}", final_plan)) == 1


def test_time_filters_and_projections_are_pushed_down(spark, sample):
    plan = executed_plan(customers.monthly_active_customers(spark, sample))
    assert "GreaterThanOrEqual(created_at,2025-09-15T12:00)" in plan
    assert "struct<customer_id:bigint,created_at:timestamp_ntz>" in plan
