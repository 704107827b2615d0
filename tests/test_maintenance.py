"""Tests for the maintenance jobs, covering persisted tables as well as returned results."""

from stallbook import Shop, Store
from stallbook.maintenance.alerts import low_stock_alerts
from stallbook.maintenance.audit import audit_constraints
from stallbook.maintenance.order_status import merge_order_status_changes
from stallbook.maintenance.ratings import refresh_product_ratings
from stallbook.maintenance.revenue import refresh_monthly_revenue
from stallbook.maintenance.stock import (
    deduct_stock_for_items,
    reconcile_stock_ledger,
    restock_for_cancellations,
    restock_for_returns,
)
from stallbook.sources.partitions import partition_in
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.exports import log, make_records
from tests.support.frames import assert_matches_sql, rows


def test_stock_jobs_share_one_ledger_and_match_reconciled_balances(
    spark, messy, output
):
    for job in (deduct_stock_for_items, restock_for_returns, restock_for_cancellations):
        job(spark, messy, output)
    shop = Shop.open(spark, messy, output)
    closing_balances = rows(
        reconcile_stock_ledger(spark, messy), *STOCK_KEY, "closing_quantity"
    )
    assert rows(shop["inventory"], *STOCK_KEY, "quantity_available") == closing_balances
    columns = (
        "movement_type",
        "source_id",
        "order_item_id",
        "warehouse_id",
        "product_id",
        "quantity",
        "note",
    )
    assert_matches_sql(
        shop["stock_movements"].select(*columns),
        get_sql_equivalents()["stream_stock_movements"],
        messy,
    )


def test_audit_counts_duplicate_and_null_keys(spark, export):
    input_dir = export(
        inventory=make_records(
            "product_id warehouse_id",
            (1, 1),
            (1, 1),
            (1, 1),
            (1, 2),
            (1, None),
            (1, None),
        ),
        feedback=make_records("id stars", (None, 0), (7, 6), (7, None)),
    )
    audit_df = audit_constraints(spark, input_dir)
    assert rows(
        audit_df.filter("table_name = 'inventory' and violating_rows > 0"),
        "rule",
        "violating_rows",
    ) == [
        ("product_id, warehouse_id unique", 2),
        ("warehouse_id not null", 2),
    ]
    assert_matches_sql(audit_df, get_sql_equivalents()["audit_constraints"], input_dir)


def test_alerts_fire_only_on_threshold_crossings_including_raised_thresholds(
    spark, export
):
    stock_key = {"product_id": 1, "warehouse_id": 1}
    counts = [
        (10, 10),
        (9, 10),
        (8, 10),
        (15, 10),
        (3, 10),
        (3, 2),
        (3, 4),
        (None, 4),
        (1, 4),
    ]
    input_dir = export(
        inventory=[stock_key | {"quantity_available": 12, "reorder_threshold": 10}],
        request_log=log(
            *make_records(
                "quantity threshold", *counts, action="stock_count", **stock_key
            )
        ),
    )
    assert rows(low_stock_alerts(spark, input_dir), "seq", "current_qty") == [
        (2, 9),
        (5, 3),
        (7, 3),
    ]


def test_late_status_change_does_not_overwrite_newer_status(spark, messy, output):
    shop = Shop.open(spark, messy)
    for predicate in ("seq >= 500000", "seq < 600000"):
        batch_shop = shop.with_tables(request_log=shop["request_log"].filter(predicate))
        merged_df = merge_order_status_changes(spark, batch_shop, output)
    assert_matches_sql(
        merged_df, get_sql_equivalents()["merge_order_status_changes"], messy
    )


def test_ratings_refresh_preserves_other_columns(spark, messy, output):
    refresh_product_ratings(spark, messy, output)
    assert rows(Store(spark, output).read("products").drop("avg_rating")) == rows(
        Shop.open(spark, messy)["products"]
    )


def test_late_arriving_order_rewrites_only_its_month_partition(spark, export, output):
    orders = make_records(
        "id created_at", (1, "2025-06-01"), (2, "2025-07-01"), (3, "2025-06-02")
    )
    order_items = make_records(
        "id order_id", (1, 1), (2, 2), (3, 3), seller_id=1, quantity=1, unit_price=10
    )
    refresh_monthly_revenue(
        spark, export(orders=orders[:2], order_items=order_items[:2]), output
    )
    revenue_df = refresh_monthly_revenue(
        spark, export(orders=orders, order_items=order_items), output
    )
    assert rows(revenue_df) == [
        (1, "2025-06", 20, 10, "updated"),
        (1, "2025-07", 10, 10, "unchanged"),
    ]
    store = Store(spark, output)
    old, new = (
        snapshot.tables["monthly_revenue"].folders.keys()
        for snapshot in (store.at(1), store)
    )
    assert [list(map(partition_in, folders)) for folders in (new - old, new & old)] == [
        ["p2025-06"],
        ["p2025-07"],
    ]


def test_revenue_refresh_includes_late_arriving_order_item(spark, export, output):
    orders = make_records("id created_at", (1, "2025-06-01"))
    order_items = make_records(
        "id", (1,), (2,), order_id=1, seller_id=1, quantity=1, unit_price=10
    )
    refresh_monthly_revenue(
        spark, export(orders=orders, order_items=order_items[:1]), output
    )
    revenue_df = refresh_monthly_revenue(
        spark, export(orders=orders, order_items=order_items), output
    )
    assert rows(revenue_df) == [(1, "2025-06", 20, 10, "updated")]
