"""Boundary cases for the request rules with hand-computed results, and recovery from job failures."""

from datetime import timedelta
from decimal import Decimal

import pytest

from stallbook import Shop, Store
from stallbook.defaults import AS_OF
from stallbook.lifecycle import order_batch
from stallbook.lifecycle.cancellation import cancel_orders
from stallbook.lifecycle.coupons import apply_coupons
from stallbook.lifecycle.delivery import mark_orders_delivered
from stallbook.lifecycle.inventory import update_inventory
from stallbook.lifecycle.order_batch import commit_order_batch, rehearse_order_batch
from stallbook.lifecycle.placement import place_orders, plan_placements
from stallbook.lifecycle.refunds import refund_payments
from stallbook.lifecycle.returns import process_returns
from stallbook.replay.job import replay_request_log
from stallbook.sources.changes import Append
from tests.support.exports import log, read_export, make_records
from tests.support.frames import rows
from tests.support.serial_shop import SerialShop

COUPON = {
    "id": 1,
    "code": "TEN",
    "type": "percentage",
    "discount_value": 10,
    "max_uses": 5,
    "used_count": 4,
    "min_order_value": 500,
    "expires_at": AS_OF + timedelta(days=1),
}
ORDER = {"customer_id": 1, "created_at": AS_OF, "total_amount": "999.99"}


def make_order_request(
    product_id: int, quantity: int, coupon_code: str | None = None, **extra_fields
) -> dict:
    order_fields = {
        "product_id": product_id,
        "warehouse_id": 1,
        "quantity": quantity,
        "coupon_code": coupon_code,
    }
    return {"action": "place_order", "customer_id": 1} | order_fields | extra_fields


@pytest.fixture
def contested(export):
    """Create an export with one remaining coupon use, where coupon and stock allocation depend on each other."""
    return export(
        products=make_records("id", (1,), (2,), base_price=500),
        inventory=make_records(
            "product_id", (1,), (2,), warehouse_id=1, quantity_available=3
        ),
        coupons=[COUPON],
        orders=[{"id": 40, "coupon_id": 1} | ORDER],
        request_log=log(
            make_order_request(1, 2),
            make_order_request(1, 2, "TEN"),
            make_order_request(2, 1, "TEN", requested_at=COUPON["expires_at"]),
            make_order_request(2, 1, "ten"),
            make_order_request(2, 2, "TEN"),
            make_order_request(2, 2),
        ),
    )


def test_rejected_order_consumes_neither_stock_nor_coupon(spark, contested):
    assert rows(place_orders(spark, contested)) == [
        (1, True, None, 41, 1000),
        (2, False, "Not enough stock available", None, None),
        (3, False, "Coupon is invalid or expired", None, None),
        (4, True, None, 42, 450),
        (5, False, "Coupon is invalid or expired", None, None),
        (6, True, None, 43, 1000),
    ]


def test_order_with_total_overflow_is_rejected_without_consuming_stock(
    spark, export, output
):
    folder = export(
        products=[{"id": 1, "base_price": 60_000_000}],
        inventory=[{"product_id": 1, "warehouse_id": 1, "quantity_available": 2}],
        request_log=log(
            make_order_request(1, 3), make_order_request(1, 2), make_order_request(1, 1)
        ),
    )
    reasons = rows(place_orders(spark, folder, output), "seq", "reason")
    assert reasons == [(1, "Not enough stock available"), (2, "Overflow"), (3, None)]
    assert rows(Store(spark, output).read("orders"), "total_amount") == [(60_000_000,)]


def test_order_batch_commit_is_atomic_and_idempotent(
    spark, contested, output, monkeypatch
):
    def plan_with_failing_write(shop, requests):
        failing_df = spark.range(1).filter(
            "assert_true(id < 0, 'gateway down') is null"
        )
        return [*plan_placements(shop, requests), Append("payments", failing_df)]

    with monkeypatch.context() as patch, pytest.raises(Exception, match="gateway down"):
        patch.setattr(order_batch, "plan_placements", plan_with_failing_write)
        commit_order_batch(spark, contested, output)
    expected_counts = [
        ("coupon_usage", 1, 1, 0, 2),
        ("coupons", 1, 0, 1, 1),
        ("inventory", 2, 0, 2, 2),
        ("order_items", 0, 3, 0, 3),
        ("orders", 1, 3, 0, 4),
        ("payments", 0, 3, 0, 3),
        ("stock_movements", 0, 3, 0, 3),
    ]
    assert rows(Store(spark, output).row_counts(order_batch.TABLES)) == [
        row[:2] for row in expected_counts
    ]
    assert rows(commit_order_batch(spark, contested, output)) == expected_counts
    assert rows(commit_order_batch(spark, contested, output)) == expected_counts


def test_dry_run_reads_own_writes_without_persisting_them(spark, contested, output):
    counts = rows(rehearse_order_batch(spark, contested, output))
    assert ("orders", 1, 4, 1) in counts
    assert len(counts) == 7 and all(before == after for _, before, _, after in counts)
    assert "request_outcomes" not in Store(spark, output)


def test_coupon_quotes_at_minimum_order_value_and_expiry_boundaries(spark, export):
    requests = make_records(
        "amount", (1000,), (500,), ("499.99",), action="apply_coupon", coupon_code="TEN"
    )
    folder = export(
        coupons=[COUPON | {"expires_at": AS_OF}], request_log=log(*requests)
    )
    assert rows(apply_coupons(spark, folder)) == [
        (1, 100, "Coupon applied successfully — discount Rs 100.00"),
        (2, 50, "Coupon applied successfully — discount Rs 50.00"),
        (3, 0, "Minimum order value is Rs 500.00"),
    ]


def test_cancellation_window_counts_whole_hours(spark, export, output):
    past_window = AS_OF + timedelta(hours=25)
    within_window = AS_OF + timedelta(hours=25, seconds=-1)
    requests = make_records(
        "requested_at",
        (past_window,),
        (within_window,),
        (AS_OF,),
        action="cancel_order",
        order_id=1,
    )
    folder = export(
        orders=[{"id": 1, "status": "shipped"} | ORDER],
        order_items=make_records(
            "id quantity", (1, 2), (2, 50), order_id=1, product_id=1
        ),
        inventory=make_records(
            "warehouse_id", (1,), (2,), (3,), product_id=1, quantity_available=0
        ),
        request_log=log(*requests),
    )
    assert rows(
        cancel_orders(spark, folder, output),
        "seq",
        "reason",
        "movements_logged",
        "units_restored",
    ) == [
        (1, "Cannot cancel — 24 hour window has passed", 0, 0),
        (2, None, 2, 6),
        (3, "Order is already cancelled", 0, 0),
    ]
    assert rows(Store(spark, output).read("request_outcomes"), "seq", "message")[
        :2
    ] == [
        (1, "Cancellation failed — rolled back"),
        (2, "Order 1 cancelled successfully"),
    ]


def test_partial_refund_blocks_later_refunds_but_rejected_refund_does_not(
    spark, export
):
    folder = export(
        orders=[ORDER | {"id": 1, "total_amount": 100}],
        payments=[{"id": 1, "order_id": 1, "status": "success"}],
        request_log=log(
            *make_records(
                "amount", (150,), (40,), (10,), action="refund_payment", payment_id=1
            )
        ),
    )
    assert rows(refund_payments(spark, folder), "seq", "refund_amount") == [
        (1, None),
        (2, 40),
        (3, None),
    ]


def test_rejected_removal_preserves_stock_and_balances_can_exceed_int32(spark, export):
    movements = [
        (4, "stock_out"),
        (3, "damaged"),
        (1, "stock_out"),
        (2**31 - 1, None),
        (2**31 - 1, "found"),
    ]
    stock_key = {"product_id": 1, "warehouse_id": 1}
    folder = export(
        inventory=[stock_key | {"quantity_available": 5}],
        request_log=log(
            *make_records(
                "quantity movement", *movements, action="update_inventory", **stock_key
            )
        ),
    )
    actual = rows(update_inventory(spark, folder), "seq", "accepted", "balance_after")
    assert actual == [
        (1, True, 1),
        (2, False, 1),
        (3, True, 0),
        (4, True, 2**31 - 1),
        (5, True, 2**32 - 2),
    ]


def test_delivery_invoice_reports_tax_without_adding_it_to_total(spark, export):
    folder = export(
        orders=[{"id": 1, "status": "shipped"} | ORDER],
        payments=make_records(
            "id status", (1, "failed"), (3, "success"), (2, "success"), order_id=1
        ),
        request_log=log({"action": "mark_order_delivered", "order_id": 1}),
    )
    invoice = rows(
        mark_orders_delivered(spark, folder),
        "payment_id",
        "invoice_number",
        "tax_amount",
        "invoice_total",
    )
    assert invoice == [(2, "INV-1-1773576000", 180, Decimal("999.99"))]


def test_return_window_counts_calendar_days(spark, export):
    folder = export(
        orders=make_records(
            "id delivered_at",
            (1, "2026-03-08 00:00"),
            (2, "2026-03-07 23:59"),
            (3, None),
            **ORDER,
        ),
        order_items=make_records("id order_id", (1, 1), (2, 2), (3, 3), product_id=1),
        request_log=log(
            *make_records(
                "order_id order_item_id",
                (1, 1),
                (2, 2),
                (3, 3),
                (3, 1),
                action="process_return",
            )
        ),
    )
    assert rows(process_returns(spark, folder), "seq", "return_id") == [
        (1, 1),
        (2, None),
        (3, 2),
        (4, None),
    ]


def test_restock_once_and_refund_line_use_item_quantities_and_amounts(
    spark, export, output
):
    folder = export(
        orders=make_records("id", (1,), (2,), **ORDER),
        order_items=make_records(
            "id order_id quantity",
            (1, 1, 2),
            (2, 1, 50),
            (3, 2, 3),
            product_id=1,
            unit_price=7,
        ),
        inventory=make_records(
            "warehouse_id", (1,), (2,), product_id=1, quantity_available=0
        ),
        request_log=log(
            {"action": "cancel_order", "order_id": 1},
            {"action": "process_return", "order_id": 2, "order_item_id": 3},
        ),
    )
    assert rows(
        cancel_orders(spark, folder, output, restock_once=True), "units_restored"
    ) == [(52,)]
    return_outcomes = process_returns(
        spark, folder, output, restock_once=True, refund_line=True
    )
    assert rows(return_outcomes, "refund_amount") == [(21,)]
    assert rows(
        Store(spark, output).read("inventory"), "warehouse_id", "quantity_available"
    ) == [(1, 55), (2, 0)]


def test_replay_resumes_after_failure_and_deducts_stock_twice_per_order(
    spark, export, output, stop_at_commit
):
    folder = export(
        products=[{"id": 1, "base_price": 100}],
        inventory=[
            {
                "product_id": 1,
                "warehouse_id": 1,
                "quantity_available": 10,
                "reorder_threshold": 9,
            }
        ],
        request_log=log(
            make_order_request(1, 2), {"action": "cancel_order", "order_id": 1}
        ),
    )
    with stop_at_commit(output, 1, after=True):
        replay_request_log(spark, folder, output, batch_rows=1)
    partial_state = Shop.open(spark, folder, output)
    assert rows(partial_state["inventory"], "quantity_available") == [(6,)]
    assert rows(partial_state["inventory_alerts"], "current_qty") == [(8,)]

    for _ in range(2):
        assert rows(replay_request_log(spark, folder, output), "seq", "message") == [
            (1, "Order placed successfully — order id 1"),
            (2, "Order 1 cancelled successfully"),
        ]
    SerialShop(read_export(folder), follow_on=True, alerts=True).run().assert_equals(
        Shop.open(spark, folder, output)
    )
