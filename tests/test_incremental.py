"""Repeated passes and small batches process only changed data, and jobs sharing a store apply each change once."""

from datetime import timedelta
from itertools import permutations

from stallbook import Shop
from stallbook.defaults import AS_OF
from stallbook.lifecycle import contest, placement
from stallbook.plans.registry import JOBS
from stallbook.replay import settlement, stock
from stallbook.replay.job import plan_replay
from stallbook.sources.schemas import STOCK_KEY
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.exports import log, read_export, make_records
from tests.support.frames import assert_matches_sql, rows
from tests.support.serial_shop import SerialShop

UNRELATED_IDS = range(100, 140)
SHARED_STORE_JOBS = [
    ("update_inventory", "stream_update_inventory"),
    ("update_inventory", "update_inventory_with_alerts"),
    ("low_stock_alerts", "stream_low_stock_alerts"),
]


def order(product_id: int, coupon: int | None = None) -> dict:
    order_fields = {
        "product_id": product_id,
        "warehouse_id": 1,
        "quantity": 1,
        "coupon_code": coupon and f"C{coupon}",
    }
    return {"action": "place_order", "customer_id": 1} | order_fields


def make_single_unit_stock_tables(product_ids: list[int]) -> dict:
    ids = list(zip(product_ids))
    return {
        "products": make_records("id", *ids, base_price=10),
        "inventory": make_records(
            "product_id",
            *ids,
            warehouse_id=1,
            quantity_available=1,
            reorder_threshold=1,
        ),
    }


def test_single_use_coupon_chain_processes_unrelated_products_once(
    spark, export, output, calls
):
    # A coupon applies to its second order only if its first lost the last unit to an order with the previous coupon.
    chain = [
        order(1),
        *(order(i + offset, coupon=i) for i in range(1, 9) for offset in (0, 1)),
    ]
    terms = {
        "type": "flat",
        "discount_value": 1,
        "max_uses": 1,
        "used_count": 0,
        "expires_at": AS_OF + timedelta(1),
    }
    folder = export(
        **make_single_unit_stock_tables([*range(1, 10), *UNRELATED_IDS]),
        coupons=make_records("id code", *((i, f"C{i}") for i in range(1, 9)), **terms),
        request_log=log(*map(order, UNRELATED_IDS), *chain, *map(order, UNRELATED_IDS)),
    )
    passes = calls(placement, "_walk_orders")
    writes = calls(contest, "materialize")
    placement.place_orders(spark, folder, output)
    SerialShop(read_export(folder)).run().assert_equals(
        Shop.open(spark, folder, output)
    )
    assert len(passes) >= 8
    assert all(
        df.filter(f"product_id >= {UNRELATED_IDS[0]}").isEmpty() for df, _ in passes[1:]
    )
    materialized_dfs = [df for (df,) in writes if "product_id" in df.columns]
    assert all(
        df.filter(f"product_id >= {UNRELATED_IDS[0]}").isEmpty()
        for df in materialized_dfs[1:12]
    )


def test_orders_dependent_on_cancellations_do_not_reprocess_prefix_or_rescan_sources(
    spark, export, calls
):
    chain = [
        request
        for new_id in (41, 42, 43)
        for request in (order(1), {"action": "cancel_order", "order_id": new_id})
    ]
    folder = export(
        **make_single_unit_stock_tables([1, *UNRELATED_IDS]),
        request_log=log(*map(order, UNRELATED_IDS), *chain, order(1)),
    )
    shop = Shop.for_update(spark, folder, None)
    passes = calls(stock, "_walk_stock")
    history_calls = calls(settlement, "order_history")
    shop.commit(plan_replay(shop, shop["request_log"]))
    SerialShop(read_export(folder), follow_on=True, alerts=True).run().assert_equals(
        shop
    )
    assert [rows(df, "seq")[0] for df, _ in passes[1:]] == [(42,), (44,), (46,)]
    assert not any(
        folder in file
        for tables in history_calls[1:]
        for table in tables
        for file in table.inputFiles()
    )


def test_batch_and_streaming_jobs_deduct_stock_once_in_either_order(
    spark, messy, tmp_path, for_each
):
    closing_stock = rows(
        JOBS["reconcile_stock_ledger"](spark, messy), *STOCK_KEY, "closing_quantity"
    )

    def assert_stock_deducted_once(job_names: tuple[str, str]) -> None:
        output = str(tmp_path / "-".join(job_names))
        results = {name: JOBS[name](spark, messy, output) for name in job_names}
        shop = Shop.open(spark, messy, output)
        assert (
            rows(shop["inventory"], *STOCK_KEY, "quantity_available") == closing_stock
        )
        ledger = shop["stock_movements"].select(
            *results["stream_stock_movements"].columns
        )
        assert_matches_sql(
            ledger, get_sql_equivalents()["stream_stock_movements"], messy
        )

    for_each(
        list(permutations(["deduct_stock_for_items", "stream_stock_movements"])),
        assert_stock_deducted_once,
    )
