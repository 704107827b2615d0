"""Check that replays avoid excessive broadcasts and shuffles on large datasets."""

from contextlib import ExitStack
from functools import partial
from random import Random

import pytest

from stallbook import Shop
from stallbook.operators import joins
from stallbook.replay import stock
from stallbook.replay.followups import replay_followup_log
from stallbook.replay.settlement import settle
from stallbook.session import SMALL_BROADCAST, small_broadcasts
from stallbook.streaming.requests import stream_followup_log, stream_request_log
from tests.support.exports import log, make_records
from tests.support.frames import find_subplans, executed_plan, rows, settings

ORDER_REQUEST = {
    "action": "place_order",
    "customer_id": 1,
    "product_id": 1,
    "warehouse_id": 2,
    "quantity": 1,
}
BROADCAST_THRESHOLDS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)


def thresholds(spark) -> tuple:
    return tuple(spark.conf.get(key, None) for key in BROADCAST_THRESHOLDS)


@pytest.mark.parametrize("job", [stream_followup_log, replay_followup_log])
def test_large_highly_compressed_inventory_is_not_broadcast(
    spark, export, output, written_plans, job
):
    stock_keys = (divmod(i, 10) for i in range(300_000))
    input_dir = export(
        products=[{"id": 1, "base_price": 5}],
        inventory=make_records(
            "product_id warehouse_id", *stock_keys, quantity_available=9
        ),
        request_log=log(ORDER_REQUEST),
        followup_log=log({"action": "cancel_order", "placed_seq": 1}),
    )
    assert rows(job(spark, input_dir, output), "log_name", "stock_change") == [
        ("followup_log", 20),
        ("request_log", -2),
    ]
    plans = "\n".join(written_plans.values())
    assert any(
        "/inventory" in subplan
        for subplan in find_subplans(plans, "Exchange hashpartitioning")
    )
    assert not any(
        "/inventory" in subplan for subplan in find_subplans(plans, "BroadcastExchange")
    )


@pytest.mark.parametrize(
    "job",
    [
        replay_followup_log,
        stream_followup_log,
        partial(stream_request_log, lateness=5, drain=True),
    ],
    ids=["replayed", "streamed", "drained"],
)
def test_replay_broadcasts_coupons_but_not_large_products_table(
    spark, export, output, written_plans, job
):
    randrange = Random(1).randrange
    products = (
        (product_id, randrange(1 << 60), randrange(1, 1 << 20))
        for product_id in range(300_000)
    )
    input_dir = export(
        products=make_records("id seller_id base_price", *products),
        inventory=[{"product_id": 1, "warehouse_id": 2, "quantity_available": 9}],
        coupons=[{"id": 1}],
        request_log=log(ORDER_REQUEST),
        followup_log=log(ORDER_REQUEST),
    )
    assert set(rows(job(spark, input_dir, output), "accepted", "stock_change")) == {
        (True, -2)
    }
    plans = "\n".join(written_plans.values())
    assert not any(
        "/products.parquet" in subplan
        for subplan in find_subplans(plans, "BroadcastExchange")
    )
    assert any(
        "/products.parquet" in subplan
        for subplan in find_subplans(plans, "Exchange hashpartitioning")
    )
    assert any(
        "/coupons.parquet" in subplan
        for subplan in find_subplans(plans, "BroadcastExchange")
    )
    assert thresholds(spark) == (None, None)


@pytest.mark.parametrize(
    ("own", "lowered"),
    [
        (("10MB", "1g"), ("2m", "2m")),
        (("-1", "30m"), ("-1", "2m")),
        (("10485760", "64k"), ("2m", "64k")),
    ],
)
def test_broadcast_thresholds_are_never_increased_and_are_restored_after_failure(
    spark, own, lowered
):
    with settings(
        spark, dict(zip(BROADCAST_THRESHOLDS, own)) | {SMALL_BROADCAST: "2m"}
    ):
        with pytest.raises(RuntimeError, match="stopped by the test"), small_broadcasts(
            spark
        ):
            assert thresholds(spark) == lowered
            raise RuntimeError("stopped by the test")
        assert thresholds(spark) == own


def test_broadcast_threshold_stays_lowered_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(small_broadcasts(spark))
        with small_broadcasts(spark):
            first_context.close()
            assert thresholds(spark) == ("512k", None)
    assert thresholds(spark) == (None, None)


@pytest.mark.parametrize(("most_ids", "is_broadcast"), [(4, True), (3, False)])
def test_prefilter_broadcasts_keys_only_within_limit(
    spark, tiny_blocks, monkeypatch, most_ids, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", most_ids)
    order_items_df = spark.range(100).selectExpr(
        "id", "nullif(id div 2, 0) as order_id"
    )
    requests_df = spark.sql("select explode(array(3L, 3L, 7L, 900L, null)) as order_id")
    filtered_df = joins.prefilter_by_keys(order_items_df, requests_df, "order_id")
    assert rows(filtered_df, "id", "order_id") == [(6, 3), (7, 3), (14, 7), (15, 7)]
    assert ("BroadcastExchange" in executed_plan(filtered_df)) == is_broadcast


def test_non_skewed_stock_balances_use_one_shuffle_and_no_extra_materialization(
    spark, export, calls, written_plans
):
    stock_count_request = {
        "action": "stock_count",
        "product_id": 1,
        "warehouse_id": 2,
        "quantity": 5,
    }
    input_dir = export(
        products=[{"id": 1, "base_price": 5}],
        inventory=make_records(
            "warehouse_id quantity_available", (1, 9), (2, 1), product_id=1
        ),
        request_log=log(
            ORDER_REQUEST, ORDER_REQUEST, stock_count_request, ORDER_REQUEST
        ),
    )
    shop = Shop.open(spark, input_dir)
    materialize_calls = calls(stock, "materialize")
    sales, _ = settle(shop, shop["request_log"])
    expected_balances = [
        (1, 1, 8),
        (1, 2, 0),
        (2, 1, 8),
        (2, 2, 0),
        (3, 2, 5),
        (4, 1, 7),
        (4, 2, 4),
    ]
    assert (
        rows(sales.contest.steps, "seq", "warehouse_id", "balance_after")
        == expected_balances
    )
    (balance_plan,) = (
        plan
        for plan in written_plans.values()
        if "MapInArrow" in plan and "warehouse_id" in plan
    )
    assert (
        len(materialize_calls) == 1
        and len(find_subplans(balance_plan, "Exchange hashpartitioning")) == 1
    )
