"""Test that request jobs produce the same tables as processing the requests serially."""

from stallbook import Shop
from stallbook.lifecycle.cancellation import cancel_orders
from stallbook.lifecycle.delivery import mark_orders_delivered
from stallbook.lifecycle.inventory import update_inventory, update_inventory_with_alerts
from stallbook.lifecycle.placement import place_orders
from stallbook.lifecycle.refunds import refund_payments
from stallbook.lifecycle.returns import process_returns
from stallbook.replay.job import replay_request_log
from tests.support.exports import read_export
from tests.support.messy import generate_messy_tables
from tests.support.serial_shop import SerialShop

JOBS = {
    "update_inventory": update_inventory,
    "place_order": place_orders,
    "mark_order_delivered": mark_orders_delivered,
    "process_return": process_returns,
    "refund_payment": refund_payments,
    "cancel_order": cancel_orders,
}


def test_overlapping_runs_match_serial_execution(spark, messy, tmp_path, for_each):
    shop = Shop.open(spark, messy)
    partial_log_shop = shop.with_tables(
        request_log=shop["request_log"].filter("seq < 300000")
    )

    def check_action(action):
        output = str(tmp_path / action)
        JOBS[action](spark, partial_log_shop, output)
        JOBS[action](spark, messy, output)
        SerialShop(read_export(messy)).run(action).assert_equals(
            Shop.open(spark, messy, output)
        )

    for_each(JOBS, check_action)


def test_jobs_sharing_a_store_read_each_others_commits(spark, export, output):
    export_dir = export(**generate_messy_tables(seed=2, new_orders_named=True))
    expected = SerialShop(read_export(export_dir))
    for action, job in JOBS.items():
        job(spark, export_dir, output)
        expected.run(action)
    expected.assert_equals(Shop.open(spark, export_dir, output))


def test_place_orders_on_sample_data(spark, sample, output):
    place_orders(spark, sample, output)
    SerialShop(read_export(sample)).run("place_order").assert_equals(
        Shop.open(spark, sample, output)
    )


def test_place_orders_with_skewed_stock_and_coupon_keys(
    spark, export, output, tiny_blocks
):
    export_dir = export(**generate_messy_tables(seed=3))
    place_orders(spark, export_dir, output)
    SerialShop(read_export(export_dir)).run("place_order").assert_equals(
        Shop.open(spark, export_dir, output)
    )


def test_inventory_updates_commit_alerts(spark, messy, output):
    update_inventory_with_alerts(spark, messy, output)
    expected = SerialShop(read_export(messy), alerts=True).run("update_inventory")
    assert expected.rows["inventory_alerts"]
    expected.assert_equals(Shop.open(spark, messy, output))


def assert_replays_serially(spark, export_dir):
    shop = Shop.for_update(spark, export_dir, None)
    replay_request_log(spark, shop)
    SerialShop(
        read_export(export_dir), follow_on=True, alerts=True
    ).run().assert_equals(shop)


def test_replay_with_mixed_request_types(spark, sample, empty, export, for_each):
    exports = {
        "sample": sample,
        "empty": empty,
        "requests for orders that the log places": export(
            **generate_messy_tables(seed=4, new_orders_named=True)
        ),
    }
    for_each(exports, lambda name: assert_replays_serially(spark, exports[name]))


def test_replay_with_skewed_order_stock_and_coupon_keys(spark, messy, tiny_blocks):
    assert_replays_serially(spark, messy)
