"""Stock request results match processing in ``seq`` order, regardless of file boundaries or arrival order."""

from random import Random

import pytest

from stallbook import Shop
from stallbook.lifecycle import inventory
from stallbook.lifecycle.inventory import update_inventory, update_inventory_with_alerts
from stallbook.maintenance.alerts import low_stock_alerts
from stallbook.sources.partitions import partition_in
from tests.support.exports import log, read_export, make_records, write_table
from tests.support.frames import rows
from tests.support.serial_shop import SerialShop

STREAM_ACTIONS = {
    "stream_update_inventory": "update_inventory",
    "stream_low_stock_alerts": "stock_count",
}
INVENTORY_ROWS = make_records(
    "product_id", (1,), (2,), warehouse_id=1, quantity_available=5, reorder_threshold=3
)


def arriving(spark, folder: str, condition: str) -> Shop:
    shop = Shop.open(spark, folder)
    return shop.with_tables(request_log=shop["request_log"].filter(condition))


def split_requests(requests: list[dict], arrival_order: str) -> list[list[dict]]:
    ordered = sorted(requests, key=lambda request: -request["seq"])
    if arrival_order == "shuffled":
        Random(0).shuffle(ordered)
    batch_size = len(ordered) // 3
    return [
        ordered[:batch_size],
        ordered[batch_size : 2 * batch_size],
        ordered[2 * batch_size :],
    ]


def test_late_movements_correct_alerts_including_hot_keys(
    spark, messy, output, tiny_blocks
):
    for condition in ("seq % 2 = 0", "true"):
        update_inventory_with_alerts(spark, arriving(spark, messy, condition), output)
    SerialShop(read_export(messy), alerts=True).run("update_inventory").assert_equals(
        Shop.open(spark, messy, output)
    )


def test_late_removal_reprocesses_only_affected_key_from_its_seq(
    spark, export, output, calls, narrow_ranges
):
    movements = [
        (1, 1, 1, "stock_in"),
        (2, 1, 1, "damaged"),
        (20, 1, 4, "stock_out"),
        (21, 1, 3, "stock_out"),
    ]
    movements += [
        (22, 1, 1, "stock_out"),
        (23, 2, 4, "stock_out"),
        (40, 2, 1, "stock_out"),
    ]
    requests = make_records(
        "seq product_id quantity movement",
        *movements,
        action="update_inventory",
        warehouse_id=1
    )
    folder = export(inventory=INVENTORY_ROWS, request_log=log(*requests))
    alerts = update_inventory_with_alerts(
        spark, arriving(spark, folder, "seq != 20"), output
    )
    assert rows(alerts, "seq") == [(21,), (23,)]
    tables_before = Shop.open(spark, folder, output).store.tables
    passes = calls(inventory, "with_movement_verdict")

    outcomes = update_inventory(spark, folder, output).filter(
        "product_id = 1 and seq >= 20"
    )
    assert rows(outcomes, "seq", "accepted", "balance_after") == [
        (20, True, 1),
        (21, False, 1),
        (22, True, 0),
    ]
    assert rows(passes[0][0], "seq") == [(20,), (21,), (22,)]
    shop = Shop.open(spark, folder, output)
    assert rows(shop["stock_movements"], "source_id") == [
        (1,),
        (2,),
        (20,),
        (22,),
        (23,),
        (40,),
    ]
    assert rows(shop["inventory_alerts"], "seq") == [(23,)]
    rewritten = (
        tables_before["request_outcomes"].folders.keys()
        - shop.store.tables["request_outcomes"].folders.keys()
    )
    assert set(map(partition_in, rewritten)) == {"p16"}
    assert rows(update_inventory_with_alerts(spark, folder, output), "seq") == [
        (20,),
        (23,),
    ]


def test_late_stock_count_moves_or_adds_alert_without_changing_inventory(
    spark, export, output
):
    counts = make_records(
        "quantity",
        *zip([2, 1, 9, 0]),
        action="stock_count",
        product_id=1,
        warehouse_id=1,
        threshold=3
    )
    folder = export(inventory=INVENTORY_ROWS, request_log=log(*counts))
    for condition, expected_alerts in {
        "seq in (2, 4)": [(2,)],
        "seq = 1": [(1,)],
        "true": [(1,), (4,)],
    }.items():
        assert (
            rows(
                low_stock_alerts(spark, arriving(spark, folder, condition), output),
                "seq",
            )
            == expected_alerts
        )
        assert rows(
            Shop.open(spark, folder, output)["inventory"], "quantity_available"
        ) == [(0,), (5,)]
