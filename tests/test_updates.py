"""Test that updates read and rewrite only the partitions containing their keys, and shuffle only when necessary."""

from pathlib import Path

import pytest

from stallbook import Shop, Store
from stallbook.lifecycle.cancellation import cancel_orders
from stallbook.lifecycle.delivery import mark_orders_delivered
from stallbook.lifecycle.refunds import refund_payments
from stallbook.sources import partitions
from stallbook.sources.changes import Append, Replace, Update, plan_partitioned_copy
from stallbook.sources.partitions import partition_in
from tests.support.exports import log, make_records
from tests.support.frames import executed_plan, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def store(spark, output, narrow_ranges):
    """Return a store with orders 0 to 95 in six partitions. Each order has a total of 10."""
    store = Store(spark, output)
    store.commit([Append("orders", spark.range(96).selectExpr("id", "10 as total"))])
    return store


def make_total_increment_update(spark, *increments: tuple) -> Update:
    values_sql = ", ".join(
        f"(cast({'null' if key is None else key} as bigint), {increment}L)"
        for key, increment in increments
    )
    return Update(
        "orders",
        spark.sql(f"values {values_sql}").toDF("id", "gain"),
        {"total": "total + gain"},
    )


def is_shuffled(df) -> bool:
    return "Exchange hashpartitioning" in executed_plan(df)


def test_small_update_avoids_shuffle_and_rewrites_only_affected_partitions(
    spark, store, calls
):
    dirs_before = set(store.tables["orders"].folders)
    write_calls = calls(partitions, "write_parquet")
    with settings(spark, NO_BROADCAST_CONF):
        store.commit(
            [make_total_increment_update(spark, (17, 1), (50, 2), (None, 3), (1000, 4))]
        )
        assert not is_shuffled(write_calls[0][0])
    assert set(
        map(partition_in, dirs_before ^ set(store.tables["orders"].folders))
    ) == {"p16", "p48"}
    assert rows(store.read("orders")) == [
        (key, {17: 11, 50: 12}.get(key, 10)) for key in range(96)
    ]
    assert rows(store.at(1).read("orders"), "total") == [(10,)] * 96


def test_large_update_is_not_broadcast(spark, store, calls, monkeypatch):
    monkeypatch.setattr("stallbook.sources.store.BROADCAST_BYTES", 1000)
    write_calls = calls(partitions, "write_parquet")
    with settings(spark, NO_BROADCAST_CONF):
        store.commit([make_total_increment_update(spark, *zip(range(90), range(90)))])
        assert "Broadcast" not in executed_plan(write_calls[0][0])
    assert rows(store.read("orders")) == [
        (key, 10 + key * (key < 90)) for key in range(96)
    ]
    assert len(store.read("orders").inputFiles()) == 6


def test_update_size_estimate_includes_string_bytes(spark):
    notes_df = spark.sql("values (1, repeat('é', 500)), (1, null), (2, '')").toDF(
        "id", "note"
    )
    assert partitions.estimate_partition_bytes(notes_df, "'p' || id") == {
        "p1": 1032,
        "p2": 16,
    }


def test_updates_see_earlier_changes_in_the_same_commit(spark, store):
    append = Append("orders", spark.sql("select 200L as id, 1 as total"))
    store.commit(
        [
            make_total_increment_update(spark, (200, 7), (0, 1)),
            append,
            make_total_increment_update(spark, (200, 2), (0, 1)),
        ]
    )
    assert rows(store.read("orders").filter("total != 10")) == [(0, 12), (200, 3)]
    assert store.read("orders").count() == 97


def test_empty_update_writes_nothing(spark, store):
    table_before = store.tables["orders"]
    store.commit([Update("orders", spark.range(0), {"total": "0"})])
    assert store.tables["orders"] == table_before


def test_appends_between_updates_do_not_accumulate_small_files(spark, store):
    for key in range(96, 99):
        store.commit([Append("orders", spark.sql(f"select {key} as id, 10 as total"))])
        store.commit([make_total_increment_update(spark, (96, 1))])
    last_partition_df = store.read("orders", "p96".__eq__)
    assert (
        rows(last_partition_df) == [(96, 13), (97, 10), (98, 10)]
        and len(last_partition_df.inputFiles()) == 1
    )


def test_update_invalidates_source_fingerprint(spark, output):
    store = Store(spark, output)
    store.commit(
        [
            Replace(
                "orders",
                spark.range(2).selectExpr("id", "10 as total"),
                {"source": "a"},
            )
        ]
    )
    store.commit([make_total_increment_update(spark, (1, 1))])
    assert rows(store.read("orders")) == [(0, 10), (1, 11)] and not store.is_stamped(
        "orders", {"source": "a"}
    )


@pytest.mark.parametrize(
    ("job", "asked", "pruned", "changed"),
    [
        (
            cancel_orders,
            {"action": "cancel_order", "order_id": 20},
            ("orders", "order_items", "inventory"),
            "orders",
        ),
        (
            mark_orders_delivered,
            {"action": "mark_order_delivered", "order_id": 20},
            ("orders",),
            "orders",
        ),
        (
            refund_payments,
            {"action": "refund_payment", "payment_id": 20},
            ("orders", "payments"),
            "payments",
        ),
    ],
)
def test_request_jobs_prune_unrelated_partitions(
    spark, export, output, narrow_ranges, job, asked, pruned, changed
):
    ids = (1, 20, 40)
    tables = {
        "orders": make_records(
            "id",
            *zip(ids),
            status="shipped",
            total_amount=5,
            created_at="2026-03-15 11:00",
        ),
        "order_items": make_records(
            "id order_id product_id", *zip(ids, ids, ids), quantity=2
        ),
        "payments": make_records("id order_id", *zip(ids, ids), status="success"),
        "inventory": make_records(
            "product_id", *zip(ids), warehouse_id=1, quantity_available=0
        ),
    }
    shop = Shop.for_update(
        spark, export(**tables, request_log=log(asked | {"amount": 5})), output
    )
    shop.commit(
        [
            change
            for table in tables
            for change in plan_partitioned_copy(table, shop[table])
        ]
    )
    # Overwrite the files in all other partitions with zeros so that reading any of them fails the test.
    for table in pruned:
        for file in Path(output, table).rglob("*.parquet"):
            if partition_in(str(file.parent)) != "p16":
                file.write_bytes(bytes(file.stat().st_size))

    assert rows(job(spark, shop), "accepted") == [(True,)]
    ((status,),) = rows(shop.store.read(changed, "p16".__eq__), "status")
    assert (
        status
        == {
            cancel_orders: "cancelled",
            mark_orders_delivered: "delivered",
            refund_payments: "refunded",
        }[job]
    )
