"""Commits are atomic for SQL readers in other sessions, and view definitions do not grow."""

import re

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from stallbook import Shop
from stallbook.lifecycle.placement import place_orders
from stallbook.plans.publishing import publish_reports, publish_tables, register_tables
from stallbook.sources import catalog
from stallbook.sources.changes import Append, Upsert, plan_partitioned_copy
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.exports import log, make_records
from tests.support.frames import (
    assert_matches_sql,
    find_subplans,
    executed_plan,
    rows,
    settings,
)

ORDER_REQUEST = {
    "action": "place_order",
    "customer_id": 1,
    "product_id": 1,
    "warehouse_id": 1,
    "quantity": 1,
}
# Counts of orders, order items, payments, stock movements and deducted units, all equal in a consistent snapshot.
ROW_COUNTS_SQL = """
    select (select count(*) from {0}.orders), (select count(*) from {0}.order_items),
           (select count(*) from {0}.payments), (select count(*) from {0}.stock_movements),
           (select 9 - sum(quantity_available) from {0}.inventory)"""


@pytest.fixture
def two_orders(export) -> str:
    stock = [{"product_id": 1, "warehouse_id": 1, "quantity_available": 9}]
    return export(
        products=[{"id": 1, "base_price": 5}],
        inventory=stock,
        request_log=log(ORDER_REQUEST, ORDER_REQUEST),
    )


def test_commit_is_atomic_for_readers_between_catalog_statements(
    spark, two_orders, output, monkeypatch
):
    assert ("inventory", 1) in rows(
        publish_tables(spark, two_orders, output, database="watched")
    )
    reader_session = spark.newSession()
    original_sql = SparkSession.sql
    observed_counts = []

    def run_sql_and_record_counts(session, statement):
        result = original_sql(session, statement)
        observed_counts.append(
            tuple(
                original_sql(reader_session, ROW_COUNTS_SQL.format("watched")).first()
            )
        )
        return result

    pre_commit_df = reader_session.sql(ROW_COUNTS_SQL.format("watched"))
    monkeypatch.setattr(SparkSession, "sql", run_sql_and_record_counts)
    place_orders(spark, two_orders, output)
    assert set(observed_counts) == {(0,) * 5, (2,) * 5} and observed_counts == sorted(
        observed_counts
    )
    assert rows(pre_commit_df) == [(0,) * 5]


def test_failure_before_view_swap_hides_changes_until_rerun(
    spark, two_orders, output, monkeypatch
):
    publish_tables(spark, two_orders, output, database="stopped")
    original_sql = SparkSession.sql

    def fail_on_view_swap(session, statement):
        if re.match(r"alter view \w+\.edition", statement):
            raise RuntimeError("stopped by the test")
        return original_sql(session, statement)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(SparkSession, "sql", fail_on_view_swap)
        place_orders(spark, two_orders, output)
    assert rows(spark.newSession().sql(ROW_COUNTS_SQL.format("stopped"))) == [(0,) * 5]
    place_orders(spark, two_orders, output)
    assert rows(spark.newSession().sql(ROW_COUNTS_SQL.format("stopped"))) == [(2,) * 5]


def test_commits_preserve_view_definition_and_bound_partition_count(
    spark, two_orders, output, monkeypatch
):
    monkeypatch.setattr(catalog, "KEPT_EDITIONS", 2)
    shop = Shop.for_update(spark, two_orders, output)
    table = f"{catalog.get_database_name(spark, output)}.orders"
    shop.commit(
        plan_partitioned_copy("orders", spark.sql("select 0L as id, 'new' as status"))
    )
    register_tables(shop, ["orders"], "steady")
    definition = rows(spark.sql(f"show create table {table}"))
    for batch in range(1, 7):
        upsert = Upsert(
            "orders", spark.sql(f"select 0 as id, 'batch {batch}' as status")
        )
        shop.commit([Append("orders", spark.range(batch, batch + 1)), upsert])
    assert rows(spark.newSession().table("steady.orders")) == [
        (0, "batch 6"),
        *((n, None) for n in range(1, 7)),
    ]
    assert rows(spark.sql(f"show create table {table}")) == definition
    assert spark.sql(f"show partitions {table}_folders").count() == 3
    assert len(spark.table("steady.orders").inputFiles()) == 1
    assert rows(shop.store.at(1).read("orders")) == [(0, "new")]

    shop.commit(
        plan_partitioned_copy("orders", shop["orders"].withColumn("last_seq", lit(7)))
    )
    assert rows(spark.newSession().table("steady.orders").filter("id = 0")) == [
        (0, "batch 6")
    ]
    assert rows(spark.newSession().table(table).filter("id = 0")) == [(0, "batch 6", 7)]


def test_history_view_spreads_skewed_payments_across_partitions(spark, export, output):
    folder = export(
        users=[{"id": 1}],
        orders=make_records(
            "id", *zip(range(3000)), customer_id=1, created_at="2026-01-01"
        ),
        payments=make_records(
            "id order_id", *((n, n if n % 3 else 0) for n in range(3000))
        ),
    )
    publish_reports(spark, folder, output, database="skewed")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_join_conf):
        history = spark.table("skewed.customer_order_history_view").withColumn(
            "task", spark_partition_id()
        )
        assert re.search(
            r"Exchange hashpartitioning\(order_id#\d+L, payment_lane",
            executed_plan(history),
        )
        partition_ids = [row.task for row in history.collect() if row.order_id == 0]
    assert (
        len(partition_ids) == 1000
        and max(map(partition_ids.count, set(partition_ids))) < 200
    )


def test_history_view_shuffles_orders_by_id_once_and_preserves_hot_key_rows(
    spark, export, output
):
    def make_child_records(*counts: int) -> list[dict]:
        return make_records(
            "id order_id",
            *enumerate(order_id for order_id, n in enumerate(counts) for _ in range(n)),
        )

    folder = export(
        users=[{"id": 1}],
        orders=make_records(
            "id", *zip(range(7)), customer_id=1, created_at="2026-01-01"
        ),
        payments=make_child_records(0, 256, 257, 257, 0, 2, 257),
        returns=make_child_records(0, 2, 0, 2, 257, 257, 257),
    )
    publish_reports(spark, folder, output, database="crowded")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        history = spark.table("crowded.customer_order_history_view")
        assert_matches_sql(
            history, get_sql_equivalents()["customer_order_history_view"], folder
        )
        shuffles = find_subplans(
            executed_plan(history), "Exchange hashpartitioning(order_id"
        )
    assert sum("orders_folders" in subplan for subplan in shuffles) == 1
