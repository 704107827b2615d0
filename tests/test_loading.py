"""Validation, load modes and the file layouts of the stored copies."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stallbook import Shop, Store
from stallbook.lifecycle.refunds import refund_payments
from stallbook.loading.by_year import read_orders_for_year, partition_orders_by_year
from stallbook.loading.catalog import load_catalog
from stallbook.loading.fold import export_marketplace
from stallbook.loading.layout import (
    cluster_table,
    cluster_tables,
    customer_orders,
    order_items_projection,
    with_clustered_copies,
)
from stallbook.loading.marketplace import load_marketplace
from stallbook.loading.orders import load_orders
from stallbook.loading.payments import derive_payments
from stallbook.reports.measures import seller_month_revenue
from stallbook.reports.orders import delivered_order_items
from stallbook.reports.product_sales import category_top_products
from stallbook.sources.schemas import DATABASE_TABLES, ORDER_STATUSES, SchemaMismatch
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.exports import read_export, make_records, table_path, write_table
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    rows,
    settings,
)

ARRAY_COLUMNS = {"category_ids", "attempts", "refunds"}


def test_schema_mismatch_fails_load_before_writing(spark, export, output):
    input_dir = export()
    users = pq.read_table(table_path(input_dir, "users")).drop_columns("email")
    pq.write_table(
        users.set_column(0, "id", users["id"].cast("string")),
        table_path(input_dir, "users"),
    )
    with pytest.raises(
        SchemaMismatch, match="users: id is string, expected bigint; email is missing"
    ):
        load_marketplace(spark, input_dir, output)
    assert not Path(output).exists()


def test_append_inserts_only_new_keys_and_replace_overwrites(spark, export, output):
    first_export = export(orders=make_records("id status", (1, None), (2, "lost")))
    second_export = export(
        orders=make_records("id status", (1, "shipped"), (2, "shipped"), (3, "shipped"))
    )
    load_marketplace(spark, first_export, output)
    assert rows(Store(spark, output).read("orders_quarantine"), "id", "reason") == [
        (2, "unknown status 'lost'")
    ]
    load_marketplace(spark, second_export, output, mode="append")
    assert rows(Store(spark, output).read("orders"), "id", "status") == [
        (1, "pending"),
        (2, "shipped"),
        (3, "shipped"),
    ]
    assert ("orders", 1, 1) in rows(load_marketplace(spark, first_export, output))


def comparable(record: dict) -> tuple:
    """Normalize a record for comparison, ignoring null elements and element order in array columns."""
    arrays = {
        name: sorted(map(repr, filter(None, record[name] or [])))
        for name in record.keys() & ARRAY_COLUMNS
    }
    return tuple(map(repr, (record | arrays).values()))


def test_load_export_round_trip_changes_only_rejected_or_normalized_data(
    spark, sample, output, tmp_path
):
    load_marketplace(spark, sample, output)
    export_marketplace(spark, sample, tmp_path / "again", loaded=output)
    expected = read_export(sample)
    exported_shop = Shop.open(spark, tmp_path / "again")
    defaulted = (
        order | {"status": "pending"} if order["status"] is None else order
        for order in expected["orders"]
    )
    expected["orders"] = [
        order for order in defaulted if order["status"] in ORDER_STATUSES
    ]
    for product in expected["products"]:
        product["category_ids"] = set(product["category_ids"] or [])
    for user in expected["users"]:
        if user["business_name"] is None:
            user.update(commission_rate=None, is_verified=None)
    exported_shop.check_schemas(DATABASE_TABLES)
    for table in DATABASE_TABLES:
        actual = pq.read_table(exported_shop.path(table)).to_pylist()
        assert_same_rows(
            map(comparable, actual), map(comparable, expected[table]), table
        )


def test_downstream_jobs_use_loaded_tables(spark, messy, output):
    load_marketplace(spark, messy, output)
    assert_matches_sql(
        load_catalog(spark, messy, output), get_sql_equivalents()["load_catalog"], messy
    )
    refunded = rows(
        refund_payments(spark, messy, output).filter("accepted"), "payment_id"
    )
    assert (
        refunded
        and rows(Store(spark, output).read("refunds").select("payment_id").dropna())
        == refunded
    )


def test_order_load_resumes_with_different_batch_size(
    spark, messy, output, stop_at_commit
):
    with stop_at_commit(output, 3):
        load_orders(spark, messy, output, batches=5)
    assert Store(spark, output).version == 2
    assert_matches_sql(
        load_orders(spark, messy, output, batches=2),
        get_sql_equivalents()["load_orders"],
        messy,
    )


def test_catalog_load_writes_initial_stock_movements(spark, export, output):
    stock = make_records(
        "product_id warehouse_id quantity_available", (1, 1, 5), (1, 2, None), (9, 1, 7)
    )
    load_catalog(spark, export(products=[{"id": 1}], inventory=stock), output)
    ledger = rows(
        Store(spark, output).read("stock_movements"),
        "warehouse_id",
        "movement_type",
        "quantity",
        "note",
    )
    assert ledger == [
        (1, "stock_in", 5, "Initial stock"),
        (2, "stock_in", None, "Initial stock"),
    ]


def test_late_arriving_orders_continue_payment_id_sequence(spark, export, output):
    derive_payments(spark, export(orders=make_records("id", (20,), (10,))), output)
    payments_df = derive_payments(
        spark, export(orders=make_records("id", (20,), (10,), (5,))), output
    )
    assert rows(payments_df, "payment_id", "order_id") == [(1, 10), (2, 20), (3, 5)]


def test_year_lookup_prunes_to_its_multi_year_partition(spark, export, output):
    timestamps = [
        "2022-12-31 23:59:59",
        "2023-01-01",
        "2023-12-31 23:59:59",
        "2024-01-01",
        "2031-01-01",
    ]
    input_dir = export(orders=make_records("id created_at", *enumerate(timestamps)))
    partitioned_df = partition_orders_by_year(
        spark, input_dir, output, bounds=[2024, 2030]
    )
    assert rows(partitioned_df.groupBy("partition_name").count()) == [
        ("p2023", 3),
        ("p2029", 1),
        ("p_future", 1),
    ]
    year_df = read_orders_for_year(spark, input_dir, output, year=2023)
    assert rows(year_df, "id") == [(1,), (2,)]
    assert (
        "= p2023)]"
        in executed_plan(year_df).split("PartitionFilters")[1].split("PushedFilters")[0]
    )
    assert Store(spark, output).version == 1


def test_clustered_copies_join_without_shuffle_in_later_session(spark, messy, output):
    assert "Exchange" not in executed_plan(
        cluster_tables(spark, messy, output, buckets=3)
    )
    for table in spark.catalog.listTables():
        if table.tableType == "EXTERNAL":
            spark.sql(f"drop table {table.name}")
    shop = Shop.open(spark, messy)
    clustered_shop = with_clustered_copies(shop, Store(spark, output))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in executed_plan(
            delivered_order_items(spark, clustered_shop)
        )
    assert rows(seller_month_revenue(clustered_shop)) == rows(
        seller_month_revenue(shop)
    )
    for table in ("orders", "order_items", "payments"):
        assert rows(clustered_shop[table]) == rows(shop[table])


def assert_files_sorted(directory: str, *columns: str) -> None:
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        table = pq.read_table(file, columns=list(columns))
        assert table == table.sort_by(
            [(column, "ascending") for column in columns], null_placement="at_start"
        )


def test_any_table_can_be_clustered_and_sorted(spark, messy, output):
    cluster_table(
        spark,
        messy,
        output,
        table="feedback",
        keys=["product_id"],
        sort_by=["stars"],
        buckets=2,
    )
    assert_files_sorted(output, "product_id", "stars")


def test_projection_files_are_sorted_and_contain_only_projected_columns(
    spark, messy, output
):
    columns = order_items_projection(spark, messy, output).columns
    assert pq.read_schema(next(Path(output).rglob("*.parquet"))).names == columns
    assert_files_sorted(output, "order_id", "product_id", "quantity", "unit_price")


def test_customer_lookup_reuses_sharded_copy_and_prunes_partitions(
    spark, messy, output
):
    customer_orders(spark, messy, output)
    orders_df = customer_orders(spark, messy, output, customer_id=5, shards=99)
    assert rows(orders_df, "id") == rows(
        Shop.open(spark, messy)["orders"].filter("customer_id = 5"), "id"
    )
    assert Store(spark, output).version == 1
    plan = executed_plan(orders_df)
    assert (
        "PartitionFilters: [isnotnull(shard" in plan
        and "EqualTo(customer_id,5)" in plan
    )


def test_stale_copies_are_rebuilt_or_rejected_after_source_file_changes(
    spark, export, tmp_path
):
    input_dir = tmp_path / "changing"
    copies = [str(tmp_path / name) for name in ("by_year", "by_customer", "clustered")]

    def overwrite_orders(order_id: int) -> None:
        order = {"id": order_id, "customer_id": 1, "created_at": "2025-05-05"}
        write_table(table_path(input_dir, "orders") / "part.parquet", "orders", [order])

    overwrite_orders(1)
    cluster_table(
        spark, input_dir, copies[2], table="orders", keys=["customer_id"], buckets=1
    )
    for order_id in (1, 2):
        overwrite_orders(order_id)
        assert rows(read_orders_for_year(spark, input_dir, copies[0]), "id") == [
            (order_id,)
        ]
        assert rows(customer_orders(spark, input_dir, copies[1]), "id") == [(order_id,)]
    with pytest.raises(ValueError, match="the source has changed"):
        with_clustered_copies(Shop.open(spark, input_dir), Store(spark, copies[2]))
