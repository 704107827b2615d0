"""Tests that micro-batch and refresh I/O scales with the incoming rows, not with the size of the stored tables."""

import os
from pathlib import Path
from urllib.parse import urlparse

from stallbook import Shop, Store
from stallbook.maintenance.revenue import refresh_monthly_revenue
from stallbook.sources import partitions
from stallbook.sources.changes import Append
from stallbook.sources.partitions import MOST_SMALL_FOLDERS, RANGE_BITS, partition_in
from stallbook.sql_equivalents import get_sql_equivalents
from stallbook.streaming.aggregates import stream_product_ratings
from stallbook.streaming.ledgers import stream_invoices, stream_stock_movements
from stallbook.streaming.runner import ROCKSDB_STATE_CONF, StreamOptions
from tests.support.exports import (
    append_files,
    log,
    read_export,
    make_records,
    table_path,
    write_table,
)
from tests.support.frames import assert_matches_sql, rows, settings

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def rewritten_partitions(store: Store, table: str) -> dict[int, set[str]]:
    """Map each commit version that removed any of the table's folders to the affected partitions."""
    history = [
        store.at(version).tables.get(table) for version in range(store.version + 1)
    ]
    folders = [snapshot.folders.keys() if snapshot else set() for snapshot in history]
    removed = {
        version: folders[version - 1] - folders[version]
        for version in range(1, len(folders))
    }
    return {
        version: set(map(partition_in, paths))
        for version, paths in removed.items()
        if paths
    }


def partitions_read(df, output: str) -> set[tuple[str, str]]:
    """Return the (table, partition) pairs of the DataFrame's input files under ``output``."""
    files = (Path(urlparse(file).path) for file in df.inputFiles())
    return {
        (file.parts[-4], partition_in(str(file.parent)))
        for file in files
        if file.is_relative_to(output)
    }


def get_staged_rows(stage_calls: list[tuple], table: str) -> list:
    return [
        change.rows
        for _, changes in stage_calls
        for change in changes
        if change.table == table
    ]


def test_repeated_ledger_appends_do_not_rewrite_old_partitions(spark, output):
    shop = Shop.for_update(spark, Shop(spark), output)
    with settings(spark, {RANGE_BITS: "6", "spark.sql.adaptive.enabled": "false"}):
        for source_id in range(260):
            shop.commit(
                [
                    Append(
                        "stock_movements",
                        spark.sql(f"select 'sale' as cause, {source_id} as source_id"),
                    )
                ]
            )
    rewrites = rewritten_partitions(shop.store, "stock_movements")
    # Before commit n, the highest stored source_id is n - 2, which determines the latest partition.
    assert rewrites and all(
        names == {f"psale_{(version - 2) // 64 * 64}"}
        for version, names in rewrites.items()
    )
    assert len(shop.store.paths("stock_movements")) < 2 * MOST_SMALL_FOLDERS
    assert rows(shop["stock_movements"], "source_id") == list(zip(range(260)))


def test_stock_stream_compacts_only_latest_files_and_prunes_order_item_lookups(
    spark, tmp_path, output, narrow_ranges, calls, monkeypatch
):
    monkeypatch.setattr(partitions, "MOST_SMALL_FOLDERS", 2)
    source_dir = tmp_path / "feed"
    item_defaults = {"product_id": 1, "quantity": 1}
    order_items = make_records(
        "id order_id", (1, 100), (17, 200), (18, 200), (19, 300), **item_defaults
    )
    cancellations = make_records(
        "order_id",
        (100,),
        (300,),
        action="status_change",
        old_status="x",
        new_status="cancelled",
    )
    append_files(
        source_dir,
        "inventory",
        [{"product_id": 1, "warehouse_id": 1, "quantity_available": 0}],
    )
    append_files(source_dir, "order_items", *zip(order_items))
    append_files(
        source_dir,
        "returns",
        *zip(make_records("id order_item_id", (1, 17), (40, 1), order_id=0)),
    )
    append_files(source_dir, "request_log", *zip(log(*cancellations)))
    stage_calls = calls(Shop, "stage")
    assert (
        stream_stock_movements(
            spark, source_dir, output, pace=ONE_FILE_PER_BATCH
        ).count()
        == 8
    )

    rewritten = set().union(
        *rewritten_partitions(Store(spark, output), "stock_movements").values()
    )
    assert rewritten - {"pstatus_cancelled_0"} == {"pitem_inserted_16"}
    scanned = set().union(
        *(
            partitions_read(df, output)
            for df in get_staged_rows(stage_calls, "stock_movements")
        )
    )
    assert {part for part in scanned if part[0].startswith("lines")} == {
        ("lines_by_id", "p0"),
        ("lines_by_order", "p288"),
    }


def test_payment_batch_reads_only_matching_order_and_invoice_partitions(
    spark, tmp_path, output, narrow_ranges, calls
):
    def make_successful_payments(*ids: tuple) -> list[dict]:
        return make_records("id order_id", *ids, status="success")

    source_dir = tmp_path / "feed"
    append_files(
        source_dir, "orders", make_records("id", *zip(range(160)), total_amount=10)
    )
    append_files(
        source_dir,
        "payments",
        make_successful_payments(*zip(range(100), range(100))),
        make_successful_payments((100, 100)),
    )
    stream_invoices(spark, source_dir, output, pace=ONE_FILE_PER_BATCH)
    append_files(source_dir, "orders", make_records("id", (500,), total_amount=20))
    append_files(
        source_dir,
        "payments",
        make_successful_payments((33, 33), (101, 70), (102, 500), (103, 999)),
    )
    stage_calls = calls(Shop, "stage")
    invoices_df = stream_invoices(spark, source_dir, output)

    assert rows(invoices_df, "payment_id", "total_amount") == [
        *((payment_id, 10) for payment_id in range(102)),
        (102, 20),
    ]
    (new_totals_df,), (new_invoices_df,) = get_staged_rows(
        stage_calls, "order_totals"
    ), get_staged_rows(stage_calls, "invoices")
    assert len(new_totals_df.inputFiles()) == 1 and not any(
        "shop_orders" in file for file in new_invoices_df.inputFiles()
    )
    order_partitions = {("order_totals", name) for name in ("p32", "p64", "p496")}
    assert partitions_read(new_invoices_df, output) == order_partitions | {
        ("invoices", "p32"),
        ("invoices", "p96"),
    }


def test_lookup_table_is_rebuilt_when_source_file_changes(spark, tmp_path, output):
    source_dir = tmp_path / "feed"
    payments = make_records("id", (1,), (2,), (3,), order_id=1, status="success")
    append_files(source_dir, "orders", [{"id": 1, "total_amount": 10}])
    append_files(source_dir, "payments", *zip(payments[:2]))
    stream_invoices(spark, source_dir, output, pace=ONE_FILE_PER_BATCH)
    write_table(
        table_path(source_dir, "orders") / "0.parquet",
        "orders",
        [{"id": 1, "total_amount": 30}],
    )
    append_files(source_dir, "payments", payments[2:])
    assert rows(stream_invoices(spark, source_dir, output), "total_amount") == [
        (10,),
        (10,),
        (30,),
    ]


def test_rating_state_uses_rocksdb_and_recovers_from_changelog(
    spark, messy, tmp_path, output
):
    tables = read_export(messy)
    source_dir = tmp_path / "feed"
    append_files(source_dir, "products", tables["products"])
    for batch in (tables["feedback"][::2], tables["feedback"][1::2]):
        append_files(source_dir, "feedback", batch)
        ratings_df = stream_product_ratings(spark, source_dir, output)
    assert_matches_sql(
        ratings_df, get_sql_equivalents()["stream_product_ratings"], messy
    )
    checkpoint_suffixes = {file.suffix for file in Path(output, "_streams").rglob("*")}
    assert ".changelog" in checkpoint_suffixes and ".delta" not in checkpoint_suffixes
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONF)


def test_revenue_refresh_does_not_reread_processed_files(
    spark, messy, tmp_path, output
):
    tables = read_export(messy)
    source_dir = tmp_path / "feed"
    for batch_slice in (slice(0, None, 2), slice(1, None, 2)):
        # Zero out processed files so rereading them fails, preserving size and timestamps so they appear unchanged.
        for file in source_dir.glob("*/*.parquet"):
            file_stat = file.stat()
            file.write_bytes(bytes(file_stat.st_size))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        for table in ("orders", "order_items"):
            append_files(source_dir, table, tables[table][batch_slice])
        revenue_df = refresh_monthly_revenue(spark, source_dir, output)
    columns = ("seller_id", "order_month", "monthly_revenue")
    assert rows(revenue_df, *columns) == rows(
        refresh_monthly_revenue(spark, messy), *columns
    )
