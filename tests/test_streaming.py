"""Test that streams match batch results across multiple micro-batches, a crash and late-arriving files."""

from concurrent.futures import ThreadPoolExecutor
from time import sleep

from stallbook import Shop, Store
from stallbook.sources.schemas import EXPORT_SCHEMAS, to_ddl
from stallbook.sql_equivalents import get_sql_equivalents
from stallbook.streaming.ledgers import stream_invoices
from stallbook.streaming.requests import stream_request_log
from stallbook.streaming.runner import StreamOptions
from stallbook.streaming.stock import stream_update_inventory
from tests.support.exports import read_export, write_table
from tests.support.frames import assert_matches_sql, assert_same_rows
from tests.support.serial_shop import COMPARED_COLUMNS, SerialShop

# Maps each stream to the source tables it receives incrementally.
STREAM_SOURCE_TABLES = {
    "stream_invoices": ["payments"],
    "stream_stock_movements": ["returns", "request_log"],
    "stream_product_ratings": ["feedback"],
    "stream_latest_cart_items": ["cart_items"],
    "stream_monthly_revenue": ["orders", "order_items"],
    "stream_low_stock_alerts": ["request_log"],
    "stream_update_inventory": ["request_log"],
}


def split_into_three_batches(table: str, records: list[dict]) -> list[list[dict]]:
    """Split the request log by `seq`, duplicating earlier rows in later batches; split other tables round-robin."""
    if table != "request_log":
        return [records[2::3], records[1::3], records[::3]]
    sorted_records = sorted(records, key=lambda record: record["seq"])
    batch_size = len(records) // 3
    return [
        sorted_records[:batch_size],
        sorted_records[batch_size // 2 : 2 * batch_size],
        sorted_records[2 * batch_size :] + sorted_records[::4],
    ]


def test_uncommitted_batch_is_reprocessed_and_logged_exactly_once(
    spark, messy, output, stop_at_commit
):
    with stop_at_commit(output, 1):
        stream_update_inventory(spark, messy, output)
    stream_update_inventory(spark, messy, output)
    movements_df = (
        Store(spark, output)
        .read("stock_movements")
        .select(*COMPARED_COLUMNS["stock_movements"].split())
    )
    expected = (
        SerialShop(read_export(messy)).run("update_inventory").rows["stock_movements"]
    )
    assert_same_rows(
        movements_df.collect(), (vars(movement).values() for movement in expected)
    )


def test_streamed_request_log_matches_serial_execution(spark, messy, tmp_path, output):
    tables = read_export(messy)
    first_batch, second_batch, third_batch = split_into_three_batches(
        "request_log", tables["request_log"]
    )
    landing_dir = tmp_path / "arriving"
    for batch_id, batch in enumerate([first_batch + second_batch, third_batch]):
        write_table(landing_dir / f"{batch_id}.parquet", "request_log", batch)
        stream_df = spark.readStream.schema(
            to_ddl(EXPORT_SCHEMAS["request_log"])
        ).parquet(str(landing_dir))
        stream_request_log(
            spark, Shop.open(spark, messy).with_tables(request_log=stream_df), output
        )
    SerialShop(tables, follow_on=True, alerts=True).run().assert_equals(
        Shop.open(spark, messy, output)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, messy, output):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_invoices,
            spark,
            messy,
            output,
            pace=StreamOptions(interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert_matches_sql(future.result(), get_sql_equivalents()["stream_invoices"], messy)
