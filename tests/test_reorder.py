"""Tests for buffering and reordering out-of-order requests when streaming the mixed request logs."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from stallbook import Shop
from stallbook.sources.changes import Append
from stallbook.streaming.requests import (
    REQUEST_LOG,
    stream_followup_log,
    stream_request_log,
)
from stallbook.streaming.runner import StreamOptions
from tests.support.exports import (
    append_files,
    log,
    read_export,
    make_records,
    table_path,
    write_table,
)
from tests.support.frames import assert_same_rows, rows
from tests.support.serial_shop import SerialShop

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


def noting_the_commit(shop, requests):
    """Stub plan that records each distinct request's commit version in ``order_id`` without processing it."""
    return [
        Append(
            REQUEST_LOG.outcomes,
            requests.distinct().withColumn("order_id", lit(shop.store.version + 1)),
        )
    ]


COMMIT_TRACKING_LOG = replace(REQUEST_LOG, plan=noting_the_commit)


def make_coupon_requests(*seqs: int) -> list[dict]:
    return make_records("seq", *zip(seqs), action="apply_coupon")


def test_buffered_requests_survive_restart_and_late_requests_are_recorded(
    spark, tmp_path, output, stop_at_commit, narrow_ranges
):
    def run_stream(**options) -> Shop:
        shop = Shop.for_update(spark, tmp_path, output)
        COMMIT_TRACKING_LOG.run(
            shop, ONE_FILE_PER_BATCH, **{"lateness": 10, "drain": False} | options
        )
        return shop

    append_files(
        tmp_path,
        "request_log",
        make_coupon_requests(5, 9, 9),
        make_coupon_requests(1, 15, 9),
        make_coupon_requests(1, 40, 35),
        make_coupon_requests(3, 3, 20, 31),
    )
    with stop_at_commit(output, 3):
        run_stream()
    assert rows(Shop.open(spark, tmp_path, output)["held_requests"], "seq") == [
        (9,),
        (15,),
    ]
    assert rows(run_stream()["held_requests"], "seq") == [(31,), (35,), (40,)]

    shop = run_stream(drain=True)
    expected_commits = [
        (1, 2),
        (3, 4),
        (5, 2),
        (9, 3),
        (15, 3),
        (20, 4),
        (31, 5),
        (35, 5),
        (40, 5),
    ]
    assert (
        rows(shop["request_outcomes"], "seq", "order_id") == expected_commits
        and shop["held_requests"].isEmpty()
    )
    assert run_stream(drain=True).store.version == 5

    append_files(
        tmp_path, "request_log", make_coupon_requests(40), make_coupon_requests(39, 41)
    )
    shop = run_stream()
    assert rows(shop["late_requests"], "seq", "handled_after") == [(3, 15), (39, 40)]
    assert rows(shop["held_requests"], "seq") == [(41,)]
    with pytest.raises(ValueError, match="must not be negative"):
        run_stream(lateness=-1)


def test_out_of_order_files_match_serial_reference(spark, export, tmp_path, for_each):
    # The last unit is sold, a second order is rejected, then a cancellation releases the unit and it is resold.
    order = {
        "action": "place_order",
        "customer_id": 1,
        "product_id": 1,
        "warehouse_id": 1,
        "quantity": 1,
    }
    catalog_tables = {
        "products": make_records("id", (1,), base_price=10),
        "inventory": make_records(
            "product_id warehouse_id quantity_available", (1, 1, 1), reorder_threshold=1
        ),
    }
    cases = {
        "request_log": (stream_request_log, "order_id"),
        "followup_log": (stream_followup_log, "placed_seq"),
    }

    def check_stream(table: str) -> None:
        (stream, order_ref_col), input_dir, output = (
            cases[table],
            tmp_path / table,
            str(tmp_path / f"{table}_shop"),
        )
        requests = log(
            order, order, {"action": "cancel_order", order_ref_col: 1}, order
        )
        tables = read_export(export(**catalog_tables, **{table: requests}))
        for name in tables.keys() - {table}:
            write_table(table_path(input_dir, name), name, tables[name])
        append_files(input_dir, table, tables[table][1:], tables[table][:1])

        result_df = stream(
            spark, input_dir, output, pace=ONE_FILE_PER_BATCH, lateness=3, drain=True
        )
        assert rows(result_df, "seq", "accepted") == [
            (1, True),
            (2, False),
            (3, True),
            (4, True),
        ]
        expected = SerialShop(tables, follow_on=True, alerts=True).run().follow_up()
        expected.assert_equals(Shop.open(spark, input_dir, output))
        if stream is stream_followup_log:
            assert_same_rows(result_df.collect(), expected.receipts, "receipts")

    for_each(cases, check_stream)
