"""Follow-up requests that reference an order by ``placed_seq`` give the same results as serial processing."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from stallbook import Shop
from stallbook.lifecycle.placement import place_orders
from stallbook.operators import linked_balances
from stallbook.operators.linked_balances import with_linked_balance
from stallbook.operators.ordered import OrderedGroups
from stallbook.replay import stock
from stallbook.replay.followups import PUBLISHED_TABLES, replay_followup_log
from tests.support.exports import log, read_export, make_records, write_export
from tests.support.frames import assert_same_rows, rows
from tests.support.messy import generate_messy_tables
from tests.support.serial_shop import COMPARED_COLUMNS, SerialShop


def order(product_id: int = 1, quantity: int = 1, warehouse_id: int = 1) -> dict:
    order_fields = {
        "product_id": product_id,
        "warehouse_id": warehouse_id,
        "quantity": quantity,
    }
    return {"action": "place_order", "customer_id": 1} | order_fields


def make_followup(
    placed_seq: int | None, action: str = "cancel_order", **extra_fields
) -> dict:
    return {"action": action, "placed_seq": placed_seq} | extra_fields


def stocked(*stock_rows: tuple) -> dict:
    return {
        "products": make_records("id", *{row[:1] for row in stock_rows}, base_price=10),
        "inventory": make_records(
            "product_id warehouse_id quantity_available",
            *stock_rows,
            reorder_threshold=1,
        ),
    }


def assert_serial(spark, folder: str, output: str, **options):
    receipts = replay_followup_log(spark, folder, output, **options)
    expected = (
        SerialShop(read_export(folder), follow_on=True, alerts=True).run().follow_up()
    )
    assert_same_rows(receipts.collect(), expected.receipts, "receipts")
    expected.assert_equals(Shop.open(spark, folder, output))
    return receipts.filter("log_name = 'followup_log'")


def one_order_from_placing_to_refund() -> dict:
    followups = [
        *(make_followup(seq) for seq in (None, 999, 2, 3, 106)),
        order(),
        make_followup(106, "status_change", old_status="pending", new_status="shipped"),
        make_followup(106, "mark_order_delivered"),
        make_followup(106, "process_return"),
        make_followup(106, "refund_payment", amount=5),
        make_followup(999, "refund_payment", amount=0),
        make_followup(1),
    ]
    return stocked((1, 1, 4)) | {
        "request_log": log(order(), order(quantity=99), {"action": "apply_coupon"}),
        "followup_log": [
            request | {"seq": 100 + request["seq"]} for request in log(*followups)
        ],
    }


def reused_seqs_and_stray_lines() -> dict:
    # Both logs place orders at seq 1 and 2. Follow-up 1 is accepted as order 3 and inherits two orphaned order items.
    followups = [
        order(3),
        order(4),
        make_followup(1),
        make_followup(2),
        order(1),
        order(2),
        order(3, 13),
        order(4),
        make_followup(8),
    ]
    return stocked((1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 0)) | {
        "order_items": make_records(
            "id product_id quantity", (1, 3, 7), (2, 4, 1), order_id=3
        ),
        "request_log": log(order(1), order(2)),
        "followup_log": log(*followups),
    }


@pytest.fixture(scope="module")
def replays(spark, sample, messy, empty, tmp_path_factory):
    """Run ``assert_serial`` on several exports concurrently and return the futures keyed by test case."""
    folders = {"sample": sample, "messy": messy, "empty": empty}
    for make_tables in (one_order_from_placing_to_refund, reused_seqs_and_stray_lines):
        folders[make_tables] = write_export(
            tmp_path_factory.mktemp("export"), make_tables()
        )
    with ThreadPoolExecutor() as pool:
        return {
            case: pool.submit(
                assert_serial,
                spark,
                folder,
                str(tmp_path_factory.mktemp("shop")),
                database=f"shop{i}",
            )
            for i, (case, folder) in enumerate(folders.items())
        }


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_replaying_both_logs_matches_serial_processing(replays, data):
    replays[data].result()


def test_full_order_lifecycle_and_unresolved_references(replays):
    columns = (
        "seq",
        "reason",
        "placed_order_id",
        "order_status",
        "payment_status",
        "stock_change",
        "invoices",
    )
    assert rows(replays[one_order_from_placing_to_refund].result(), *columns) == [
        *((seq, "Not found", None, None, None, 0, 0) for seq in range(101, 106)),
        (106, None, 2, "confirmed", "success", -2, 1),
        (107, None, 2, "shipped", "success", 0, 0),
        (108, None, 2, "delivered", "success", 0, 1),
        (109, None, 2, "delivered", "refunded", 2, 0),
        (
            110,
            "Payment must be in success status to refund",
            2,
            "delivered",
            "refunded",
            0,
            0,
        ),
        (111, "Invalid request", None, None, None, 0, 0),
        (112, None, 1, "cancelled", "refunded", 2, 0),
    ]


def test_long_chain_of_orders_dependent_on_cancellations_resolves_in_one_pass(
    spark, export, output, calls
):
    # Repeat 100 times: sell the only unit, reject a second order whose cancellation must not restock, cancel the first.
    chain = [
        request
        for seq in range(1, 400, 4)
        for request in (order(), order(), make_followup(seq + 1), make_followup(seq))
    ]
    passes = calls(stock, "_walk_products")
    receipts = assert_serial(
        spark, export(**stocked((1, 1, 1), (1, 2, 0)), followup_log=log(*chain)), output
    )
    assert receipts.filter("accepted").count() == 200 and len(passes) == 1


def test_replay_handles_reused_seqs_and_orphaned_order_items(replays):
    accepted = [
        accepted
        for _, accepted in rows(
            replays[reused_seqs_and_stray_lines].result(), "seq", "accepted"
        )
    ]
    assert accepted == [True, False, True, True, False, True, True, True, True]


def test_placements_resolve_to_same_ids_after_restart(
    spark, export, output, stop_at_commit
):
    folder = export(**generate_messy_tables(seed=5, requests=400) | {"request_log": []})
    with stop_at_commit(output, 2, after=True):
        replay_followup_log(spark, folder, output, batch_rows=250, database="resumed")
    assert 0 < Shop.open(spark, folder, output)["followup_outcomes"].count() < 250
    assert_serial(spark, folder, output, database="resumed")
    reader_session = spark.newSession()
    shop = Shop.open(spark, folder, output)
    for table in PUBLISHED_TABLES:
        columns = COMPARED_COLUMNS[table].split()
        assert rows(reader_session.table(f"resumed.{table}"), *columns) == rows(
            shop[table], *columns
        )


def test_followups_can_reference_orders_placed_by_another_job(spark, export, output):
    folder = export(
        **stocked((1, 1, 1)),
        request_log=log(order()),
        followup_log=[log(make_followup(1))[0] | {"seq": 0}],
    )
    place_orders(spark, folder, output)
    receipts = replay_followup_log(spark, folder, output)
    assert rows(receipts, "seq", "placed_item_id", "order_status") == [
        (0, 1, "cancelled"),
        (1, 1, "confirmed"),
    ]


def test_hot_products_and_orders_match_serial_processing(
    spark, export, output, tiny_blocks
):
    assert_serial(
        spark,
        export(**generate_messy_tables(seed=6, requests=300) | {"request_log": []}),
        output,
    )


@pytest.mark.parametrize("opening, most_passes", [(3, 5), (10_000, 1)])
def test_linked_balance_processes_hot_group_in_blocks(
    spark, tiny_blocks, calls, opening, most_passes
):
    rng = Random(0)
    steps = []
    expected = []
    balances = {}
    applied = {}
    for seq in range(460):
        group, account = (0 if seq < 400 else seq // 3), rng.randrange(3)
        sale_seqs = [
            step[1] for step in steps if step[0] == group and step[6] is not None
        ]
        quantity = rng.randint(1, 4)
        depends_on = (
            rng.choice(sale_seqs) if sale_seqs and rng.random() < 0.45 else None
        )
        min_balance, delta, label = (
            (quantity, -quantity, seq)
            if depends_on is None
            else (None, 2 * quantity, None)
        )
        steps.append(
            (group, seq, account, opening, min_balance, delta, label, depends_on, False)
        )
        balance = balances.get((group, account), opening)
        applied[seq] = (
            balance >= quantity if depends_on is None else applied[depends_on]
        )
        balances[group, account] = balance + delta * applied[seq]
        expected.append((seq, balance, applied[seq]))
    schema = "key long, at long, account long, opening long, floor long, delta long, label long, needs long"
    passes = calls(linked_balances, "_walk")
    df = spark.createDataFrame(steps, f"{schema}, met boolean")
    result = with_linked_balance(OrderedGroups.of(df, ["key"], ["at"]), ["account"])
    assert rows(result, "at", "balance_before", "taken") == expected
    assert (
        1 <= len(passes[1:]) <= most_passes
        and rows(passes[1][0].groupBy("_block").count(), "count") == [(80,)] * 5
    )
