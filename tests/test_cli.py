"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from stallbook import Store
from stallbook.cli import build_parser, main
from tests.support.frames import rows


def test_options_are_parsed_using_job_parameter_types():
    parse = build_parser().parse_args
    io_args = ["--input", "in", "--output", "out"]
    assert parse(
        ["run_window_reports", *io_args, "--as-of", "2026-04-01 08:00"]
    ).as_of == datetime(2026, 4, 1, 8)
    assert parse(
        ["partition_orders_by_year", *io_args, "--bounds", "2020", "2030"]
    ).bounds == [2020, 2030]
    assert parse(["customer_orders", *io_args, "--customer-id", "7"]).customer_id == 7
    assert parse(["cancel_orders", *io_args, "--restock-once"]).restock_once is True
    assert (
        parse(["stream_invoices", *io_args, "--files-per-batch", "2"]).files_per_batch
        == 2
    )


@pytest.mark.parametrize(
    "command", ["place_orders --input in", "cluster_table --input in --output out"]
)
def test_missing_required_option_is_rejected(command, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
    assert "required" in capsys.readouterr().err


def test_report_prints_limited_rows_and_stores_full_result(
    spark, messy, output, capsys
):
    main(
        [
            "top_priced_per_seller",
            "--input",
            messy,
            "--output",
            output,
            "--n",
            "1",
            "--rows",
            "2",
        ]
    )
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 3
    )
    ranks = rows(Store(spark, output).read("top_priced_per_seller"), "price_rank")
    assert len(ranks) > 2 and set(ranks) == {(1,)}


def test_report_reads_state_from_previous_job(spark, messy, tmp_path):
    state, before, after = (
        str(tmp_path / name) for name in ("state", "before", "after")
    )
    main(["low_stock_view", "--input", messy, "--output", before])
    main(["deduct_stock_for_items", "--input", messy, "--output", state])
    main(["low_stock_view", "--input", messy, "--state", state, "--output", after])
    assert (
        Store(spark, after).read("low_stock_view").count()
        > Store(spark, before).read("low_stock_view").count()
    )
