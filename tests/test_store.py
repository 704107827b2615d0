"""Test that commits are atomic, are isolated from readers, and never modify files they did not write."""

from pathlib import Path
from tempfile import gettempdir
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from stallbook import Shop, Store
from stallbook.sources.changes import Append, Delete, Replace, Upsert
from stallbook.sources.partitions import MOST_SMALL_FOLDERS, partition_in
from stallbook.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_path,
    scratch_scope,
)
from stallbook.sources.store import ConcurrentCommit
from stallbook.streaming.retention import RetentionPolicy
from tests.support.exports import make_records
from tests.support.frames import rows


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def numbers(spark):
    return lambda start, end, label: spark.range(
        start, end, numPartitions=1
    ).selectExpr("id", f"'{label}' as label")


def test_appends_and_upserts_accumulate_and_old_versions_stay_readable(
    spark, output, numbers
):
    store = Store(spark, output)
    store.commit([Replace("t", numbers(0, 2, "first"))])
    snapshot_df = store.read("t")
    store.commit(
        [Append("t", numbers(2, 3, "appended")), Upsert("t", numbers(1, 3, "patched"))]
    )
    store.commit([Upsert("t", numbers(2, 4, "again"))], {"job": 7})

    reopened_store = Store(spark, output)
    assert (reopened_store.version, reopened_store.marks) == (3, {"job": 7})
    assert rows(reopened_store.read("t")) == [
        (0, "first"),
        (1, "patched"),
        (2, "again"),
        (3, "again"),
    ]
    assert (
        rows(snapshot_df)
        == rows(reopened_store.at(1).read("t"))
        == [(0, "first"), (1, "first")]
    )


def test_failed_write_rolls_back_and_leaves_no_orphan_files(spark, output, numbers):
    store = Store(spark, output)
    store.commit([Replace("a", numbers(0, 1, "a")), Replace("b", numbers(0, 1, "b"))])
    files_before = list_parquet_files(output)
    failing_df = numbers(1, 2, "b").filter(
        "assert_true(id < 0, 'disk on fire') is null"
    )
    with pytest.raises(Exception, match="disk on fire"):
        store.commit([Append("a", numbers(1, 2, "a")), Append("b", failing_df)])
    assert rows(Store(spark, output).row_counts("ab")) == [("a", 1), ("b", 1)]
    assert list_parquet_files(output) == files_before


def test_staged_changes_are_visible_only_in_the_draft(spark, output, numbers):
    draft = Store(spark, output).stage([Replace("t", numbers(0, 3, "x"))])
    assert draft.read("t").count() == 3
    assert "t" not in Store(spark, output)
    draft.publish()
    draft.discard()
    assert Store(spark, output).read("t").count() == 3


def test_concurrent_commit_is_rejected(spark, output, numbers):
    first_writer = Store(spark, output)
    second_writer = Store(spark, output)
    stale_draft = first_writer.stage([Append("t", numbers(0, 1, "outdated"))])
    first_writer.commit([Append("t", numbers(0, 1, "first"))])
    with pytest.raises(ConcurrentCommit):
        second_writer.commit([Append("t", numbers(0, 1, "second"))])
    with pytest.raises(ConcurrentCommit):
        stale_draft.publish()
    assert rows(Store(spark, output).read("t")) == [(0, "first")]


def test_upserts_and_deletes_rewrite_only_affected_partitions(
    spark, output, numbers, narrow_ranges
):
    store = Store(spark, output)
    store.commit([Append("orders", numbers(0, 64, "old"))])
    dirs_before = set(store.tables["orders"].folders)
    store.commit(
        [
            Upsert("orders", numbers(17, 18, "new")),
            Delete("orders", spark.range(32, 49)),
        ]
    )
    store.commit([Upsert("orders", numbers(0, 0, "none"))])
    dirs_after = set(store.tables["orders"].folders)
    assert set(map(partition_in, dirs_before & dirs_after)) == {"p0"} and set(
        map(partition_in, dirs_after - dirs_before)
    ) == {"p16", "p48"}
    assert rows(store.read("orders")) == [
        (n, "new" if n == 17 else "old") for n in (*range(32), *range(49, 64))
    ]
    assert (
        "Join"
        not in store.read("orders")._jdf.queryExecution().optimizedPlan().toString()
    )


def test_sparse_ids_create_a_bounded_number_of_partitions(spark, output):
    store = Store(spark, output)
    boundary_ids_df = spark.sql(
        f"select explode(array({-(2**63)}L, -1L, 0L, null, {2**63 - 1}L)) as id"
    )
    store.commit(
        [
            Append(
                "orders",
                spark.range(2**62, 2**62 + 2**50, 2**36).union(boundary_ids_df),
            )
        ]
    )
    assert (
        len(store.tables["orders"].folders) == 6
        and store.read("orders").count() == 2**14 + 5
    )


def test_exported_table_is_copied_only_on_first_update(
    spark, export, output, narrow_ranges
):
    export_dir = export(orders=make_records("id", (1,), (20,), status="pending"))
    shop = Shop.for_update(spark, export_dir, output)
    shop.commit([Append("orders", spark.sql("select 40 as id"))])
    assert spark.read.parquet(*map(str, list_parquet_files(output))).count() == 1
    shop.commit([Upsert("orders", spark.sql("select 20 as id, 'shipped' as status"))])
    updated_df = Shop.open(spark, export_dir, output)["orders"]
    assert rows(updated_df, "id", "status") == [
        (1, "pending"),
        (20, "shipped"),
        (40, None),
    ]
    assert rows(Shop.open(spark, export_dir)["orders"], "status") == [("pending",)] * 2
    assert rows(shop.near("orders", spark.range(17, 18)), "id") == [(20,)]
    assert rows(shop.onward("orders", spark.range(17, 18)), "id") == [(20,), (40,)]


def test_small_directories_are_compacted_and_superseded_ones_expire(
    spark, output, numbers, narrow_ranges
):
    store = Store(spark, output)
    retention = RetentionPolicy(versions=2)
    store.commit([Append("orders", numbers(0, 48, "first"))])
    previous_run_files = list_parquet_files(output)
    for batch_id in range(MOST_SMALL_FOLDERS + 4):
        upsert = Upsert(
            "orders", numbers(0, 32 if batch_id == 0 else 1, f"batch {batch_id}")
        )
        draft = store.stage(
            [upsert, Append("log", numbers(batch_id, batch_id + 1, "x"))]
        )
        draft.publish()
        retention.note(draft)
    assert (
        len(store.tables["log"].folders) == 4
        and store.read("log").count() == MOST_SMALL_FOLDERS + 4
    )
    assert (
        previous_run_files <= list_parquet_files(output)
        and len(list_parquet_files(output) - previous_run_files) == 3 + 4
    )
    assert store.at(store.version - 1).read("orders").count() == 48


def test_wrong_state_directory_raises_instead_of_falling_back_to_export(
    spark, empty, output, tmp_path
):
    with pytest.raises(FileNotFoundError):
        Shop.open(spark, empty, output)
    with pytest.raises(ValueError, match="changes the state that it reads"):
        Shop.for_update(
            spark, Shop.for_update(spark, empty, output), tmp_path / "elsewhere"
        )


def test_dataframe_backed_table_is_copied_on_first_write(spark, output):
    shop = Shop.for_update(
        spark, Shop(spark).with_tables(coupons=spark.range(2)), output
    )
    shop.commit([Append("coupons", spark.range(2, 3))])
    assert rows(Store(spark, output).read("coupons"), "id") == [(0,), (1,), (2,)]


def test_scratch_files_use_checkpoint_directory_and_cleanup_is_scoped(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(
        urlparse(spark.conf.get(CHECKPOINT_DIR, None) or gettempdir()).path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))
