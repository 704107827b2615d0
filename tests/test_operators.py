"""Check the skew-safe operators against equivalent window functions, joins and Python loops."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    dense_rank,
    desc,
    row_number,
    spark_partition_id,
)

from stallbook.operators import balances
from stallbook.operators.balance_kernels import walk
from stallbook.operators.balances import with_running_balance
from stallbook.operators.batches import split_key_ranges
from stallbook.operators.hierarchy import with_lineage
from stallbook.operators.hot_keys import (
    find_hot_keys,
    skew_safe_left_join,
    with_group_totals,
)
from stallbook.operators.joins import attach, look_up, unseen
from stallbook.operators.ordered import (
    BLOCK,
    OrderedGroups,
    running_count_if,
    latest,
    running_min,
)
from stallbook.operators.ranking import (
    top_n_rows,
    top_n_with_ties,
    with_ranks,
    with_ntile,
)
from stallbook.plans.registry import JOBS
from stallbook.sources.scratch import materialize
from tests.support.frames import executed_plan, rows, settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def events(spark):
    """Skewed data: keys 0 and null each hold a third of the rows; scores include ties and nulls and span many bands."""
    return materialize(
        spark.range(600).selectExpr(
            "xxhash64(id) as id",
            "case id % 3 when 0 then 0 when 1 then id % 50 + 1 end as key",
            "if(id % 7 < 3, null, (pmod(hash(id), 41) - 20) * 30000L) as score",
        )
    )


def test_find_hot_keys_flags_only_oversized_groups(events, tiny_blocks):
    is_hot = find_hot_keys(events, ["key"])
    assert rows(events.filter(is_hot).select("key").distinct()) == [(None,), (0,)]
    assert events.filter(~is_hot).count() == 200


def test_find_hot_keys_returns_none_when_groups_fit_in_one_block(events):
    assert find_hot_keys(events, ["key"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(events, tiny_blocks, keys):
    groups = OrderedGroups.of(events, keys, [desc("id")])
    assert (
        groups.hot_blocks().groupBy(*keys, BLOCK).count().filter("count > 5").isEmpty()
    )
    actual = groups.with_row_number("n").with_preceding(
        a=latest("score"), b=running_min("score"), c=running_count_if("score > 0")
    )
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = (
        F.expr(expr).over(preceding)
        for expr in ("last(score, true)", "min(score)", "count_if(score > 0)")
    )
    assert rows(actual.rows) == rows(
        events.select("*", row_number().over(window), *running_aggs)
    )


def test_group_totals_match_window_sum(events, tiny_blocks):
    expected_df = events.withColumn(
        "total", F.sum("score").over(Window.partitionBy("key"))
    )
    assert rows(with_group_totals(events, ["key"], {"total": F.sum("score")})) == rows(
        expected_df
    )


def test_skew_safe_left_join_matches_left_join_on_hot_key(spark, events, tiny_blocks):
    parents_df = spark.range(-2, 5).selectExpr("nullif(id, -2) as key")
    assert rows(skew_safe_left_join(parents_df, events, "key")) == rows(
        parents_df.join(events, "key", "left")
    )


@pytest.mark.parametrize(("keys", "descending"), [(["key"], True), ([], False)])
def test_ranks_match_window_functions(events, keys, descending):
    partition = Window.partitionBy(*keys)
    window = partition.orderBy(desc("score") if descending else "score")
    expected_df = events.select(
        "*",
        F.rank().over(window),
        dense_rank().over(window),
        count("id").over(partition),
    )
    assert rows(with_ranks(events, keys, "score", descending=descending)) == rows(
        expected_df
    )


@pytest.mark.parametrize(
    ("size", "tiles"),
    [(2, [1, 2]), (6, [1, 1, 2, 2, 3, 4]), (8, [1, 1, 2, 2, 3, 3, 4, 4])],
)
def test_ntile_assigns_extra_rows_to_first_buckets(spark, size, tiles):
    assert rows(with_ntile(spark.range(size), ["id"], 4)) == list(enumerate(tiles))


@pytest.mark.parametrize("unit", [1, 10**8])
def test_running_balances_for_hot_keys_match_sequential_loop(spark, tiny_blocks, unit):
    rng, steps = Random(0), []
    for seq in range(400):
        key = rng.choice([1, 2, 3, rng.randint(4, 40)])
        delta = rng.randint(-9, 7) * unit
        steps.append(
            (
                key,
                seq,
                {1: -20 * unit, 2: None}.get(key, 11 * unit),
                -delta if delta < 0 else None,
                delta,
            )
        )
    expected = []
    for (_, balance), group in groupby(
        sorted(steps), key=lambda step: (step[0], step[2])
    ):
        for _, seq, _, floor, delta in group:
            expected.append((seq, balance))
            if balance is not None and (floor is None or balance >= floor):
                balance += delta
    steps_df = spark.createDataFrame(
        steps, "key int, seq int, opening long, floor long, delta long"
    )
    balances_df = with_running_balance(
        OrderedGroups.of(steps_df, ["key"], ["seq"]),
        opening="opening",
        floor="floor",
        delta="delta",
    )
    assert rows(balances_df, "seq", "balance_before") == sorted(expected)


def test_hot_key_is_detected_in_highly_compressed_file(spark):
    assert (
        find_hot_keys(
            materialize(spark.range(2_000_000).selectExpr("7L as key")), ["key"]
        )
        is not None
    )


def test_top_n_above_window_group_limit_returns_same_rows_and_stays_parallel(
    spark, events, tiny_blocks
):
    def build_top_n_dfs():
        ranked_dfs = (
            top_n_with_ties(events, [], "score", 20),
            top_n_with_ties(events, ["key"], "score", 3, dense=True),
        )
        return *ranked_dfs, top_n_rows(events, [], ["id"], 20)

    expected = list(map(rows, build_top_n_dfs()))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        for actual_df, expected_rows in zip(build_top_n_dfs(), expected):
            assert rows(actual_df) == expected_rows and "rank(" not in executed_plan(
                actual_df
            )


@pytest.mark.parametrize(
    ("keys", "dense"), [(["key"], False), (["key"], True), ([], False)]
)
def test_top_n_with_ties_matches_window_rank(events, keys, dense):
    rank = (dense_rank() if dense else F.rank()).over(
        Window.partitionBy(*keys).orderBy(desc("score"))
    )
    assert rows(top_n_with_ties(events, keys, "score", 4, dense=dense)) == rows(
        events.withColumn("n", rank).filter("n <= 4")
    )


def test_tied_top_rows_are_spread_across_partitions(spark):
    ids_df = spark.range(9000, numPartitions=6)
    tied_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id % 3 as score", "md5(string(id)) as name"
    )
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "64"}):
        top_rows = (
            top_n_with_ties(tied_df, ["key"], "score", 1)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    partition_sizes = Counter(row.task for row in top_rows if row.key == 0).values()
    assert sum(partition_sizes) == 3000 and max(partition_sizes) <= 1000


@pytest.mark.parametrize(
    "report",
    ["seller_best_products", "sellers_by_unique_customers", "category_top_products"],
)
def test_rank_join_does_not_rescan_order_items(spark, sample, report):
    final_plan = executed_plan(JOBS[report](spark, sample)).split("== Initial Plan ==")[
        0
    ]
    assert (
        sum(
            "FileScan" in line and "order_items" in line
            for line in final_plan.splitlines()
        )
        <= 1
    )


def test_only_groups_with_rejected_steps_are_sent_to_python(spark, monkeypatch):
    def check_keys_and_walk(batches, keys):
        for batch in walk(batches, keys):
            assert set(batch["key"].to_pylist()) == {2}
            yield batch

    monkeypatch.setattr(balances, "walk", check_keys_and_walk)
    steps_df = spark.sql(
        "values (1, 1, 4), (1, 2, 1), (2, 3, 4), (2, 4, 3), (2, 5, 1)"
    ).toDF("key", "seq", "units")
    balances_df = with_running_balance(
        OrderedGroups.of(steps_df, ["key"], ["seq"]),
        opening="5",
        floor="units",
        delta="-units",
    )
    assert rows(balances_df, "seq", "balance_before") == [
        (1, 5),
        (2, 1),
        (3, 5),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize("depth", [5, 6, 250])
def test_lineage_reaches_any_depth_and_skips_cycles(spark, depth):
    chain_df = spark.range(depth + 1).selectExpr(
        "id", "nullif(id - 1, -1) as parent_id"
    )
    cycle_df = spark.range(1000, 1007).selectExpr(
        "id", "1000 + (id + 2) % 7 as parent_id"
    )
    actual = rows(
        with_lineage(chain_df.union(cycle_df), "id"), "id", "depth", "lineage"
    )
    assert actual == [(node, node, list(range(node + 1))) for node in range(depth + 1)]


def test_key_ranges_cover_every_row_once(events):
    batch_sizes = [
        events.filter(in_batch).count()
        for in_batch in split_key_ranges(events, "id", 3)
    ]
    assert sum(batch_sizes) == 600 and min(batch_sizes) > 150
    assert len(split_key_ranges(events.filter("false"), "id", 3)) == 1


@pytest.mark.parametrize("join", [attach, look_up, unseen])
def test_aqe_splits_skewed_join_partitions(spark, join):
    ids_df = spark.range(40_000, numPartitions=8)
    facts_df = materialize(
        ids_df.selectExpr("if(id % 4 > 0, 0, id) as key", "uuid() as pad")
    )
    summary_df = facts_df.groupBy("key").count()
    with settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in executed_plan(join(facts_df, summary_df, ["key"]))
