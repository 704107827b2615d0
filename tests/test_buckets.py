"""Hot keys in a clustered copy are spread across tasks, and joins do not shuffle its rows."""

import re
from contextlib import redirect_stdout
from dataclasses import replace
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from stallbook import Shop, Store
from stallbook.loading.buckets import ClusteredCopy, plan_clustered_copy
from stallbook.loading.layout import (
    cluster_table,
    cluster_tables,
    product_markdowns,
    with_clustered_copies,
)
from stallbook.reports.measures import product_revenue, seller_month_revenue
from stallbook.sql_equivalents import get_sql_equivalents
from tests.support.frames import assert_matches_sql, executed_plan, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_hot_product_is_spread_across_tasks_without_shuffling_order_items(
    spark, sample, output, tiny_blocks
):
    assert_matches_sql(
        product_markdowns(spark, sample, output),
        get_sql_equivalents()["product_markdowns"],
        sample,
    )
    store = Store(spark, output)
    items = ClusteredCopy.read(store, "order_items_by_product_id").select("quantity")
    products = ClusteredCopy.read(store, "products_by_id").select(
        "base_price", keys=["product_id"]
    )
    hot_id, hot_count = (
        Shop.open(spark, sample)["order_items"]
        .groupBy("product_id")
        .count()
        .sort("count")
        .tail(1)[0]
    )
    assert (hot_id,) in rows(items.salts, "product_id")

    with settings(spark, NO_BROADCAST_CONF):
        regular_df, hot_df = items.join(products).parts
        assert "Exchange" not in executed_plan(regular_df.groupBy("product_id").count())
        final_plan = executed_plan(hot_df).split("Initial Plan")[0]
        assert (
            len(re.findall("Exchange hashpartitioning", final_plan)) == 1
            and "Bucketed: true" in final_plan
        )
        task_counts = (
            hot_df.withColumn("task", spark_partition_id())
            .groupBy("product_id", "task")
            .count()
            .collect()
        )
    shares = [
        row["count"] / hot_count for row in task_counts if row.product_id == hot_id
    ]
    assert len(shares) >= 6 and max(shares) < 1 / 3 and sum(shares) == pytest.approx(1)
    product_markdowns(spark, sample, output)
    assert Store(spark, output).version == 1


def test_revenue_measures_do_not_shuffle_order_items_with_hot_keys(
    spark, messy, tmp_path, tiny_blocks
):
    shop = Shop.open(spark, messy)
    (hot_order_id,) = shop["orders"].select(F.min("id")).first()
    skewed_keys = {
        key: expr(f"if(id % 3 = 0, {hot_order_id}, {key})")
        for key in ("order_id", "product_id")
    }
    shop["order_items"].withColumns(skewed_keys).write.parquet(str(tmp_path / "lines"))
    shop = replace(shop, locations={"order_items": str(tmp_path / "lines")})
    cluster_tables(spark, shop, str(tmp_path / "order_id"))
    cluster_table(
        spark,
        shop,
        str(tmp_path / "product_id"),
        table="order_items",
        keys=["product_id"],
    )

    for key, measure in {
        "order_id": seller_month_revenue,
        "product_id": product_revenue,
    }.items():
        store = Store(spark, str(tmp_path / key))
        assert f"order_items_by_{key}_hot" in store
        with settings(
            spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
        ):
            revenue = measure(with_clustered_copies(shop, store))
            assert rows(revenue) == rows(measure(shop))
            with redirect_stdout(StringIO()) as plan:
                revenue.explain("formatted")
        shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
        assert shuffle_inputs and not any(
            "unit_price" in columns for columns in shuffle_inputs
        )


def test_clustered_join_handles_null_keys_and_hot_keys_on_either_or_both_sides(
    spark, output, tiny_blocks
):
    def make_df(name: str, *hot_keys: int | None):
        keys = [*(key for key in hot_keys for _ in range(40)), *range(0, 60, len(name))]
        return spark.createDataFrame(
            [(key, "x", i) for i, key in enumerate(keys)],
            f"a long, b string, {name} long",
        )

    store = Store(spark, output)
    tables = {"l": make_df("l", 1, 2, 100, None), "rr": make_df("rr", 2, 3, 101, None)}
    store.commit(
        [
            change
            for name in tables
            for change in plan_clustered_copy(name, tables[name], ["a", "b"], (), 4, {})
        ]
    )
    left, right = (ClusteredCopy.read(store, name) for name in tables)
    assert rows(left.salts, "a") == [(None,), (1,), (2,), (100,)] and rows(
        left.rows
    ) == rows(tables["l"])
    for how in ("inner", "left"):
        assert rows(left.join(right, how).rows) == rows(
            tables["l"].join(tables["rr"], ["a", "b"], how)
        )
    with pytest.raises(ValueError, match="inner or a left join"):
        left.join(right, "full")
