"""Merge the status change feed into the stored orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stallbook.operators.batches import split_key_ranges
from stallbook.sources.changes import Upsert, plan_partitioned_copy
from stallbook.sources.shop import Shop, Source


def merge_status_batch(shop: Shop, changes_df: DataFrame) -> None:
    """Merge and commit one batch of status changes with columns ``seq``, ``order_id`` and ``new_status``.

    Each order stores the ``last_seq`` applied to it, so the merge is idempotent and batches may arrive out of order.
    """
    latest_changes_df = changes_df.groupBy(expr("order_id as id")).agg(
        expr("max(seq) as seq"), expr("max_by(new_status, seq) as new_status")
    )
    updates_df = (
        shop["orders"]
        .join(latest_changes_df, "id")
        .filter("last_seq is null or seq > last_seq")
    )
    shop.commit(
        [
            Upsert(
                "orders",
                updates_df.withColumns(
                    {"status": col("new_status"), "last_seq": col("seq")}
                ),
            )
        ]
    )


def merge_order_status_changes(
    spark: SparkSession, source: Source, output: str | None = None, *, batches: int = 2
) -> DataFrame:
    """Update each stored order to its latest logged status and return the orders.

    Changes with a null status or an unknown order id are ignored.
    """
    shop = Shop.for_update(spark, source, output)
    if "last_seq" not in shop["orders"].columns:
        shop.commit(
            plan_partitioned_copy(
                "orders",
                shop["orders"].withColumn("last_seq", expr("cast(null as bigint)")),
            )
        )
    changes_df = shop["request_log"].filter(
        "action = 'status_change' and new_status is not null"
    )
    for batch_filter in split_key_ranges(changes_df, "seq", batches):
        merge_status_batch(shop, changes_df.filter(batch_filter))
    return shop["orders"].select(
        "id",
        "customer_id",
        "status",
        "total_amount",
        "created_at",
        "delivered_at",
        "last_seq",
    )
