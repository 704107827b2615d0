"""Consecutive row numbering within arbitrarily large groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from stallbook.llm.joins import broadcast_if_small
from stallbook.operators.joins import attach
from stallbook.session import get_shuffle_partitions
from stallbook.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 2


def number_rows(
    df: DataFrame, key: str, order: list[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each ``key`` group. ``key`` must be non-null.

    Each group is split into buckets by a hash of the ``order`` columns. Buckets are numbered independently and offset
    by their cumulative counts, so no task has to process an entire group. The numbering is deterministic but does not
    follow a sort order. ``df`` is read twice.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn("lane", pmod(xxhash64(*order), lit(num_buckets)))
    bucket_offset = F.sum("count").over(Window.partitionBy(key).orderBy("lane")) - col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy(key, "lane")
        .count()
        .select(key, "lane", bucket_offset.alias("lane_start"))
    )
    local_index = row_number().over(Window.partitionBy(key, "lane").orderBy(*order)) - 1
    return bucketed_df.join(offsets_df, [key, "lane"]).select(
        *df.columns, (col("lane_start") + local_index).alias(output_col)
    )


def rank_rows(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add each row's zero-based ``position`` within its ``key`` group, sorted by ``order``, and the group ``size``.

    Nulls sort first, and null keys form their own group. Rows are range-partitioned, so a large group spans many tasks
    and only its per-partition counts are combined. ``df`` is read twice, and ``order`` values should be short.
    """
    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    # Range boundaries are resampled on every execution, so materialize to keep partition assignments stable.
    indexed_df = materialize(
        sorted_df.withColumns(
            {"run": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    partition_stats_df = indexed_df.groupBy(key, "run").agg(
        count("*").alias("rows"), F.max("row").alias("last")
    )
    group_window = Window.partitionBy(key)
    offset = F.sum("rows").over(group_window.orderBy("run")) - 1 - col("last")
    offsets_df = materialize(
        partition_stats_df.select(
            key,
            "run",
            offset.alias("shift"),
            F.sum("rows").over(group_window).alias("size"),
        )
    )
    joined_df = attach(indexed_df, broadcast_if_small(offsets_df), [key, "run"])
    return joined_df.select(
        *df.columns, (col("row") + col("shift")).alias("position"), "size"
    )
