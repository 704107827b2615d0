"""Size-balanced sharding using longest-processing-time (LPT) scheduling of groups that must be co-located.

LPT is sequential: it assigns groups, from largest to smallest, to the least-loaded shard. However, groups of
equal size are interchangeable, so the heap needs only a histogram of group sizes, and a corpus of B bytes has
fewer than sqrt(2B) distinct sizes. The histogram is converted into a quota per size and shard, and groups are
assigned to those quotas in parallel. The resulting loads exactly match those of sequential LPT.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    get,
    lit,
    md5,
    octet_length,
    size,
    unhex,
)

from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.numbering import number_rows
from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_col: str | None = None
) -> DataFrame:
    """Return doc_id, size, text_crc32, shard (zero-based) and slot (consecutive from 0 per shard) for each input row.

    A row's size is its text's UTF-8 byte length plus 8; null text is treated as empty. Rows with the same
    ``group_col`` value (the text by default) share a shard, with nulls treated as empty strings. Shard loads differ
    by at most the size of the largest group, and ties go to the lower shard. Rows with null ids and duplicate rows
    each get their own slot, and empty input returns no rows. Texts of any length are measured but never shuffled.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    group_key = unhex(md5(coalesce(col(group_col or text_col).cast("string"), lit(""))))
    doc_sizes = materialize(
        select_id_and_text(docs, id_col, text_col, group_key.alias("group_key")).select(
            "doc_id",
            (octet_length("text").cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
            crc32("text").alias("text_crc32"),
            "group_key",
        )
    )
    groups = materialize(
        doc_sizes.groupBy("group_key").agg(F.sum("size").alias("weight"))
    )
    assignments = materialize(
        attach(doc_sizes, _assign_groups_to_shards(groups, shards), ["group_key"]).drop(
            "group_key"
        )
    )
    return number_rows(assignments, "shard", ["doc_id", "text_crc32", "size"], "slot")


def write_shards(
    docs: DataFrame,
    assignments: DataFrame,
    path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text"
) -> None:
    """Write doc_id, text and slot to a new Parquet dataset partitioned by shard, with consecutive slots per file."""
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text_crc32", crc32("text")
    )
    join_keys = ["doc_id", "text_crc32"]
    joined = attach(
        materialize(assignments), texts.dropDuplicates(join_keys), join_keys
    ).select("doc_id", "text", "shard", "slot")
    sorted_docs = joined.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.parquet(path, partitionBy="shard")


def _assign_groups_to_shards(groups: DataFrame, shards: int) -> DataFrame:
    """Assign the n-th group of each weight to the first shard whose cumulative quota for that weight exceeds n."""
    histogram = (
        groups.groupBy("weight")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("weight"))
    )
    quotas = histogram.mapInArrow(
        partial(_compute_shard_quotas, shards=shards),
        "weight bigint, shards array<bigint>, ends array<bigint>",
    )
    ranked_groups = attach(
        number_rows(groups, "weight", ["group_key"], "turn"), quotas, ["weight"]
    )
    quota_index = size(F.filter("ends", lambda end: end <= col("turn")))
    return ranked_groups.select(
        "group_key", get("shards", quota_index).cast("int").alias("shard")
    )


def _compute_shard_quotas(
    histogram: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        quotas = [
            distribute_equal_weight_groups(heap, row["weight"], row["count"])
            for row in batch.to_pylist()
        ]
        ends = [list(accumulate(quota.values())) for quota in quotas]
        yield pa.record_batch(
            {
                "weight": batch["weight"],
                "shards": [list(quota) for quota in quotas],
                "ends": ends,
            }
        )


def distribute_equal_weight_groups(
    heap: list[tuple[int, int]], weight: int, count: int
) -> Counter[int]:
    """Assign each of ``count`` groups to the least-loaded shard and return the number of groups per shard.

    ``heap`` is a min-heap of (load, shard), updated in place. Shards within one ``weight`` of the minimum load
    receive groups round-robin until they reach the next shard's load. Full rounds are assigned in bulk, so the
    running time does not grow with ``count``.
    """
    quota: Counter[int] = Counter()
    while count:
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < count
            and heap[0][0] < least_loaded[0][0] + weight
        ):
            least_loaded.append(heapq.heappop(heap))
        rounds = count // len(least_loaded)
        if heap:
            rounds = max(1, min(rounds, (heap[0][0] - least_loaded[-1][0]) // weight))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + rounds * weight, shard))
            quota[shard] += rounds
        count -= rounds * len(least_loaded)
    return quota
