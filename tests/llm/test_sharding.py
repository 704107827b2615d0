"""Tests that shard loads match serial longest-processing-time (LPT) scheduling."""

import heapq
from collections import Counter, defaultdict
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.sharding import (
    assign_shards,
    distribute_equal_weight_groups,
    write_shards,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_shard_loads(weights: list[int], shards: int) -> list[tuple[int, int]]:
    heap = [(0, shard) for shard in range(shards)]
    for weight in sorted(weights, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + weight, heap[0][1]))
    return sorted(heap)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 12) | st.integers(1, 900), st.integers(1, 60)),
    st.integers(1, 9),
)
def test_batched_assignment_matches_serial_assignment(histogram, shards):
    heap = [(0, shard) for shard in range(shards)]
    loads = [0] * shards
    for weight in sorted(histogram, reverse=True):
        for shard, n_groups in distribute_equal_weight_groups(
            heap, weight, histogram[weight]
        ).items():
            loads[shard] += n_groups * weight
    assert sorted(zip(loads, range(shards))) == reference_shard_loads(
        list(Counter(histogram).elements()), shards
    )


def test_scales_to_billions_of_groups_with_overloaded_shard():
    assert distribute_equal_weight_groups(
        [(0, 1), (0, 2), (10**15, 0)], 10, 10**10
    ) == {1: 5 * 10**9, 2: 5 * 10**9}


def test_colocates_duplicates_with_lpt_loads_and_contiguous_slots(spark, output):
    rows = make_edge_case_rows() + [
        (100 + n, "copied" if n % 3 == 0 else generate_text(n, n % 7))
        for n in range(600)
    ]
    docs = make_documents_df(spark, rows)
    weights = Counter()
    for _, text, *_ in rows:
        weights[text or ""] += len((text or "").encode()) + 8
    assignment = assign_shards(docs, 5)
    actual = assignment.collect()
    rows_by_shard = defaultdict(list)
    for row in actual:
        rows_by_shard[row.shard].append(row)

    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        (doc_id, len(data) + 8, crc32(data)) for doc_id, data in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in actual}) == len(weights)
    loads = [
        (sum(row.size for row in shard_rows), shard)
        for shard, shard_rows in rows_by_shard.items()
    ]
    assert sorted(loads) == reference_shard_loads(list(weights.values()), 5)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )

    write_shards(docs, assignment, output)
    assert to_multiset(
        spark.read.parquet(output).select("doc_id", "text")
    ) == to_multiset((row[0], row[1] or "") for row in rows)


def test_groups_by_custom_column(odd_docs):
    shard_counts = Counter(
        row.shard for row in assign_shards(odd_docs, 9, group_col="source").collect()
    )
    assert sorted(shard_counts.values()) == sorted(
        Counter(row[3] for row in make_edge_case_rows()).values()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 3).isEmpty()
