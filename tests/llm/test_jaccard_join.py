"""Test that the metric-space similarity join matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import jaccard_join as join_module
from stallbook.llm.buffers import to_list_array
from stallbook.llm.components import connected_components
from stallbook.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stallbook.llm.joins import BROADCAST_ROWS_CONF
from stallbook.llm.shingles import compute_shingle_sets
from stallbook.llm.voronoi import Cell, expand_core, find_cell_components, split_chunk
from tests.llm.corpora import (
    to_multiset,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import settings


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(
    sets: list[set], threshold_pct: int = 80
) -> list[tuple[int, int]]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def brute_force(rows: list[tuple]) -> list[tuple]:
    sets = [shingles(row[1]) for row in rows]
    components = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in find_similar_pairs(sets):
        link_counts[a] += 1
        link_counts[b] += 1
        merged = components[a] | components[b]
        for index in merged:
            components[index] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), component_id, count)
        for row, shingle_set, component_id, count in zip(
            rows, sets, component_ids, link_counts
        )
    ]


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = [generate_text(seed, rng.randint(1, 90)) for seed in range(100, 130)]
    for cluster_id, cluster_size in enumerate([120, 25, 8, 2]):
        base_text = generate_text(("family", cluster_id), 150)
        texts += [
            replace_words(
                base_text, rng.sample(range(150), rng.randint(0, 5)), rng.randint(0, 2)
            )
            for _ in range(cluster_size)
        ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(1, 14))}"
        for seed in range(200, 240)
    ]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    # Sets of 40, 50 and 51 shingles. The Jaccard similarity of the first two is exactly at the threshold.
    texts += [
        " ".join(generate_text("edge", 55).split()[:num_words])
        for num_words in (44, 54, 55)
    ]
    texts += ["Two Words", "two\twords", "two words more", "É a", "é a"]
    return (
        list(zip(rng.sample(range(100, 10_000), len(texts)), texts))
        + make_edge_case_rows()
    )


def result(docs, **options):
    return to_multiset(jaccard_join(docs, **options).drop("text_hash"))


def test_components_and_link_counts_match_brute_force(spark):
    assert result(make_documents_df(spark, make_near_duplicate_rows())) == to_multiset(
        brute_force(make_near_duplicate_rows())
    )


def test_oversized_cells_match_brute_force_without_broadcast(spark):
    with settings(spark, {BROADCAST_ROWS_CONF: "-1"}):
        assert result(
            make_documents_df(spark, make_near_duplicate_rows()), task_sets=30
        ) == to_multiset(brute_force(make_near_duplicate_rows()))


def test_deduplication_keeps_one_full_row_per_component(spark):
    rows = make_near_duplicate_rows()
    docs = make_documents_df(spark, make_near_duplicate_rows())
    expected = [
        row[:2]
        for row, (doc_id, size, component_id, _) in zip(rows, brute_force(rows))
        if doc_id == component_id or not size
    ]
    deduplicated = drop_near_duplicates(docs, task_sets=30)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        set(expected)
    )


def make_transitive_cluster(cluster_size: int) -> list[tuple]:
    """Build edited variants of one text. Few match the centre directly, most connect transitively, some are isolated."""
    rng = random.Random(cluster_size)
    base_text = generate_text("wide", 200)
    variants = [
        replace_words(base_text, range(10, 10 + 10 * num_edits, 10))
        for num_edits in range(8)
    ]
    edit_positions = (
        [*range(100, 160, 10)] if doc_id % 5 == 0 else [rng.randrange(100, 200)]
        for doc_id in range(cluster_size)
    )
    return [
        (doc_id, replace_words(rng.choice(variants), positions, f"own{doc_id}"))
        for doc_id, positions in enumerate(edit_positions)
    ]


def test_connects_transitive_cluster_without_all_pairs_comparison(spark, monkeypatch):
    tile_dfs, original_tiles = [], join_module._tiles
    monkeypatch.setattr(
        join_module,
        "_tiles",
        lambda df: tile_dfs.append(original_tiles(df)) or tile_dfs[-1],
    )

    rows = make_transitive_cluster(400)
    expected = [row[:3] for row in brute_force(rows)]
    assert len({component_id for _, _, component_id in expected}) == 1 + len(rows) // 5
    assert result(
        make_documents_df(spark, rows), task_sets=40, count_links=False
    ) == to_multiset(expected)
    assert tile_dfs and sum(df.count() for df in tile_dfs) < 3 * len(rows)


def test_expand_core_adds_only_transitively_linked_sets():
    words = generate_text("drift", 300).split()
    starts = [0, 10, 20, 30, 60, 70]
    hashes, sizes = compute_shingle_sets(
        pa.array([" ".join(words[start : start + 104]) for start in starts]), 5
    )
    is_core = [start == 0 for start in starts]
    table = pa.table(
        {
            "set_id": starts,
            "size": sizes,
            "shingles": to_list_array(hashes, sizes),
            "core": is_core,
        }
    )
    assert expand_core(table, 80)["core"].to_pylist() == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert not any(expand_core(table[1:], 80)["core"].to_pylist()) and not len(
        expand_core(table[:1], 80)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert not result(no_docs)


def make_clustered_cell(seed: int) -> tuple[pa.Table, list[set]]:
    rng = random.Random(seed)
    base_texts = [
        generate_text((seed, cluster_id), 80)
        for cluster_id in range(rng.randint(2, 11))
    ]
    texts = [
        replace_words(rng.choice(base_texts), rng.sample(range(80), rng.randint(0, 4)))
        for _ in range(300)
    ]
    hashes, sizes = compute_shingle_sets(pa.array(texts), 5)
    flags = dict.fromkeys(["resident", "probe", "core"], [True] * 300)
    columns = {
        "cell": ["c"] * 300,
        "set_id": range(300),
        "size": sizes,
        "copies": [1] * 300,
    }
    return pa.table(columns | flags | {"shingles": to_list_array(hashes, sizes)}), list(
        map(shingles, texts)
    )


@pytest.mark.parametrize(
    "seed, percent", [(0, 80), (1, 80), (2, 50), (3, 95), (4, 100)]
)
def test_recursive_partitioning_finds_each_ordered_pair_once(seed, percent):
    table, sets = make_clustered_cell(seed)
    actual = np.hstack(
        list(Cell(table, percent).links(np.arange(300), np.arange(300)))
    ).T.tolist()
    expected = find_similar_pairs(sets, percent)
    assert sorted((a, b) for a, b in actual if a != b) == sorted(
        expected + [(b, a) for a, b in expected]
    )


def test_split_chunk_separates_clusters_and_preserves_links():
    table, sets = make_clustered_cell(1)
    with_candidates = pa.concat_tables([table, table[:32]]).append_column(
        "is_candidate", pa.array([False] * 300 + [True] * 32)
    )
    regions = split_chunk(with_candidates, 80, 180)
    cells = [
        regions.filter(pa.compute.field("cell") == name)
        for name in regions["cell"].unique()
    ]
    assert max(map(len, cells)) < 150
    assert sum(
        sum(find_cell_components(cell, 80)["links"].to_pylist()) for cell in cells
    ) == 2 * len(find_similar_pairs(sets))


def test_long_chain_across_partitions_forms_one_component(spark):
    chain = random.Random(0).sample(range(1, 201), 200)
    edges = spark.createDataFrame(
        pa.table({"a": [*chain[1:], 500], "b": [*chain[:-1], 501]})
    ).repartition(3)
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, no_coalesce_conf):
        assert dict(connected_components(edges).collect()) == dict.fromkeys(
            range(2, 201), 1
        ) | {501: 500}
