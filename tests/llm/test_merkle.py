"""Tests that manifests and proofs match a reference Merkle tree built level by level in pure Python."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from stallbook.llm import veb_subtree
from stallbook.llm.corpus import read_table
from stallbook.llm.merkle import (
    Manifest,
    build_manifest,
    changed_rows,
    root_from_proof,
    inclusion_proofs,
    row_digest,
)
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_rows
from tests.support.frames import settings

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reference_tree(nodes: list[str]) -> tuple[str, list[tuple]]:
    """Return the Merkle root of the given leaf digests and an inclusion proof for each leaf."""
    proofs, level = [() for _ in nodes], 0
    while len(nodes) > 1:
        for leaf in range(len(proofs)):
            ancestor = leaf >> level
            proofs[leaf] += (
                ("".join(nodes[ancestor ^ 1 : (ancestor ^ 1) + 1]), ancestor % 2 == 1),
            )
        nodes, level = [
            digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def reference_proofs(docs) -> list[tuple]:
    groups = {}
    for row in docs.select(*COLUMNS).collect():
        leaf = digest(
            "".join(
                "-" if value is None else f"{len(str(value).encode())}:{value}"
                for value in row
            )
        )
        groups.setdefault(row.lang, []).append(
            (row.doc_id is not None, row.doc_id, leaf)
        )
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [
        reference_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees])
    return [
        (name, doc_id, position, leaf, subroot, root, proofs[position] + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(names, trees, subroot_proofs)
        for position, (_, doc_id, leaf) in enumerate(sorted(groups[name]))
    ]


def collect_proofs(proofs) -> list[tuple]:
    return [
        (*row[:-1], tuple(map(tuple, row.proof)))
        for row in proofs.drop("payload").collect()
    ]


def recursive_layout(
    levels: int, depth: int = 0, index: int = 0
) -> list[tuple[int, int]]:
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    bottom_layouts = (
        recursive_layout(
            levels - top_levels, depth + top_levels, (index << top_levels) + child
        )
        for child in range(2**top_levels)
    )
    return sum(bottom_layouts, recursive_layout(top_levels, depth, index))


@pytest.mark.parametrize("height", range(11))
def test_addresses_match_van_emde_boas_layout(height):
    expected = {
        node: address for address, node in enumerate(recursive_layout(height + 1))
    }
    for depth in range(height + 1):
        actual = veb_subtree.address(height, depth, np.arange(2**depth))
        assert actual.tolist() == [expected[depth, index] for index in range(2**depth)]


@pytest.mark.parametrize("width", [1, 2, 3, 5, 8, 21, 32, 33])
def test_subtree_root_and_siblings_match_reference(width):
    leaves = [digest(str(i)) for i in range(width)]
    height = (width - 1).bit_length()
    nodes = [
        *veb_subtree.build(bytes.fromhex("".join(leaves)), height).hex(" ", 32).split(),
        "",
    ]
    addresses, on_left = veb_subtree.get_sibling_addresses(
        height, width, np.arange(width)
    )
    proofs = [
        tuple((nodes[address], is_left) for address, is_left in zip(*steps))
        for steps in zip(addresses, on_left)
    ]
    assert (nodes[0], proofs) == reference_tree(leaves)


@pytest.mark.parametrize("block_height", [2, 9])
def test_proofs_match_reference_for_edge_case_rows_and_group_sizes(spark, block_height):
    # The last two group names sort differently in UTF-8 and UTF-16.
    group_sizes = {
        "": 1,
        "b": 4,
        "c": 5,
        "d": 16,
        "e": 17,
        "hot": 130,
        "～": 2,
        "\U0001f600": 3,
    }
    group_rows = [
        (7 * i % size, f"{name} {i}", name)
        for name, size in group_sizes.items()
        for i in range(size)
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + group_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = build_manifest(docs, COLUMNS, block_height=block_height)
    assert to_multiset(collect_proofs(inclusion_proofs(manifest))) == to_multiset(
        reference_proofs(docs)
    )
    assert manifest.blocks.select(F.max("width")).first()[0] == min(
        130, 2**block_height
    )
    assert (
        group_sizes.items()
        <= dict(manifest.subroots.select("group", "n_rows").collect()).items()
    )


def test_stored_manifest_detects_exactly_the_modified_rows(spark, sample, tmp_path):
    docs = read_table(spark, sample, "documents")
    build_manifest(docs, COLUMNS).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    expected = reference_proofs(docs)
    assert manifest.root() == expected[0][5]
    proofs = inclusion_proofs(manifest, col("id") < 40)
    assert to_multiset(collect_proofs(proofs)) == to_multiset(
        row for row in expected if row[1] < 40
    )

    # Deliberately corrupt the text of three documents.
    corrupted_df = docs.withColumn(
        "text", expr("if(doc_id in (0, 7, 39), text || ' ', text)")
    )
    joined_df = corrupted_df.join(proofs, col("doc_id") == col("id"))
    failed_df = joined_df.filter(
        root_from_proof(row_digest(*COLUMNS), col("proof")) != manifest.root()
    )
    assert to_multiset(failed_df.select("doc_id")) == to_multiset([(0,), (7,), (39,)])


def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, no_docs):
    single_row_manifest = build_manifest(
        make_documents_df(spark, [(1, "only", "en")]), COLUMNS, payload=col("text")
    )
    (row,) = inclusion_proofs(single_row_manifest).collect()
    assert row.leaf == row.subroot == row.root == digest("1:1-2:en1:44:only")
    assert (row.proof, row.payload) == ([], "only")
    empty_manifest = build_manifest(no_docs, COLUMNS)
    assert empty_manifest.root() is None and inclusion_proofs(empty_manifest).isEmpty()


def test_manifest_diff_reports_added_removed_and_altered_rows(spark):
    shared_rows = [
        *((doc_id, "same", "en") for doc_id in range(20)),
        (50, None, None),
        (50, None, None),
    ]
    old_rows = [
        (30, "a", "en"),
        (31, "gone", "en"),
        (32, "moves", "en"),
        (None, "", None),
        (99, "shifted", "en"),
    ]
    new_rows = [
        (30, "b", "en"),
        (32, "moves", "de"),
        (None, None, None),
        (50, None, None),
        (99, "shifted", "en"),
    ]
    before, after = (
        build_manifest(
            make_documents_df(spark, shared_rows + version_rows),
            ["doc_id", "text"],
            block_height=3,
        )
        for version_rows in (old_rows, new_rows)
    )
    english_changes = [
        ("en", 30, "altered"),
        ("en", 31, "removed"),
        ("en", 32, "removed"),
    ]
    other_changes = [("de", 32, "added"), (None, None, "altered"), (None, 50, "added")]
    assert to_multiset(changed_rows(before, after)) == to_multiset(
        english_changes + other_changes
    )
    assert changed_rows(after, after).isEmpty()
    empty_manifest = Manifest(*(table.limit(0) for table in vars(before).values()))
    assert to_multiset(changed_rows(before, empty_manifest)) == to_multiset(
        {(lang, doc_id, "removed") for doc_id, _, lang in shared_rows + old_rows}
    )
