"""Merkle manifests for datasets: a root hash that commits to every row, with a compact inclusion proof per row.

The rows of each group, sorted by id, are the leaves of a binary tree whose root is the group's *subroot*. The
subroots, sorted by group, are the leaves of the top-level tree (``crown``), whose root is the manifest root.

Trees are distributed so that no task has to hold an entire one. Each is stored as aligned, fixed-height blocks in van
Emde Boas order (``veb_subtree``). The block roots of one tier are the leaves of the next. Proofs are built from the
top tier down, so the part of a proof above a block is shuffled once per block rather than once per leaf.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stallbook.llm import veb_subtree
from stallbook.llm.buffers import to_list_array, map_records
from stallbook.llm.numbering import rank_rows
from stallbook.llm.veb_subtree import DIGEST_BYTES
from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

_PROOF_TYPE = "array<struct<sibling:string,on_left:boolean>>"
_BLOCK_KEY = ["group", "block"]
_SUBTREE_COLUMNS = ["height", "width", "nodes"]


@dataclass(frozen=True)
class Manifest:
    """The DataFrames that make up a Merkle manifest.

    ``leaves`` has one row per dataset row: group, id, position, leaf, payload, block and slot.
    ``subroots`` has one row per group, including its row count ``n_rows``.
    ``blocks`` stores the per-group trees and ``crown`` stores the top-level tree.
    """

    leaves: DataFrame
    blocks: DataFrame
    subroots: DataFrame
    crown: DataFrame

    def root(self) -> str | None:
        """Return the root digest to publish, or None if the dataset is empty."""
        return self.crown.filter("parent is null").select(F.max("digest")).first()[0]

    def write(self, path: str) -> None:
        """Write the tables as Parquet under ``path``, which must not already contain a manifest."""
        for field in fields(self):
            getattr(self, field.name).write.parquet(f"{path}/{field.name}")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest saved by ``write``."""
        return cls(
            *(spark.read.parquet(f"{path}/{field.name}") for field in fields(cls))
        )


def row_digest(*columns: Column | str) -> Column:
    """Compute the SHA-256 digest of the given columns cast to strings.

    Nulls are encoded as ``-`` and all other values as ``<UTF-8 byte length>:<value>``.
    """
    parts = []
    for column in columns:
        text = (col(column) if isinstance(column, str) else column).cast("string")
        parts += [
            coalesce(concat(octet_length(text).cast("string"), lit(":")), lit("-")),
            text,
        ]
    return sha2(concat_ws("", *parts), 256)


def build_manifest(
    df: DataFrame,
    columns: Sequence[str],
    *,
    id_col: str = "doc_id",
    group_col: str = "lang",
    payload: Column | None = None,
    block_height: int = 9,
) -> Manifest:
    """Build a manifest whose leaves are the ``row_digest`` of ``columns``, storing ``payload`` with each leaf.

    Texts of any length are read once and never shuffled. Groups are sorted by their UTF-8 bytes; null groups and ids
    sort first. Every row becomes a leaf, including duplicates, and ties on id are broken by digest. A single-leaf group
    uses that leaf as its subroot, and a single-group dataset uses that subroot as its root. An empty input has no
    leaves and no root. Other columns are not read, so their names cannot conflict. ``block_height`` controls the
    storage layout only and does not affect any digest.
    """
    if block_height < 1:
        raise ValueError("block_height must be at least 1")
    digests_df = df.select(
        col(group_col).cast("string").alias("group"),
        col(id_col).alias("id"),
        row_digest(*columns).alias("digest"),
        (lit(None).cast("string") if payload is None else payload).alias("payload"),
    )
    leaves_df = _assign_blocks(
        rank_rows(materialize(digests_df), "group", ["id", "digest"]), block_height
    )
    blocks_df = _build_trees(leaves_df, block_height)
    root_blocks_df = blocks_df.filter("parent is null").selectExpr(
        "'' as group", "group as id", "digest", "n_rows", "tier"
    )
    subroots_df = _assign_blocks(
        rank_rows(root_blocks_df, "group", ["id"]), block_height
    )
    return Manifest(
        leaves_df.selectExpr(
            "group", "id", "position", "digest as leaf", "payload", "block", "slot"
        ),
        blocks_df,
        subroots_df.selectExpr(
            "id as group", "n_rows", "digest as subroot", "tier", "block", "slot"
        ),
        _build_trees(subroots_df, block_height),
    )


def inclusion_proofs(manifest: Manifest, condition: Column | None = None) -> DataFrame:
    """Build inclusion proofs for the leaves matching ``condition``, or for all leaves if it is None.

    Returns group, id, position, leaf, payload, subroot, root and proof. A proof has one step per level from leaf to
    root, holding the ``sibling`` digest and an ``on_left`` flag. A missing sibling is an empty string.
    """
    empty_proof = array().cast(_PROOF_TYPE).alias("proof")
    root_df = manifest.crown.filter("parent is null").select(
        "tier", *_BLOCK_KEY, col("digest").alias("root"), empty_proof
    )
    subroots_df = manifest.subroots.withColumnRenamed("group", "id").withColumn(
        "group", lit("")
    )
    subroot_proofs_df = _propagate_proofs(
        manifest.crown, root_df, subroots_df
    ).selectExpr("tier", "id as group", "0L as block", "subroot", "root", "proof")
    leaves_df = (
        manifest.leaves if condition is None else manifest.leaves.filter(condition)
    )
    return _propagate_proofs(
        manifest.blocks, materialize(subroot_proofs_df), leaves_df
    ).drop("block", "slot")


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and proof. It matches the manifest root only if the row is unchanged."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        pair = when(step["on_left"], concat(step["sibling"], node)).otherwise(
            concat(node, step["sibling"])
        )
        return sha2(pair, 256)

    return aggregate(proof, leaf, hash_with_sibling)


def changed_rows(before: Manifest, after: Manifest) -> DataFrame:
    """Return the group, id and ``change`` type of the rows that differ between two versions of a dataset.

    ``change`` is ``added`` or ``removed``, including when the count of a duplicate row changes, or ``altered`` if an
    id has both. A row that moves between groups is reported as removed from one and added to the other. Blocks with
    matching roots are skipped, and neither source dataset is read. The id must be one of the hashed columns.
    """
    block_root_dfs = (
        manifest.blocks.filter("tier = 0").select(*_BLOCK_KEY, "digest")
        for manifest in (before, after)
    )
    changed_blocks_df = materialize(
        _diff_row_counts(*block_root_dfs).select(*_BLOCK_KEY).distinct()
    )
    candidate_dfs = (
        attach(manifest.leaves, changed_blocks_df, _BLOCK_KEY, "left_semi")
        for manifest in (before, after)
    )
    change_sql = "case when min(surplus) > 0 then 'added' when max(surplus) < 0 then 'removed' else 'altered' end as change"
    diff_df = _diff_row_counts(
        *(leaves_df.select("group", "id", "leaf") for leaves_df in candidate_dfs)
    )
    return diff_df.groupBy("group", "id").agg(expr(change_sql))


def _diff_row_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the inputs, with the delta (after minus before) as ``surplus``."""
    signed_df = before_df.withColumn("sign", lit(-1)).union(
        after_df.withColumn("sign", lit(1))
    )
    return (
        signed_df.groupBy(*before_df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )


def _assign_blocks(nodes_df: DataFrame, block_height: int) -> DataFrame:
    return nodes_df.withColumns(
        {
            "block": shiftright("position", block_height),
            "slot": col("position") % 2**block_height,
        }
    )


def _build_trees(leaves_df: DataFrame, block_height: int) -> DataFrame:
    """Build the blocks of every tier. ``parent`` locates a block's root in the next tier, or is null at the top."""

    def build_block(block: dict) -> list[dict]:
        height = min(block_height, (block["size"] - 1).bit_length())
        nodes = veb_subtree.build(bytes.fromhex(block["digests"]), height)
        return [
            block
            | {"height": height, "nodes": nodes, "digest": nodes[:DIGEST_BYTES].hex()}
        ]

    schema = "group string, block long, size long, n_rows long, width long, height int, nodes binary, digest string"
    ordered_digests = array_join(
        sort_array(collect_list(struct("slot", "digest")))["digest"], ""
    )
    parent_location = expr(
        f"struct(block div {2**block_height} as block, block % {2**block_height} as slot)"
    )
    parent = when(col("size") > 2**block_height, parent_location)
    blocks_in_tier = shiftright(col("size") - 1, block_height) + 1

    nodes_df = leaves_df.withColumn("n_rows", col("size"))
    tier_dfs = []
    for tier in count():
        grouped_df = nodes_df.groupBy(*_BLOCK_KEY, "size", "n_rows").agg(
            F.count("*").alias("width"), ordered_digests.alias("digests")
        )
        blocks_df = map_records(grouped_df, lambda: build_block, schema).withColumns(
            {"tier": lit(tier), "parent": parent}
        )
        tier_dfs.append(materialize(blocks_df))
        child_blocks_df = tier_dfs[-1].filter("parent is not null")
        nodes_df = child_blocks_df.select(
            "group", "parent.*", "digest", "n_rows", blocks_in_tier.alias("size")
        )
        if nodes_df.isEmpty():
            return reduce(DataFrame.union, tier_dfs).drop("size")


def _propagate_proofs(
    blocks_df: DataFrame, root_proofs_df: DataFrame, leaves_df: DataFrame
) -> DataFrame:
    """Add a ``proof`` column to the leaves by extending the proof of each tree's root block, tier by tier.

    Extra columns in ``root_proofs_df`` are passed through to the leaves.
    """
    child_proofs_df = root_proofs_df.limit(0)
    for tier in range(blocks_df.select(F.max("tier")).first()[0] or 0, -1, -1):
        tier_proofs_df = child_proofs_df.unionByName(
            root_proofs_df.filter(f"tier = {tier}")
        ).drop("tier")
        tier_blocks_df = attach(
            blocks_df.filter(f"tier = {tier}").select(*_BLOCK_KEY, *_SUBTREE_COLUMNS),
            tier_proofs_df,
            _BLOCK_KEY,
        )
        if tier == 0:
            return _with_siblings(leaves_df, tier_blocks_df)
        child_blocks_df = blocks_df.filter(f"tier = {tier - 1} and parent is not null")
        child_nodes_df = child_blocks_df.selectExpr(
            "tier", "group", "block as child", "parent.*"
        )
        child_proofs_df = (
            _with_siblings(child_nodes_df, tier_blocks_df)
            .drop("block", "slot")
            .withColumnRenamed("child", "block")
        )


def _with_siblings(nodes_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Add each node's proof: its sibling path within the block, followed by the block's own proof."""
    passthrough_schema = blocks_df.drop(*_BLOCK_KEY, *_SUBTREE_COLUMNS, "proof").schema
    schema = StructType(
        [
            *nodes_df.schema,
            *passthrough_schema,
            *StructType.fromDDL(f"proof {_PROOF_TYPE}"),
        ]
    ).toNullable()

    def add_proofs(node_table: pa.Table, block_table: pa.Table) -> pa.Table:
        block = block_table.to_pylist()[0]
        passthrough_cols = [
            pa.repeat(block_table[name][0], len(node_table))
            for name in passthrough_schema.names
        ]
        proofs = _build_block_proofs(block, node_table["slot"].to_numpy())
        return pa.table(
            [*node_table.columns, *passthrough_cols, proofs], names=schema.names
        )

    # Both sides may derive from the same DataFrame, so rename one side's keys to avoid ambiguous column references.
    grouped_blocks = blocks_df.withColumnsRenamed(
        {key: f"own_{key}" for key in _BLOCK_KEY}
    ).groupBy("own_group", "own_block")
    return (
        nodes_df.groupBy(*_BLOCK_KEY)
        .cogroup(grouped_blocks)
        .applyInArrow(add_proofs, schema)
    )


def _build_block_proofs(block: dict, slots: np.ndarray) -> pa.ListArray:
    block_proof = block["proof"]
    digests = [
        *(step["sibling"] for step in block_proof),
        "",
        *block["nodes"].hex(" ", DIGEST_BYTES).split(),
    ]
    addresses, on_left = veb_subtree.get_sibling_addresses(
        block["height"], block["width"], slots
    )
    indices = np.hstack(
        [
            addresses + len(block_proof) + 1,
            np.tile(np.arange(len(block_proof)), (len(slots), 1)),
        ]
    )
    left_flags = np.hstack(
        [
            on_left,
            np.tile(
                np.array([step["on_left"] for step in block_proof], bool),
                (len(slots), 1),
            ),
        ]
    )
    steps = pa.StructArray.from_arrays(
        [pa.array(digests).take(indices.ravel()), left_flags.ravel()],
        ["sibling", "on_left"],
    )
    return to_list_array(steps, np.full(len(slots), indices.shape[1]))
