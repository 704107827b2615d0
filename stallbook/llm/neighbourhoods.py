"""Initial cell assignment for the metric-space join, without any distance computations.

Unrelated texts share no shingles, so they are all at distance 1 from any pivot and the triangle inequality cannot
separate them: pivots sampled from the full corpus would put every document in every window. Two exact prefix filters
are therefore applied first. Both rely on the same property: if two sets meet the similarity threshold, their prefixes
must overlap under any common ordering of shingles.
"""

from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from stallbook.llm.buffers import to_list_array, map_texts, local_indices
from stallbook.llm.joins import broadcast_if_small
from stallbook.llm.shingles import hash_shingle_sets, compute_shingle_sets
from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

Sizes = TypeVar("Sizes", Column, np.ndarray)


def sketch_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Replace ``text`` with its shingle set's ``digest``, ``size`` and ``head`` (the prefix of smallest hashes)."""

    def kernel(batch: pa.Array) -> list:
        shingles, sizes = compute_shingle_sets(batch, width)
        prefix_sizes = _prefix_size(sizes, percent)
        return [
            hash_shingle_sets(shingles, sizes),
            sizes,
            to_list_array(
                shingles[local_indices(sizes) < np.repeat(prefix_sizes, sizes)],
                prefix_sizes,
            ),
        ]

    return map_texts(
        texts, lambda: kernel, "digest binary, size bigint, head array<bigint>"
    )


def filter_candidate_sets(
    sets_df: DataFrame, prefixes_df: DataFrame, percent: int
) -> DataFrame:
    """Keep the sets whose prefix shares enough shingles with other prefixes. This prunes most sets in a corpus.

    ``prefixes_df`` has one row per copy of a set, since deduplicating it would shuffle every prefix. A set's id is the
    minimum id of its copies, so a shingle is unique to its prefix if the shingle's postings have that minimum id and
    do not outnumber the set's copies.
    """
    postings_df = prefixes_df.select("set_id", explode("head").alias("shingle"))
    frequencies_df = postings_df.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), count("*").alias("copies")
    )
    unique_counts_df = sets_df.join(
        frequencies_df.groupBy("set_id", "copies").agg(count("*").alias("alone")),
        ["set_id", "copies"],
        "left",
    )
    min_match_size = _min_overlap(col("size"), percent)
    shared_count = _prefix_size(col("size"), percent) - zeroifnull("alone")
    return unique_counts_df.filter(
        shared_count >= _prefix_margin(min_match_size, percent)
    ).drop("alone")


def with_shingles(sets_df: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the full ``shingles`` array to materialized sets by rereading the texts with a matching ``text_hash``."""
    matched_texts_df = texts.join(
        broadcast_if_small(sets_df.select("text_hash")), "text_hash", "left_semi"
    ).select("text")
    shingles_df = map_texts(
        matched_texts_df,
        lambda: partial(_compute_shingle_sets, width=width),
        "digest binary, shingles array<bigint>",
    )
    return sets_df.join(shingles_df.dropDuplicates(["digest"]), "digest")


def assign_initial_cells(sets_df: DataFrame, percent: int) -> DataFrame:
    """Assign sets to cells so that each set probes the home cell of every set it could match.

    Returns cell, set_id, size, copies, shingles and resident (true in the set's home cell).

    Shingles are sorted by ascending frequency, so boilerplate comes last, and those unique to one set are dropped. A
    set's home cell is the minimum id of the sets containing its last prefix shingle, which groups a cluster of near
    duplicates into a few cells regardless of its size. A set probes the cells whose resident sets share a prefix
    shingle with it and pass the size filter.
    """
    postings_df = sets_df.select("set_id", explode("shingles").alias("shingle"))
    frequencies_df = postings_df.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("set_id").alias("leader")
    )
    sorted_shingles_df = (
        attach(postings_df, frequencies_df.filter("holders > 1"), ["shingle"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("holders", "shingle", "leader"))).alias(
                "shared"
            )
        )
        .join(sets_df.select("set_id", "size", "copies"), "set_id")
        .withColumn(
            "prefix",
            (F.size("shared") - _min_overlap(col("size"), percent) + 1).cast("int"),
        )
        .filter("prefix > 0")
    )
    home_cell = element_at("shared", col("prefix"))["leader"].alias("home")
    shingles = col("shared.shingle").alias("shingles")
    pruned_sets_df = materialize(
        sorted_shingles_df.select(
            "set_id", "size", "copies", "prefix", home_cell, shingles
        )
    )

    prefixes_df = pruned_sets_df.selectExpr(
        "set_id", "size", "home", "explode(slice(shingles, 1, prefix)) as shingle"
    )
    cell_index_df = prefixes_df.groupBy("shingle", col("home").alias("cell")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    size_filter = (
        f"100 * size >= {percent:d} * smallest and 100 * largest >= {percent:d} * size"
    )
    probes_df = (
        attach(prefixes_df, cell_index_df, ["shingle"])
        .filter(size_filter)
        .select("set_id", "cell")
        .distinct()
    )
    return probes_df.join(pruned_sets_df, "set_id").select(
        col("cell").cast("string"),
        "set_id",
        "size",
        "copies",
        "shingles",
        expr("cell = home as resident"),
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[pa.Array]:
    shingles, sizes = compute_shingle_sets(texts, width)
    return [hash_shingle_sets(shingles, sizes), to_list_array(shingles, sizes)]


def _min_overlap(size: Sizes, percent: int) -> Sizes:
    """Return the minimum number of shingles a set must share with any matching set."""
    return _ceil_div(size * percent, 100)


def _prefix_margin(size: Sizes, percent: int) -> Sizes:
    """Return the number of extra prefix shingles beyond the maximum that a matching set can be missing."""
    return _ceil_div(_min_overlap(size, percent), 8)


def _prefix_size(size: Sizes, percent: int) -> Sizes:
    return size - _min_overlap(size, percent) + _prefix_margin(size, percent)


def _ceil_div(dividend: Sizes, divisor: int) -> Sizes:
    if isinstance(dividend, np.ndarray):
        return -(-dividend // divisor)
    return call_function("div", dividend + (divisor - 1), lit(divisor))
