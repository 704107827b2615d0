"""Pack tokenized documents into fixed-capacity sequences, splitting documents only when necessary.

Pieces are distributed across bounded-size blocks that each mirror the corpus's length distribution, so packing the
blocks independently wastes very little space. Each block is packed by an island-model grouping genetic algorithm.
Each island runs as one group in a Spark stage; between stages, its best packing migrates to the next island in a ring.
"""

import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from stallbook.llm.buffers import Kernel, to_list_array, map_texts, local_indices
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.expressions import nested_literal
from stallbook.llm.grouping_ga import BinPacking
from stallbook.llm.numbering import number_rows
from stallbook.llm.tokens import Tokenizer, Vocabulary, load_vocabulary
from stallbook.session import get_shuffle_partitions
from stallbook.sources.scratch import materialize

_CHUNK_BYTES = 8 << 20
_POPULATION_SCHEMA = (
    "block bigint, island int, lengths array<int>, packings array<array<int>>, bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for packing each block.

    ``block_pieces`` is the maximum number of pieces per block. ``children`` is the number of offspring per island
    per epoch.
    """

    block_pieces: int = 4096
    islands: int = 3
    population: int = 6
    epochs: int = 3
    children: int = 20
    seed: int = 0


def split_into_pieces(
    docs_df: DataFrame,
    capacity: int,
    end_token: int,
    *,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (zero-based), start, length, ids_crc32 and, if ``with_ids`` is set, the
    token ``ids``.

    Each text is tokenized in full and followed by ``end_token``; a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split, and only their first piece may be shorter than ``capacity``. The
    checksum covers the token ids as little-endian 32-bit values. Rows with null ids and duplicate rows are processed
    normally, texts and whitespace runs may be of any length, and an empty input returns no rows.
    ``tokenizer_file`` defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    vocabulary = load_vocabulary(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    fields = (
        "piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    make_kernel = partial(_make_split_kernel, vocabulary, capacity, end_token, with_ids)
    split_df = map_texts(
        select_id_and_text(docs_df, id_col, text_col),
        make_kernel,
        f"pieces array<struct<{fields}>>",
        _CHUNK_BYTES,
    )
    return split_df.select("doc_id", inline("pieces"))


def pack_pieces(
    pieces_df: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack the output of ``split_into_pieces`` into sequences, adding sequence_id and offset columns.

    Pieces in a sequence are contiguous from offset 0, but sequence ids are not consecutive. No block uses more
    sequences than best-fit decreasing would. Ties between pieces are broken by a hash and the search is seeded, so
    task retries produce the same result. An empty input returns no rows.
    """
    pieces_df = materialize(pieces_df)
    histogram = dict(pieces_df.groupBy("length").count().collect())
    if max(histogram, default=0) > capacity:
        raise ValueError("a piece is longer than the capacity")
    cumulative_counts = np.cumsum(
        [histogram.get(length, 0) for length in range(capacity)]
    ).tolist()
    num_blocks = max(-(-cumulative_counts[-1] // config.block_pieces), 1)
    rank = element_at(
        nested_literal(cumulative_counts, "array<bigint>"), col("length").cast("int")
    ) + col("rank")
    numbered_df = number_rows(
        pieces_df, "length", ["doc_id", "piece", "ids_crc32"], "rank"
    )
    ranked_df = materialize(numbered_df.withColumn("rank", rank))

    # Ranks are ordered by length, so round-robin gives each block the same distribution. Full pieces skip the search.
    short_df = ranked_df.filter(col("length") < capacity)
    grouped_pieces = short_df.groupBy((col("rank") % num_blocks).alias("block"))
    lengths_df = grouped_pieces.agg(
        sort_array(collect_list(col("length").cast("int"))).alias("lengths")
    )
    bins_df = _find_best_packings(lengths_df, capacity, config).select(
        "block", posexplode("packing").alias("item", "bin")
    )
    assignments_df = bins_df.select(
        (col("item").cast("bigint") * num_blocks + col("block")).alias("rank"),
        (col("bin").cast("bigint") * num_blocks + col("block")).alias("sequence_id"),
    )
    offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    ) - col("length")
    packed_df = short_df.join(assignments_df, "rank").select(
        *pieces_df.columns, "sequence_id", offset.alias("offset")
    )
    full_df = ranked_df.filter(col("length") == capacity).withColumnRenamed(
        "rank", "sequence_id"
    )
    return packed_df.unionByName(full_df.withColumn("offset", lit(0).cast("bigint")))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence: sequence_id, input_ids, doc_ids and offsets.

    ``packed_df`` must include the token ``ids`` column.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            flatten("parts.ids").alias("input_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _make_split_kernel(
    vocabulary: Vocabulary, capacity: int, end_token: int, with_ids: bool
) -> Kernel:
    tokenizer = Tokenizer(vocabulary)

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], end_token).astype("<i4", copy=False)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        piece_indices = local_indices(piece_counts)
        ends = (
            np.repeat((doc_lengths - 1) % capacity + 1, piece_counts)
            + piece_indices * capacity
        )
        lengths = np.minimum(ends, capacity)
        checksums = np.fromiter(
            map(zlib.crc32, np.split(ids, np.cumsum(lengths)[:-1])), np.int64
        )
        fields = {
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": checksums,
        }
        if with_ids:
            fields["ids"] = to_list_array(ids, lengths)
        return [to_list_array(pa.record_batch(fields).to_struct_array(), piece_counts)]

    return kernel


def _find_best_packings(
    blocks_df: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return each block's packing with the fewest bins across all islands."""
    islands_df = blocks_df.select(
        "block",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        "lengths",
        array().cast("array<array<int>>").alias("packings"),
    )
    for epoch in range(config.epochs):
        # Rows are small but expensive to process, so set the partition count explicitly to prevent AQE coalescing.
        repartitioned_df = islands_df.repartition(
            get_shuffle_partitions(blocks_df.sparkSession), "block", "island"
        )
        islands_df = repartitioned_df.groupBy("block", "island").applyInArrow(
            _make_island_evolver(capacity, config, epoch), _POPULATION_SCHEMA
        )
    best_packing = min_by(col("packings")[0], struct("bins", "island")).alias("packing")
    return (
        islands_df.filter(col("lengths").isNotNull()).groupBy("block").agg(best_packing)
    )


def _make_island_evolver(
    capacity: int, config: EvolutionConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve_island(table: pa.Table) -> pa.Table:
        """Evolve an island for one epoch and return its updated row plus a migrant row for the next island.

        The input holds the island's own row and any incoming migrant row, which has null ``lengths``.
        """
        block = table["block"][0].as_py()
        island = table["island"][0].as_py()
        lengths = table["lengths"].combine_chunks().flatten().to_numpy()
        solver = BinPacking(
            lengths,
            capacity,
            np.random.default_rng([config.seed, block, island, epoch]),
        )
        packings = (
            table["packings"]
            .combine_chunks()
            .flatten()
            .flatten()
            .to_numpy()
            .reshape(-1, len(lengths))
        )
        population = sorted(packings, key=np.ndarray.tobytes) or solver.founders(
            config.population
        )
        population = solver.evolve(population, config.population, config.children)
        return pa.table(
            {
                "block": [block, block],
                "island": np.int32([island, (island + 1) % config.islands]),
                "lengths": [lengths, None],
                "packings": [population, population[:1]],
                "bins": np.int32([population[0].max() + 1] * 2),
            }
        )

    return evolve_island
