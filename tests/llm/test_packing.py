"""Tests that token ids match the tokenizers library, documents round-trip, and packing beats best-fit decreasing."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stallbook.llm import tokens
from stallbook.llm.grouping_ga import BinPacking
from stallbook.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from stallbook.llm.tokens import Tokenizer, load_vocabulary
from stallbook.sources.scratch import materialize
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "a",
    "word",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "é",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain_ids(tokenizer_file):
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer(load_vocabulary(tokenizer_file))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
@example(texts=["\n\n", "a\n\n<|endoftext|>"])
def test_token_ids_match_tokenizers_library(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


@pytest.mark.parametrize("space", [" ", "\n"])
def test_encodes_whitespace_run_over_one_million_characters(
    tokenizer, plain_ids, space
):
    text = f"before{space * 1_100_001}after"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_splitting_out_whitespace_runs_preserves_token_ids(
    tokenizer_file, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "_LONG_RUN", 2)
    rng = random.Random(0)
    tokenizer = Tokenizer(load_vocabulary(tokenizer_file))
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "\n\n\n", "\x1c"], k=12))
        for _ in range(2000)
    ]
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def make_triplet_lengths(n_bins: int) -> list[int]:
    """Generate lengths in triplets that exactly fill bins of capacity 1,000, a hard case for greedy packing."""
    rng = random.Random(0)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(n_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=60), st.integers(0, 99))
def test_crossover_assigns_each_item_once_within_capacity(lengths, seed):
    solver = BinPacking(np.array(lengths), 50, np.random.default_rng(seed))
    child = solver.crossover(np.arange(len(lengths)), solver.founders(1)[0])
    assert child.min() == 0 and all(0 < load <= 50 for load in solver.loads(child))
    assert solver.loads(child).sum() == sum(lengths)


def test_island_model_uses_fewer_sequences_than_best_fit_decreasing(spark):
    lengths = make_triplet_lengths(40)
    greedy_bin_count = (
        BinPacking(np.array(lengths), 1000, np.random.default_rng(0))
        .founders(1)[0]
        .max()
        + 1
    )
    documents = spark.createDataFrame(
        pa.table({"doc_id": range(120), "length": lengths})
    )
    pieces = documents.selectExpr("*", "0 as piece", "0 as ids_crc32")
    loads = pack_pieces(pieces, 1000).groupBy("sequence_id").sum("length").collect()
    assert len(loads) < greedy_bin_count and max(load for _, load in loads) <= 1000


def optimal_bin_count(lengths: list[int], capacity: int, loads: tuple = ()) -> int:
    """Return the minimum bin count by trying each item in every bin with enough capacity and in a new bin."""
    if not lengths:
        return len(loads)
    candidates = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(lengths[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


@pytest.mark.parametrize(
    "lengths, capacity, spare",
    [
        ([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], 61, 0),
        ([5, 4, 3, 3, 3, 2], 10, 0),
        (make_triplet_lengths(4), 1000, 1),
    ],
    ids=["beyond best fit", "two full bins", "only exact triplets fit"],
)
def test_small_inputs_pack_within_tolerance_of_optimum(spark, lengths, capacity, spare):
    pieces = spark.createDataFrame(
        pa.table({"doc_id": range(len(lengths)), "length": lengths})
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "0 as piece", "0 as ids_crc32"), capacity
    )
    assert (
        0
        <= packed_df.select("sequence_id").distinct().count()
        - optimal_bin_count(lengths, capacity)
        <= spare
    )


def test_documents_round_trip_through_packed_sequences(spark, plain_ids):
    rows = (
        make_edge_case_rows()
        + [(100 + n, generate_text(n, n % 40)) for n in range(200)]
        + [(98, " a" * 63), (99, " a" * 64)]
    )
    pieces = split_into_pieces(make_documents_df(spark, rows), 64, 2)
    packed_df = materialize(
        pack_pieces(pieces, 64, EvolutionConfig(block_pieces=80, islands=2, epochs=2))
    )
    actual = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "input_ids").collect()
    )

    expected = []
    for doc_id, text, *_ in rows:
        ids = [*plain_ids(text), 2]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -64))):
            piece_tokens = ids[max(end - 64, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    len(piece_tokens),
                    zlib.crc32(np.array(piece_tokens, "<u4")),
                    *piece_tokens,
                )
            )
    assert to_multiset(
        (*row[:5], *sequences[row.sequence_id][row.offset :][: row.length])
        for row in actual
    ) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 64
        and len(sequence_lengths) <= sum(sequence_lengths.values()) / 64 + 5
    )


def test_empty_input_returns_no_rows(no_docs):
    assert pack_pieces(split_into_pieces(no_docs, 64, 2), 64).isEmpty()
