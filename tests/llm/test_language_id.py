"""Tests that code lengths match a reference PPM coder and held-out documents are classified correctly."""

from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import ppm
from stallbook.llm.buffers import utf8_bytes
from stallbook.llm.corpus import read_table
from stallbook.llm.language_id import identify_languages, train_language_models
from stallbook.llm.queries import document_languages
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(sample: str):
        padded = b"\xff" * order + sample.encode()
        for i in range(order, len(padded)):
            yield [padded[i - depth : i] for depth in range(order, -1, -1)], padded[i]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        step for sample in training_texts for step in iter_contexts(sample)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for context in contexts:
            counts = {
                symbol: count
                for symbol, count in next_byte_counts[context].items()
                if symbol not in excluded
            }
            if counts:
                bits -= log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


def grams(texts: list[str], order: int) -> np.ndarray:
    return np.concatenate(
        [window for _, window in ppm.gram_windows(*utf8_bytes(pa.array(texts)), order)]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab é", max_size=30), max_size=4),
    st.text("abc é漢", min_size=1),
    st.integers(0, ppm.MAX_ORDER),
)
def test_code_lengths_match_reference_coder(training_texts, text, order):
    training_texts = [*training_texts, "a"]
    tree = ppm.build_context_tree(
        *np.unique(grams(training_texts, order), return_counts=True), order
    )
    assert ppm.code_lengths(tree, grams([text], order)).sum() == pytest.approx(
        reference_bits(training_texts, text, order)
    )


def test_next_byte_probabilities_sum_to_one():
    tree = ppm.build_context_tree(
        *np.unique(grams([generate_text(0, 300)], 3), return_counts=True), 3
    )
    for context in grams(["the zq"], 3) >> 8:
        assert np.exp2(
            -ppm.code_lengths(tree, context << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_ngrams_are_independent_of_window_size(monkeypatch):
    texts = ["abcdefgh", "", "i", "jklmnop"]
    expected = grams(texts, 3)
    monkeypatch.setattr(ppm, "_WINDOW_BYTES", 2)
    assert grams(texts, 3).tolist() == expected.tolist()


def test_accuracy_on_held_out_documents(spark, sample):
    held_out_df = (
        document_languages(spark, sample)
        .filter("held_out")
        .join(read_table(spark, sample, "documents"), "doc_id")
    )
    n_rows, n_correct = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred and score between 0 and 1)"
    ).first()
    assert n_rows > 300 and n_correct >= 0.99 * n_rows


def test_model_limited_by_max_grams_handles_edge_case_rows(odd_docs):
    models = train_language_models(odd_docs, max_grams=1000)
    assert all(0 < len(ngrams) <= 500 for ngrams, _ in models.counts.values())
    expected = [
        (row[0], row[2] or "en" if any(map(str.isalpha, row[1] or "")) else "und")
        for row in make_edge_case_rows()
    ]
    actual = identify_languages(odd_docs, models).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(expected)
    assert all(
        (row.score == 0) == (row.code_bits is None) == (row.lang_pred == "und")
        for row in actual
    )


@pytest.mark.parametrize("order, max_grams", [(3, 300), (ppm.MAX_ORDER, 0), (0, 20)])
def test_code_lengths_are_exact_regardless_of_max_grams(spark, order, max_grams):
    training_texts = {
        "en": generate_text(1, 200),
        "sv": generate_text(1, 200),
        "fr": generate_text(2, 150).replace("e", "é"),
        "de": "ßüß ü",
    }
    texts = [
        *training_texts.values(),
        generate_text(3, 40),
        generate_text(3, 40),
        "thé 漢字 zq",
        "a",
    ]
    training_df = make_documents_df(
        spark, [(0, text, lang) for lang, text in training_texts.items()]
    )
    models = train_language_models(training_df, order=order, max_grams=max_grams)
    actual = sorted(
        identify_languages(
            make_documents_df(spark, enumerate([*texts, "", None])), models
        ).collect()
    )
    for row, text in zip(actual, texts):
        bits = {
            lang: reference_bits([sample], text, order)
            for lang, sample in sorted(training_texts.items())
        }
        best_lang = min(bits, key=bits.get)
        score = 1 / sum(
            2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
        )
        assert row[1:] == (
            best_lang,
            pytest.approx(score),
            pytest.approx(bits[best_lang], rel=1e-12),
        )
    assert [row[1:] for row in actual[len(texts) :]] == [("und", 0, None)] * 2
    assert (
        sum(len(ngrams) for ngrams, _ in models.counts.values())
        + models.large.common_bits.size
        <= max_grams
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same", "sv"), (2, "same", "da")])
    assert to_multiset(
        identify_languages(docs, train_language_models(docs)).select(
            "lang_pred", "score"
        )
    ) == {("da", 0.5): 2}


def test_handles_empty_training_and_input_tables(odd_docs, no_docs):
    models = train_language_models(no_docs)
    assert {
        row.lang_pred for row in identify_languages(odd_docs, models).collect()
    } == {"und"}
    assert identify_languages(no_docs, models).isEmpty()
