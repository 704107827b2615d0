"""Tests for the toxicity model's gradients, calibration, and accuracy on held-out documents.

The insults in this file are synthetic test data.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stallbook.llm import text_cnn
from stallbook.llm.corpus import read_table
from stallbook.llm.queries import document_toxicity
from stallbook.llm.text_cnn import encode, fit_network, compute_gradients
from stallbook.llm.toxicity import (
    LANGUAGES,
    ToxicityModel,
    calibrate,
    drop_toxic,
    fit_model,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_text_with_phrase(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, seed % 9)} {phrase} {generate_text(-seed, 12)}"


@pytest.fixture(scope="module")
def word_order():
    """Return a network trained on labels that depend only on word order, plus held-out texts and labels."""
    labels = np.arange(600) % 2
    texts = encode(
        pa.array(
            [
                make_text_with_phrase(n, "you gronk" if label else "gronk you")
                for n, label in enumerate(labels)
            ]
        )
    )
    return (
        fit_network(texts.take(np.arange(400)), labels[:400], 300, 0),
        texts.take(np.arange(400, 600)),
        labels[400:],
    )


def test_wider_filters_learn_word_order(word_order):
    network, texts, labels = word_order
    assert np.mean((network.logits(texts) > 0) == labels) > 0.95


def test_gradients_match_finite_differences(word_order):
    network, texts, labels = word_order
    # Randomize the embeddings: zero vectors cause max-pooling ties, where the loss is not differentiable.
    network = replace(
        network,
        embeddings=np.random.default_rng(0).normal(0, 0.1, network.embeddings.shape),
    )
    texts, flipped_labels = texts.take(np.arange(6)), 1 - labels[:6]

    def estimate_gradient(weights: np.ndarray, index: tuple) -> float:
        losses, original = [], weights[index]
        for weights[index] in (original + 1e-3, original - 1e-3, original):
            logits = network.logits(texts)
            losses.append(np.mean(np.logaddexp(0, logits) - flipped_labels * logits))
        return (losses[0] - losses[1]) / 2e-3

    dense_grads, embedding_rows, row_grads = compute_gradients(
        network, texts, flipped_labels
    )
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(
        embedding_grad,
        embedding_rows,
        np.broadcast_to(row_grads, (*embedding_rows.shape, text_cnn.EMBEDDING_DIM)),
    )
    all_weights = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.embeddings,
    ]
    for weights, gradient in zip(all_weights, [*dense_grads, embedding_grad]):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert estimate_gradient(weights, index) == pytest.approx(
            gradient[index], rel=0.05, abs=2e-3
        )


def test_forward_pass_matches_reference(word_order):
    network, texts, _ = word_order

    def reference_logit(embedding_rows: np.ndarray) -> float:
        vectors = [
            sum(network.embeddings[row] for row in word)
            for word in ([0], [0], *embedding_rows.T)
        ]
        logit = network.output_bias[0]
        for filter_index, weights in enumerate(network.filters):
            width = text_cnn.KERNEL_WIDTHS[filter_index // text_cnn.FILTERS_PER_WIDTH]
            taps = weights.reshape(-1, text_cnn.EMBEDDING_DIM)[-width:]
            windows = (vectors[end - width : end] for end in range(3, len(vectors) + 1))
            pooled = max(
                sum(tap @ vector for tap, vector in zip(taps, window))
                for window in windows
            )
            logit += network.output[filter_index] * max(
                pooled + network.filter_bias[filter_index], 0
            )
        return logit

    expected = [reference_logit(texts.take(np.array([i])).rows) for i in range(10)]
    assert network.logits(texts)[:10] == pytest.approx(expected, abs=1e-3)


def test_learns_from_texts_with_long_shared_footer():
    labels = (np.arange(800) % 8 == 0).astype(int)
    footer = generate_text("footer", 300)
    texts = pa.array(
        f"{generate_text(n, 15)} {'gronk' * toxic} {generate_text(-n, 15)} {footer}"
        for n, toxic in enumerate(labels)
    )
    model = fit_model(texts[:400], labels[:400], steps=200, seed=0)
    assert ((model.score(texts[400:])[0] >= 0.5) == labels[400:]).all()


def test_score_equal_to_threshold_is_toxic(spark, word_order):
    zero_logit_network = replace(
        word_order[0], output=0 * word_order[0].output, output_bias=np.zeros(1)
    )
    model = ToxicityModel(zero_logit_network, np.zeros(len(LANGUAGES)))
    docs = make_documents_df(spark, [(1, "anything")])
    assert (
        score_toxicity(docs, model).first()[1:3] == (0.5, 1)
        and drop_toxic(docs, model).isEmpty()
    )


def test_logits_are_independent_of_chunk_size_and_batch_composition(
    word_order, monkeypatch
):
    network, texts, _ = word_order
    full_batch_logits = network.logits(texts)
    monkeypatch.setattr(text_cnn, "_SLAB", 7)
    assert network.logits(texts.take(np.array([5, 2]))) == pytest.approx(
        full_batch_logits[[5, 2]], abs=1e-4
    )


def test_calibrates_threshold_per_language():
    rng = np.random.default_rng(0)
    labels = np.arange(2000) % 2
    languages = np.repeat([LANGUAGES.index("de"), LANGUAGES.index("fr")], 1000)
    thresholds = calibrate(
        rng.normal(2 * labels - 1, 1) + np.repeat([2, -1], 1000), labels, languages
    )
    assert thresholds[languages[[0, -1]]] == pytest.approx([2, -1], abs=0.3)


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    held_out_df = (
        document_toxicity(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    confusion_matrix = to_multiset(held_out_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_handles_edge_case_rows_and_labels_and_insult_at_end_of_long_text(spark):
    training_rows = [
        (100 + n, make_text_with_phrase(n, "gronk" if n % 4 == 0 else ""))
        for n in range(400)
    ]
    docs = make_documents_df(
        spark,
        make_edge_case_rows()
        + training_rows
        + [(99, f"{generate_text(99, 30_000)} GRONK!")],
    )
    edge_case_labels = spark.sql(
        "values (100L, 0), (101L, null), (null, 1), (3L, 0), (777L, 1)"
    )
    labels = (
        spark.range(100, 500)
        .select("id", (col("id") % 4 == 0).cast("int"))
        .union(edge_case_labels)
    )
    model = train_toxicity_model(docs, labels.toDF("doc_id", "toxic"), max_rows=300)

    scored = score_toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert {row.doc_id for row in scored if row.predicted} == {99, *range(100, 500, 4)}
    assert len({row.score for row in scored if row.doc_id in (3, 4, 5)}) == 1
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        docs.filter("(text ilike '%gronk%') is not true")
    )


def test_predicts_non_toxic_without_training_data(spark, odd_docs, no_docs):
    model = train_toxicity_model(no_docs, spark.sql("select 1L as doc_id, 1 as toxic"))
    assert {row.predicted for row in score_toxicity(odd_docs, model).collect()} == {0}
    assert score_toxicity(no_docs, model).isEmpty()


def test_calibrates_rare_language_from_labels_outside_training_sample(spark):
    # The made-up word "gronk" is labeled toxic in the English texts and non-toxic in the German ones.
    ids_in_sampling_order = [
        row.id
        for row in spark.sql(
            "select id from range(500) order by xxhash64(id)"
        ).collect()
    ]
    texts = [
        f"{generate_text(n, 30)} {'der die und das ' * 5 * (n >= 200)}{'gronk' * (n % 4 == 0)}"
        for n in range(500)
    ]
    docs = make_documents_df(spark, zip(ids_in_sampling_order, texts))
    toxic_ids = ids_in_sampling_order[:200:4]
    labels = docs.select("doc_id", docs["doc_id"].isin(toxic_ids).alias("toxic"))
    model = train_toxicity_model(docs, labels, max_rows=200)
    assert {
        row.doc_id
        for row in score_toxicity(docs, model).filter("predicted = 1").collect()
    } == set(toxic_ids)
