"""Toxicity scoring with a convolutional classifier and per-language decision thresholds."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, md5, octet_length, xxhash64

from stallbook.llm.buffers import chunk_slices, map_batches, map_texts, release_memory
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.joins import broadcast_if_small
from stallbook.llm.stop_words import STOP_WORDS
from stallbook.llm.text_cnn import (
    NUM_HASH_BUCKETS,
    Encoded,
    TextCNN,
    encode,
    fit_network,
    sigmoid,
)
from stallbook.sources.scratch import materialize

LANGUAGES = ("und", *STOP_WORDS)
_CALIBRATION_FOLDS = 3
_BINS_PER_LOGIT = 100
# A word counts as a duplicate if it appears elsewhere with this many identical preceding or following words.
_CONTEXT_WORDS = 8
_CONTEXT_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and, for each of ``LANGUAGES``, the logit threshold for a 50% probability of toxicity."""

    network: TextCNN
    thresholds: np.ndarray

    def score(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        """Return each text's score and detected language. The score is 0.5 at that language's threshold."""
        encoded = encode(texts)
        languages = _detect_languages(encoded)
        scores = sigmoid(self.network.logits(encoded) - self.thresholds[languages])
        return [scores, pa.array(LANGUAGES).take(languages)]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 20 << 20,
    steps: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train the classifier on the full texts of a deterministic sample of the labelled documents.

    The sample is collected to the driver and capped at ``max_rows`` texts and ``max_bytes`` in total. Training uses all
    its distinct texts, but a passage shared by texts with the same label is downweighted to count about once. Null ids
    and labels are ignored, and conflicting labels resolve to toxic. Thresholds are calibrated per language (detected
    from stop words) on out-of-fold predictions for the sample and on the final network's predictions for every other
    distinct labelled text. With no labelled text, the model predicts everything as non-toxic.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    deduped_labels = _deduplicate_labels(texts, labels.select(id_col, label_col))
    sample = _sample_training_data(texts, deduped_labels, max_rows, max_bytes)
    count_out_of_sample = partial(
        _count_out_of_sample_logits,
        texts.join(broadcast_if_small(deduped_labels), "doc_id"),
        sample.select(["draw"]),
    )
    model = fit_model(
        sample["text"], sample["label"].to_numpy(), steps, seed, count_out_of_sample
    )
    del sample
    release_memory()
    return model


def fit_model(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    count_out_of_sample: Callable[[TextCNN], list[np.ndarray]] | None = None,
) -> ToxicityModel:
    """Fit a model on in-memory labelled texts. ``count_out_of_sample`` supplies extra rows for ``calibrate``."""
    chunks = (
        pa.chunked_array(texts[chunk]).combine_chunks()
        for chunk in chunk_slices(texts) or [slice(0)]
    )
    encoded = Encoded.concatenate(list(map(encode, chunks)))
    release_memory()
    novelty_weights = _compute_novelty_weights(encoded, labels)

    out_of_fold_logits = np.zeros(len(labels))
    fold_ids = np.arange(len(labels)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        held_out = np.flatnonzero(fold_ids == fold)
        train_word_mask = np.repeat(fold_ids != fold, np.diff(encoded.offsets))
        fit_without_fold = partial(
            fit_network, encoded, labels, steps, seed, novelty_weights * train_word_mask
        )
        out_of_fold_logits[held_out] = fit_without_fold().logits(encoded.take(held_out))
        release_memory()
    network = fit_network(encoded, labels, steps, seed, novelty_weights)
    calibration_data = [
        out_of_fold_logits,
        labels,
        _detect_languages(encoded),
        encoded.means(novelty_weights),
    ]
    if count_out_of_sample:
        calibration_data = [
            np.concatenate(arrays)
            for arrays in zip(calibration_data, count_out_of_sample(network))
        ]
    return ToxicityModel(network, calibrate(*calibration_data))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, score, predicted (1 if score >= 0.5) and text_lang for every input row, regardless of its id.

    The text is the only feature and is never truncated. Null text is scored as an empty string, and an
    empty input returns no rows.
    """
    scored = map_texts(
        select_id_and_text(docs, id_col, text_col),
        lambda: model.score,
        "score double, text_lang string",
    )
    return scored.select(
        "doc_id",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "text_lang",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows ``score_toxicity`` predicts as non-toxic. Keeps all columns and does not shuffle."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_col].cast(pa.large_string())
            for chunk in chunk_slices(texts):
                yield batch[chunk].filter(model.score(texts[chunk])[0] < 0.5)

    return map_batches(docs, filter_batches, docs.schema)


def calibrate(
    logits: np.ndarray,
    labels: np.ndarray,
    languages: np.ndarray,
    weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Return the logit shift that minimizes squared error for each language, regularized toward the global shift.

    ``weights`` is the number of texts each row represents.
    """
    weights = np.broadcast_to(weights, len(labels))

    def find_best_shift(rows: np.ndarray, prior: float, l2_penalty: float) -> float:
        shifts = prior + np.linspace(-20, 20, 401)
        errors = [
            np.sum(weights[rows] * (sigmoid(logits[rows] - shift) - labels[rows]) ** 2)
            for shift in shifts
        ]
        return shifts[np.argmin(errors + l2_penalty * (shifts - prior) ** 2)]

    global_shift = find_best_shift(np.arange(len(labels)), 0.0, 0.02)
    return np.array(
        [
            find_best_shift(languages == language, global_shift, 0.1)
            for language in range(len(LANGUAGES))
        ]
    )


def _deduplicate_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.toDF("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    return materialize(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("label").cast("boolean")).cast("int").alias("label")
        )
    )


def _count_out_of_sample_logits(
    labelled: DataFrame, draws: pa.Table, network: TextCNN
) -> list[np.ndarray]:
    """Aggregate the distinct out-of-sample labelled texts in Spark into binned logits, labels, languages and counts."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        encoded = encode(texts)
        return [
            np.rint(network.logits(encoded) * _BINS_PER_LOGIT).astype(np.int64),
            _detect_languages(encoded),
        ]

    sample_hashes = broadcast(labelled.sparkSession.createDataFrame(draws))
    out_of_sample = labelled.select(md5("text").alias("draw"), "label", "text").join(
        sample_hashes, "draw", "left_anti"
    )
    scored = map_texts(
        out_of_sample, lambda: score_batch, "bin bigint, language bigint"
    )
    deduped = scored.groupBy("draw").agg(
        *(F.max(name).alias(name) for name in ("bin", "label", "language"))
    )
    histogram = sorted(deduped.groupBy("bin", "label", "language").count().collect())
    bins, labels, languages, counts = np.array(histogram, np.int64).reshape(-1, 4).T
    return [bins / _BINS_PER_LOGIT, labels, languages, counts]


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect the training sample, first broadcasting up to ``max_rows`` sampled ids to avoid shuffling the corpus."""
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = materialize(
        docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": md5("text"), "bytes": octet_length("text")})
        .filter(col("bytes") <= max_bytes)
    )
    sizes = texts.select("draw", "bytes").orderBy("draw").limit(max_rows)
    within_budget = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy("draw"))
    ).filter(col("total") <= max_bytes)
    return (
        texts.join(broadcast(within_budget), "draw", "left_semi")
        .toArrow()
        .sort_by("draw")
    )


def _compute_novelty_weights(texts: Encoded, labels: np.ndarray) -> np.ndarray:
    """Weight each word by the inverse of its number of occurrences with the same context and document label.

    Without these weights, every rare word in a heavily duplicated toxic text would be learned as toxic.
    """
    words = np.pad(texts.rows[0], _CONTEXT_WORDS).astype(np.uint32)
    occurrences = np.ones(texts.offsets[-1], np.int32)
    for direction in (-1, 1):
        context_hashes = np.repeat(labels.astype(np.uint64), np.diff(texts.offsets))
        for step in range(_CONTEXT_WORDS + 1):
            context_hashes *= _CONTEXT_MULTIPLIER
            context_hashes += words[_CONTEXT_WORDS + direction * step :][
                : len(context_hashes)
            ]
        order = context_hashes.argsort().astype(np.int32)
        context_hashes.sort()
        group_ids = np.zeros(len(context_hashes), np.int32)
        np.cumsum(context_hashes[1:] != context_hashes[:-1], out=group_ids[1:])
        occurrences[order] = np.maximum(
            occurrences[order], np.bincount(group_ids).astype(np.int32)[group_ids]
        )
    return np.reciprocal(occurrences, dtype=np.float32)


def _detect_languages(texts: Encoded) -> np.ndarray:
    """Return each text's index in ``LANGUAGES`` by highest stop word count. Ties go to the first language."""
    stop_words = encode(pa.array([" ".join(words) for words in STOP_WORDS.values()]))
    is_stop_word = np.zeros((len(LANGUAGES), NUM_HASH_BUCKETS + 1), bool)
    is_stop_word[
        np.repeat(np.arange(1, len(LANGUAGES)), np.diff(stop_words.offsets)),
        stop_words.rows[0],
    ] = True
    is_stop_word[:, 0] = False
    counts = [
        np.add.reduceat(mask[texts.rows[0]], texts.offsets[:-1], dtype=np.int32)
        for mask in is_stop_word
    ]
    return np.argmax(counts, axis=0)
