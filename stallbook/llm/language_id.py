"""Language identification: assign each text the language whose PPM model compresses it best."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
    zip_with,
)

from stallbook.llm.buffers import (
    Kernel,
    to_list_array,
    map_batches,
    map_texts,
    utf8_bytes,
)
from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.expressions import nested_literal
from stallbook.llm.ppm import MAX_ORDER, code_lengths, build_context_tree, gram_windows
from stallbook.llm.ppm_tables import (
    ContextTables,
    build_context_tables,
    joined_code_lengths,
)
from stallbook.sources.scratch import materialize

Coder = Callable[[np.ndarray], np.ndarray]

UNDETERMINED = "und"
_CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class LargeModels:
    """Context trees stored in Spark, plus the corpus's most frequent n-grams (sorted) and their per-tree code lengths."""

    tables: ContextTables
    common: np.ndarray
    common_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """Static per-language counts of all n-grams of ``order`` + 1 bytes.

    A language is stored in ``counts``, or in ``large`` if it has too many n-grams to send to every task.
    """

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    large: LargeModels | None = None


def train_language_models(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 3,
    max_grams: int = 1_000_000,
) -> LanguageModels:
    """Train one model per language by counting byte n-grams over the full texts.

    Rows with a null language or a null or empty text are ignored; duplicate rows are counted each time.
    ``max_grams`` limits the n-grams collected to the driver and sent to every task, and only affects results through
    rounding. Above the limit, languages that exceed an equal share are stored in scratch tables, which must still exist
    when the models are used. The remaining budget holds precomputed code lengths for the most frequent n-grams.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(
        col(lang_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    )
    counts = materialize(
        map_batches(
            labelled.dropna(),
            partial(_count_grams, order=order),
            "lang string, gram bigint, n bigint",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    model_sizes = dict(counts.groupBy("lang").count().collect())
    within_budget = sum(model_sizes.values()) <= max_grams
    large_langs = (
        []
        if within_budget
        else [
            lang
            for lang, size in model_sizes.items()
            if size * len(model_sizes) > max_grams
        ]
    )
    small_counts = counts.filter(~col("lang").isin(large_langs)).toArrow()
    by_language = {
        lang: small_counts.filter(pc.field("lang") == lang)
        for lang in sorted(small_counts["lang"].unique().to_pylist())
    }
    small_models = {
        lang: (table["gram"].to_numpy(), table["n"].to_numpy())
        for lang, table in by_language.items()
    }
    return LanguageModels(
        order,
        small_models,
        (
            _build_large_models(
                counts, large_langs, order, max_grams - len(small_counts)
            )
            if large_langs
            else None
        ),
    )


def identify_languages(
    docs: DataFrame,
    models: LanguageModels,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one prediction per input row, regardless of its id: doc_id, lang_pred, score and code_bits.

    ``code_bits`` is the exact code length of the full text under the best model, and ``score`` is that language's
    posterior probability under a uniform prior. Ties are broken alphabetically. If a text is null, empty or has no
    letters, or no language was trained, the prediction is ``und`` with score 0 and null bits. Long texts are
    processed in bounded windows, which does not affect the result. Empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "has_letter", col("text").rlike(r"\p{L}")
    )
    if models.large:
        scored = _predict_language_by_join(texts, models)
    else:
        output_schema = "lang string, score double, bits double"
        scored = map_texts(
            texts, partial(_make_language_kernel, models), output_schema, _CHUNK_BYTES
        )
    has_prediction = col("has_letter") & col("lang").isNotNull()
    return scored.select(
        "doc_id",
        when(has_prediction, col("lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_prediction, col("score")).otherwise(0.0).alias("score"),
        when(has_prediction, col("bits")).alias("code_bits"),
    )


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, window in gram_windows(*utf8_bytes(texts), order):
                grams, counts = np.unique(window, return_counts=True)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(grams)), "gram": grams, "n": counts}
                )


def _get_top_grams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` frequent n-grams, using a frequency bucket cutoff to avoid sorting them in one task."""
    totals = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    bucketed = totals.withColumn(
        "band", expr("floor(log2(n)) * 64 + pmod(xxhash64(gram), 64)")
    )
    bucket_sizes = sorted(bucketed.groupBy("band").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in bucket_sizes)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
            if total > limit
        ),
        -1,
    )
    return bucketed.filter(col("band") > cutoff).select("gram")


def _build_large_models(
    counts: DataFrame, languages: list[str], order: int, gram_budget: int
) -> LargeModels:
    tables = build_context_tables(counts, languages, order)
    common = (
        joined_code_lengths(
            tables, _get_top_grams(counts, gram_budget // len(languages))
        )
        .toArrow()
        .sort_by("gram")
    )
    bits = (
        common["bits"].combine_chunks().flatten().to_numpy().reshape(-1, len(languages))
    )
    return LargeModels(tables, common["gram"].to_numpy(), bits.T)


def _make_language_kernel(models: LanguageModels) -> Kernel:
    if not models.counts:
        return lambda texts: [
            pa.nulls(len(texts), dtype)
            for dtype in (pa.string(), pa.float64(), pa.float64())
        ]
    languages = pa.array(list(models.counts))
    coders = _make_coders(models)

    def kernel(texts: pa.Array) -> list:
        bits = _total_bits(texts, coders, models.order)
        min_bits = bits.min(axis=0)
        return [
            languages.take(bits.argmin(axis=0)),
            1 / np.exp2(min_bits - bits).sum(axis=0),
            min_bits,
        ]

    return kernel


def _predict_language_by_join(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Compute the same columns as ``_make_language_kernel`` when some models are stored in Spark.

    Tasks compute partial code lengths from in-memory model data, and a join adds those of the remaining n-grams.
    """
    large = models.large
    make_kernel = partial(
        _make_partial_bits_kernel,
        replace(models, large=None),
        large.common,
        large.common_bits,
    )
    partial_scores = map_texts(
        texts,
        make_kernel,
        "sent array<double>, rest array<struct<gram bigint, n bigint>>",
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_grams = partial_scores.select("row", inline("rest"))
    gram_bits = materialize(
        joined_code_lengths(large.tables, rare_grams.select("gram").distinct())
    )
    sum_exprs = [
        F.sum(col("n") * col("bits")[index])
        for index in range(len(large.tables.languages))
    ]
    rare_bits = (
        rare_grams.join(gram_bits, "gram")
        .groupBy("row")
        .agg(array(*sum_exprs).alias("added"))
    )

    totals = transform(
        "sent",
        lambda partial_bits, index: partial_bits
        + coalesce(get("added", index), lit(0.0)),
    )
    languages = nested_literal(
        [*large.tables.languages, *models.counts], "array<string>"
    )
    candidates = zip_with(
        totals,
        languages,
        lambda bits, lang: struct(bits.alias("bits"), lang.alias("lang")),
    )
    scored = partial_scores.join(rare_bits, "row", "left").select(
        "doc_id", "has_letter", candidates.alias("options")
    )
    predictions = scored.select("*", inline(array(array_min("options"))))
    normalizer = aggregate(
        "options",
        lit(0.0),
        lambda acc, candidate: acc + F.pow(2.0, col("bits") - candidate["bits"]),
    )
    return predictions.withColumn("score", 1 / normalizer)


def _make_partial_bits_kernel(
    small: LanguageModels, common: np.ndarray, common_bits: np.ndarray
) -> Kernel:
    """Build a kernel that returns each text's code lengths and the counts of its n-grams missing from ``common``.

    Code lengths are listed for the large models first (common n-grams only), then for the small models.
    """
    # Append a zero-cost sentinel, greater than every n-gram, to represent those missing from the common list.
    lookup_keys = np.append(common, np.iinfo(np.int64).max)

    def find_indices(grams: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(lookup_keys, grams)
        return np.where(lookup_keys[indices] == grams, indices, len(common))

    def look_up_bits(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
        return bits[find_indices(grams)]

    coders = [
        *(partial(look_up_bits, np.append(bits, 0.0)) for bits in common_bits),
        *_make_coders(small),
    ]

    def kernel(texts: pa.Array) -> list:
        data, offsets = utf8_bytes(texts)
        count_tables = [
            pa.schema(dict.fromkeys(("text", "gram", "n"), pa.int64())).empty_table()
        ]
        for start, window in gram_windows(data, offsets, small.order):
            rare_indices = np.flatnonzero(find_indices(window) == len(common))
            rare_grams = pa.table(
                {
                    "text": np.searchsorted(offsets, start + rare_indices, "right") - 1,
                    "gram": window[rare_indices],
                }
            )
            window_counts = rare_grams.group_by(
                ["text", "gram"], use_threads=False
            ).aggregate([("gram", "count")])
            count_tables.append(
                window_counts.rename_columns({"gram_count": "n"}).select(
                    ["text", "gram", "n"]
                )
            )
        text_indices, grams, counts = (
            column.to_numpy()
            for column in pa.concat_tables(count_tables).sort_by("text").columns
        )
        rare_counts = pa.record_batch({"gram": grams, "n": counts}).to_struct_array()
        bits = _total_bits(texts, coders, small.order).T.ravel()
        partial_bits = to_list_array(bits, np.full(len(texts), len(coders)))
        return [
            partial_bits,
            to_list_array(rare_counts, np.bincount(text_indices, minlength=len(texts))),
        ]

    return kernel


def _make_coders(models: LanguageModels) -> list[Coder]:
    return [
        partial(code_lengths, build_context_tree(grams, counts, models.order))
        for grams, counts in models.counts.values()
    ]


def _total_bits(texts: pa.Array, coders: list[Coder], order: int) -> np.ndarray:
    """Return the total code length of each text, with one row per coder."""
    data, offsets = utf8_bytes(texts)
    bits = np.zeros((len(coders), len(texts)))
    for start, window in gram_windows(data, offsets, order):
        # The models are static, so identical n-grams have the same code length and only need to be scored once.
        encoded = pc.dictionary_encode(window)
        distinct_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()
        bounds = np.clip(offsets - start, 0, len(window))
        text_indices = np.flatnonzero(np.diff(bounds))
        for totals, coder in zip(bits, coders):
            totals[text_indices] += np.add.reduceat(
                coder(distinct_grams).take(indices), bounds[text_indices]
            )
    return bits
