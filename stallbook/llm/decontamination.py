"""Detect benchmark contamination in training text using spaced seeds, which tolerate word substitutions.

A mask such as ``110111`` hashes the words at its 1 positions and ignores the rest. A hash shared by a document and a
benchmark item gives a candidate alignment, which is then verified word by word. The masks are validated as
lossless: every overlap within the tolerance contains at least one seed.

A seed from a common phrase, such as "which of the following is the", would produce a candidate for every item that
contains the phrase. For such seeds, the document must also match one of the item's *rare context words*: the rarest
words around the seed, chosen to outnumber the substitutions allowed in an overlap.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    lower,
    md5,
    min_by,
    posexplode_outer,
    repeat,
    row_number,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.expressions import bind, regexp_find_all
from stallbook.llm.joins import broadcast_if_small
from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

# Three five-word masks that together tolerate any four substitutions in a sixteen-word window.
SEED_MASKS = ("110111", "11010011", "101000000111")
# Sentinel for a mask that covers every word of a text, regardless of length.
_WHOLE_TEXT_MASK = ""
# Seeds that occur more often than this in the benchmark also require a rare context word to match.
_COMMON_SEED_THRESHOLD = 4
# The Unicode blocks of scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{323AF}"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 16,
    substitutions: int = 4,
    min_words: int = 8,
    min_chars: int = 20,
    masks: Sequence[str] = SEED_MASKS,
) -> DataFrame:
    """Return one overlap per distinct text, item and alignment: text_key, item_id, start, end and matched_words.

    Words are lowercased runs of letters and digits; in scripts without spaces, each character is a word. An overlap
    is ``window`` consecutive words of an item, of which at most ``substitutions`` differ from the aligned document
    words or fall outside the document. A shorter item must appear in full, with proportionally fewer substitutions,
    capped at what the masks tolerate; an item under ``min_words`` must match exactly. If its words also total fewer
    than ``min_chars`` characters, it could occur by chance, so it only matches a text consisting of exactly those
    words. ``start`` and ``end`` (exclusive) are 0-based word offsets in the document.

    Texts are never truncated. Null, empty and wordless texts have no overlaps. Items with identical words are
    deduplicated and reported under their lowest id.
    """
    if (
        mask_tolerance(masks, window, substitutions) < substitutions
        or mask_tolerance(masks, min_words, 0) < 0
    ):
        raise ValueError("these masks can miss overlaps of that length and tolerance")
    lengths = range(min_words, window + 1)
    min_matches = [
        length - mask_tolerance(masks, length, length * substitutions // window)
        for length in lengths
    ]
    items = _distinct_items(benchmark, item_id_col, item_text_col, min_words, min_chars)
    exact_masks = sorted(
        row.own_mask for row in items.select("own_mask").dropna().distinct().collect()
    )
    spaced_seeds = _hash_seeds(items.filter("own_mask is null"), "item_key", masks)
    exact_seeds = (
        _hash_seeds(items.filter(col("own_mask") == mask), "item_key", [mask])
        for mask in exact_masks
    )
    item_seeds = materialize(
        reduce(DataFrame.union, exact_seeds, spaced_seeds).withColumnRenamed(
            "position", "item_position"
        )
    )

    span = least(size("words"), lit(window))
    item_criteria = items.select(
        "item_key",
        "item_id",
        col("words").alias("item_words"),
        span.alias("span"),
        when(span < min_words, span)
        .otherwise(get(lit(min_matches), span - min_words))
        .alias("required"),
    )
    alignments = _find_candidate_alignments(
        docs, text_col, [*masks, *exact_masks], item_seeds, item_criteria, window
    )
    pairs = alignments.join(item_criteria, "item_key").join(
        _words_of(docs, text_col, alignments), "text_key"
    )
    return pairs.select("text_key", "item_id", inline(_verified_overlap()))


def flag_contaminated(
    docs: DataFrame,
    overlaps: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per input row, regardless of id: doc_id, contaminated, n_items, item_id and matched_words.

    The last two describe the overlap with the most matched words, with ties broken by lowest item id; without an
    overlap they are null and 0. Empty ``docs`` returns no rows, and empty ``overlaps`` flags nothing.
    """
    per_item = overlaps.groupBy("text_key", "item_id").agg(
        F.max("matched_words").alias("matched_words")
    )
    per_text = per_item.groupBy("text_key").agg(
        F.count("*").alias("n_items"),
        min_by("item_id", struct(-col("matched_words"), "item_id")).alias("item_id"),
        F.max("matched_words").alias("matched_words"),
    )
    doc_keys = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", _text_key("text").alias("text_key")
    )
    return attach(
        doc_keys, broadcast_if_small(materialize(per_text)), ["text_key"], "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        coalesce("matched_words", lit(0)).cast("bigint").alias("matched_words"),
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` whose text has no overlap, with all columns; rows with null text are kept."""
    contaminated_keys = materialize(overlaps.select("text_key").distinct())
    keyed_docs = docs.select(
        _text_key(text_col).alias("text_key"), struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "text_key", "left_anti"
    ).select("row.*")


def mask_tolerance(masks: Sequence[str], length: int, limit: int) -> int:
    """Return the most substitutions, up to ``limit``, that always leave a seed intact in ``length`` words.

    Returns -1 if no mask fits in that length.
    """
    seeds = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for count in range(limit + 1):
        patterns = map(
            sum, combinations([1 << position for position in range(length)], count)
        )
        if any(all(seed & pattern for seed in seeds) for pattern in patterns):
            return count - 1
    return limit


def _distinct_items(
    benchmark: DataFrame, id_col: str, text_col: str, min_words: int, min_chars: int
) -> DataFrame:
    """Deduplicate items and drop wordless ones. Items too short for spaced seeds get an exact-match ``own_mask``."""
    items = benchmark.groupBy(_tokenize(text_col).alias("words")).agg(
        F.min(id_col).alias("item_id")
    )
    item_key = unhex(md5(concat_ws(" ", "words")))
    has_min_chars = F.length(concat_ws("", "words")) >= min_chars
    exact_mask = when(has_min_chars, repeat(lit("1"), size("words"))).otherwise(
        _WHOLE_TEXT_MASK
    )
    own_mask = when(size("words") < min_words, exact_mask)
    return materialize(
        items.filter(size("words") > 0).withColumns(
            {"item_key": item_key, "own_mask": own_mask}
        )
    )


def _find_candidate_alignments(
    docs: DataFrame,
    text_col: str,
    masks: Sequence[str],
    item_seeds: DataFrame,
    items: DataFrame,
    window: int,
) -> DataFrame:
    """Return alignments (text_key, item_key, shift) matching a rare seed, or a common seed and a rare context word."""
    common_seeds = materialize(
        item_seeds.groupBy("seed")
        .count()
        .filter(col("count") > _COMMON_SEED_THRESHOLD)
        .select("seed")
    )
    seed_lookup = item_seeds.join(common_seeds, "seed", "left_anti").unionByName(
        common_seeds, allowMissingColumns=True
    )
    texts = docs.select(
        _text_key(text_col).alias("text_key"), _tokenize(text_col).alias("words")
    )
    hits = materialize(
        _hash_seeds(texts, "text_key", masks)
        .join(broadcast_if_small(materialize(seed_lookup)), "seed")
        .withColumn("seed", when(col("item_key").isNull(), col("seed")))
        .selectExpr(
            "text_key",
            "item_key",
            "position - coalesce(item_position, 0) as shift",
            "seed",
        )
        .distinct()
    )
    rare_hits = hits.filter("seed is null").drop("seed")
    common_hits = hits.filter("seed is not null")
    if common_hits.isEmpty():
        return rare_hits
    hits_per_text = common_hits.groupBy("text_key").agg(
        collect_list(struct("seed", "shift")).alias("hits")
    )
    context_words = (
        hits_per_text.join(_words_of(docs, text_col, common_hits), "text_key")
        .select("text_key", "words", inline("hits"))
        .withColumn("offset", explode(lit(list(range(1 - window, window)))))
        .select(
            "text_key",
            "seed",
            "shift",
            "offset",
            get("words", expr("shift + offset")).alias("word"),
        )
    )
    rare_words = _find_rare_context_words(
        item_seeds.join(common_seeds, "seed", "left_semi"), items
    )
    confirmed_hits = context_words.join(
        broadcast_if_small(rare_words), ["seed", "offset", "word"]
    )
    return materialize(
        rare_hits.union(
            confirmed_hits.selectExpr("text_key", "item_key", "shift - item_position")
        ).distinct()
    )


def _find_rare_context_words(item_seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``word`` and ``offset`` of the rarest words in each window around each seed.

    Each window keeps one more word than the number of substitutions allowed.
    """
    occurrence_cols = ["seed", "item_key", "item_position"]
    context_words = (
        item_seeds.join(items, "item_key")
        .withColumn("offset", expr("explode(sequence(1 - span, span - 1))"))
        .withColumns(
            {
                "word": expr("get(item_words, item_position + offset)"),
                "length": size("item_words"),
            }
        )
        .select(*occurrence_cols, "offset", "word", "length", "span", "required")
        .filter("word is not null")
    )
    first_window = "greatest(0, item_position + greatest(offset, 0) - span + 1)"
    last_window = "least(length - span, item_position + least(offset, 0))"
    with_counts = attach(
        context_words,
        context_words.groupBy("seed", "offset", "word").count(),
        ["seed", "offset", "word"],
    )
    windowed_words = with_counts.withColumn(
        "window", expr(f"explode(sequence({first_window}, {last_window}, 1))")
    )
    rarity_rank = row_number().over(
        Window.partitionBy(*occurrence_cols, "window").orderBy("count", "offset")
    )
    rarest_words = windowed_words.withColumn("rarity", rarity_rank).filter(
        "rarity <= span - required + 1"
    )
    return materialize(
        rarest_words.select(*occurrence_cols, "offset", "word").distinct()
    )


def _words_of(docs: DataFrame, text_col: str, hits: DataFrame) -> DataFrame:
    """Re-tokenize only the texts with a hit, deduplicating first so that each is tokenized once."""
    return (
        docs.select(_text_key(text_col).alias("text_key"), col(text_col).alias("text"))
        .join(broadcast_if_small(hits.select("text_key")), "text_key", "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", _tokenize("text").alias("words"))
    )


def _hash_seeds(texts: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """Hash the seed for each mask at each position. Generators support code generation, unlike lambdas."""
    hashed = texts.select(
        key,
        explode(array(transform("words", lambda word: xxhash64(word)))).alias("hashes"),
    )
    exploded = hashed.select(
        key, "hashes", posexplode_outer("hashes").alias("position", "word")
    )

    def hash_seed(mask: str) -> Column:
        if mask == _WHOLE_TEXT_MASK:
            return when(col("position") == 0, xxhash64("hashes"))
        word_hashes = [
            get("hashes", col("position") + offset)
            for offset, bit in enumerate(mask)
            if bit == "1"
        ]
        return when(
            col("position") + len(mask) <= size("hashes"),
            xxhash64(lit(int(mask, 2)), *word_hashes),
        )

    seeds = array(*map(hash_seed, masks))
    return exploded.select(key, "position", explode(seeds).alias("seed")).filter(
        "seed is not null"
    )


def _verified_overlap() -> Column:
    """Verify a candidate alignment and return its overlap as an array of zero or one structs."""
    shift = col("shift")
    min_matches = col("required")

    def get_match_position(word: Column, index: Column) -> Column:
        return when(word == get("words", index + shift), index + shift)

    def find_overlap_span(positions: Column) -> Column:
        def get_window_start(position: Column, rank: Column) -> Column:
            return when(
                get(positions, rank + min_matches - 1) - position < col("span"), rank
            )

        def build_overlap(ranks: Column) -> Column:
            first = array_min(ranks)
            last = array_max(ranks) + min_matches - 1
            start = get(positions, first)
            end = get(positions, last) + 1
            overlap = struct(
                start.alias("start"),
                end.alias("end"),
                (last - first + 1).alias("matched_words"),
            )
            return array_compact(array(when(first.isNotNull(), overlap)))

        return bind(transform(positions, get_window_start), build_overlap)

    return bind(
        array_compact(transform("item_words", get_match_position)), find_overlap_span
    )


def _tokenize(text_col: str) -> Column:
    return regexp_find_all(
        lower(text_col),
        rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{M}}\p{{N}}]",
    )


def _text_key(text_col: str) -> Column:
    return unhex(md5(col(text_col).cast("string")))
