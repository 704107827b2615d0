"""Heuristic quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.expressions import bind, map_windows, regexp_find_all
from stallbook.llm.stop_words import STOP_WORDS

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"


@dataclass(frozen=True)
class Threshold:
    """A quality rule requiring ``count``, optionally divided by the count ``per``, to lie within inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Check whether a struct of counts violates the rule. A ratio with a zero denominator always passes."""
        value = (
            counts[self.count]
            if self.per is None
            else try_divide(counts[self.count], counts[self.per])
        )
        return coalesce(
            (value < lit(self.at_least)) | (value > lit(self.at_most)), lit(False)
        )


THRESHOLDS = (
    Threshold("length", "n_words", at_least=50),
    Threshold("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
    Threshold("word_length", "word_chars", "n_words", at_least=2.5, at_most=14),
    Threshold("symbols", "n_symbols", "n_words", at_most=0.1),
    Threshold("letters", "n_non_letters", "word_chars", at_most=0.4),
    Threshold("capitals", "n_capitals", "word_chars", at_most=0.4),
    Threshold("stop_words", "n_stop_words", "n_words", at_least=0.03),
    Threshold("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    Threshold("repeated_line_text", "dup_line_chars", "line_chars", at_most=0.3),
    Threshold("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)
ALL_STOP_WORDS = frozenset(word for words in STOP_WORDS.values() for word in words)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    stop_words: Iterable[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return doc_id, the ``text_counts`` fields, failed_rules and kept for every input row, regardless of its id.

    ``failed_rules`` lists the violated rules in ``thresholds`` order, and ``kept`` is true if it is empty. Bounds
    are inclusive. All counts are 0 for null and empty texts, so they fail the length rule. Texts are never
    truncated, and empty input returns no rows. A text in a language not covered by ``stop_words`` fails the
    stop word rule. Requires no shuffle and runs no Python on the executors.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = array(
            *(when(rule.is_broken(counts), rule.name) for rule in thresholds)
        ).cast("array<string>")
        return struct(
            counts.alias("counts"), array_compact(violations).alias("failed_rules")
        )

    # Unpack with a generator so that a downstream filter cannot make Spark recompute the counts.
    evaluation = inline(
        transform(array(text_counts(col("text"), stop_words)), evaluate_rules)
    )
    results = select_id_and_text(docs, id_col, text_col).select("doc_id", evaluation)
    return results.select(
        "doc_id", "counts.*", "failed_rules", (size("failed_rules") == 0).alias("kept")
    )


def text_counts(text: Column, stop_words: Iterable[str] = ALL_STOP_WORDS) -> Column:
    """Return a struct of all the counts that a threshold can reference. ``text`` must not be null.

    Words are delimited by ASCII whitespace, characters are code points, and blank lines are ignored. A duplicate
    line equals an earlier one. Repeated words are those within a word trigram that occurs at least twice.
    """

    def build_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        distinct_lines = array_distinct(lines)
        counts = {
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": _count_chars_excluding(special_chars, "[^#*$%&|<>]+"),
            "n_non_letters": _count_chars_excluding(special_chars, r"[\p{L}\p{M}]+"),
            "n_capitals": _count_chars_excluding(special_chars, r"\P{Lu}+"),
            "n_stop_words": _count_if(
                words, lambda word: word.isin(_case_variants(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s")
            ),
            "n_ellipsis_lines": _count_if(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
    # Strip common lowercase letters and whitespace in one pass, so the character class counts scan only the rest.
    special_chars = concat_ws("", regexp_find_all(text, rf"[^a-zß-öø-ÿ{_SPACE}]+"))
    parts = struct(
        regexp_find_all(text, _WORD).alias("words"),
        nonblank_lines.alias("lines"),
        special_chars.alias("unusual"),
    )
    return bind(
        parts,
        lambda parsed: build_counts(
            parsed["words"], parsed["lines"], parsed["unusual"]
        ),
    )


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words.

    Sorting makes duplicates adjacent. All n-grams are sorted by hash first, then the few candidates by exact text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(width)]

    def key_to_phrase(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    keys = map_windows(
        words,
        width,
        lambda start: shiftleft(xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_to_duplicates(keys, lambda key: shiftright(key, 32))
    repeated = _filter_to_duplicates(
        transform(candidates, key_to_phrase), lambda ngram: ngram["phrase"]
    )
    spans = transform(
        repeated, lambda ngram: sequence(ngram["start"], ngram["start"] + (width - 1))
    )
    return size(array_distinct(flatten(spans)))


def _filter_to_duplicates(
    items: Column, get_sort_prefix: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_neighbor(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                get_sort_prefix(get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (get_sort_prefix(item) == prev_key) | (
                get_sort_prefix(item) == next_key
            )

        return F.filter(sorted_items, matches_neighbor)

    return bind(sort_array(items), keep_duplicates)


def _case_variants(words: Iterable[str]) -> list[str]:
    return sorted(
        {
            variant
            for word in words
            for variant in (word, word.capitalize(), word.upper())
        }
    )


def _count_chars_excluding(text: Column, pattern: str) -> Column:
    return length(regexp_replace(text, pattern, ""))


def _count_if(items: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, condition))


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))
