"""Tests that quality metrics match a pure Python reference and thresholds are applied as configured."""

import random
import re
from collections import Counter

from stallbook.llm.corpus import read_table
from stallbook.llm.quality import ALL_STOP_WORDS, Threshold, apply_quality_rules
from stallbook.llm.queries import document_quality
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import executed_plan

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_reference_without_shuffle_or_python_workers(spark, tmp_path):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "A ",
        "a\n",
        "\n",
        "\r\n",
        "#",
        "😀 ",
        " ",
        "\x0b",
        "<|> ",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = document_quality(spark, str(tmp_path))
    assert to_multiset(row[:7] for row in result_df.collect()) == to_multiset(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert not re.search("Exchange|Python|Arrow", executed_plan(result_df))


def test_failed_rules_are_reported_and_thresholds_are_inclusive(spark):
    clean_text = generate_text(0, 50)
    lines = [generate_text(i, 10) for i in range(10)]
    expected_by_text = {
        clean_text: [],
        clean_text + "#" * 5: [],
        clean_text + "#" * 6: ["symbols"],
        generate_text(0, 49): ["length"],
        f"{clean_text} {clean_text}": ["repeated_phrases"],
        clean_text.upper(): ["capitals"],
        clean_text + "9" * 200: ["letters"],
        clean_text + "x" * 600: ["word_length"],
        re.sub(r"\b(the|of|and)\b", r"\1x", clean_text): ["stop_words"],
        clean_text
        + "".join(f"\nok\nok\nok\nw{n}" for n in range(3)): ["repeated_lines"],
        "\n".join([*lines, *["x" * 90 + " y"] * 5]): ["repeated_line_text"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}..." for line in lines): ["ellipsis_lines"],
    }
    actual = sorted(
        apply_quality_rules(
            make_documents_df(spark, enumerate(expected_by_text))
        ).collect()
    )
    assert [(row.failed_rules, row.kept) for row in actual] == [
        (failed_rules, not failed_rules) for failed_rules in expected_by_text.values()
    ]


def passes_reference_filter(text: str) -> bool:
    n_words, n_chars, n_symbols, n_dup_lines, _, failed = reference_counts(text)
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    stop_words = {
        variant
        for word in ALL_STOP_WORDS
        for variant in (word, word.capitalize(), word.upper())
    }
    return (
        not failed
        and 2.5 <= n_chars / n_words <= 14
        and n_symbols / n_words <= 0.1
        and sum(not char.isalpha() for char in "".join(words)) / n_chars <= 0.4
        and sum(map(str.isupper, text)) / n_chars <= 0.4
        and sum(word in stop_words for word in words) / n_words >= 0.03
        and n_dup_lines / len(lines) <= 0.5
        and (sum(map(len, lines)) - sum(map(len, set(lines)))) / sum(map(len, lines))
        <= 0.3
        and sum(bool(re.match(r"\s*[-*•‣◦]\s", line)) for line in lines) / len(lines)
        <= 0.9
        and sum(line.endswith(("...", "…")) for line in lines) / len(lines) <= 0.3
    )


def test_filter_matches_reference_on_sample_corpus(spark, sample):
    expected = {
        row.doc_id: passes_reference_filter(row.text)
        for row in read_table(spark, sample, "documents").collect()
    }
    assert (
        dict(document_quality(spark, sample).select("doc_id", "kept").collect())
        == expected
    )


def test_handles_custom_thresholds_and_empty_input(odd_docs, no_docs):
    passed_df = apply_quality_rules(
        odd_docs, [Threshold("long", "n_words", at_least=99)]
    ).filter("kept")
    assert [row.doc_id for row in passed_df.collect()] == [7]
    assert apply_quality_rules(no_docs, []).isEmpty()


def test_filter_agrees_with_quality_labels(spark, sample):
    labeled_df = (
        document_quality(spark, sample)
        .filter("n_words >= 50")
        .join(read_table(spark, sample, "labels"), "doc_id")
    )
    assert (
        labeled_df.selectExpr("avg(cast(kept = (quality = 1) as int))").first()[0]
        > 0.99
    )
