"""Tests that the license scan, pruned by size and anchor words, matches comparing every passage with every template."""

import random
import re
from itertools import combinations, groupby

import pytest

from stallbook.llm.license_templates import BSD_2_CLAUSE, BSD_3_CLAUSE, MIT, TEMPLATES
from stallbook.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_multiset,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import executed_plan


def bigrams(text: str) -> set[tuple]:
    words = re.findall(
        r"[^\W\d_]+|\d+(?:\.\d+)?", text.lower().replace("licenc", "licens")
    )
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]


def kind_of_line(line: str) -> tuple[bool, bool]:
    return any(map(str.isalnum, line)), line.lstrip(" \t").startswith(
        ("#", "//", "--", ";", "*", "/*")
    )


def brute_force(text: str, percent: int) -> tuple:
    lines = text.split("\n")
    paragraphs = [
        " ".join(group)
        for (has_word, _), group in groupby(lines, kind_of_line)
        if has_word
    ]
    passages = {text, *lines, *re.split(r"(?<=[.!?])\s+", text)}
    passages |= {
        " ".join(paragraphs[start:stop])
        for start, stop in combinations(range(len(paragraphs) + 1), 2)
    }
    best_matches = [
        min(
            (
                -2
                * len(passage_bigrams & template_bigrams)
                / (len(passage_bigrams) + len(template_bigrams)),
                name,
            )
            for name, template_bigrams in TEMPLATE_BIGRAMS
        )
        for passage_bigrams in map(bigrams, passages)
    ]
    hits = sorted(
        (hit for hit in best_matches if -hit[0] >= percent / 100),
        key=lambda hit: ("LicenseRef-" in hit[1], hit),
    )
    return (
        (hits[0][1], -hits[0][0], tuple(sorted({name for _, name in hits})))
        if hits
        else (None, None, ())
    )


@pytest.mark.parametrize("percent", [80, 50])
def test_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    rows = make_edge_case_rows()
    for i, (_, template) in enumerate(TEMPLATES):
        n_words = len(template.split(" "))
        notice = replace_words(
            template, rng.sample(range(n_words), rng.randint(0, n_words // 5))
        )
        rows.append(
            (
                100 + i,
                rng.choice(["\n", "\n\n", ". ", " "]).join(
                    [generate_text(i, 3), notice, generate_text(0, 2)]
                ),
            )
        )
    result_df = scan_licenses(make_documents_df(spark, rows), percent=percent)
    assert to_multiset(
        (*row[:3], tuple(row[3])) for row in result_df.collect()
    ) == to_multiset((row[0], *brute_force(row[1] or "", percent)) for row in rows)
    assert not re.search("Exchange|Python|Arrow", executed_plan(result_df))


def test_distinguishes_similar_licenses_and_ignores_mentions(spark):
    expected_by_text = {
        f"Copyright (c) 2020 Somebody\n\n{MIT}": ["MIT"],
        BSD_2_CLAUSE: ["BSD-2-Clause"],
        "/*\n * "
        + BSD_3_CLAUSE.replace("\n", "\n * ")
        + f"\n */\n\n{generate_text(0, 900)}": ["BSD-3-Clause"],
        "RELEASED under the MIT licence!\nAll rights reserved": [
            "LicenseRef-AllRightsReserved",
            "MIT",
        ],
        "We compared the MIT License with the Apache License before choosing one.": [],
    }
    actual = sorted(
        scan_licenses(make_documents_df(spark, enumerate(expected_by_text))).collect()
    )
    assert [row.licenses for row in actual] == list(expected_by_text.values())


def test_detects_code_headers_spdx_tags_notices_and_license_titles(spark):
    code = "".join(f"int {word}(void);\n" for word in generate_text(1, 900).split())
    expected_by_text = {
        "/*\n * "
        + BSD_3_CLAUSE.replace("\n", "\n * ")
        + f" */\n{code}": "BSD-3-Clause",
        f"{code}# " + MIT.replace("\n", "\n# ") + f"\n{code}": "MIT",
        f"Copyright Somebody.\nAll rights reserved.\n\n{replace_words(BSD_2_CLAUSE, [90])}": "BSD-2-Clause",
        f"// SPDX-License-Identifier: MIT\n{code}": "MIT",
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{code}": "GPL-2.0",
        "// SPDX-License-Identifier: Zlib": None,
        "This project is licensed under the MIT License.": "MIT",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": (
            "CC-BY-NC-SA-4.0"
        ),
        f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{generate_text(2, 500)}": "CC0-1.0",
        f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{generate_text(3, 500)}": "LGPL-3.0",
        f"GNU LIBRARY GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{generate_text(4, 500)}": "LGPL-2.0",
    }
    actual = sorted(
        scan_licenses(make_documents_df(spark, enumerate(expected_by_text))).collect()
    )
    assert [row.license for row in actual] == list(expected_by_text.values())
    assert [(*row[1:3], tuple(row[3])) for row in actual] == [
        brute_force(text, 80) for text in expected_by_text
    ]


def test_detects_multi_paragraph_license_in_long_document(spark):
    filler = "\n\n".join(
        [*(generate_text(i, 60) for i in range(30)), *["this software"] * 1000]
    )
    licenses = {"BSD-2-Clause": BSD_2_CLAUSE, "BSD-3-Clause": BSD_3_CLAUSE, "MIT": MIT}
    docs = make_documents_df(
        spark,
        enumerate(f"{filler}\n\n{text}\n\n{filler}" for text in licenses.values()),
    )
    assert [row[1:] for row in sorted(scan_licenses(docs).collect())] == [
        (name, 1.0, [name]) for name in licenses
    ]


@pytest.mark.parametrize("percent", [80, 50])
def test_multi_paragraph_scan_matches_brute_force(spark, percent):
    # Synthetic test data: corrupted notices, split at random, with duplicate and wordless paragraphs.
    rng, texts = random.Random(percent), []
    for i, (_, template) in enumerate(TEMPLATES[-30:]):
        words = replace_words(template, [rng.randrange(3)]).split()
        boundaries = [0, *sorted(rng.choices(range(len(words)), k=5)), len(words)]
        paragraphs = [
            f"{' '.join(words[start:stop])}.\n \n" * rng.choice([1, 1, 3])
            for start, stop in zip(boundaries, boundaries[1:])
        ]
        texts.append(
            f"{generate_text(i, 200)}\n\n{''.join(paragraphs)}{generate_text(-i, 4)}"
        )
    actual = sorted(
        scan_licenses(
            make_documents_df(spark, enumerate(texts)), percent=percent
        ).collect()
    )
    assert [(*row[1:3], tuple(row[3])) for row in actual] == [
        brute_force(text, percent) for text in texts
    ]


def test_handles_empty_input_and_empty_template_list(odd_docs, no_docs):
    assert scan_licenses(no_docs).isEmpty()
    assert scan_licenses(odd_docs, []).filter("license is not null").isEmpty()
