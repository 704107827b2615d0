"""Test that spaced seeds find exactly the same overlaps as brute-force alignment."""

import random
import re

import pytest

from stallbook.llm import decontamination
from stallbook.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    mask_tolerance,
)
from stallbook.llm.joins import BROADCAST_ROWS_CONF
from tests.llm.corpora import (
    to_multiset,
    replace_words,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support.frames import executed_plan, settings

# Maximum number of substitutions, by window length.
ALLOWED_EDITS = {8: 1, 9: 1, 10: 1, 11: 2, 12: 2, 13: 2, 14: 3, 15: 3, 16: 4}
BENCHMARK_ITEMS = [
    (item_id, generate_text(("item", item_id), num_words))
    for item_id, num_words in enumerate([5, 8, 10, 12, 15, 16, 17, 30, 50])
]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def overlaps(text: str | None, item_text: str) -> bool:
    doc_words = dict(enumerate(tokenize(text)))
    item_words = tokenize(item_text)
    window_size = min(len(item_words), 16)
    if window_size < 8:
        padded_doc = f" {' '.join(doc_words.values())} "
        padded_item = f" {' '.join(item_words)} "
        return (
            padded_item in padded_doc
            if len("".join(item_words)) >= 20
            else padded_item == padded_doc
        )
    anchor_positions = {
        word: pos
        for pos, word in enumerate(item_words)
        if word not in ("the", "of", "and")
    }
    for offset in {
        pos - anchor_positions[word]
        for pos, word in doc_words.items()
        if word in anchor_positions
    }:
        mismatches = [
            word != doc_words.get(pos + offset) for pos, word in enumerate(item_words)
        ]
        if any(
            sum(mismatches[pos : pos + window_size]) <= ALLOWED_EDITS[window_size]
            for pos in range(len(item_words) - window_size + 1)
        ):
            return True
    return False


def make_contaminated_rows() -> list[tuple]:
    rng = random.Random(0)
    rows = make_edge_case_rows()
    for doc_id in range(100, 300):
        words = rng.choice(BENCHMARK_ITEMS)[1].split()[rng.choice([0, 0, 0, 3]) :]
        passage = replace_words(
            " ".join(words),
            rng.sample(range(len(words)), rng.randint(0, len(words) * 2 // 5)),
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randint(0, 9))} {passage} {generate_text(-doc_id, rng.randint(0, 9))}",
            )
        )
    uppercase_text = BENCHMARK_ITEMS[7][1].upper().replace(" ", ",\n")
    return [
        *rows,
        (None, uppercase_text),
        (None, uppercase_text),
        (
            99,
            f"{generate_text(99, 30_000)} {BENCHMARK_ITEMS[8][1]}. {BENCHMARK_ITEMS[7][1]}",
        ),
    ]


@pytest.mark.parametrize("broadcast_rows", ["1000000", "-1"])
def test_overlaps_match_brute_force_alignment(spark, broadcast_rows):
    rows = make_contaminated_rows()
    docs = make_documents_df(spark, rows)
    benchmark = make_documents_df(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[8],
            (20, BENCHMARK_ITEMS[7][1]),
            (21, None),
            (None, ""),
        ],
    )
    expected = [
        (row[0], sum(overlaps(row[1], item) for _, item in BENCHMARK_ITEMS))
        for row in rows
    ]
    assert 50 < sum(count > 0 for _, count in expected) < 150
    with settings(spark, {BROADCAST_ROWS_CONF: broadcast_rows}):
        matches = find_overlaps(docs, benchmark, item_id_col="doc_id")
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", executed_plan(matches)
        )
        flagged = flag_contaminated(docs, matches).collect()
        clean_docs = drop_contaminated(docs, matches)
    assert to_multiset((row.doc_id, row.n_items) for row in flagged) == to_multiset(
        expected
    )
    assert (99, True, 2, 8, 50) in to_multiset(flagged) and (
        8,
        30_000,
        30_050,
        50,
    ) in to_multiset(row[1:] for row in matches.collect())
    assert clean_docs.dtypes == docs.dtypes
    assert to_multiset(clean_docs.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, count in expected if not count
    )


def test_short_items_require_full_match(spark):
    # These benchmark questions are made up for the test.
    question = "Which river crosses Velmoria?"
    cjk_question = "从前有一座很高的蓝色小山，山上住着几只会唱歌的绿色小猫？"
    cases = [
        (question, 1, 4),
        (f"{generate_text(1, 30)} {question.upper()} {generate_text(2, 30)}", 1, 4),
        ("Which road crosses Velmoria?", None, 0),
        (f"问题：{cjk_question}答案：三只。", 2, 26),
        (f"他问{cjk_question[:-1].replace('，', '')}呢", 2, 26),
        (f"他问{cjk_question[:-1].replace('蓝', '红').replace('歌', '戏')}呢", 2, 24),
        ("从前有一座山，山上有一座庙。", None, 0),
        ("The end.", 3, 2),
        (f"{generate_text(3, 30)} the end", None, 0),
        ("?!", None, 0),
    ]
    docs = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    benchmark = make_documents_df(
        spark, [(1, question), (2, cjk_question), (3, "the end"), (4, "?!")]
    )
    flagged = sorted(
        flag_contaminated(
            docs, find_overlaps(docs, benchmark, item_id_col="doc_id")
        ).collect()
    )
    assert [(row.item_id, row.matched_words) for row in flagged] == [
        case[1:] for case in cases
    ]


def test_common_question_stem_generates_few_candidate_alignments(spark, calls):
    # The question stem and the items are made up for the test.
    rng = random.Random(0)
    stem = "which of the following is the"
    items = [
        (
            n,
            f"{generate_text((n, 0), n % 4 * 3)} {stem} {generate_text((n, 1), 2 + n % 13)}".strip(),
        )
        for n in range(150)
    ]
    rows = [
        (n, f"{generate_text(n, 12)} {stem} {generate_text(-n, 12)}")
        for n in range(200)
    ]
    for doc_id, (_, item) in enumerate(items, 200):
        non_stem_positions = [
            pos for pos, word in enumerate(item.split()) if word not in stem.split()
        ]
        rows.append(
            (
                doc_id,
                replace_words(
                    item,
                    rng.sample(
                        non_stem_positions,
                        min(len(non_stem_positions), rng.randint(0, 5)),
                    ),
                ),
            )
        )
    verification_calls = calls(decontamination, "_words_of")
    docs = make_documents_df(spark, rows)
    flagged = flag_contaminated(
        docs, find_overlaps(docs, make_documents_df(spark, items), item_id_col="doc_id")
    )
    expected = [
        (doc_id, sum(overlaps(text, item) for _, item in items))
        for doc_id, text in rows
    ]
    assert to_multiset(flagged.select("doc_id", "n_items")) == to_multiset(expected)
    assert (
        50 < sum(count > 0 for _, count in expected)
        and verification_calls[-1][2].count() < len(rows) * len(items) / 50
    )


def test_rejects_masks_that_can_miss_overlaps(no_docs):
    assert (
        mask_tolerance(["11111"], 16, 4) == 2 and mask_tolerance(SEED_MASKS, 16, 5) == 4
    )
    with pytest.raises(ValueError, match="can miss"):
        find_overlaps(no_docs, no_docs, masks=["11111"])


def test_empty_benchmark_flags_no_documents(odd_docs, no_docs):
    matches = find_overlaps(odd_docs, no_docs, item_id_col="doc_id")
    assert to_multiset(flag_contaminated(odd_docs, matches)) == to_multiset(
        (row[0], False, 0, None, 0) for row in make_edge_case_rows()
    )
