"""Tests that secret spans match reference regexes and findings are classified by ownership.

All credentials in this file are fake test values.
"""

import random
import re
from hashlib import sha256

from stallbook.llm.queries import document_secrets
from stallbook.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import to_multiset, make_documents_df, make_edge_case_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
FRAGMENTS = (
    'token|API_KEY|Passwd|ſecret|=|: |"| |😀|AKIA|Q7W9E2|0123456789abcdef|\n'.split("|")
)
OWN = "q8Zr2LmX0vB7"
TEAM = "Hj5kP1wN9sT3"
TUTORIAL = "Ab3dEf6hIj9L"


def reference_digest(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(REFERENCE_RULES))
    ]
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(300)
    ]
    rows += [
        (None, f"token={OWN}"),
        (None, f"a token={OWN}"),
        (None, f"token={OWN}"),
        (99, "x " * 10**5 + "ab" * 16),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_secrets(spark, str(tmp_path)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        (row[0], *reference_digest(row[1])) for row in rows
    )
    assert all(
        sum(row[f"n_{kind}"] for row in actual) > 5 for kind, *_ in REFERENCE_RULES
    )


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs = make_documents_df(
        spark, [(1, f'😀 token = "{"0123456789abcdef" * 2}" Bearer {OWN * 2}')]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_secrets(spark, str(tmp_path)).first()
    assert actual.base_sha256 == sha256(b"assign:2:43,hex:11:43").hexdigest()
    assert actual.spans == "assign:2:43,hex:11:43,bearer:52:76"
    assert (
        redact_secrets(docs, scan_secrets(docs)).first().text
        == '😀 token = "[SECRET]" Bearer [SECRET]'
    )


def test_classifies_by_ownership_and_redacts_live_credentials_but_not_examples(spark):
    rows = [
        (n, f"token={TUTORIAL} Bearer {TUTORIAL * 2}", "en", f"owner{n % 5}")
        for n in range(10)
    ]
    rows += [
        (10 + n, f"é secret: '{OWN}' Bearer {OWN * 2}.", "en", "owner0")
        for n in range(12)
    ]
    rows += [(30, f"passwd={TEAM}", "en", "owner0"), (31, f"passwd={TEAM}", "en", None)]
    rows += [
        (40, "password=changeme1"),
        (41, f"token={'0123456789abcdef' * 2}; end"),
        (42, "clean"),
        (43, None),
    ]
    docs = make_documents_df(spark, rows)
    scan_df = scan_secrets(docs)
    findings_by_id = {
        row.doc_id: [
            (finding.kind, finding.n_owners, finding.n_repositories, finding.verdict)
            for finding in row[2]
        ]
        for row in scan_df.collect()
    }
    assert findings_by_id[0] == [("assign", 5, 10, "example")]
    assert findings_by_id[10] == [("assign", 1, 12, "live"), ("bearer", 1, 12, "live")]
    assert findings_by_id[30] == [("assign", 2, 2, "shared")]
    assert findings_by_id[40] == [("assign", 1, 1, "placeholder")]
    assert findings_by_id[42] == findings_by_id[43] == []

    redacted_df = redact_secrets(docs, scan_df, length_col="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    redacted_by_id = {
        row.doc_id: (row.text, row.n_chars) for row in redacted_df.collect()
    }
    assert len(redacted_by_id) == len(rows)
    assert [redacted_by_id[doc_id][0] for doc_id in (0, 42, 43)] == [
        rows[0][1],
        "clean",
        None,
    ]
    assert redacted_by_id[10][0] == "é secret: '[SECRET]' Bearer [SECRET]"
    assert redacted_by_id[41] == ("token=[SECRET]; end", 19)


def test_ownership_counts_and_verdicts_match_reference(spark):
    rng = random.Random(0)
    values = [f"{OWN}{i}" for i in range(30)]
    occurrences = [
        (
            rng.randrange(40),
            rng.choice([*"aabcde", None]),
            rng.choice(values[: 1 + n % 30]),
        )
        for n in range(300)
    ]
    docs = make_documents_df(
        spark,
        [
            (doc_id, f"token={value}", "en", owner)
            for doc_id, owner, value in occurrences
        ],
    )

    def classify_secret(value: str) -> tuple:
        repositories = {
            (owner, doc_id) for doc_id, owner, secret in occurrences if secret == value
        }
        n_owners = len({owner for owner, _ in repositories})
        is_example = n_owners >= 5 and len(repositories) >= 10
        return (
            n_owners,
            len(repositories),
            "example" if is_example else "shared" if n_owners > 1 else "live",
        )

    actual = [
        (row.doc_id, *row.findings[0][-3:]) for row in scan_secrets(docs).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *classify_secret(value)) for doc_id, _, value in occurrences
    )
    assert {row[-1] for row in actual} == {"example", "shared", "live"}


def test_redacts_every_checksum_in_long_list(spark):
    lines = [
        (sha256(bytes(str(i), "ascii")).hexdigest(), f"  é{i}") for i in range(40_000)
    ]
    docs = make_documents_df(spark, [(1, "\n".join(map("".join, lines)))])
    assert redact_secrets(docs, scan_secrets(docs)).first().text == "\n".join(
        f"[SECRET]{name}" for _, name in lines
    )


def test_empty_input_returns_no_rows(no_docs):
    assert scan_secrets(no_docs).isEmpty()
