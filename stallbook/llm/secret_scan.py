"""Detect credentials in text, using corpus-wide owner counts to distinguish them from copied examples.

Regex patterns find candidates, then distinct repositories and owners are counted per value hash. A value with many
owners is treated as a documentation example, while a high-entropy value with a single owner is probably live.
Scan tasks emit hashes and positions, never the raw values.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stallbook.llm.buffers import Batches, to_list_array, map_batches, map_texts
from stallbook.llm.corpus import select_hashed_texts
from stallbook.llm.joins import broadcast_if_small
from stallbook.operators.joins import attach
from stallbook.sources.scratch import materialize

EXAMPLE = "example"
PLACEHOLDER = "placeholder"
SHARED = "shared"
LIVE = "live"


@dataclass(frozen=True)
class Rule:
    """A detection rule. The candidate value is the pattern's last capture group, or the whole match if it has none.

    Base rule matches are always reported. Other rules are less precise, so they require a live or shared verdict.
    """

    kind: str
    pattern: str
    min_length: int = 8
    base: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Rule("hex", r"[0-9a-f]{32,}", base=True),
    # Documented access token prefixes for common services.
    Rule(
        "vendor",
        r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|AIza|npm_|hf_)[A-Za-z0-9_-]{20,}",
    ),
    Rule("jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{20,})"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]*)\s-----END",
        32,
    ),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|changeme|placeholder|redacted|your[_-]|dummy|x{5}|\$\{",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.5
_CANDIDATE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rule": pa.int32(),
        "end": pa.int64(),
        "match_start": pa.int64(),
        "value_hash": pa.binary(),
        "random": pa.bool_(),
    }
)
_CANDIDATE_DDL = "struct<start bigint, rule int, end bigint, match_start bigint, value_hash binary, random boolean>"


def scan_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str | None = None,
    example_owners: int = 5,
    example_repositories: int = 10,
) -> DataFrame:
    """Return doc_id, text_hash and ``findings`` for each input row. Findings are sorted by start, then ``RULES`` order.

    A finding has kind, start and end (code points, end exclusive), base, n_owners, n_repositories and a verdict:
    ``example`` if the value occurs across at least ``example_owners`` owners and ``example_repositories`` repositories;
    otherwise ``placeholder`` if it does not look random; otherwise ``live`` with one owner or ``shared`` with several.
    Examples and placeholders are reported only for base rules. Start and end delimit the value, and ``match_start`` is
    the start of the whole regex match, such as the variable name in an assignment.

    Without ``repository_col``, each document counts as a repository. All null owners count as one owner, and an owner's
    null repositories as one repository. Null and empty texts have no findings. Duplicate rows get the same findings
    and are counted once; ids may be null. Texts are never truncated. Empty input returns no rows.
    """
    ownership_cols = [
        col(owner_col).alias("owner"),
        col(repository_col or id_col).alias("repository"),
    ]
    texts = select_hashed_texts(docs, id_col, text_col, *ownership_cols)
    scanned = materialize(
        map_texts(
            texts,
            lambda: _find_secret_candidates,
            f"candidates array<{_CANDIDATE_DDL}>",
            1 << 24,
        )
    )
    candidates = scanned.select(
        "doc_id", "text_hash", "owner", "repository", inline("candidates")
    )

    verdict = (
        when(
            (col("n_owners") >= example_owners)
            & (col("n_repositories") >= example_repositories),
            EXAMPLE,
        )
        .when(~col("random"), PLACEHOLDER)
        .when(col("n_owners") > 1, SHARED)
        .otherwise(LIVE)
    )
    classified = attach(
        candidates, _count_owners_and_repositories(candidates), ["value_hash"]
    ).withColumns(
        {
            "kind": get(lit([rule.kind for rule in RULES]), "rule"),
            "base": get(lit([rule.base for rule in RULES]), "rule"),
            "verdict": verdict,
        }
    )
    finding = struct(
        "start",
        "rule",
        "end",
        "match_start",
        "kind",
        "base",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    join_keys = ["doc_id", "text_hash"]
    findings = (
        classified.filter(col("base") | col("verdict").isin(LIVE, SHARED))
        .groupBy(*join_keys)
        .agg(sort_array(collect_set(finding)).alias("findings"))
    )
    # Most documents have no candidates, so they bypass the join and avoid the shuffle.
    candidate_docs = attach(
        scanned.filter(size("candidates") > 0).select(*join_keys),
        findings,
        join_keys,
        "left",
    )
    all_docs = candidate_docs.unionByName(
        scanned.filter(size("candidates") == 0).select(*join_keys),
        allowMissingColumns=True,
    )
    return all_docs.withColumn("findings", coalesce("findings", array()))


def redact_secrets(
    docs: DataFrame,
    scan_results: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every finding except examples with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping findings are merged into one mask, and ``length_col`` is updated for redacted texts. Other rows,
    including those with null or empty texts, are unchanged. Each text is masked in a single pass, regardless of its
    length or number of findings. Duplicate rows are each masked, and empty input returns no rows.
    """
    to_redact = F.filter("findings", lambda finding: finding["verdict"] != EXAMPLE)
    join_keys = ["doc_id", "text_hash"]
    spans = materialize(
        scan_results.select(*join_keys, to_redact.alias("spans"))
        .filter(size("spans") > 0)
        .distinct()
    )
    hashed_docs = select_hashed_texts(docs, id_col, text_col, struct("*").alias("row"))
    affected_keys = broadcast_if_small(spans.select(*join_keys))
    affected_docs = attach(
        attach(hashed_docs, affected_keys, join_keys, "left_semi"), spans, join_keys
    )
    row_without_text = col("row").withField(text_col, lit("")).alias("row")
    inputs = affected_docs.select(row_without_text, "text", "spans.start", "spans.end")
    masked = map_batches(
        inputs, partial(_mask_batches, mask), inputs.select("row", "text").schema
    )
    redacted_docs = masked.select(
        col("row").withField(text_col, col("text")).alias("row")
    ).select("row.*")
    if length_col is not None:
        redacted_docs = redacted_docs.withColumn(
            length_col, length(text_col).cast(docs.schema[length_col].dataType)
        )
    return (
        attach(hashed_docs, affected_keys, join_keys, "left_anti")
        .select("row.*")
        .union(redacted_docs)
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, with partial aggregation before each shuffle."""
    repo_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    return repo_counts.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _mask_batches(mask: str, batches: Batches) -> Batches:
    for batch in batches:
        texts = map(
            partial(_mask_spans, mask),
            *(batch[name].to_pylist() for name in ("text", "start", "end")),
        )
        yield pa.record_batch(
            [batch["row"], pa.array(texts, batch["text"].type)], names=["row", "text"]
        )


def _mask_spans(mask: str, text: str, starts: list[int], ends: list[int]) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in zip(starts, ends):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def _find_secret_candidates(texts: pa.Array) -> list[pa.Array]:
    # Prefilter with one linear pass in Arrow so that Python scans only the few matching texts.
    has_match = pc.match_substring_regex(
        texts, "|".join(rule.pattern for rule in RULES)
    )
    per_text = [
        _find_candidates_in_text(text) for text in texts.filter(has_match).to_pylist()
    ]
    counts = np.zeros(len(texts), np.int64)
    counts[has_match.to_numpy(zero_copy_only=False)] = [
        len(candidates) for candidates in per_text
    ]
    return [
        to_list_array(
            pa.array(
                [candidate for candidates in per_text for candidate in candidates],
                _CANDIDATE_TYPE,
            ),
            counts,
        )
    ]


def _find_candidates_in_text(text: str) -> list[tuple]:
    candidates = []
    for rule_index, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= rule.min_length:
                value = text[start:end]
                digest = sha256(value.encode()).digest()
                candidates.append(
                    (
                        start,
                        rule_index,
                        end,
                        match.start(),
                        digest,
                        _is_high_entropy(value),
                    )
                )
    return candidates


def _is_high_entropy(value: str) -> bool:
    entropy = -sum(
        count / len(value) * log2(count / len(value))
        for count in Counter(value).values()
    )
    is_word = value.isalpha() and (value.islower() or value.istitle())
    return (
        entropy >= _MIN_BITS_PER_CHARACTER
        and not is_word
        and not _PLACEHOLDER_PATTERN.search(value)
    )
