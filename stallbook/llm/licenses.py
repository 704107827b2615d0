"""License detection using the Dice coefficient between passage and template word bigrams."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stallbook.llm.corpus import select_id_and_text
from stallbook.llm.expressions import bind, nested_literal, map_windows, regexp_find_all
from stallbook.llm.license_templates import TEMPLATES

_PARAGRAPH_BREAK = r"\n[^\p{L}\d]*\n"
_COMMENT = r"[ \t]*(?:#|//|--|;|/?\*)"
_LINE_AT_COMMENT_EDGE = (
    rf"(?dm)^(?:(?={_COMMENT}).*\n(?!{_COMMENT})|(?!{_COMMENT}).*\n(?={_COMMENT}))"
)
# SPDX prefix for terms that are not on the SPDX License List.
_LICENSE_REF_PREFIX = "LicenseRef-"
_MATCHES_TYPE = "array<struct<minus_dice double, license string>>"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    percent: int = 80,
) -> DataFrame:
    """Detect licenses, returning doc_id, license, dice and licenses for every input row regardless of its id.

    Candidate passages are the full text and each line, sentence, paragraph and run of consecutive paragraphs.
    Paragraphs are split at lines without words and at comment block boundaries. Matching ignores case, punctuation and
    whitespace, and treats "licence" as "license". ``templates`` holds (license, text) pairs. A passage is assigned the
    license of its most similar template if their Dice coefficient is at least ``percent`` / 100.

    ``licenses`` is the sorted list of detected licenses. ``license`` and ``dice`` describe the best match, with ties
    broken alphabetically; a ``LicenseRef-`` is chosen only if nothing else matches. Texts without a match, including
    null and empty texts, get nulls and an empty list.

    Texts are never truncated, and an empty input returns no rows. Requires no shuffle and runs no Python on the
    executors.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be between 1 and 100")
    prepared = _prepare_templates(docs_df.sparkSession, templates)
    anchors = sorted(
        {
            word
            for template in prepared
            for word in _select_anchor_words(template["bigrams"], percent)
        }
    )
    all_templates = nested_literal(
        prepared, "array<struct<license string, bigrams array<string>>>"
    )
    vocabulary = nested_literal(
        sorted({bigram for template in prepared for bigram in template["bigrams"]}),
        "array<string>",
    )

    def has_anchor(words: Column) -> Column:
        return arrays_overlap(words, nested_literal(anchors, "array<string>"))

    def match_passage(words: Column) -> Column:
        return bind(
            _bigrams(words),
            lambda bigrams: _best_match(bigrams, all_templates, percent),
        )

    def find_matches(text: Column) -> Column:
        passage_matches = array_compact(
            transform(
                F.filter(transform(_split_passages(text), _tokenize), has_anchor),
                match_passage,
            )
        )
        candidates_expr = _candidate_templates(
            array_intersect(bind(_tokenize(text), _bigrams), vocabulary),
            all_templates,
            percent,
        )
        run_matches = bind(
            candidates_expr,
            lambda candidates: _match_paragraph_runs(text, candidates, percent),
        )
        return concat(
            passage_matches,
            when(text.rlike(_PARAGRAPH_BREAK), run_matches).otherwise(array()),
        )

    matches = bind(regexp_replace("text", _LINE_AT_COMMENT_EDGE, "$0\n"), find_matches)
    # Wrap in explode() so that a downstream filter on the result cannot make Spark rescan the text.
    hits = explode(
        array(when(has_anchor(_tokenize(col("text"))), matches).otherwise(array()))
    )
    scanned_df = select_id_and_text(docs_df, id_col, text_col).select(
        "doc_id", hits.alias("hits")
    )
    spdx_listed_hits = F.filter(
        "hits", lambda hit: ~hit["license"].startswith(_LICENSE_REF_PREFIX)
    )
    best_hit = coalesce(array_min(spdx_listed_hits), array_min("hits"))
    return scanned_df.select(
        "doc_id",
        best_hit["license"].alias("license"),
        (-best_hit["minus_dice"]).alias("dice"),
        sort_array(array_distinct("hits.license")).alias("licenses"),
    )


def _best_match(bigrams: Column, templates: Column, percent: int) -> Column:
    """Return the highest-scoring template match that meets the threshold, or null if there is none.

    For sets of sizes a <= b, the Dice coefficient is at most 2a / (a + b), so most templates are pruned by size alone.
    """

    def combined_size(template: Column) -> Column:
        return size(bigrams).cast("bigint") + size(template["bigrams"])

    def passes_size_filter(template: Column) -> Column:
        return 200 * least(
            size(bigrams), size(template["bigrams"])
        ) >= percent * combined_size(template)

    def score_template(template: Column) -> Column:
        dice = (
            2
            * size(array_intersect(bigrams, template["bigrams"]))
            / combined_size(template)
        )
        return struct((-dice).alias("minus_dice"), template["license"].alias("license"))

    scores = transform(F.filter(templates, passes_size_filter), score_template)
    return array_min(
        F.filter(scores, lambda score: -score["minus_dice"] >= percent / 100)
    )


def _candidate_templates(bigrams: Column, templates: Column, percent: int) -> Column:
    """Return the templates that share enough bigrams with a text for one of its passages to possibly match."""

    def has_min_overlap(text_bigrams: Column, template_bigrams: Column) -> Column:
        return (
            size(array_intersect(template_bigrams, text_bigrams)) * (200 - percent)
            >= size(template_bigrams) * percent
        )

    return bind(
        bigrams,
        lambda text_bigrams: F.filter(
            templates,
            lambda template: has_min_overlap(text_bigrams, template["bigrams"]),
        ),
    )


def _match_paragraph_runs(text: Column, templates: Column, percent: int) -> Column:
    """Return the distinct ``_best_match`` results for all runs of two or more paragraphs, in a single pass.

    A run is extended until it has too many distinct bigrams to match the longest template. Runs ending at the same
    paragraph have nested bigram sets, so they can be deduplicated by size. This keeps repeated paragraphs from
    inflating the number of active runs.
    """
    empty_hits = array().cast(_MATCHES_TYPE)

    def deduplicate_runs(runs: Column) -> Column:
        return F.filter(
            runs, lambda run, i: ~size(run).eqNullSafe(size(get(runs, i + 1)))
        )

    def scan_paragraphs(max_template_size: Column) -> Column:
        def is_within_limit(run: Column) -> Column:
            return size(run).cast("bigint") * percent <= max_template_size * (
                200 - percent
            )

        def add_paragraph(state: Column, words: Column) -> Column:
            def build_next_state(runs: Column) -> Column:
                hits = array_compact(
                    transform(runs, lambda run: _best_match(run, templates, percent))
                )
                return struct(
                    F.slice(words, -1, 1).alias("last_word"),
                    concat(
                        runs, F.filter(array(_bigrams(words)), is_within_limit)
                    ).alias("runs"),
                    array_union(state["hits"], hits).alias("hits"),
                )

            def extend_runs(new_bigrams: Column) -> Column:
                return F.filter(
                    transform(state["runs"], lambda run: array_union(run, new_bigrams)),
                    is_within_limit,
                )

            extended_runs = bind(
                bind(concat(state["last_word"], words), _bigrams), extend_runs
            )
            return bind(bind(extended_runs, deduplicate_runs), build_next_state)

        paragraphs = F.filter(
            transform(split(text, _PARAGRAPH_BREAK), _tokenize),
            lambda words: size(words) > 0,
        )
        initial_state = struct(
            array().cast("array<string>").alias("last_word"),
            array().cast("array<array<string>>").alias("runs"),
            empty_hits.alias("hits"),
        )
        return aggregate(paragraphs, initial_state, add_paragraph)["hits"]

    template_sizes = transform(templates, lambda template: size(template["bigrams"]))
    return when(
        size(templates) > 0, bind(array_max(template_sizes), scan_paragraphs)
    ).otherwise(empty_hits)


def _select_anchor_words(bigrams: list[str], percent: int) -> list[str]:
    """Select words such that any passage matching the template contains at least one of them.

    Longer words are preferred because they are assumed to be rarer.
    """
    anchors, uncovered_pairs = [], [bigram.split() for bigram in bigrams]
    while len(uncovered_pairs) * (200 - percent) >= len(bigrams) * percent:
        anchors.append(
            max((word for pair in uncovered_pairs for word in pair), key=len)
        )
        uncovered_pairs = [pair for pair in uncovered_pairs if anchors[-1] not in pair]
    return anchors


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[dict]:
    """Compute bigrams for templates with at least two words, using the same normalization as for documents."""
    templates_df = spark.range(1, numPartitions=1).select(
        explode(nested_literal(list(templates), "array<array<string>>"))
    )
    license_id = col("col")[0]
    text = col("col")[1]
    normalized_df = templates_df.select(
        license_id.alias("license"), bind(_tokenize(text), _bigrams).alias("bigrams")
    )
    return [row.asDict() for row in normalized_df.collect() if row.bigrams]


def _split_passages(text: Column) -> Column:
    paragraphs = split(text, _PARAGRAPH_BREAK)
    lines = split(text, "\n")
    sentences = split(text, r"(?<=[.!?])\s+")
    return array_distinct(concat(array(text), paragraphs, lines, sentences))


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, keeping a version number such as 2.0 as a single token."""
    return regexp_find_all(
        replace(lower(text), lit("licenc"), lit("licens")), r"\p{L}+|\d+(?:\.\d+)?"
    )


def _bigrams(words: Column) -> Column:
    return array_distinct(
        map_windows(
            words, 2, lambda i: concat_ws(" ", get(words, i), get(words, i + 1))
        )
    )
