"""Queries that run each operator with its standard settings on the full tables of a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)

from stallbook.llm.corpus import in_fold, read_table
from stallbook.llm.decontamination import find_overlaps, flag_contaminated
from stallbook.llm.html_text import extract_main_text
from stallbook.llm.jaccard_join import jaccard_join
from stallbook.llm.language_id import identify_languages, train_language_models
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.packing import split_into_pieces, pack_pieces
from stallbook.llm.quality import apply_quality_rules
from stallbook.llm.secret_scan import EXAMPLE, LIVE, RULES, scan_secrets
from stallbook.llm.sharding import assign_shards
from stallbook.llm.toxicity import score_toxicity, train_toxicity_model
from stallbook.llm.whitening import (
    fit_whitening,
    identity_error,
    is_valid_vector,
    infer_dimension,
    whiten,
)
from stallbook.sources.scratch import materialize

SHARDS = 24
SEQUENCE_TOKENS = 1024
END_TOKEN = 2
GRID_STEPS = 256
WHITENED_COMPONENTS = 4


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold("doc_id", 1, 3)
    predictions = identify_languages(
        docs, train_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    assignments = assign_shards(read_table(spark, folder, "documents"), SHARDS)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster. ``jaccard_join`` can also count each document's direct links."""
    return jaccard_join(read_table(spark, folder, "documents"), count_links=False).drop(
        "text_hash"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans with counts by kind and verdict, using its source as the owner.

    Spans for base rules cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_findings(field: str, value: str | bool) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def expand_base_span(finding: Column) -> Column:
        return finding.withField(
            "start",
            when(finding["base"], finding["match_start"]).otherwise(finding["start"]),
        )

    def format_spans(findings: Column) -> Column:
        spans = sort_array(transform(findings, expand_base_span))
        return array_join(
            transform(spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
            ",",
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_findings("kind", rule.kind))
            .cast("bigint")
            .alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.base
        ),
        sha2(format_spans(filter_findings("base", True)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *(
            size(filter_findings("verdict", verdict))
            .cast("bigint")
            .alias(f"n_{verdict}")
            for verdict in (LIVE, EXAMPLE)
        ),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main counts and its results for the base rules (length, repetition) and all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["length", "repeated_phrases"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(read_table(spark, folder, "documents"))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, base_failed, "kept", failed_rules)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document as a comma-separated string."""
    return scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "licenses", array_join("licenses", ",")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, holding out a fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold("doc_id", 0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "text_lang"
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and identify the matching benchmark item."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(
        docs, find_overlaps(docs, read_table(spark, folder, "benchmark"))
    )


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return sequence_layout(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top four whitened components, one per row, of each finite embedding with the inferred dimension.

    Values are quantized by rounding down to steps of 1/256. The model is fitted on the ``n`` distinct vectors so that
    duplicates do not bias it. ``deviation`` is the squared distance from their mean in quantization steps, times n
    squared: an integer, or null on 64-bit overflow. Data of rank less than four yields fewer components.
    """
    embeddings = read_table(spark, folder, "embeddings")
    dimension = infer_dimension(embeddings)
    quantized = transform("embedding", lambda x: floor(GRID_STEPS * x.cast("double")))
    valid_embeddings = embeddings.filter(is_valid_vector("embedding", dimension))
    vectors = materialize(
        valid_embeddings.select("vec_id", quantized.alias("embedding"))
    )
    distinct_vectors = materialize(vectors.select("embedding").distinct())
    model = fit_whitening(
        distinct_vectors, components=WHITENED_COMPONENTS, dimension=dimension
    )

    id_and_deviation = struct(
        "vec_id", _squared_error(distinct_vectors, model.count).alias("deviation")
    )
    whitened = whiten(vectors.withColumn("vec_id", id_and_deviation), model)
    return whitened.select(
        "vec_id.*", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of its tokens."""
    return pack_pieces(
        split_into_pieces(docs, SEQUENCE_TOKENS, END_TOKEN, with_ids=False),
        SEQUENCE_TOKENS,
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return ``sequence_layout`` plus each piece's token ``ids``, joined last so that they are shuffled only once."""
    pieces = split_into_pieces(docs, SEQUENCE_TOKENS, END_TOKEN)
    pieces = materialize(pieces.withColumn("piece_id", monotonically_increasing_id()))
    layout = pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    return layout.join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


def _squared_error(training_vectors: DataFrame, count: int) -> Column:
    sums_by_position = (
        training_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(try_sum("col"))
    )
    sums = lit([total for _, total in sorted(sums_by_position.collect())]).cast(
        "array<bigint>"
    )
    diffs = zip_with(
        "embedding",
        sums,
        lambda x, total: try_subtract(try_multiply(x, lit(count)), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("bigint"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
