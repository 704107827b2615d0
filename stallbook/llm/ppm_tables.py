"""The ``ppm`` context trees as Spark tables, for languages whose n-grams do not fit in a single task's memory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    log2,
    shiftright,
    sort_array,
    struct,
    when,
)

from stallbook.llm.expressions import nested_literal
from stallbook.sources.scratch import materialize


@dataclass(frozen=True)
class ContextTables:
    """``ppm.ContextLevel`` statistics by language and depth, with one row per n-gram and one per context."""

    order: int
    languages: list[str]
    grams: DataFrame
    contexts: DataFrame


def build_context_tables(
    counts: DataFrame, languages: list[str], order: int
) -> ContextTables:
    """Build context tables for the given languages from their highest-order n-gram counts (lang, gram, n)."""
    suffixes = _explode_suffixes(counts.filter(col("lang").isin(languages)), order)
    grams = materialize(
        suffixes.groupBy("lang", "depth", "suffix").agg(F.sum("n").alias("n"))
    )
    parents = grams.selectExpr(
        "lang", "depth + 1 as depth", "suffix as parent", "n as in_parent"
    )
    contexts = (
        grams.withColumn("parent", _last_bytes("suffix", "depth"))
        .join(parents, ["lang", "depth", "parent"], "left")
        .groupBy("lang", "depth", shiftright("suffix", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            count("*").alias("variety"),
            F.sum("in_parent").alias("total_in_parent"),
        )
    )
    return ContextTables(order, sorted(languages), grams, materialize(contexts))


def joined_code_lengths(tables: ContextTables, grams: DataFrame) -> DataFrame:
    """Compute ``ppm.code_lengths`` for distinct n-grams using joins. ``bits`` holds one code length per language."""
    gram_lang_pairs = grams.select(
        "gram", explode(nested_literal(tables.languages, "array<string>")).alias("lang")
    )
    level = struct("depth", "n", "total", "variety", "total_in_parent")
    level_stats = (
        _explode_suffixes(gram_lang_pairs, tables.order)
        .join(tables.grams, ["lang", "depth", "suffix"], "left")
        .withColumn("context", shiftright("suffix", 8))
        .join(tables.contexts, ["lang", "depth", "context"], "left")
        .fillna(0, ["n", "total", "variety", "total_in_parent"])
        .groupBy("gram", "lang")
        .agg(sort_array(collect_list(level)).alias("levels"))
    )
    scored = level_stats.select(
        "gram",
        struct("lang", _code_length(col("levels"), tables.order).alias("bits")).alias(
            "coded"
        ),
    )
    return scored.groupBy("gram").agg(
        sort_array(collect_list("coded"))["bits"].alias("bits")
    )


def _code_length(levels: Column, order: int) -> Column:
    """Compute the PPM code length in bits, with exclusion.

    A level contributes only if the byte never followed the next longer context. Bytes that did follow it are excluded.
    """
    bits = when(levels[0]["n"] == 0, log2(256 - levels[0]["variety"])).otherwise(0.0)
    for depth in range(order + 1):
        level = levels[depth]
        next_level = (
            levels[depth + 1]
            if depth < order
            else dict.fromkeys(("n", "variety", "total_in_parent"), lit(0))
        )
        escape_count = level["variety"] - next_level["variety"]
        weight = when(level["n"] > 0, level["n"]).otherwise(escape_count)
        probability = weight / (
            level["total"] - next_level["total_in_parent"] + escape_count
        )
        bits -= when(
            (next_level["n"] == 0) & (escape_count > 0), log2(probability)
        ).otherwise(0.0)
    return bits


def _explode_suffixes(df: DataFrame, order: int) -> DataFrame:
    with_depth = df.withColumn("depth", explode(lit(list(range(order + 1)))))
    return with_depth.withColumn("suffix", _last_bytes("gram", "depth + 1"))


def _last_bytes(gram_col: str, num_bytes_expr: str) -> Column:
    return expr(f"{gram_col} & (shiftleft(1L, 8 * ({num_bytes_expr})) - 1)")
