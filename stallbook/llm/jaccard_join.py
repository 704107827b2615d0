"""An exact similarity join on word shingles, implemented as a metric-space join under the Jaccard distance.

1. Documents with identical shingle sets are deduplicated into one set, so exact duplicates add no further cost.
2. ``neighbourhoods`` prunes the sets that cannot match and partitions the rest into cells.
3. Cells too large for one task are recursively split across the cluster into Voronoi regions with overlap windows.
   A region that no pivots can shrink is a tight cluster of near-duplicates. The triangle inequality links its core
   without comparisons. Unless links are counted, the core is then expanded with the sets found to be connected to it.
   Only the remaining non-core sets (the rim) are compared with the whole region, in tiles.
4. Each task continues splitting its cell in memory (``voronoi``) and returns components and counts, never pairs.

Shingles are compared by 64-bit hashes; nothing is sampled or capped.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.components import connected_components
from stallbook.llm.corpus import select_hashed_texts
from stallbook.llm.joins import broadcast_if_small
from stallbook.llm.neighbourhoods import (
    assign_initial_cells,
    filter_candidate_sets,
    sketch_texts,
    with_shingles,
)
from stallbook.llm.voronoi import (
    PIVOT_CANDIDATES,
    expand_core,
    find_cell_components,
    split_chunk,
)
from stallbook.operators.joins import attach, union_by_name
from stallbook.operators.ranking import top_n_rows
from stallbook.session import get_shuffle_partitions
from stallbook.sources.scratch import materialize

_SHINGLES_PER_LOAD_UNIT = 1024
_SET_COLUMNS = ["set_id", "size", "copies", "shingles"]
_CAN_GROW = "probe_rim > 1 and probe_core > 0"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def jaccard_join(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    count_links: bool = True,
    task_sets: int = 1024,
) -> DataFrame:
    """Return one row per input row: doc_id, text_hash, n_shingles, component_id and, with ``count_links``, n_links.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` (inclusive). ``component_id`` is the minimum id in the connected component, and ``n_links`` is the
    number of other rows linked directly. Counting links is quadratic in the size of a near-duplicate cluster; when it
    is disabled, sets already known to be connected are not compared. Each task joins about ``task_sets`` sets, with
    large sets counting once per 1,024 shingles.

    Null and empty texts have no shingles and never match. Duplicate rows are linked like any identical documents. Rows
    with a null id are joined but never supply the component id. Texts are never truncated. Empty input returns no rows.
    """
    members = _with_components(
        docs, id_col, text_col, width, percent, count_links, task_sets
    )
    link_cols = [zeroifnull("n_links").alias("n_links")] if count_links else []
    component_id = coalesce("first.doc_id", "doc_id").alias("component_id")
    return members.select(
        "doc_id", "text_hash", col("size").alias("n_shingles"), component_id, *link_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    task_sets: int = 1024,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) from each ``jaccard_join`` component, preserving all columns.

    Exact duplicate rows are deduplicated too. Rows without words never match, so all of them are kept.
    """
    join_keys = ["doc_id", "text_hash"]
    members = _with_components(
        docs, id_col, text_col, width, percent, False, task_sets
    ).filter("n_links > 0")
    is_canonical = struct(*join_keys).eqNullSafe(
        struct("first.doc_id", "first.text_hash")
    )
    keep_flags = materialize(
        members.select(*join_keys, is_canonical.alias("stays")).distinct()
    )
    rows = select_hashed_texts(docs, id_col, text_col, struct("*").alias("row")).drop(
        "text"
    )
    unmatched = attach(rows, broadcast_if_small(keep_flags), join_keys, "left_anti")
    canonical = attach(
        rows, broadcast_if_small(keep_flags.filter("stays")), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return unmatched.unionByName(canonical).select("row.*")


def _with_components(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    width: int,
    percent: int,
    count_links: bool,
    task_sets: int,
) -> DataFrame:
    """Add each row's set ``size``, ``n_links`` and component's canonical row (``first``); null if it has no words."""
    if width < 1 or not 0 < percent <= 100 or task_sets < 2:
        raise ValueError(
            "width must be at least 1, percent between 1 and 100, and task_sets at least 2"
        )
    texts = select_hashed_texts(docs, id_col, text_col)
    with _shuffle_cleanup_enabled(docs.sparkSession):
        # Row ids depend on the partitioning, but are stable once materialized and do not affect the results.
        members = materialize(
            sketch_texts(texts, width, percent).withColumn(
                "set_id", monotonically_increasing_id()
            )
        )
        canonical_doc = F.min(
            struct(col("doc_id").isNull(), "doc_id", "text_hash")
        ).alias("first")
        distinct_sets = materialize(
            members.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("set_id").alias("set_id"),
                count("*").alias("copies"),
                canonical_doc,
            )
        )
        candidates = materialize(
            filter_candidate_sets(
                distinct_sets.withColumn("text_hash", col("first.text_hash")),
                members,
                percent,
            )
        )
        cells = assign_initial_cells(
            materialize(with_shingles(candidates, texts, width).select(*_SET_COLUMNS)),
            percent,
        )
        edges = materialize(_join_cells(cells, percent, count_links, task_sets))
        roots = connected_components(edges.select("set_id", "root")).toDF(
            "set_id", "root"
        )

    by_set = union_by_name(
        [distinct_sets, roots, edges.select("set_id", "links")]
    ).groupBy("set_id")
    set_summary = by_set.agg(
        F.max("digest").alias("digest"),
        F.min("first").alias("first"),
        coalesce(F.min("root"), "set_id").alias("root"),
        (zeroifnull(F.sum("links")) + F.max("copies") - 1).alias("n_links"),
    )
    labelled_sets = attach(
        set_summary.drop("first"),
        set_summary.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return attach(
        members.drop("head"),
        labelled_sets.select("digest", "first", "n_links"),
        ["digest"],
        "left",
    )


def _join_cells(
    cells: DataFrame, percent: int, count_links: bool, task_sets: int
) -> DataFrame:
    """Return rows of set_id, a connected ``root`` and partial ``links`` counts that sum to the set's total links.

    Without ``count_links``, the sum is only guaranteed to be positive for sets that link to another set.
    """
    spark = cells.sparkSession
    core_half_percent = 100 + percent if count_links else 2 * percent
    # Overlap is bounded by a set's remaining shingles, and the required overlap is lowest with the cell's smallest set.
    can_link = (100 + percent) * size("shingles").cast("bigint") >= percent * (
        col("size") + col("smallest")
    )
    load = ceil(size("shingles") / _SHINGLES_PER_LOAD_UNIT)
    cells = cells.withColumns(
        {"load": load, "core": lit(False), "parent_load": lit(None).cast("bigint")}
    )
    small_cells, core_links = [], []
    while cells is not None:
        current_cells, cells = materialize(cells), None
        cell_loads = current_cells.groupBy("cell", "parent_load").agg(
            F.sum("load").alias("cell_load"), F.min("size").alias("smallest")
        )
        is_tight = (
            (2 * col("cell_load") > col("parent_load"))
            .eqNullSafe(True)
            .alias("is_tight")
        )
        oversized = materialize(
            cell_loads.filter(col("cell_load") > task_sets)
            .select("*", is_tight)
            .drop("parent_load")
        )
        any_tight, any_splittable = oversized.selectExpr(
            "bool_or(is_tight)", "bool_or(not is_tight)"
        ).first()
        rows = current_cells.join(broadcast_if_small(oversized), "cell", "left")
        small_cells.append(
            rows.filter("cell_load is null").select(
                "cell", *_SET_COLUMNS, "resident", lit(True).alias("probe")
            )
        )
        if any_tight:
            tight_rows = (
                rows.filter("is_tight").filter(can_link).select(*current_cells.columns)
            )
            tight_rows = _with_regions(
                tight_rows, percent, task_sets // 2, grow_cores=not count_links
            )
            small_cells.append(_tiles(tight_rows))
            core_links.append(_core_links(tight_rows))
        if any_splittable:
            cells = _split_large_cells(
                rows.filter("not is_tight"),
                current_cells.columns,
                percent,
                core_half_percent,
                task_sets,
            )
    # A cell's compute cost is very high relative to its size in bytes, so avoid coalescing partitions by size.
    by_cell = (
        union_by_name(small_cells)
        .repartition(get_shuffle_partitions(spark), "cell")
        .groupBy("cell")
    )
    joined = by_cell.applyInArrow(
        lambda rows: find_cell_components(rows, percent),
        "set_id bigint, root bigint, links bigint",
    )
    return union_by_name([joined, *core_links])


def _split_large_cells(
    rows: DataFrame,
    columns: list[str],
    percent: int,
    core_half_percent: int,
    task_sets: int,
) -> DataFrame:
    """Split large cells into regions, one chunk per task, replicating the pivot candidates to every chunk."""
    rows = rows.withColumn("parent_load", col("cell_load")).select(*columns)
    n_chunks = ceil(col("parent_load") / task_sets)
    sampled = top_n_rows(
        rows.filter("resident"), ["cell"], [xxhash64("set_id")], PIVOT_CANDIDATES
    )
    candidates = sampled.select(
        *columns, explode(sequence(lit(0), n_chunks - 1)), lit(True)
    )
    members = rows.withColumns(
        {"chunk": pmod(xxhash64("set_id"), n_chunks), "is_candidate": lit(False)}
    )
    by_chunk = members.union(candidates).groupBy("cell", "chunk")
    schema = members.schema.toNullable()
    return by_chunk.applyInArrow(
        lambda chunk: split_chunk(chunk, percent, core_half_percent), schema
    ).select(*columns)


def _with_regions(
    rows: DataFrame, percent: int, slice_load: int, grow_cores: bool
) -> DataFrame:
    """Join the rows with their region statistics from ``_summarize_tight_regions``.

    With ``grow_cores``, first expand the cores while each iteration shrinks the multi-slice rims by at least 25%.
    """
    prev_rim_slices = inf
    while True:
        regions = materialize(_summarize_tight_regions(rows, slice_load))
        with_stats = rows.join(broadcast_if_small(regions), "cell")
        rim_slices = (
            regions.filter(_CAN_GROW).agg(F.sum("probe_rim")).first()[0]
            if grow_cores
            else None
        )
        if not rim_slices or 4 * rim_slices > 3 * prev_rim_slices:
            return with_stats
        rows = materialize(
            _expand_cores(with_stats, rows.columns, percent, seed=rim_slices)
        )
        prev_rim_slices = rim_slices


def _expand_cores(
    rows: DataFrame, columns: list[str], percent: int, seed: int
) -> DataFrame:
    """Expand cores by comparing each slice of a multi-slice rim with itself and one core slice.

    This processes twice the rim's row count in total.
    """
    set_hash = xxhash64("set_id", lit(seed))
    is_candidate = expr(f"not core and {_CAN_GROW}")
    first_slice = pmod(set_hash, "probe_core")
    last_slice = col("probe_rim") - 1
    paired_slice = explode(
        when(first_slice <= last_slice, sequence(first_slice, last_slice, "probe_core"))
    )
    core_rows = rows.filter(f"core and {_CAN_GROW}").select(
        *columns, paired_slice.alias("slice")
    )
    combined = core_rows.union(
        rows.filter(is_candidate).select(*columns, pmod(set_hash, "probe_rim"))
    )
    expanded = combined.groupBy("cell", "slice").applyInArrow(
        lambda group: expand_core(group, percent), combined.schema.toNullable()
    )
    return rows.filter(~is_candidate).select(*columns).union(expanded.select(*columns))


def _summarize_tight_regions(rows: DataFrame, slice_load: int) -> DataFrame:
    """Compute each region's core document count, minimum core set id, and core and rim slice counts per join side."""

    def count_slices(condition: str) -> Column:
        return ceil(expr(f"sum(if({condition}, load, 0))") / slice_load)

    return rows.groupBy("cell").agg(
        expr("sum(if(resident and core, copies, 0)) as core_documents"),
        expr("min(if(resident and core, set_id, null)) as core_root"),
        count_slices("resident and core").alias("resident_core"),
        count_slices("resident and not core").alias("resident_rim"),
        count_slices("core").alias("probe_core"),
        count_slices("not core").alias("probe_rim"),
    )


def _core_links(rows: DataFrame) -> DataFrame:
    """Link each core set to its core's root without comparisons.

    Sets within half the radius of a pivot all match each other; sets in a wider core are at least connected through it.
    """
    links_expr = "core_documents - if(resident, copies, 0) as links"
    return rows.filter("core and core_root is not null").selectExpr(
        "set_id", "core_root as root", links_expr
    )


def _tiles(rows: DataFrame) -> DataFrame:
    """Build a cell per pair of resident and probe slices, unless both are core. Core slice ids count down from -1."""

    def build_join_side(members: DataFrame, role: str, other_role: str) -> DataFrame:
        set_hash = xxhash64("set_id")
        is_core = col("core")
        own_slice = when(is_core, -1 - pmod(set_hash, col(f"{role}_core"))).otherwise(
            pmod(set_hash, col(f"{role}_rim"))
        )
        first_slice = when(is_core, 0).otherwise(-col(f"{other_role}_core"))
        last_slice = col(f"{other_role}_rim") - 1
        paired_slice = explode(
            when(first_slice <= last_slice, sequence(first_slice, last_slice))
        )
        return members.select(
            "cell",
            *_SET_COLUMNS,
            own_slice.alias(f"{role}_slice"),
            paired_slice.alias(f"{other_role}_slice"),
        ).select(
            concat_ws(":", "cell", "resident_slice", "probe_slice").alias("cell"),
            *_SET_COLUMNS,
            lit(True).alias(role),
            lit(False).alias(other_role),
        )

    return build_join_side(rows.filter("resident"), "resident", "probe").unionByName(
        build_join_side(rows, "probe", "resident")
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a result is materialized, instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
