"""Bucketed table copies that salt hot keys to avoid task skew.

Spark reads each bucket in a single task, so hot-key rows are stored in a separate table and distributed across salted
sub-buckets in proportion to each key's row count. All other keys join and aggregate without a shuffle. Joins do not
shuffle hot-key rows either: the few matching rows from the other side are replicated to each sub-bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stallbook.operators.hot_keys import find_hot_keys
from stallbook.operators.joins import attach, union_by_name
from stallbook.sources.catalog import location
from stallbook.sources.changes import Replace
from stallbook.sources.files import SharedPath
from stallbook.sources.schemas import to_ddl
from stallbook.sources.scratch import materialize
from stallbook.sources.store import Store

SALT = "sub_bucket"
# Target sub-bucket size, as a fraction of the rows a bucket would hold without skew.
_SUB_BUCKET_SHARE = 1 / 32


@dataclass(frozen=True)
class KeyDisjointParts:
    """A dataset split into DataFrames with disjoint values of ``keys``, so that each keeps its own partitioning."""

    keys: Sequence[str]
    parts: Sequence[DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The union of all parts, without the salt column."""
        return union_by_name(part.drop(SALT) for part in self.parts)

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate by key. Only the partial aggregates of hot keys are shuffled."""
        return union_by_name(
            part.groupBy(*self.keys).agg(*agg_exprs) for part in self.parts
        )


@dataclass(frozen=True)
class ClusteredCopy(KeyDisjointParts):
    """A bucketed table copy, with salted sub-buckets and per-key salt counts (``salts``) for any hot keys."""

    salts: DataFrame | None = None

    @classmethod
    def read(cls, store: Store, name: str) -> "ClusteredCopy":
        """Read a copy through the session catalog, where Spark looks up bucketing metadata."""
        layout = store.tables[name].properties
        if not layout["has_hot_keys"]:
            return cls(layout["keys"], [_read_buckets(store, name)])
        parts = [_read_buckets(store, table) for table in (name, f"{name}_hot")]
        return cls(layout["keys"], parts, store.read(f"{name}_salts"))

    def select(
        self, *columns: str, keys: Sequence[str] | None = None
    ) -> "ClusteredCopy":
        """Select the key columns, optionally renamed to ``keys``, and the given SQL expressions."""
        keys = keys or self.keys
        key_aliases = [
            f"{old} as {new}" for old, new in zip(self.keys, keys, strict=True)
        ]
        parts = [
            part.selectExpr(*key_aliases, *columns, *{SALT}.intersection(part.columns))
            for part in self.parts
        ]
        return ClusteredCopy(
            keys,
            parts,
            (
                None
                if self.salts is None
                else self.salts.selectExpr(*key_aliases, "salts")
            ),
        )

    def is_hot(self) -> Column:
        """Return a predicate on the key columns that is true for this copy's hot keys and false otherwise."""
        if self.salts is None:
            return lit(False)
        schema = self.salts.select(*self.keys).schema
        first_key_col = col(self.keys[0])
        in_hot_keys = struct(*self.keys).isin(
            [struct(*map(lit, key)).cast(schema) for key in self._hot_keys]
        )
        # The separate predicate on the first key column lets Parquet skip row groups.
        return in_hot_keys & (
            first_key_col.isin([key[0] for key in self._hot_keys])
            | first_key_col.isNull()
        )

    def join(self, other: "ClusteredCopy", how: str = "inner") -> KeyDisjointParts:
        """Inner or left join with a copy that has the same join keys and no other columns in common."""
        if how not in ("inner", "left") or list(self.keys) != list(other.keys):
            raise ValueError(
                "clustered copies join on their common keys, by an inner or a left join"
            )
        keys, unsalted_df = list(self.keys), self.parts[0]
        parts = [unsalted_df.filter(~other.is_hot()).join(other.parts[0], keys, how)]
        if self.salts is not None:
            parts.append(
                self.parts[1].join(self._for_each_salt(other.rows), [*keys, SALT], how)
            )
        if other.salts is not None:
            # A key that is hot on the right always has a match there, so an inner join drops no left rows.
            parts.append(
                other._for_each_salt(unsalted_df).join(other.parts[1], [*keys, SALT])
            )
        return KeyDisjointParts(keys, parts)

    @cached_property
    def _hot_keys(self) -> list[Row]:
        return self.salts.select(*self.keys).collect()

    def _for_each_salt(self, df: DataFrame) -> DataFrame:
        with_salt_counts = attach(
            df.filter(self.is_hot()), broadcast(self.salts), self.keys
        )
        return with_salt_counts.withColumn(
            SALT, expr("explode(sequence(0L, salts - 1))")
        ).drop("salts")


def plan_clustered_copy(
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    sort_by: Sequence[str],
    num_buckets: int,
    properties: dict,
) -> list[Replace]:
    """Plan the writes that store ``rows`` for ``ClusteredCopy.read``. At most two keys per shuffle task are hot."""
    is_hot = find_hot_keys(rows, keys)
    properties = properties | {"has_hot_keys": is_hot is not None}
    if is_hot is None:
        return [
            _plan_bucketed_table(name, rows, keys, sort_by, num_buckets, properties)
        ]
    rows_per_salt = max(1, rows.count() * _SUB_BUCKET_SHARE / num_buckets)
    salt_counts = materialize(
        rows.filter(is_hot)
        .groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("salts"))
    )
    salted_df = attach(rows.filter(is_hot), broadcast(salt_counts), keys).select(
        *rows.columns, pmod(xxhash64(*rows.columns), "salts").alias(SALT)
    )
    return [
        _plan_bucketed_table(
            name, rows.filter(~is_hot), keys, sort_by, num_buckets, properties
        ),
        _plan_bucketed_table(
            f"{name}_hot", salted_df, [*keys, SALT], sort_by, num_buckets, {}
        ),
        Replace(f"{name}_salts", salt_counts),
    ]


def _plan_bucketed_table(
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    sort_by: Sequence[str],
    num_buckets: int,
    properties: dict,
) -> Replace:
    layout = {
        "keys": list(keys),
        "order": list(dict.fromkeys([*keys, *sort_by])),
        "buckets": num_buckets,
    }
    # Rebalance so that each bucket is written by a single task.
    return Replace(
        name,
        rows.hint("rebalance", num_buckets, *keys),
        properties | layout,
        partial(_write_buckets, layout),
    )


def _write_buckets(layout: dict, rows: DataFrame, path: str) -> None:
    writer = rows.write.bucketBy(layout["buckets"], *layout["keys"]).sortBy(
        *layout["order"]
    )
    writer.saveAsTable(
        _catalog_name(path),
        format="parquet",
        path=SharedPath(rows.sparkSession, path).uri(),
    )


def _read_buckets(store: Store, table: str) -> DataFrame:
    metadata, (path,) = store.tables[table], store.paths(table)
    layout = metadata.properties
    store.spark.sql(f"""
        create table if not exists {_catalog_name(path)} ({to_ddl(metadata.columns)}) using parquet
        clustered by ({", ".join(layout["keys"])}) sorted by ({", ".join(layout["order"])})
        into {layout["buckets"]} buckets {location(store.spark, path)}
        """)
    return store.spark.table(_catalog_name(path))


def _catalog_name(path: str) -> str:
    return "_".join(path.split("/")[-2:])
