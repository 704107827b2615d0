"""Write operations that a job can commit to a store. Changes to the same table are applied in order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stallbook.sources.schemas import Columns, conform_to_schema
from stallbook.sources.scratch import write_parquet


@dataclass(frozen=True)
class Declare:
    """Initialize a table without writing data, either empty or backed by external Parquet files."""

    table: str
    columns: Columns
    origin: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, in a single folder. ``write`` controls the file layout."""

    table: str
    rows: DataFrame
    properties: dict = field(default_factory=dict)
    write: Callable[[DataFrame, str], None] = write_parquet


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Replace rows that match on ``key`` and insert the rest, rewriting the affected partitions."""

    table: str
    rows: DataFrame
    key: Sequence[str] = ("id",)


@dataclass(frozen=True)
class Update:
    """Update columns of the target rows that match ``rows`` on ``key``, which must include the partition keys.

    ``rows`` must be unique by key and contain only the key and the scalar columns that ``values`` needs. ``values``
    maps columns to SQL expressions, which can also reference the existing row. Null and unmatched keys are ignored.
    """

    table: str
    rows: DataFrame
    values: Mapping[str, str]
    key: Sequence[str] = ("id",)

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return all rows of ``target_df``, with the update applied to those that match."""
        joined_df = target_df.join(
            self.rows.withColumn("_matched", lit(True)), list(self.key), "left"
        )
        update_exprs = {
            name: F.expr(f"if(_matched, {expr}, {name})")
            for name, expr in self.values.items()
        }
        return conform_to_schema(
            joined_df.withColumns(update_exprs), dict(target_df.dtypes)
        )


@dataclass(frozen=True)
class Delete:
    """Delete rows that match ``keys`` on all of its columns, which must include the partition keys."""

    table: str
    keys: DataFrame


Change = Declare | Replace | Append | Upsert | Update | Delete


def plan_partitioned_copy(table: str, df: DataFrame) -> list[Change]:
    """Return the changes that overwrite the table with ``df``, partitioned for later updates and lookups."""
    return [Declare(table, dict(df.dtypes)), Append(table, df)]
