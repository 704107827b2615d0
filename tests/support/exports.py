"""Helpers for reading and writing Parquet exports as lists of row dicts."""

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.defaults import AS_OF
from stallbook.sources.schemas import EXPORT_SCHEMAS, EXPORT_NAMES, to_ddl


def table_path(export_dir, table: str) -> Path:
    return Path(export_dir) / f"{EXPORT_NAMES.get(table, table)}.parquet"


def write_table(path: Path, table: str, records: list[dict]) -> None:
    """Write records to one Parquet file. Decimals may be numbers or strings, and timestamps may be ISO strings."""
    columns = EXPORT_SCHEMAS[table]
    typed_rows = [
        {name: _coerce_value(value, columns[name]) for name, value in record.items()}
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            typed_rows, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
        ),
        path,
    )


def append_files(export_dir, table: str, *batches: list[dict]) -> None:
    """Append one file per batch, with increasing modification times so a stream reads them in order."""
    path = table_path(export_dir, table)
    for file_index, rows in enumerate(batches, len(list(path.glob("*.parquet")))):
        write_table(path / f"{file_index}.parquet", table, rows)
        os.utime(path / f"{file_index}.parquet", (file_index + 1, file_index + 1))


def write_export(export_dir, tables: dict[str, list[dict]]) -> str:
    assert tables.keys() <= EXPORT_SCHEMAS.keys()
    for table in EXPORT_SCHEMAS:
        write_table(table_path(export_dir, table), table, tables.get(table, []))
    return str(export_dir)


def read_export(export_dir) -> dict[str, list[dict]]:
    return {
        table: pq.read_table(table_path(export_dir, table)).to_pylist()
        for table in EXPORT_SCHEMAS
    }


def make_records(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build row dicts from space-separated column names, one tuple per row, and constant column values."""
    return [constants | dict(zip(columns.split(), row, strict=True)) for row in rows]


def log(*requests: dict) -> list[dict]:
    """Build a request log, numbering ``seq`` from 1 and defaulting ``requested_at`` to the export time."""
    return [
        {"seq": seq, "requested_at": AS_OF} | request
        for seq, request in enumerate(requests, 1)
    ]


def _coerce_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type == "timestamp_ntz":
        return datetime.fromisoformat(value)
    return value
