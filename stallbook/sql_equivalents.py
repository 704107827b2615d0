"""Reference DuckDB SQL for each query, stored in a ``sql`` folder next to the query's code.

The statements read views named after the export's files. Tests compare each query with its SQL equivalent.
"""

from pathlib import Path

# Streaming jobs mapped to the batch jobs that their final output must match exactly.
STREAM_TO_BATCH_JOB = {
    "stream_invoices": "invoice_payments",
    "stream_low_stock_alerts": "low_stock_alerts",
    "stream_latest_cart_items": "dedupe_cart_items",
}


def get_sql_equivalents() -> dict[str, str]:
    """Return all SQL statements, keyed by the name of the equivalent function."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    statements = {file.stem: file.read_text(encoding="utf-8") for file in files}
    return statements | {
        stream: statements[batch] for stream, batch in STREAM_TO_BATCH_JOB.items()
    }
