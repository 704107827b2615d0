"""Date and time expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that supports Parquet predicate pushdown."""
    return expr(f"timestamp_ntz '{timestamp.isoformat(' ')}'")


def before(timestamp: datetime, *, months: int = 0, hours: int = 0) -> Column:
    """Subtract months and hours from a literal timestamp, clamping the day to the end of the month."""
    return timestamp_literal(timestamp) - expr(
        f"make_interval(0, {months:d}, 0, 0, {hours:d})"
    )


def month_start(timestamp: str) -> Column:
    """Truncate to the first day of the month. This is a cheap grouping key; format it after aggregating."""
    return expr(f"trunc(cast({timestamp} as date), 'month')")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def epoch_seconds(timestamp: str) -> Column:
    """Return whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    return expr(f"cast({timestamp} - timestamp_ntz '1970-01-01 00:00:00' as bigint)")
