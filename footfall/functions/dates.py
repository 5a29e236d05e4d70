"""Date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return trunc(utc_date(timestamp_col), "month")


def is_over_a_day_after(end_col: str, start_col: str) -> Column:
    """Check whether the ``end_col`` timestamp is more than 24 hours after ``start_col``."""
    return expr(f"unix_micros({end_col}) - unix_micros({start_col}) > {MICROS_PER_DAY}")
