"""Formatting of ids and numbers for text reports."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, format_string


def format_quoted_list(ids: Column | str) -> Column:
    """Format an array of ids as ``'a', 'b'``, without escaping."""
    return format_string("'%s'", array_join(ids, "', '"))


def format_quoted_tuple(ids: Column | str) -> Column:
    """Format an array of ids as ``('a', 'b')``, without escaping."""
    return format_string("(%s)", format_quoted_list(ids))


def format_plain_number(number_col: str) -> Column:
    """Format a double column as a string, avoiding Spark's scientific notation from 1e7 up."""
    decimal_expr = f"string(cast({number_col} AS decimal(38, 10)))"
    return expr(
        f"if(abs({number_col}) < 1e7, string({number_col}), regexp_replace({decimal_expr}, '(?<![.])0+$', ''))"
    )
