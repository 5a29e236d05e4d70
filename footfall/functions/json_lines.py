"""Strict JSON Lines parsing that runs entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

# An internal field added to parsed objects. Callers should drop it.
SENTINEL_FIELD = "_seal"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The variant types accepted for each declared type. A JSON number that has a fraction or an
# exponent, or that overflows 64 bits, is never a BIGINT.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "^STRING",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_json_object(line_col: str, fields_ddl: str, *, fail: bool = False) -> Column:
    """Parse a line's top-level fields, or return null unless it is exactly one JSON object.

    If ``fail`` is set, a value that does not match its declared type raises an error.

    Spark's parser stops after the first value and ignores trailing content. To detect
    this, the line is wrapped in an array and followed by a sentinel holding the line's hash.
    The sentinel is the second element only if the object has no trailing content.
    """
    sentinel = xxhash64(line_col).cast("string")
    parsed_array = from_json(
        concat(lit("["), line_col, lit(f',{{"{SENTINEL_FIELD}":'), sentinel, lit("}]")),
        f"array<struct<{fields_ddl}, {SENTINEL_FIELD} string>>",
        {**_STRICT_JSON_OPTIONS, "mode": "FAILFAST" if fail else "PERMISSIVE"},
    )
    # Bind the array to a lambda variable so that Spark parses the line only once.
    return transform(
        array(parsed_array),
        lambda parsed: when(get(parsed, 1)[SENTINEL_FIELD] == sentinel, get(parsed, 0)),
    )[0]


def strict_cast(variant: str, data_type: str) -> Column:
    """Cast a variant to ``data_type``, or return null if its JSON type does not match."""
    return expr(
        f"CASE WHEN schema_of_variant({variant}) RLIKE '{_ACCEPTED_TYPE_PATTERNS[data_type]}'"
        f" THEN try_cast({variant} AS {data_type}) END"
    )
