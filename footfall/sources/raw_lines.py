"""Parse and validate raw input lines so that invalid records can be quarantined.

The input has one ``line_id, file_name, line_no, line`` row per line. Each parser keeps
every row and adds a ``status`` and the typed fields, which are null unless the status is ``ok``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline

from footfall.functions.json_lines import parse_json_object, strict_cast
from footfall.operators.joins import lookup
from footfall.scratch import materialize

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]

# Rating format: optional sign, digits and an optional fraction. Surrounding spaces are allowed.
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+([.][0-9]+)? *\z"

_ID_EXPRS = {
    "user_id": "nullif(get(parts, 0), '')",
    "business_id": "nullif(get(parts, 1), '')",
}
_STARS_EXPR = f"if(get(parts, 2) RLIKE r'{_DECIMAL_PATTERN}', try_cast(get(parts, 2) AS double), NULL)"


def parse_json_lines(lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse JSON Lines input.

    A line is ``ok`` if it is a single JSON object with a value of the declared type in each field.
    """
    variants = parse_json_object(
        "line", ", ".join(f"{name} variant" for name in fields)
    )
    parsed = lines.select(*LINE_COLUMNS, inline(array(variants))).select(
        *LINE_COLUMNS,
        *(
            strict_cast(name, data_type).alias(name)
            for name, data_type in fields.items()
        ),
    )
    return _with_status(parsed, list(fields), is_header="false")


def parse_visit_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV visits. A line is ``ok`` if it starts with non-empty user and business ids."""
    return _parse_csv_lines(lines, _ID_EXPRS)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV ratings.

    A line is ``ok`` if it starts with a user id, a business id and a plain decimal number.
    """
    return _parse_csv_lines(lines, {**_ID_EXPRS, "stars": _STARS_EXPR})


def _parse_csv_lines(lines: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Parse CSV lines, marking any line equal to its file's first line as a ``header``."""
    # Materialize the headers so the optimizer sees their small size and avoids shuffling the lines.
    headers = materialize(
        lines.filter("line_no = 1")
        .selectExpr("file_name", "line", "true AS header")
        .distinct()
    )
    parsed = (
        lookup(lines, headers, ["file_name", "line"], "left")
        .selectExpr("*", f"split(line, ',', {len(fields) + 1}) AS parts")
        .selectExpr(
            *LINE_COLUMNS,
            "header",
            *(f"{sql} AS {name}" for name, sql in fields.items()),
        )
    )
    return _with_status(parsed, list(fields), is_header="header")


def _with_status(parsed: DataFrame, fields: list[str], is_header: str) -> DataFrame:
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in fields)
    status = f"CASE WHEN {is_header} THEN 'header' WHEN {is_valid} THEN 'ok' ELSE 'rejected' END"
    return parsed.selectExpr("*", f"{status} AS status").selectExpr(
        *LINE_COLUMNS,
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in fields),
    )
