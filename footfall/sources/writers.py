"""Write sorted results in parallel.

Each output is a directory of part files whose names sort in row order. Existing output is
never overwritten: writing to a path that already exists fails.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    left,
    length,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)

from footfall.operators.ranking import Ordering

# Write values verbatim: they may start with "#", end in a space or be empty.
VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "comment": "\0",
}
UNQUOTED_CSV_OPTIONS = {**VERBATIM_CSV_OPTIONS, "quote": ""}

CHUNK_ROWS = 10_000


def write_csv(
    df: DataFrame, path: str, header: str, order: Ordering, *, quoted: bool = False
) -> None:
    """Write the columns listed in ``header`` as CSV, preserving any whitespace in the header.

    If ``quoted`` is true, values containing a comma or a quote are quoted.
    """
    header_fields = header.split(",")
    output_df = (
        df.orderBy(*order)
        .select(*(name.strip() for name in header_fields))
        .toDF(*header_fields)
    )
    output_df.write.options(
        **(VERBATIM_CSV_OPTIONS if quoted else UNQUOTED_CSV_OPTIONS)
    ).csv(path)


def write_lines(
    df: DataFrame, path: str, line_col: Column | str, order: Ordering
) -> None:
    """Write one text line per row."""
    df.orderBy(*order).select(line_col).write.text(path)


def concat_text_chunks(
    df: DataFrame,
    text: Column,
    line_keys: Sequence[str],
    order: Ordering,
    separator: str,
) -> DataFrame:
    """Concatenate the ``text`` of each output line's rows into ordered chunks.

    Returns the ``line_keys`` columns, an increasing ``chunk`` number and the chunk's ``text``.
    Range partitioning distributes the sorting and concatenation of a long line across all tasks,
    so the task that writes the line only has to append a few chunks.
    """
    sorted_df = df.repartitionByRange(*line_keys, *order).sortWithinPartitions(
        *line_keys, *order
    )
    indexed_df = sorted_df.withColumns(
        {"place": monotonically_increasing_id(), "text": text}
    )
    sorted_texts = sort_array(collect_list(struct("place", "text"))).text
    chunks = indexed_df.groupBy(*line_keys, expr(f"place div {CHUNK_ROWS} AS chunk"))
    return chunks.agg(array_join(sorted_texts, separator).alias("text"))


def write_fragments(
    df: DataFrame,
    path: str,
    text: Column,
    line_keys: Sequence[str],
    order: Ordering,
    suffix: str,
) -> None:
    """Write each row's ``text`` with no delimiter, for lines too long to fit in a single row.

    Rows with the same ``line_keys`` go to the same part file, so a line never spans files. ``text``
    may reference the ``opens_line`` column. Spark appends a separator to every row, so all texts
    must end with the same ``suffix``, which is stripped and used as that separator.
    """
    is_line_start = (
        row_number().over(Window.partitionBy(*line_keys).orderBy(*order)) == 1
    )
    fragments_df = df.repartitionByRange(*line_keys).withColumn(
        "opens_line", is_line_start
    )
    stripped_text = left(text, length(text) - len(suffix))
    fragments_df.sortWithinPartitions(*line_keys, *order).select(
        stripped_text
    ).write.text(path, lineSep=suffix)
