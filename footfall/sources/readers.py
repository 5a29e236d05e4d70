"""Readers for job input files: JSON Lines and unquoted CSV with a header row.

A path may be a file, a folder or a glob. Paths ending in ``.parquet`` are assumed to
contain the same records, already parsed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    inline,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from footfall.functions.json_lines import SENTINEL_FIELD, parse_json_object
from footfall.operators.joins import lookup
from footfall.operators.ranking import with_row_number
from footfall.scratch import materialize
from footfall.sources.files import count_input_files, is_file
from footfall.sources.tables import SCHEMAS, is_parquet, read_parquet

REVIEW_FIELDS = {
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "useful": "bigint",
    "text": "string",
}
BUSINESS_FIELDS = {"business_id": "string", "state": "string"}

# The leading columns of the CSV files. Ratings are read as strings first so that each reader
# can decide how to handle invalid values.
VISIT_COLUMNS = {"user_id": "string", "business_id": "string"}
RATING_COLUMNS = {**VISIT_COLUMNS, "stars": "string"}

# Spark's cast alone would also accept Java numeric literals such as ``4d`` and ``0x1p2``.
_NUMBER_PATTERN = r"^[-+.\deE\s]+$"

# Each file has one header line, so the headers of this many files are safe to broadcast.
MAX_BROADCAST_FILES = 100_000

BATCH_BYTES = 16 << 30


def read_reviews(
    spark: SparkSession, path: str, columns: Iterable[str] = tuple(REVIEW_FIELDS)
) -> DataFrame:
    """Read reviews from JSON Lines, ignoring extra fields and failing on malformed lines."""
    return _read_json_table(
        spark, path, "reviews", {name: REVIEW_FIELDS[name] for name in columns}
    )


def read_businesses(spark: SparkSession, path: str) -> DataFrame:
    """Read businesses from JSON Lines, ignoring extra fields and failing on malformed lines."""
    return _read_json_table(spark, path, "businesses", BUSINESS_FIELDS)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, business_id`` from CSV; further columns, such as ratings, are ignored."""
    if is_parquet(path):
        return read_parquet(spark, path, "interactions")
    return _split_csv_fields(_read_data_lines(spark, path), VISIT_COLUMNS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, business_id, stars`` from CSV. A rating that is no number fails the job."""
    if is_parquet(path):
        return read_parquet(spark, path, "train_ratings")
    raw_ratings = _split_csv_fields(_read_data_lines(spark, path), RATING_COLUMNS)
    stars = _parse_number(raw_ratings.stars)
    record = struct("user_id", "business_id", stars.alias("stars"))
    parse_error = raise_error(format_string("Rating is not a number: %s", "stars"))
    # Make the whole record depend on the validation so that downstream filters cannot bypass it.
    is_invalid = raw_ratings.stars.isNotNull() & stars.isNull()
    return _flatten_record(raw_ratings, when(is_invalid, parse_error).otherwise(record))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """``request_id, user_id, business_id, stars`` from a CSV of pairs to predict.

    Requests are numbered in file order unless the header starts with ``request_id``.
    ``stars`` only serves to measure errors, so one that is absent or no number is null.
    """
    if is_parquet(path):
        return read_parquet(spark, path, "test_ratings")
    lines = _read_data_lines(spark, path)
    header = spark.read.text(path).first()
    if header and header.value.startswith("request_id,"):
        requests = _split_csv_fields(lines, {"request_id": "bigint", **RATING_COLUMNS})
    else:
        numbered = with_row_number(lines, ["file", "block", "row"], "request_id")
        requests = _split_csv_fields(numbered, RATING_COLUMNS, "request_id")
    return requests.withColumn("stars", _parse_number(col("stars")))


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse non-blank lines with ``schema``. Each line must be a single JSON object."""
    return _parse_json(spark.read.text(path), schema)


def stream_table(
    spark: SparkSession, path: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files that arrive at ``path``, using the full schema of the table ``name``.

    Files are read as Parquet unless the path or glob ends in ``.json`` or ``.csv``. A stream
    cannot look up a file's first line, so CSV headers must use the table's column names.
    Each micro-batch holds whole files totalling at most ``batch_bytes``, or one oversized file.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    schema = SCHEMAS[name]
    parent, separator, basename = path.rstrip("/").rpartition("/")
    # The file source only accepts a folder or a glob, so express a single file as a glob.
    source = f"{parent}{separator}{{{basename}}}" if is_file(spark, path) else path
    if basename.endswith(".json"):
        return _parse_json(reader.text(source), schema)
    if basename.endswith(".csv"):
        columns = dict(map(str.split, schema.split(",")))
        header_pattern = ", *".join(list(columns)[:2])
        lines = reader.text(source).toDF("line")
        if "request_id" in columns:
            error_message = "Streamed requests need a first column named request_id."
            has_request_id = ~lines.line.startswith("user_id,")
            lines = lines.filter(assert_true(has_request_id, error_message).isNull())
        return _split_csv_fields(
            lines.filter(f"line <> '' AND line NOT RLIKE '^{header_pattern}(,|$)'"),
            columns,
        )
    return reader.schema(schema).parquet(source)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one ``line_id, file_name, line_no, line`` row per line."""
    if is_parquet(path):
        return read_parquet(spark, path, "csv_lines")
    # Ids are consecutive within a block, so line numbers can be derived from per-block counts.
    lines = materialize(
        _text(spark, path).withColumn("line_id", monotonically_increasing_id())
    )
    block_offsets = materialize(
        lines.groupBy("file", "block")
        .agg(count("*").alias("n"), F.max("line_id").alias("last_id"))
        .selectExpr(
            "*", "sum(n) OVER (PARTITION BY file ORDER BY block) - last_id AS shift"
        )
    )
    return lookup(lines, block_offsets, ["file", "block"]).selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "line"
    )


def _read_json_table(
    spark: SparkSession, path: str, table: str, fields: dict[str, str]
) -> DataFrame:
    if is_parquet(path):
        return read_parquet(spark, path, table).select(*fields)
    return read_json_lines(spark, path, ", ".join(map(" ".join, fields.items())))


def _parse_json(lines: DataFrame, schema: str) -> DataFrame:
    parse_error = raise_error(format_string("Malformed JSON line: %s", "value"))
    record = coalesce(parse_json_object("value", schema, fail=True), parse_error)
    return _flatten_record(lines.filter("trim(value) <> ''"), record).drop(
        SENTINEL_FIELD
    )


def _text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-empty, non-header lines. ``row`` increases monotonically within each block."""
    lines = _text(spark, path).filter("line <> ''")
    row_id = monotonically_increasing_id()
    first_blocks = lines.filter("block = 0").withColumn("row", row_id)
    headers = first_blocks.groupBy("file").agg(min_by("line", "row").alias("line"))
    if count_input_files(lines) <= MAX_BROADCAST_FILES:
        headers = broadcast(headers)
    return lines.withColumn("row", row_id).join(headers, ["file", "line"], "left_anti")


def _split_csv_fields(
    lines: DataFrame, columns: dict[str, str], *passthrough_cols: str
) -> DataFrame:
    """Split lines on commas without quote handling. Empty and missing fields become null."""
    fields = (
        f"cast(nullif(get(parts, {index}), '') AS {data_type}) AS {name}"
        for index, (name, data_type) in enumerate(columns.items())
    )
    parts = f"split(line, ',', {len(columns) + 1}) AS parts"
    return lines.selectExpr(*passthrough_cols, parts).selectExpr(
        *passthrough_cols, *fields
    )


def _flatten_record(df: DataFrame, record: Column) -> DataFrame:
    """Flatten a struct into columns, using a generator so that it is evaluated once per row."""
    return df.select(inline(array(record)))


def _parse_number(text: Column) -> Column:
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
