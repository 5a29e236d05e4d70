"""Input table schemas and Parquet read and write helpers."""

from pyspark.sql import DataFrame, SparkSession

_RAW_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"

SCHEMAS = {
    "reviews": (
        "review_id string, user_id string, business_id string, stars double, useful bigint,"
        " text string, posted_at timestamp, loaded_at timestamp"
    ),
    "businesses": "business_id string, name string, city string, state string",
    "interactions": "user_id string, business_id string",
    "train_ratings": "user_id string, business_id string, stars double",
    "test_ratings": "request_id bigint, user_id string, business_id string, stars double",
    "review_lines": _RAW_LINES_SCHEMA,
    "business_lines": _RAW_LINES_SCHEMA,
    "csv_lines": _RAW_LINES_SCHEMA,
    "watched_sets": "set_id bigint, business_ids array<string>",
    "business_pairs": "pair_id bigint, business_id_1 string, business_id_2 string",
    "user_pairs": "pair_id bigint, user_id_1 string, user_id_2 string",
}

# The Parquet writer buffers 100 rows before checking their size, and the reader decodes thousands
# per batch unless the row group ends first. Multi-megabyte rows therefore need small row groups.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or folder for the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    spark: SparkSession | None = None,
    large_rows: bool = False,
) -> DataFrame:
    """Write a new Parquet table and read it back, using the ``spark`` session if given."""
    df.write.options(**(_LARGE_ROW_PARQUET_OPTIONS if large_rows else {})).parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
