"""Locate and read input tables by name in a data directory.

Each table is stored as ``NAME.parquet``, either a file or a folder of files. Reviews and
businesses can fall back to ``NAME.json`` (JSON Lines), and visits and ratings to ``NAME.csv``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import readers
from footfall.sources.files import exists
from footfall.sources.tables import SCHEMAS, is_parquet, read_parquet, table_path

_TEXT_FORMATS = {
    "reviews": ("json", partial(readers.read_json_lines, schema=SCHEMAS["reviews"])),
    "businesses": (
        "json",
        partial(readers.read_json_lines, schema=SCHEMAS["businesses"]),
    ),
    "interactions": ("csv", readers.read_interactions),
    "train_ratings": ("csv", readers.read_ratings),
    "test_ratings": ("csv", readers.read_requests),
}


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table, preferring Parquet over JSON or CSV."""
    parquet_path = table_path(data_dir, name)
    if name not in _TEXT_FORMATS or exists(spark, parquet_path):
        return parquet_path
    text_path = f"{data_dir}/{name}.{_TEXT_FORMATS[name][0]}"
    if not exists(spark, text_path):
        raise FileNotFoundError(f"Neither {parquet_path} nor {text_path} exists.")
    return text_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema from whichever file format is available."""
    path = find_table(spark, data_dir, name)
    if is_parquet(path):
        return read_parquet(spark, path, name)
    _, read_text = _TEXT_FORMATS[name]
    return read_text(spark, path)
