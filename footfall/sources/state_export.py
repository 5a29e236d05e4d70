"""Versioned export of ratings partitioned by state. Each run replaces the previous export.

Each run writes a new version to a staging folder that Spark and Hadoop readers ignore. Once the
write completes, the previous version is hidden as ``_edition-*``, and only then is the new one
published as ``edition-*/state=XK/*.csv``. On file systems with atomic folder renames, a recursive
read therefore never sees two versions or a partial one.

A failed run leaves the previous export current. If it fails between the two renames, only
:func:`get_current_version_path` can locate that export until the next run.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import list_completed_folders, rename
from footfall.sources.writers import UNQUOTED_CSV_OPTIONS

_VERSION_PREFIX = "edition-"


def write_state_ratings(ratings: DataFrame, path: str) -> None:
    """Publish ``state, user_id, business_id, stars`` as the next edition under ``path``."""
    spark = ratings.sparkSession
    versions = _list_versions(spark, path)
    next_version = _parse_version_number(versions[-1]) + 1 if versions else 1
    name = f"{_VERSION_PREFIX}{next_version:06d}-{uuid.uuid4().hex[:8]}"
    staging_path = f"{path}/_draft-{name}"
    # Rebalancing writes one file for a small state and splits a large one across many tasks.
    rebalanced = ratings.select("user_id", "business_id", "stars", "state").hint(
        "rebalance", "state"
    )
    rebalanced.write.partitionBy("state").options(**UNQUOTED_CSV_OPTIONS).csv(
        staging_path
    )
    for old_version in versions:
        if old_version.startswith(_VERSION_PREFIX):
            rename(spark, f"{path}/{old_version}", f"{path}/_{old_version}")
    rename(spark, staging_path, f"{path}/{name}")


def get_current_version_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's folder, which contains the ``state=...`` partitions."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"No finished export in {path}")
    return f"{path}/{versions[-1]}"


def read_state_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``state, user_id, business_id, stars`` as last exported to ``path``."""
    reader = spark.read.schema(
        "user_id string, business_id string, stars double, state string"
    )
    ratings = reader.options(**UNQUOTED_CSV_OPTIONS).csv(
        get_current_version_path(spark, path)
    )
    return ratings.select("state", "user_id", "business_id", "stars")


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the folder names of all published versions, including hidden ones, oldest first."""
    names = list_completed_folders(spark, path)
    return sorted(
        (name for name in names if name.lstrip("_").startswith(_VERSION_PREFIX)),
        key=_parse_version_number,
    )


def _parse_version_number(edition: str) -> int:
    return int(edition.split("-")[1])
