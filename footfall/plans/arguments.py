"""Build the path arguments that plans pass to jobs."""

from pyspark.sql import SparkSession

from footfall.scratch import new_scratch_path
from footfall.sources.data_folder import find_table


def job_paths(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return the paths of the input ``tables``, followed by an unused output path."""
    return [
        *(find_table(spark, data_dir, name) for name in tables),
        new_scratch_path(spark, "output"),
    ]
