"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs repeat more stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # MLlib writes checkpoints outside the run's scratch folder, so let Spark clean them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "footfall") -> SparkSession.Builder:
    """Return a builder with the library defaults; ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(name).config(map=DEFAULT_SPARK_CONF)
