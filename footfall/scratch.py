"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Reused results and the state of iterative algorithms are written out as Parquet.
This truncates lineage, survives executor loss, and gives the optimizer actual
sizes instead of estimates when it selects a join strategy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from footfall.sources.files import get_hadoop_path
from footfall.sources.tables import write_table

_run_folder = ContextVar("own_folder", default=f"footfall-{uuid.uuid4().hex}")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may lack one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch folder under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{_run_folder.get()}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder within the context and delete it on exit.

    DataFrames built inside the context cannot be read after it exits.
    """
    name = f"footfall-{uuid.uuid4().hex}"
    filesystem, scratch_path = get_hadoop_path(
        spark, f"{get_checkpoint_dir(spark)}/{name}"
    )
    filesystem.mkdirs(scratch_path)
    token = _run_folder.set(name)
    try:
        yield
    finally:
        _run_folder.reset(token)
        filesystem.delete(scratch_path, True)


def materialize(
    df: DataFrame, spark: SparkSession | None = None, large_rows: bool = False
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using the ``spark`` session if given.

    With ``large_rows``, each task buffers only a few megabytes of rows when writing or reading.
    """
    return write_table(
        df, new_scratch_path(df.sparkSession, "table"), spark, large_rows
    )


def materialize_with_metric(
    df: DataFrame, measure: str = "count(*)", large_rows: bool = False
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate the SQL aggregate ``measure`` in the same job."""
    observation = Observation()
    observed = df.observe(observation, expr(f"{measure} AS measure"))
    materialized = materialize(observed, large_rows=large_rows)
    return materialized, observation.get["measure"]
