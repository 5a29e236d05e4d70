"""Helpers to build test inputs and compare results, ignoring row order and floating-point error."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.tables import SCHEMAS, table_path
from tests.tables import make_arrow_table


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a flat DDL string or a table name."""
    return spark.createDataFrame(
        make_arrow_table(list(rows), SCHEMAS.get(schema, schema))
    )


def make_memberships(
    spark: SparkSession, sets: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Create a DataFrame with one ``id, element`` row per set member."""
    rows = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    return frame(spark, rows, "id string, element string")


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not to previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def query_tables(data_dir: str, sql: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match, sorting by non-float values and comparing floats with a tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_output_text(output_dir: Path | str) -> str:
    """Read and concatenate the part files in ``output_dir`` in filename order."""
    return "".join(part.read_text() for part in sorted(Path(output_dir).glob("part-*")))


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan, or the final adaptive plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class SparkWorkMetrics:
    """Counts of Spark jobs and of the rows they read, shuffled and wrote."""

    jobs: int = 0
    read: int = 0
    shuffled: int = 0
    stored: int = 0


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[SparkWorkMetrics]:
    """Yield metrics for the Spark jobs run inside the block, populated on exit."""
    metrics = SparkWorkMetrics()
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = list(jvm_sc.statusTracker().getJobIdsForTag(tag))
    metrics.jobs = len(job_ids)
    tracker = sc.statusTracker()
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            attempt = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.read += attempt.inputRecords()
            metrics.shuffled += attempt.shuffleWriteRecords()
            metrics.stored += attempt.outputRecords()
