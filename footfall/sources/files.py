"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing regular file."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that have a ``_SUCCESS`` marker."""
    filesystem, marker_glob = get_hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = filesystem.globStatus(marker_glob) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths of the files and folders that match a glob pattern."""
    filesystem, hadoop_path = get_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def largest_input_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of the largest table that ``df`` reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    return max((relation.sizeInBytes() for relation in relations), default=0)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising ``OSError`` on failure."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    if not filesystem.rename(hadoop_path, get_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}.")


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a new file, failing if it already exists."""
    filesystem, hadoop_path = get_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
