"""Column expressions shared by the text operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from footfall.llm import kernels
from footfall.llm.kernels.arrays import iter_text_chunks
from footfall.operators.shipping import register_pickle_by_value

register_pickle_by_value(kernels)

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def fingerprint(text: Column | str) -> Column:
    """Return a 16-byte hash of the text, for use as a join key independent of the row id."""
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    Spark's default batch size suits short rows. Both the JVM and Python hold several off-heap
    copies of each batch, and the size can only be configured for the whole session.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "4m"))


def map_texts(
    make_kernel: Callable[[], Callable], return_type: str, *texts: Column | str
) -> Column:
    """Apply a kernel to text columns in bounded chunks of rows.

    Each task creates one kernel, which takes a list of strings per column and returns a list or
    an Arrow array with one value of the SQL type ``return_type`` per row. This calls
    :func:`limit_arrow_batch_size` on the active session.
    """
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            for chunk in iter_text_chunks(*batch.flatten()):
                yield pa.array(kernel(*chunk), arrow_type)

    fields = (sanitize_text(text).alias(f"text_{n}") for n, text in enumerate(texts))
    return arrow_udf(apply_kernel, return_type)(struct(*fields))
