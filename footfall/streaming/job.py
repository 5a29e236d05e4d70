"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.scratch import materialize, temporary_scratch


class StreamJob(ABC):
    """Incrementally updates the tables under ``folder`` from a stream.

    Spark replays an unfinished micro-batch with the same rows and batch ID, and table commits
    are idempotent per version. A job restarted on the same folder therefore applies every row
    exactly once. No watermarks are used, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, trigger_interval: str = "") -> StreamingQuery:
        """Process ``stream`` every ``trigger_interval``, or until caught up if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, trigger_interval: str = "") -> DataFrame:
        """Start the query, wait for it to terminate, and return the result."""
        self.start(stream, trigger_interval).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch before it is materialized and passed to :meth:`apply`."""
        return batch

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit the changes from one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        # The joins rely on adaptive query execution, which the stream's own session may disable.
        with temporary_scratch(self.spark):
            self.apply(materialize(self.condense(batch), self.spark), version)
