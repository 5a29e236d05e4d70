"""Streaming job that serves rating prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.recommend.factors import FactorModel
from footfall.operators.recommend.neighbourhood import NeighbourhoodModel
from footfall.sources.committed import AppendTable
from footfall.streaming.job import StreamJob


class PredictionStream(StreamJob):
    """Predicts one rating per request using a static model.

    Cold-start predictions are left null so that requests stay independent of each other.
    """

    def __init__(
        self, spark: SparkSession, folder: str, model: NeighbourhoodModel | FactorModel
    ):
        super().__init__(spark, folder)
        self._model = model
        schema = (
            "request_id bigint, user_id string, business_id string, prediction double"
        )
        self._predictions = AppendTable(spark, f"{folder}/predictions", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("request_id", "user_id", "business_id")

    def apply(self, batch: DataFrame, version: int) -> None:
        self._predictions.commit(version, self._model.predict(batch))

    def result(self) -> DataFrame:
        return self._predictions.read()
