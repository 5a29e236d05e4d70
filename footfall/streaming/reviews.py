"""Streaming jobs that process incoming reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, desc

from footfall.functions.dates import is_over_a_day_after, utc_date
from footfall.operators import profile
from footfall.operators.ranking import top_per_group
from footfall.operators.states import compute_state_totals
from footfall.scratch import materialize
from footfall.sources.committed import KeyedTable
from footfall.sources.tables import SCHEMAS
from footfall.streaming.job import StreamJob

_COUNTS_SCHEMA = "n_reviews bigint, n_useful bigint, n_five_star bigint"
_TOP_IDS_TYPE = "array<struct<id: string, n: bigint>>"
_PROFILE_SCHEMA = (
    "n_review_useful bigint, n_review_5_star bigint, n_characters bigint,"
    f" n_user bigint, top20_user {_TOP_IDS_TYPE}, n_business bigint, top20_business {_TOP_IDS_TYPE}"
)


class ReviewProfileStream(StreamJob):
    """Incrementally updates the review profile from the running counts of the IDs in each batch.

    The counts are stored only in a table, not in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        activity_schema = (
            f"kind string, id string, {_COUNTS_SCHEMA}, n_characters bigint"
        )
        self._activity = KeyedTable(
            spark, f"{folder}/activity", activity_schema, ["kind", "id"]
        )
        self._profile = KeyedTable(spark, f"{folder}/profile", _PROFILE_SCHEMA, keys=[])

    def condense(self, batch: DataFrame) -> DataFrame:
        return profile.aggregate_activity(batch)

    def apply(self, batch: DataFrame, version: int) -> None:
        if version == 0:
            updated_counts = batch
            updated_profile = profile.profile_from_activity(batch)
        else:
            previous_counts = materialize(
                self._activity.read_keys(batch, before=version)
            )
            grouped = previous_counts.unionByName(batch).groupBy(*self._activity.keys)
            updated_counts = materialize(
                grouped.agg(*profile.merged(*profile.PROFILE_MEASURES))
            )
            updated_profile = profile.update_profile(
                self._profile.read(before=version), previous_counts, updated_counts
            )
        self._activity.commit(version, updated_counts)
        self._profile.commit(version, updated_profile)

    def result(self) -> DataFrame:
        if self._profile.next_version():
            return self._profile.read()
        return profile.profile_from_activity(self._activity.read())


class StateAveragesStream(StreamJob):
    """Maintains the review count and mean stars per state, using a static businesses table."""

    def __init__(self, spark: SparkSession, folder: str, businesses: DataFrame):
        super().__init__(spark, folder)
        self._businesses = businesses
        schema = "state string, n_reviews bigint, stars_sum double"
        self._states = KeyedTable(spark, f"{folder}/states", schema, ["state"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("business_id", "stars")

    def apply(self, batch: DataFrame, version: int) -> None:
        # Summing per-batch totals lets reviews be aggregated before the join with businesses.
        previous_totals = self._states.read(before=version)
        totals = compute_state_totals(batch, self._businesses).unionByName(
            previous_totals
        )
        updated_totals = totals.groupBy("state").agg(
            *profile.merged("n_reviews", "stars_sum")
        )
        self._states.commit(version, updated_totals)

    def result(self) -> DataFrame:
        totals = self._states.read()
        return totals.selectExpr("state", "n_reviews", "stars_sum / n_reviews AS stars")


class DailyCountsStream(StreamJob):
    """Counts reviews per UTC posting date. Late rows update the date they were posted on."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"posted_on date, {_COUNTS_SCHEMA}, n_late bigint"
        self._days = KeyedTable(spark, f"{folder}/days", schema, ["posted_on"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("posted_at IS NOT NULL")
            .groupBy(utc_date("posted_at").alias("posted_on"))
            .agg(
                *profile.get_measure_aggregates("n_reviews", "n_useful", "n_five_star"),
                count_if(is_over_a_day_after("loaded_at", "posted_at")).alias("n_late"),
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._days.commit(version, batch)

    def result(self) -> DataFrame:
        return self._days.read()


class LatestReviewsStream(StreamJob):
    """Keeps the latest record of each review by ``loaded_at``, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._reviews = KeyedTable(
            spark,
            f"{folder}/reviews",
            SCHEMAS["reviews"],
            ["review_id"],
            newest_by="loaded_at",
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        latest_reviews = top_per_group(batch, ["review_id"], [desc("loaded_at")], 1)
        self._reviews.commit(version, latest_reviews.drop("rank"))

    def result(self) -> DataFrame:
        return self._reviews.read()
