"""Jobs that compare businesses by their sets of visitors."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import minhash, similarity
from footfall.operators.sets import build_memberships
from footfall.scratch import materialize
from footfall.sources import reports
from footfall.sources.readers import read_interactions
from footfall.sources.tables import write_table

METHODS = {"exact": similarity.similar_pairs, "lsh": similarity.similar_pairs_by_lsh}


def find_similar_businesses(
    spark: SparkSession,
    interactions: str,
    output: str,
    *,
    threshold: float = 0.5,
    method: str = "exact",
) -> DataFrame:
    """Write the pairs of businesses with similar visitor sets (method: exact or lsh)."""
    if method not in METHODS:
        raise ValueError(f"The method must be one of {list(METHODS)}, not {method!r}.")
    pairs = METHODS[method](_read_business_user_sets(spark, interactions), threshold)
    pairs = materialize(pairs.toDF("business_id_1", "business_id_2", "similarity"))
    reports.write_similar_businesses(pairs, output)
    return pairs


def sketch_businesses(spark: SparkSession, interactions: str, table: str) -> DataFrame:
    """Write a bottom-k sketch of each business's visitors for later similarity estimation."""
    return write_table(
        minhash.bottom_k_sketches(_read_business_user_sets(spark, interactions)), table
    )


def _read_business_user_sets(spark: SparkSession, interactions: str) -> DataFrame:
    return build_memberships(
        read_interactions(spark, interactions), "business_id", "user_id"
    )
