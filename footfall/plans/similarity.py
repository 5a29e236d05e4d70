"""Jaccard similarity plans for businesses (by visitors) and users (by visited businesses)."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.hashing import make_stepped_hash_family
from footfall.jobs import similarity as jobs
from footfall.operators import minhash, similarity
from footfall.operators.banding_recall import recall_by_similarity_bin
from footfall.operators.graph.components import cluster_matching_sets
from footfall.operators.joins import lookup
from footfall.operators.overlap import Threshold
from footfall.operators.sets import build_memberships
from footfall.plans.arguments import job_paths
from footfall.sources.data_folder import read_table

SIMILARITY_THRESHOLD = 0.5


def similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs whose visitor sets have a Jaccard similarity of at least 0.5."""
    return jobs.find_similar_businesses(
        spark, *_get_job_paths(spark, data_dir), threshold=SIMILARITY_THRESHOLD
    )


def similar_businesses_by_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar business pairs with MinHash LSH, then verify each candidate exactly."""
    paths = _get_job_paths(spark, data_dir)
    return jobs.find_similar_businesses(
        spark, *paths, threshold=SIMILARITY_THRESHOLD, method="lsh"
    )


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with Jaccard similarity >= 0.5, among users with five or more businesses."""
    baskets = build_memberships(
        read_table(spark, data_dir, "interactions"), "user_id", "business_id"
    )
    eligible_baskets = lookup(
        baskets, baskets.groupBy("id").count().filter("count >= 5"), "id", "left_semi"
    )
    return similarity.similar_pairs(eligible_baskets, SIMILARITY_THRESHOLD).toDF(
        "user_id_1", "user_id_2", "similarity"
    )


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's five nearest neighbours by Jaccard similarity of visitors."""
    nearest = similarity.nearest_sets(_read_business_visitors(spark, data_dir), 5)
    return nearest.toDF("business_id", "rank", "neighbour_id", "similarity")


def similar_business_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses into the connected components of the similarity graph."""
    groups = cluster_matching_sets(
        _read_business_visitors(spark, data_dir),
        Threshold(jaccard=SIMILARITY_THRESHOLD),
    )
    return groups.filter("size > 1").toDF("business_id", "group_id", "group_size")


def recommend_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user unvisited businesses that are similar to one they have visited."""
    recommendations = similarity.suggest_similar_sets(
        _read_business_visitors(spark, data_dir), SIMILARITY_THRESHOLD
    )
    return recommendations.toDF("user_id", "business_id", "similarity", "because_of")


def requested_pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity of visitors for each requested business pair."""
    scored = similarity.with_jaccard(
        _read_requested_pairs(spark, data_dir), _read_business_visitors(spark, data_dir)
    )
    return scored.select("pair_id", "n_both", "n_either", "similarity")


def approx_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity of each requested pair from stored sketches."""
    sketches = jobs.sketch_businesses(spark, *_get_job_paths(spark, data_dir))
    estimated = minhash.estimate_jaccard(
        _read_requested_pairs(spark, data_dir), sketches
    )
    return estimated.select("pair_id", "estimate")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-value MinHash signature of each business's visitor set."""
    return _compute_signatures(spark, data_dir).toDF(
        "business_id", "n_users", "signature"
    )


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSH buckets that contain more than one business."""
    buckets = minhash.shared_buckets(_compute_signatures(spark, data_dir))
    return buckets.withColumnRenamed("ids", "business_ids")


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business pairs that collide in at least one LSH band, before exact verification."""
    candidates = minhash.candidate_pairs(
        _compute_signatures(spark, data_dir), make_stepped_hash_family()
    )
    return candidates.toDF("business_id_1", "business_id_2", "n_bands")


def lsh_recall_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recall of LSH banding on business pairs, binned by exact similarity."""
    return recall_by_similarity_bin(
        _read_business_visitors(spark, data_dir), make_stepped_hash_family()
    )


def _get_job_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return job_paths(spark, data_dir, "interactions")


def _read_business_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_memberships(
        read_table(spark, data_dir, "interactions"), "business_id", "user_id"
    )


def _compute_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return minhash.compute_signatures(
        minhash.with_ordinal_code(_read_business_visitors(spark, data_dir)),
        make_stepped_hash_family(),
    )


def _read_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_pairs").toDF("pair_id", "id_1", "id_2")
