"""Check that every plan expressible in SQL matches its reference query's rows and columns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import (
    graph,
    graph_sql,
    ingest,
    ingest_sql,
    itemsets,
    itemsets_sql,
    recommend,
    recommend_sql,
    reviews,
    reviews_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from footfall.scratch import temporary_scratch
from tests.helpers import assert_same_rows, query_tables, collect_rows

PLANS = [
    (reviews.review_profile, reviews_sql.REVIEW_PROFILE),
    (reviews.state_averages, reviews_sql.STATE_AVERAGES),
    (reviews.top_states, reviews_sql.TOP_STATES),
    (reviews.state_join_audit, reviews_sql.STATE_JOIN_AUDIT),
    (reviews.export_state_ratings, reviews_sql.EXPORT_STATE_RATINGS),
    (reviews.reviewer_ranking, reviews_sql.REVIEWER_RANKING),
    (reviews.business_review_totals, reviews_sql.BUSINESS_REVIEW_TOTALS),
    (reviews.state_review_profiles, reviews_sql.STATE_REVIEW_PROFILES),
    (reviews.top_businesses_per_state, reviews_sql.TOP_BUSINESSES_PER_STATE),
    (ingest.load_review_json, ingest_sql.LOAD_REVIEW_JSON),
    (ingest.load_rating_csv, ingest_sql.LOAD_RATING_CSV),
    (ingest.load_interaction_csv, ingest_sql.LOAD_INTERACTION_CSV),
    (ingest.state_averages_from_raw_json, ingest_sql.STATE_AVERAGES_FROM_RAW_JSON),
    (ingest.merge_new_ratings, ingest_sql.MERGE_NEW_RATINGS),
    (itemsets.baskets_both_ways, itemsets_sql.USER_AND_BUSINESS_BASKETS),
    (itemsets.active_user_baskets, itemsets_sql.ACTIVE_USER_BASKETS),
    (itemsets.itemsets_by_user, itemsets_sql.ITEMSETS_BY_USER),
    (itemsets.itemsets_by_business, itemsets_sql.ITEMSETS_BY_BUSINESS),
    (itemsets.itemsets_of_active_users, itemsets_sql.ITEMSETS_OF_ACTIVE_USERS),
    (itemsets.itemsets_per_state, itemsets_sql.ITEMSETS_PER_STATE),
    (itemsets.frequent_business_pairs, itemsets_sql.FREQUENT_BUSINESS_PAIRS),
    (itemsets.itemset_extensions, itemsets_sql.ITEMSET_EXTENSIONS),
    (itemsets.son_candidates, itemsets_sql.SON_CANDIDATES),
    (itemsets.itemset_report, itemsets_sql.ITEMSET_REPORT),
    (itemsets.itemset_level_counts, itemsets_sql.ITEMSET_LEVEL_COUNTS),
    (itemsets.closed_itemsets, itemsets_sql.CLOSED_ITEMSETS),
    (itemsets.association_rules, itemsets_sql.ASSOCIATION_RULES),
    (itemsets.watched_set_support, itemsets_sql.WATCHED_SET_SUPPORT),
    (itemsets.watched_set_matches, itemsets_sql.WATCHED_SET_MATCHES),
    (similarity.similar_businesses, similarity_sql.SIMILAR_BUSINESSES),
    (similarity.similar_businesses_by_lsh, similarity_sql.SIMILAR_BUSINESSES),
    (similarity.similar_users, similarity_sql.SIMILAR_USERS),
    (similarity.nearest_businesses, similarity_sql.NEAREST_BUSINESSES),
    (similarity.similar_business_groups, similarity_sql.SIMILAR_BUSINESS_GROUPS),
    (
        similarity.recommend_similar_businesses,
        similarity_sql.RECOMMEND_SIMILAR_BUSINESSES,
    ),
    (similarity.requested_pair_jaccard, similarity_sql.REQUESTED_PAIR_JACCARD),
    (similarity.minhash_signatures, similarity_sql.MINHASH_SIGNATURES),
    (similarity.lsh_buckets, similarity_sql.LSH_BUCKETS),
    (similarity.lsh_candidate_pairs, similarity_sql.LSH_CANDIDATE_PAIRS),
    (similarity.lsh_recall_by_similarity, similarity_sql.LSH_RECALL_BY_SIMILARITY),
    (recommend.predict_user_based, recommend_sql.PREDICT_USER_BASED),
    (recommend.predict_item_based, recommend_sql.PREDICT_ITEM_BASED),
    (recommend.predict_business_mean, recommend_sql.PREDICT_BUSINESS_MEAN),
    (
        recommend.predict_from_similar_businesses,
        recommend_sql.PREDICT_FROM_SIMILAR_BUSINESSES,
    ),
    (
        recommend.neighbourhood_prediction_errors,
        recommend_sql.NEIGHBOURHOOD_PREDICTION_ERRORS,
    ),
    (recommend.dense_id_codes, recommend_sql.DENSE_ID_CODES),
    (recommend.cold_start_ids, recommend_sql.COLD_START_IDS),
    (recommend.rating_profiles, recommend_sql.RATING_PROFILES),
    (recommend.user_pearson_weights, recommend_sql.USER_PEARSON_WEIGHTS),
    (recommend.business_pearson_weights, recommend_sql.BUSINESS_PEARSON_WEIGHTS),
    (graph.user_graph_edges, graph_sql.USER_GRAPH_EDGES),
    (graph.user_neighbours, graph_sql.USER_NEIGHBOURS),
    (graph.graph_summary_by_threshold, graph_sql.GRAPH_SUMMARY_BY_THRESHOLD),
    (graph.connected_components, graph_sql.CONNECTED_COMPONENTS),
    (graph.component_report, graph_sql.COMPONENT_REPORT),
    (graph.pair_reachability, graph_sql.PAIR_REACHABILITY),
    (graph.shortest_path_counts, graph_sql.SHORTEST_PATH_COUNTS),
    (graph.distances_from_hub, graph_sql.DISTANCES_FROM_HUB),
    (graph.edge_betweenness, graph_sql.EDGE_BETWEENNESS),
    (graph.user_betweenness, graph_sql.USER_BETWEENNESS),
    (graph.home_state_modularity, graph_sql.HOME_STATE_MODULARITY),
    (streams.stream_review_profile, reviews_sql.REVIEW_PROFILE),
    (streams.stream_state_averages, streams_sql.STATE_MEANS),
    (streams.stream_daily_review_counts, streams_sql.DAILY_REVIEW_COUNTS),
    (streams.stream_latest_reviews, streams_sql.LATEST_REVIEWS),
    (streams.stream_watched_set_support, streams_sql.SUPPORTED_WATCHED_SETS),
    (streams.stream_similar_businesses, similarity_sql.SIMILAR_BUSINESSES),
    (streams.stream_user_graph_edges, graph_sql.USER_GRAPH_EDGES),
    (
        streams.stream_item_based_predictions,
        streams_sql.UNFILLED_ITEM_BASED_PREDICTIONS,
    ),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases four at a time, since jobs this small leave most cores idle."""

    def run_plan(plan, data_dir):
        with temporary_scratch(spark):
            return plan(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["plan"], case["tables"]): pool.submit(
            run_plan, case["plan"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
@pytest.mark.parametrize(
    ("plan", "sql"), PLANS, ids=[plan.__name__ for plan, _ in PLANS]
)
def test_plan_matches_sql(request, results, tables, plan, sql):
    expected = query_tables(request.getfixturevalue(tables), sql)
    result = results[plan, tables].result()
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_rows(expected))
