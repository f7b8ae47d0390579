"""Compare every exact query with its DuckDB reference SQL on sample and edge-case data.

The edge-case ("awkward") tables run with lowered size thresholds to also cover the large-data paths.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from hemline.queries import (
    costs,
    costs_sql,
    inputs,
    inputs_sql,
    profit,
    profit_sql,
    recommendations,
    recommendations_sql,
    segments,
    segments_sql,
    targeting,
    targeting_sql,
    value,
    value_sql,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    inputs.ingest_transaction_csv: inputs_sql.ACCEPTED_EXPORT_LINES,
    inputs.ingest_csv_rejects: inputs_sql.REJECTED_EXPORT_LINES,
    inputs.load_catalog_csv: inputs_sql.EXCHANGED_CATALOG,
    inputs.input_quality_report: inputs_sql.QUALITY_CHECKS,
    inputs.enrich_transactions: inputs_sql.ENRICHED_LINES,
    inputs.run_metadata: inputs_sql.RUN_COVERAGE,
    segments.rfm_measures: segments_sql.RFM_MEASURES,
    segments.rfm_scores: segments_sql.RFM_SCORES,
    segments.rfm_segment_summary: segments_sql.SEGMENT_SUMMARY,
    segments.rfm_lapsed_last: segments_sql.LAPSED_LAST_SCORES,
    segments.rfm_custom_rules: segments_sql.HALF_YEAR_SCORES,
    segments.rfm_by_season: segments_sql.SCORES_BY_SEASON,
    segments.rfm_monthly_history: segments_sql.MONTHLY_SEGMENT_SIZES,
    segments.rfm_segment_migration: segments_sql.SEGMENT_MIGRATION,
    segments.season_cohort_retention: segments_sql.COHORT_RETENTION,
    segments.customer_season_profile: segments_sql.SEASON_PROFILES,
    value.ltv_features: value_sql.FEATURES,
    value.ltv_feature_drift: value_sql.FEATURE_DRIFT,
    value.ltv_category_affinity: value_sql.CATEGORY_AFFINITY,
    value.ltv_proxy_labels: value_sql.PROXY_LABELS,
    value.ltv_forward_labels: value_sql.FORWARD_LABELS,
    value.ltv_training_set: value_sql.TRAINING_SET,
    value.ltv_tiers: value_sql.VALUE_TIERS,
    value.ltv_segment_summary: value_sql.VALUE_BY_SEGMENT,
    costs.cost_to_serve: costs_sql.CUSTOMER_COSTS,
    costs.cost_to_serve_logged: costs_sql.LOGGED_CUSTOMER_COSTS,
    costs.cost_returns_by_basis: costs_sql.RETURN_COSTS,
    costs.cost_service_by_basis: costs_sql.SERVICE_COSTS,
    costs.cost_acquisition: costs_sql.ACQUISITION_COSTS,
    costs.cost_segment_summary: costs_sql.COSTS_BY_SEGMENT,
    costs.segment_margin_bridge: costs_sql.MARGIN_BRIDGE,
    costs.return_rate_benchmark: costs_sql.RETURN_RATES,
    profit.profit_map: profit_sql.PROFIT_MAP,
    profit.profit_bands: profit_sql.PROFIT_BANDS,
    profit.profit_quadrant_summary: profit_sql.QUADRANT_SUMMARY,
    profit.profit_segment_crosstab: profit_sql.SEGMENT_CROSSTAB,
    profit.profit_top_targets: profit_sql.TOP_TARGETS,
    profit.quadrant_distribution: profit_sql.QUADRANT_DISTRIBUTION,
    profit.campaign_briefs: profit_sql.CAMPAIGN_BRIEFS,
    profit.segment_report: profit_sql.SEGMENT_REPORT,
    profit.quadrant_kpis: profit_sql.QUADRANT_KPIS,
    profit.acquisition_channel_value: profit_sql.CHANNEL_VALUE,
    profit.activation_audiences: profit_sql.AUDIENCES,
    recommendations.cf_interactions: recommendations_sql.INTERACTIONS,
    recommendations.cf_id_index: recommendations_sql.ID_INDEX,
    recommendations.also_bought_products: recommendations_sql.ALSO_BOUGHT,
    recommendations.candidate_shortlist: recommendations_sql.CANDIDATE_SHORTLISTS,
    recommendations.content_product_features: recommendations_sql.PRODUCT_FEATURES,
    recommendations.content_customer_profiles: recommendations_sql.TASTE_PROFILES,
    recommendations.content_similarity: recommendations_sql.CANDIDATE_SIMILARITY,
    recommendations.content_recommend: recommendations_sql.CONTENT_RECOMMENDATIONS,
    recommendations.content_recommend_filtered: recommendations_sql.FILTERED_CONTENT_RECOMMENDATIONS,
    recommendations.new_product_audiences: recommendations_sql.NEW_PRODUCT_AUDIENCES,
    recommendations.rerank_multipliers: recommendations_sql.MULTIPLIERS,
    recommendations.rerank_candidates: recommendations_sql.RERANKED_FOR_INVEST,
    recommendations.rerank_by_quadrant: recommendations_sql.RERANKED_BY_QUADRANT,
    recommendations.rerank_impact: recommendations_sql.RERANK_IMPACT,
    recommendations.hybrid_routing: recommendations_sql.ROUTES,
    recommendations.hybrid_recommend_from_scores: recommendations_sql.HYBRID_RECOMMENDATIONS,
    recommendations.recommendation_exposure: recommendations_sql.PRODUCT_EXPOSURE,
    targeting.targeting_bundle_export: targeting_sql.BUNDLE_CONTENTS,
}


@pytest.fixture(scope="module")
def results(request, spark, strained_spark, sample_dir, awkward_dir):
    """Run the selected queries in a thread pool, since on small data they mostly wait for Spark."""
    setups = {"sample": (spark, sample_dir), "awkward": (strained_spark, awkward_dir)}

    def run_query(query, data):
        session, data_dir = setups[data]
        return query(session, data_dir).toArrow(), data_dir

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, query, data):
    actual, data_dir = results[query, data].result()
    assert len(actual) > 0
    assert_same_rows(actual, run_sql(SQL_BY_QUERY[query], data_dir))
