"""Every operator against the SQL statement of its result, run in DuckDB over
the same tables."""

import pytest

from mercato.operators import cleaning as c
from mercato.operators import constraints, facts, geo, handover, insights, metrics, quality, reports, rfm, shipping, star, winback
from mercato.plans import analytics, cleaning, models, warehouse
from tests.conftest import data_dir, duckdb_over
from tests.helpers import assert_same_rows

CASES = [
    (analytics.overall_kpis, metrics.OVERALL_KPIS_SQL),
    (analytics.monthly_revenue_growth, metrics.MONTHLY_REVENUE_GROWTH_SQL),
    (analytics.top_categories, metrics.TOP_CATEGORIES_SQL),
    (analytics.category_concentration, metrics.CATEGORY_CONCENTRATION_SQL),
    (analytics.top_states, metrics.TOP_STATES_SQL),
    (analytics.payment_methods, metrics.PAYMENT_METHODS_SQL),
    (analytics.payment_installment_mix, metrics.PAYMENT_INSTALLMENT_MIX_SQL),
    (analytics.delay_vs_review, metrics.DELAY_VS_REVIEW_SQL),
    (analytics.state_delay_vs_review, metrics.STATE_DELAY_VS_REVIEW_SQL),
    (analytics.late_delivery_share, metrics.LATE_DELIVERY_SHARE_SQL),
    (analytics.monthly_late_share, metrics.MONTHLY_LATE_SHARE_SQL),
    (analytics.top_sellers, metrics.TOP_SELLERS_SQL),
    (analytics.seller_delivery_review, metrics.SELLER_DELIVERY_REVIEW_SQL),
    (analytics.delivery_time_by_state, metrics.DELIVERY_TIME_BY_STATE_SQL),
    (analytics.monthly_category_revenue, metrics.MONTHLY_CATEGORY_REVENUE_SQL),
    (analytics.monthly_state_revenue, metrics.MONTHLY_STATE_REVENUE_SQL),
    (analytics.category_review_scores, metrics.CATEGORY_REVIEW_SCORES_SQL),
    (analytics.monthly_seller_revenue, metrics.MONTHLY_SELLER_REVENUE_SQL),
    (analytics.freight_by_state, metrics.FREIGHT_BY_STATE_SQL),
    (analytics.review_score_distribution, metrics.REVIEW_SCORE_DISTRIBUTION_SQL),
    (analytics.state_flow_delays, metrics.STATE_FLOW_DELAYS_SQL),
    (analytics.review_answer_days, metrics.REVIEW_ANSWER_DAYS_SQL),
    (analytics.payment_reconciliation, insights.PAYMENT_RECONCILIATION_SQL),
    (analytics.sales_cube, insights.SALES_CUBE_SQL),
    (analytics.seller_scorecard, insights.SELLER_SCORECARD_SQL),
    (analytics.customer_geography, insights.CUSTOMER_GEOGRAPHY_SQL),
    (analytics.category_delay_vs_review, insights.CATEGORY_DELAY_VS_REVIEW_SQL),
    (analytics.repeat_order_timing, insights.REPEAT_ORDER_TIMING_SQL),
    (analytics.bought_together, insights.BOUGHT_TOGETHER_SQL),
    (analytics.review_word_scores, insights.REVIEW_WORD_SCORES_SQL),
    (analytics.report_monthly_revenue, reports.REPORT_MONTHLY_REVENUE_SQL),
    (analytics.report_top_categories, reports.REPORT_TOP_CATEGORIES_SQL),
    (analytics.report_top_states, reports.REPORT_TOP_STATES_SQL),
    (analytics.report_delay_vs_review, reports.REPORT_DELAY_VS_REVIEW_SQL),
    (analytics.rfm_base, rfm.RFM_BASE_SQL),
    (analytics.rfm_recency, rfm.RFM_RECENCY_SQL),
    (analytics.rfm_scores, rfm.RFM_SCORES_SQL),
    (analytics.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (analytics.rfm_summary, rfm.RFM_SUMMARY_SQL),
    (analytics.report_rfm_segments, rfm.REPORT_RFM_SEGMENTS_SQL),
    (analytics.repeat_customer_rate, rfm.REPEAT_CUSTOMER_RATE_SQL),
    (analytics.rfm_score_grid, rfm.RFM_SCORE_GRID_SQL),
    (analytics.customer_centroids, geo.CUSTOMER_CENTROIDS_SQL),
    (analytics.seller_centroids, geo.SELLER_CENTROIDS_SQL),
    (analytics.delivered_item_facts_frame, facts.DELIVERED_ITEM_FACTS_SQL),
    (analytics.shipping_distance_profile, shipping.SHIPPING_DISTANCE_PROFILE_SQL),
    (models.delivery_estimate_ranges, shipping.DELIVERY_ESTIMATE_RANGES_SQL),
    (warehouse.load_constraint_check, constraints.LOAD_CONSTRAINT_CHECK_SQL),
    (warehouse.winback_list, winback.WINBACK_LIST_SQL),
    (warehouse.late_order_causes, handover.LATE_ORDER_CAUSES_SQL),
    (warehouse.star_schema_build, star.ITEM_FACTS_SQL),
    (cleaning.delivery_durations, c.DELIVERY_DURATIONS_SQL),
    (cleaning.latest_review_per_order, c.LATEST_REVIEW_PER_ORDER_SQL),
    (cleaning.rename_product_columns, c.RENAME_PRODUCT_COLUMNS_SQL),
    (cleaning.translate_categories, c.TRANSLATE_CATEGORIES_SQL),
    (cleaning.geolocation_centroids, c.GEOLOCATION_CENTROIDS_SQL),
    (cleaning.clean_catalog, c.CLEAN_CATALOG_SQL),
    (cleaning.raw_catalog_profile, quality.RAW_CATALOG_PROFILE_SQL),
    (cleaning.null_profile, quality.NULL_PROFILE_SQL),
    (cleaning.table_shapes, quality.TABLE_SHAPES_SQL),
    (cleaning.duplicate_row_counts, quality.DUPLICATE_ROW_COUNTS_SQL),
    (cleaning.cleaning_row_audit, quality.CLEANING_ROW_AUDIT_SQL),
    (cleaning.order_status_counts, quality.ORDER_STATUS_COUNTS_SQL),
    (cleaning.table_preview, quality.TABLE_PREVIEW_SQL),
]

# Results whose row order is part of their meaning.
ORDERED = {
    "monthly_revenue_growth", "top_categories", "category_concentration", "top_states", "payment_methods",
    "delay_vs_review", "top_sellers", "report_monthly_revenue", "report_top_categories", "report_top_states",
    "report_delay_vs_review", "rfm_summary", "report_rfm_segments", "order_status_counts", "table_preview",
    "monthly_late_share", "review_score_distribution",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_statement(spark, scale, job, sql):
    folder = data_dir(scale)
    got = job(spark, folder)
    result = duckdb_over(folder).execute(sql)
    assert got.columns == [d[0] for d in result.description]
    assert_same_rows(got.collect(), result.fetchall(), ordered=job.__name__ in ORDERED)
