"""Business, RFM and chart queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import geo, insights, metrics, reports, rfm, shipping
from mercato.operators.facts import delivered_item_facts as _facts
from mercato.schemas import RFM_SUMMARY_SCHEMA
from mercato.session import job_dir
from mercato.sources.csv import read_csv_table, write_csv
from mercato.sources.tables import read_tables


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    tables = read_tables(spark, folder, names)
    return [tables[n] for n in names]


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.overall_kpis(*_t(spark, folder, "shop_orders", "order_items", "customers"))


def approx_overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_overall_kpis(*_t(spark, folder, "shop_orders", "order_items", "customers"))


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_revenue_growth(*_t(spark, folder, "shop_orders", "order_items"))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_categories(*_t(spark, folder, "shop_orders", "order_items", "products", "category_translation"))


def approx_category_orders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.approx_category_orders(
        *_t(spark, folder, "shop_orders", "order_items", "products", "category_translation")
    )


def category_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_concentration(
        *_t(spark, folder, "shop_orders", "order_items", "products", "category_translation")
    )


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_review_scores(
        *_t(spark, folder, "shop_orders", "order_items", "products", "category_translation", "reviews")
    )


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_category_revenue(
        *_t(spark, folder, "shop_orders", "order_items", "products", "category_translation")
    )


def monthly_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_state_revenue(*_t(spark, folder, "shop_orders", "order_items", "customers"))


def monthly_late_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_late_share(*_t(spark, folder, "shop_orders"))


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_states(*_t(spark, folder, "shop_orders", "customers", "order_items"))


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_time_by_state(*_t(spark, folder, "shop_orders", "customers"))


def payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_methods(*_t(spark, folder, "payments"))


def payment_installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.payment_installment_mix(*_t(spark, folder, "payments"))


def delay_vs_review(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delay_vs_review(*_t(spark, folder, "shop_orders", "reviews"))


def state_delay_vs_review(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_delay_vs_review(*_t(spark, folder, "shop_orders", "customers", "reviews"))


def late_delivery_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.late_delivery_share(*_t(spark, folder, "shop_orders", "reviews"))


def top_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_sellers(*_t(spark, folder, "shop_orders", "order_items", "sellers", "reviews"))


def seller_delivery_review(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.seller_delivery_review(*_t(spark, folder, "shop_orders", "order_items", "sellers", "reviews"))


def monthly_seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_seller_revenue(*_t(spark, folder, "shop_orders", "order_items"))


def freight_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.freight_by_state(*_t(spark, folder, "shop_orders", "order_items", "customers"))


def review_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.review_score_distribution(*_t(spark, folder, "reviews"))


def state_flow_delays(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.state_flow_delays(*_t(spark, folder, "shop_orders", "order_items", "sellers", "customers"))


def review_answer_days(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.review_answer_days(*_t(spark, folder, "reviews"))


def customer_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.customer_centroids(*_t(spark, folder, "customers", "geolocation"))


def seller_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return geo.seller_centroids(*_t(spark, folder, "sellers", "geolocation"))


def delivered_item_facts_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered item facts, lazily (see ``runs.delivered_item_facts``)."""
    return _facts(
        *_t(
            spark,
            folder,
            "shop_orders",
            "order_items",
            "customers",
            "products",
            "category_translation",
            "sellers",
            "reviews",
        )
    )


# ---------------------------------------------------------------- RFM


def _rfm_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    return _t(spark, folder, "shop_orders", "customers", "order_items")


def rfm_base(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_base(*_rfm_inputs(spark, folder))


def _materialized_recency(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_recency(rfm.materialize(rfm.rfm_base(*_rfm_inputs(spark, folder))))


def rfm_recency(spark: SparkSession, folder: str) -> DataFrame:
    return _materialized_recency(spark, folder)


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_scores(_materialized_recency(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.customer_segments(*_rfm_inputs(spark, folder))


def rfm_summary(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The segment summary, written as CSV with ``segment`` as a column under
    ``root`` and returned as stored. It has at most six rows, so it is written
    as one file, which keeps its order."""
    path = f"{root or job_dir(spark, 'rfm_summary', folder)}/rfm_summary"
    write_csv(rfm.rfm_summary(rfm_segments(spark, folder)).coalesce(1), path)
    return read_csv_table(spark, path, RFM_SUMMARY_SCHEMA)


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.repeat_customer_rate(rfm_base(spark, folder))


def rfm_score_grid(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.rfm_score_grid(rfm_scores(spark, folder))


def approx_rfm_score_cuts(spark: SparkSession, folder: str) -> DataFrame:
    return rfm.approx_rfm_score_cuts(_materialized_recency(spark, folder))


# ---------------------------------------------------------------- chart datasets


def report_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_monthly_revenue(*_t(spark, folder, "shop_orders", "order_items"))


def report_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_top_categories(
        *_t(spark, folder, "shop_orders", "order_items", "products", "category_translation")
    )


def report_top_states(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_top_states(*_t(spark, folder, "shop_orders", "customers", "order_items"))


def report_delay_vs_review(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_delay_vs_review(*_t(spark, folder, "shop_orders", "reviews"))


def report_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_rfm_segments(rfm.rfm_summary(rfm_segments(spark, folder)))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return insights.payment_reconciliation(*_t(spark, folder, "shop_orders", "order_items", "payments"))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return insights.sales_cube(*_t(spark, folder, "shop_orders", "order_items", "customers", "products", "category_translation"))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return insights.seller_scorecard(*_t(spark, folder, "shop_orders", "order_items", "customers", "sellers", "reviews"))


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_geography(*_t(spark, folder, "shop_orders", "order_items", "customers", "geolocation"))


def category_delay_vs_review(spark: SparkSession, folder: str) -> DataFrame:
    return insights.category_delay_vs_review(*_t(spark, folder, "shop_orders", "order_items", "products", "category_translation", "reviews"))


def repeat_order_timing(spark: SparkSession, folder: str) -> DataFrame:
    return insights.repeat_order_timing(*_t(spark, folder, "shop_orders", "order_items", "customers"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return insights.bought_together(*_t(spark, folder, "shop_orders", "order_items"))


def review_word_scores(spark: SparkSession, folder: str) -> DataFrame:
    return insights.review_word_scores(*_t(spark, folder, "reviews"))


def shipping_distance_profile(spark: SparkSession, folder: str) -> DataFrame:
    return shipping.shipping_distance_profile(*_t(spark, folder, "shop_orders", "order_items", "customers", "sellers", "geolocation"))
