"""Datasets behind the charts: unrounded values, rounded only when printed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.sqltext import DELIVERED_ITEMS_CTE, LATEST_REVIEWS_CTE, REVIEWED_DELAYS_CTE
from mercato.functions.timefn import month_key, timestamp_literal
from mercato.operators.facts import DELIVERED, delivered_orders
from mercato.operators.metrics import CATEGORY_REVENUE_CTE, TOP_N, category_revenue, delay_review_buckets, state_revenue, top_by_revenue
from mercato.schemas import MONEY_SUM

FIRST_MONTH = "2017-01"
LAST_MONTH = "2018-08"


def _month_start(month: str) -> str:
    year, mon = (int(p) for p in month.split("-"))
    return f"{year:04d}-{mon:02d}-01 00:00:00"


def _next_month_start(month: str) -> str:
    year, mon = (int(p) for p in month.split("-"))
    return _month_start(f"{year + mon // 12}-{mon % 12 + 1}")


def report_monthly_revenue(
    orders: DataFrame, items: DataFrame, start: str = FIRST_MONTH, end: str = LAST_MONTH, status: str = DELIVERED
) -> DataFrame:
    """Revenue per purchase month from ``start`` to ``end`` inclusive.

    The range is a half-open bound on the purchase timestamp itself, so it
    reaches the Parquet scan before the join.
    """
    ts = F.col("order_purchase_timestamp")
    in_range = (ts >= timestamp_literal(_month_start(start))) & (ts < timestamp_literal(_next_month_start(end)))
    base = delivered_orders(orders, status).filter(in_range).select("order_id", "order_purchase_timestamp")
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("revenue"))
    return (
        base.join(per_order, "order_id")
        .groupBy(month_key(ts).alias("month"))
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy("month")
    )


def report_top_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, n: int = TOP_N, status: str = DELIVERED
) -> DataFrame:
    """Top categories with revenue and unrounded share of all revenue."""
    top = top_by_revenue(category_revenue(orders, items, products, translation, status), "category", n)
    share = F.col("revenue").cast("double") * 100.0 / F.col("total").cast("double")
    return top.select("category", "revenue", share.alias("share_pct")).orderBy(F.col("revenue").desc(), "category")


def report_top_states(orders: DataFrame, customers: DataFrame, items: DataFrame, n: int = TOP_N, status: str = DELIVERED) -> DataFrame:
    """Top customer states with unrounded revenue."""
    top = top_by_revenue(state_revenue(orders, customers, items, status), "customer_state", n)
    return top.select(F.col("customer_state").alias("state"), "revenue").orderBy(F.col("revenue").desc(), "state")


def report_delay_vs_review(orders: DataFrame, reviews: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders and unrounded mean review score per delay bucket."""
    return delay_review_buckets(orders, reviews, status).select(
        "delivery_bucket", "orders", (F.col("_score") / F.col("_scored")).cast("double").alias("avg_review_score")
    ).orderBy("delivery_bucket")


def report_rfm_segments(summary: DataFrame) -> DataFrame:
    """Segment sizes and revenue as rounded in the summary, in its order."""
    return summary.select("segment", "customers", "total_revenue")


# ---------------------------------------------------------------- the same results as SQL (DuckDB)


REPORT_MONTHLY_REVENUE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items
WHERE strftime(order_purchase_timestamp, '%Y-%m') BETWEEN '{FIRST_MONTH}' AND '{LAST_MONTH}'
GROUP BY 1 ORDER BY 1
"""

REPORT_TOP_CATEGORIES_SQL = f"""
WITH {CATEGORY_REVENUE_CTE}
SELECT category, CAST(revenue AS DECIMAL(28,2)) AS revenue, 100.0 * revenue::DOUBLE / total::DOUBLE AS share_pct
FROM ranked ORDER BY revenue DESC, category LIMIT 10
"""

REPORT_TOP_STATES_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT c.customer_state AS state, CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id
GROUP BY c.customer_state ORDER BY SUM(d.price) DESC, state LIMIT 10
"""

REPORT_DELAY_VS_REVIEW_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{REVIEWED_DELAYS_CTE}
SELECT delivery_bucket, CAST(COUNT(*) AS BIGINT) AS orders, AVG(review_score)::DOUBLE AS avg_review_score
FROM reviewed_delays GROUP BY delivery_bucket ORDER BY delivery_bucket
"""
