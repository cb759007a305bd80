"""Revenue, payment, delivery and review metrics over delivered orders.

Each metric has one unrounded core that the rounded business view and the
chart dataset share. Items are rolled up per order, or per (key, order),
before any join with a dimension table, so a seller or product holding a
large share of the rows reaches the shuffle already combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.rounding import ratio_half_up, to_cents
from mercato.functions.sqltext import (
    DELAY,
    DELIVERED_ITEMS_CTE,
    DELIVERY,
    LATEST_REVIEWS_CTE,
    PRODUCT_CATEGORY_CTE,
    REVIEWED_DELAYS_CTE,
    sql_cents,
    sql_floor_days,
    sql_half_up,
)
from mercato.functions.timefn import floor_days, month_key
from mercato.operators.cleaning import latest_review_scores, product_categories, review_rank
from mercato.operators.facts import DELIVERED, delivered_items, delivered_orders, order_delay, order_revenue
from mercato.schemas import MONEY_SUM

TOP_N = 10
ON_TIME_MAX_DAYS = 0
SHORT_DELAY_MAX_DAYS = 7

def _money(c: Column) -> Column:
    return c.cast(MONEY_SUM)


def bucket_labels(on_time_max: int = ON_TIME_MAX_DAYS, short_max: int = SHORT_DELAY_MAX_DAYS) -> tuple[str, str, str]:
    """Labels of the three delay buckets, numbered so they sort in order:
    '1. On time / early', '2. Late 1-7 days', '3. Late 8+ days' by default."""
    first = "1. On time / early" if on_time_max == 0 else f"1. Up to {on_time_max} days late"
    return first, f"2. Late {on_time_max + 1}-{short_max} days", f"3. Late {short_max + 1}+ days"


ON_TIME_LABEL, SHORT_DELAY_LABEL, LONG_DELAY_LABEL = bucket_labels()


def delay_bucket(delay_days: Column, on_time_max: int = ON_TIME_MAX_DAYS, short_max: int = SHORT_DELAY_MAX_DAYS) -> Column:
    """Bucket label of a delay in whole days; null stays null."""
    on_time, short, long = bucket_labels(on_time_max, short_max)
    return (
        F.when(delay_days <= on_time_max, F.lit(on_time))
        .when(delay_days <= short_max, F.lit(short))
        .when(delay_days.isNotNull(), F.lit(long))
    )


# ---------------------------------------------------------------- headline totals


def overall_kpis(orders: DataFrame, items: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders, unique persons, revenue (freight excluded) and average
    order value; one row."""
    people = customers.select("customer_id", "customer_unique_id")
    base = order_revenue(orders, items, status).join(people, "customer_id")
    totals = base.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        _money(F.sum("revenue")).alias("revenue"),
    )
    return totals.select(
        "total_orders",
        "unique_customers",
        "revenue",
        ratio_half_up(to_cents(F.col("revenue")), F.col("total_orders") * 100, 2).alias("avg_order_value"),
    )


def approx_overall_kpis(
    orders: DataFrame, items: DataFrame, customers: DataFrame, rsd: float = 0.01, status: str = DELIVERED
) -> DataFrame:
    """``overall_kpis`` with HyperLogLog distinct counts (relative standard
    deviation ``rsd``); revenue stays exact. One aggregation stage, no
    distinct-key shuffle."""
    people = customers.select("customer_id", "customer_unique_id")
    base = delivered_items(orders, items, status).join(people, "customer_id")
    totals = base.agg(
        F.approx_count_distinct("order_id", rsd).alias("total_orders"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("unique_customers"),
        _money(F.sum("price")).alias("revenue"),
    )
    return totals.select(
        "total_orders",
        "unique_customers",
        "revenue",
        ratio_half_up(to_cents(F.col("revenue")), F.col("total_orders") * 100, 2).alias("avg_order_value"),
    )


# ---------------------------------------------------------------- months


def monthly_revenue(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Unrounded revenue and order count per purchase month."""
    per_order = order_revenue(orders, items, status)
    return per_order.groupBy(month_key(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue")
    )


def monthly_revenue_growth(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Revenue per month and percent change from the previous month present.

    The window runs over one row per month, a few hundred rows at most.
    """
    months = monthly_revenue(orders, items, status)
    prev = F.lag("revenue").over(Window.orderBy("month"))
    growth = ratio_half_up(to_cents(F.col("revenue") - prev) * 100, to_cents(prev), 1)
    return months.select("month", "revenue", growth.alias("mom_growth_pct")).orderBy("month")


def monthly_state_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered revenue and orders per purchase month and customer state."""
    people = customers.select("customer_id", "customer_state")
    base = order_revenue(orders, items, status).join(people, "customer_id")
    return (
        base.groupBy(month_key(F.col("order_purchase_timestamp")).alias("month"), "customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue"))
        .orderBy("month", "customer_state")
    )


def monthly_category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Delivered revenue and orders per purchase month and English category.
    An order spanning two categories counts in both."""
    base = delivered_items(orders, items, status).join(product_categories(products, translation), "product_id")
    month = month_key(F.col("order_purchase_timestamp")).alias("month")
    per_order = base.groupBy(month, "category", "order_id").agg(F.sum("price").alias("revenue"))
    return (
        per_order.groupBy("month", "category")
        .agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue"))
        .orderBy("month", "category")
    )


def monthly_late_share(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered orders with a known delay, and the late share, per purchase month."""
    base = order_delay(delivered_orders(orders, status)).filter(F.col("delay_days").isNotNull())
    per_month = base.groupBy(month_key(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("delay_days") >= 1).alias("late_orders")
    )
    return per_month.select(
        "month", "orders", "late_orders", ratio_half_up(F.col("late_orders") * 100, F.col("orders"), 1).alias("late_pct")
    ).orderBy("month")


# ---------------------------------------------------------------- categories


def category_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Unrounded orders and revenue per English category, with ``total``, the
    revenue of all categories. The total is a window over one row per
    category."""
    base = delivered_items(orders, items, status).join(product_categories(products, translation), "product_id")
    per_order = base.groupBy("category", "order_id").agg(F.sum("price").alias("revenue"))
    per_category = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue")
    )
    return per_category.withColumn("total", _money(F.sum("revenue").over(Window.partitionBy())))


def top_by_revenue(df: DataFrame, key: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` rows with the highest unrounded revenue; ties by ``key``."""
    return df.orderBy(F.col("revenue").desc_nulls_last(), F.col(key).asc_nulls_last()).limit(n)


def _share_pct(part: Column, whole: Column) -> Column:
    return ratio_half_up(to_cents(part) * 100, to_cents(whole), 1)


def top_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, n: int = TOP_N, status: str = DELIVERED
) -> DataFrame:
    """Top categories by revenue with order count and share of all revenue."""
    top = top_by_revenue(category_revenue(orders, items, products, translation, status), "category", n)
    return top.select(
        "category", "orders", "revenue", _share_pct(F.col("revenue"), F.col("total")).alias("revenue_share_pct")
    ).orderBy(F.col("revenue").desc(), "category")


def approx_category_orders(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    n: int = TOP_N,
    rsd: float = 0.01,
    status: str = DELIVERED,
) -> DataFrame:
    """``top_categories`` with HyperLogLog order counts; revenue, share and
    ranking stay exact. Saves the per-(category, order) shuffle."""
    base = delivered_items(orders, items, status).join(product_categories(products, translation), "product_id")
    per_category = base.groupBy("category").agg(
        F.approx_count_distinct("order_id", rsd).alias("orders"), _money(F.sum("price")).alias("revenue")
    )
    ranked = per_category.withColumn("total", _money(F.sum("revenue").over(Window.partitionBy())))
    top = top_by_revenue(ranked, "category", n)
    return top.select(
        "category", "orders", "revenue", _share_pct(F.col("revenue"), F.col("total")).alias("revenue_share_pct")
    ).orderBy(F.col("revenue").desc(), "category")


def category_concentration(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, n: int = TOP_N, status: str = DELIVERED
) -> DataFrame:
    """Revenue per order of each top category, and the top categories'
    combined share of all revenue (equal on every row)."""
    top = top_by_revenue(category_revenue(orders, items, products, translation, status), "category", n)
    top_revenue = F.sum("revenue").over(Window.partitionBy())
    return top.select(
        "category",
        ratio_half_up(to_cents(F.col("revenue")), F.col("orders") * 100, 2).alias("revenue_per_order"),
        _share_pct(top_revenue, F.col("total")).alias("top_share_pct"),
        "revenue",
    ).orderBy(F.col("revenue").desc(), "category").drop("revenue")


def category_review_scores(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
) -> DataFrame:
    """Average latest-review score per English category over delivered item
    rows (an order with two items weighs twice), with order and item counts."""
    base = (
        delivered_items(orders, items, status)
        .join(latest_review_scores(reviews), "order_id")
        .join(product_categories(products, translation), "product_id")
    )
    per_order = base.groupBy("category", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("review_score").alias("score_sum")
    )
    per_category = per_order.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"), F.sum("score_sum").alias("score_sum")
    )
    return per_category.select(
        "category", "orders", "items", ratio_half_up(F.col("score_sum"), F.col("items"), 2).alias("avg_review")
    ).orderBy("category")


# ---------------------------------------------------------------- states


def state_revenue(orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Unrounded orders and revenue per customer state."""
    people = customers.select("customer_id", "customer_state")
    base = order_revenue(orders, items, status).join(people, "customer_id")
    return base.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue")
    )


def top_states(orders: DataFrame, customers: DataFrame, items: DataFrame, n: int = TOP_N, status: str = DELIVERED) -> DataFrame:
    """Top customer states by delivered revenue, with order counts."""
    top = top_by_revenue(state_revenue(orders, customers, items, status), "customer_state", n)
    return top.select("customer_state", "orders", "revenue").orderBy(F.col("revenue").desc(), "customer_state")


def delivery_time_by_state(orders: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Average delivery days and delay days per customer state, over delivered
    orders with a known delivery time."""
    base = order_delay(delivered_orders(orders, status)).filter(F.col("delivery_days").isNotNull())
    people = customers.select("customer_id", "customer_state")
    per_state = (
        base.join(people, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("delivery_days").alias("_delivery"),
            F.sum("delay_days").alias("_delay"),
            F.count("delay_days").alias("_delayed"),
        )
    )
    return per_state.select(
        "customer_state",
        "orders",
        ratio_half_up(F.col("_delivery"), F.col("orders"), 2).alias("avg_delivery_days"),
        ratio_half_up(F.col("_delay"), F.col("_delayed"), 2).alias("avg_delay_days"),
    ).orderBy("customer_state")


# ---------------------------------------------------------------- payments


def payment_methods(payments: DataFrame) -> DataFrame:
    """Per payment type over all payments: distinct orders, total value and
    mean installments. An order paid two ways counts under both."""
    per_type = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        _money(F.sum("payment_value")).alias("total_value"),
        F.sum("payment_installments").alias("_inst"),
        F.count("payment_installments").alias("_rows"),
    )
    return per_type.select(
        "payment_type", "orders", "total_value", ratio_half_up(F.col("_inst"), F.col("_rows"), 1).alias("avg_installments")
    ).orderBy(F.col("orders").desc(), "payment_type")


def payment_installment_mix(payments: DataFrame) -> DataFrame:
    """Payment rows, distinct orders and value per payment type and
    installment count."""
    return (
        payments.groupBy("payment_type", "payment_installments")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            _money(F.sum("payment_value")).alias("total_value"),
        )
        .orderBy("payment_type", "payment_installments")
    )


# ---------------------------------------------------------------- delay and reviews


def reviewed_delays(
    orders: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
    on_time_max: int = ON_TIME_MAX_DAYS,
    short_max: int = SHORT_DELAY_MAX_DAYS,
) -> DataFrame:
    """Delivered orders with a known delay joined to their latest review:
    ``order_id``, ``customer_id``, purchase time, ``delay_days``,
    ``review_score`` and ``delivery_bucket``."""
    base = order_delay(delivered_orders(orders, status)).filter(F.col("delay_days").isNotNull())
    joined = base.join(latest_review_scores(reviews), "order_id")
    return joined.withColumn("delivery_bucket", delay_bucket(F.col("delay_days"), on_time_max, short_max))


def delay_review_buckets(
    orders: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
    on_time_max: int = ON_TIME_MAX_DAYS,
    short_max: int = SHORT_DELAY_MAX_DAYS,
) -> DataFrame:
    """Unrounded core: rows, score sum and score count per delay bucket."""
    return reviewed_delays(orders, reviews, status, on_time_max, short_max).groupBy("delivery_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("review_score").alias("_score"),
        F.count("review_score").alias("_scored"),
    )


def delay_vs_review(
    orders: DataFrame,
    reviews: DataFrame,
    status: str = DELIVERED,
    on_time_max: int = ON_TIME_MAX_DAYS,
    short_max: int = SHORT_DELAY_MAX_DAYS,
) -> DataFrame:
    """Orders and mean review score (2 places) per delivery-delay bucket."""
    return delay_review_buckets(orders, reviews, status, on_time_max, short_max).select(
        "delivery_bucket", "orders", ratio_half_up(F.col("_score"), F.col("_scored"), 2).alias("avg_review_score")
    ).orderBy("delivery_bucket")


def state_delay_vs_review(orders: DataFrame, customers: DataFrame, reviews: DataFrame, status: str = DELIVERED) -> DataFrame:
    """The delay buckets per customer state."""
    people = customers.select("customer_id", "customer_state")
    per_cell = (
        reviewed_delays(orders, reviews, status)
        .join(people, "customer_id")
        .groupBy("customer_state", "delivery_bucket")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("review_score").alias("_score"),
            F.count("review_score").alias("_scored"),
        )
    )
    return per_cell.select(
        "customer_state",
        "delivery_bucket",
        "orders",
        ratio_half_up(F.col("_score"), F.col("_scored"), 2).alias("avg_review_score"),
    ).orderBy("customer_state", "delivery_bucket")


def late_delivery_share(orders: DataFrame, reviews: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Of reviewed delivered orders with a known delay, how many were late."""
    totals = reviewed_delays(orders, reviews, status).agg(
        F.count_if(F.col("delay_days") >= 1).alias("late_orders"), F.count(F.lit(1)).alias("orders")
    )
    return totals.select(
        "late_orders", "orders", ratio_half_up(F.col("late_orders") * 100, F.col("orders"), 1).alias("late_pct")
    )


# ---------------------------------------------------------------- sellers


def top_sellers(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame, n: int = TOP_N, status: str = DELIVERED
) -> DataFrame:
    """Top sellers by delivered revenue with state, orders and the latest
    review score averaged over item rows (null without reviews).

    Items, orders and reviews share the ``order_id`` partitioning; the
    per-seller aggregate combines map-side before the seller table joins.
    """
    base = delivered_items(orders, items, status).join(latest_review_scores(reviews), "order_id", "left")
    per_pair = base.groupBy("seller_id", "order_id").agg(
        F.sum("price").alias("revenue"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("scored_items"),
    )
    per_seller = per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        _money(F.sum("revenue")).alias("revenue"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("scored_items").alias("scored_items"),
    )
    ranked = per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id")
    top = top_by_revenue(ranked, "seller_id", n)
    return top.select(
        "seller_id",
        "seller_state",
        "orders",
        "revenue",
        ratio_half_up(F.col("score_sum"), F.col("scored_items"), 2).alias("avg_review"),
    ).orderBy(F.col("revenue").desc(), "seller_id")


def seller_delivery_review(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, reviews: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per known seller: delivered orders with a known delay, late orders, late
    share and the mean latest-review score over its distinct orders."""
    delay = floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    base = delivered_items(orders, items, status).select("order_id", "seller_id", delay.alias("delay_days"))
    base = base.filter(F.col("delay_days").isNotNull()).join(latest_review_scores(reviews), "order_id", "left")
    per_pair = base.groupBy("seller_id", "order_id").agg(
        F.max((F.col("delay_days") >= 1).cast("int")).alias("late"), F.max("review_score").alias("review_score")
    )
    per_seller = per_pair.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("late").cast("bigint").alias("late_orders"),
        F.sum("review_score").alias("_score"),
        F.count("review_score").alias("_scored"),
    )
    return per_seller.join(sellers.select("seller_id"), "seller_id").select(
        "seller_id",
        "orders",
        "late_orders",
        ratio_half_up(F.col("late_orders") * 100, F.col("orders"), 1).alias("late_pct"),
        ratio_half_up(F.col("_score"), F.col("_scored"), 2).alias("avg_review"),
    ).orderBy("seller_id")




# ---------------------------------------------------------------- further breakdowns


def monthly_seller_revenue(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Delivered revenue and orders per purchase month and seller, for seller
    trend charts. Combines map-side, so a seller holding a large share of the
    items reaches the shuffle as one row per map task and month."""
    base = delivered_items(orders, items, status)
    month = month_key(F.col("order_purchase_timestamp")).alias("month")
    per_order = base.groupBy(month, "seller_id", "order_id").agg(F.sum("price").alias("revenue"))
    return (
        per_order.groupBy("month", "seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("revenue")).alias("revenue"))
        .orderBy("month", "seller_id")
    )


def freight_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per customer state over delivered items: orders, revenue (prices),
    freight, and freight as a percent of revenue (1 place, halves away from
    zero) - what shipping adds to the basket where customers live."""
    people = customers.select("customer_id", "customer_state")
    per_order = items.groupBy("order_id").agg(F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    base = (
        delivered_orders(orders, status)
        .select("order_id", "customer_id")
        .join(per_order, "order_id")
        .join(people, "customer_id")
    )
    per_state = base.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        _money(F.sum("revenue")).alias("revenue"),
        _money(F.sum("freight")).alias("freight"),
    )
    return per_state.select(
        "customer_state",
        "orders",
        "revenue",
        "freight",
        ratio_half_up(to_cents(F.col("freight")) * 100, to_cents(F.col("revenue")), 1).alias("freight_pct"),
    ).orderBy("customer_state")


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Latest reviews per score, and each score's percent of all latest
    reviews (1 place, halves away from zero). The share is a window over at
    most five rows."""
    per_score = latest_review_scores(reviews).groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return per_score.select(
        "review_score", "reviews", ratio_half_up(F.col("reviews") * 100, total, 1).alias("share_pct")
    ).orderBy("review_score")


def state_flow_delays(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Per route from seller state to customer state: delivered orders with a
    known delay, their mean delay in days (2 places) and late share (1 place).
    An order shipped from two states counts on both routes.

    Items shrink to distinct (order, seller) pairs before the seller join, so
    a seller with many items joins once per order."""
    delay = floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    base = (
        delivered_orders(orders, status)
        .select("order_id", "customer_id", delay.alias("delay_days"))
        .filter(F.col("delay_days").isNotNull())
    )
    pairs = items.select("order_id", "seller_id").distinct()
    routes = (
        pairs.join(sellers.select("seller_id", "seller_state"), "seller_id")
        .select("order_id", "seller_state")
        .distinct()
        .join(base, "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    per_route = routes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("delay_days").alias("_delay"),
        F.count_if(F.col("delay_days") >= 1).alias("_late"),
    )
    return per_route.select(
        "seller_state",
        "customer_state",
        "orders",
        ratio_half_up(F.col("_delay"), F.col("orders"), 2).alias("avg_delay_days"),
        ratio_half_up(F.col("_late") * 100, F.col("orders"), 1).alias("late_pct"),
    ).orderBy("seller_state", "customer_state")


def review_answer_days(reviews: DataFrame) -> DataFrame:
    """Per review score over the latest review of each order that was
    answered: reviews and the mean floored days from creation to answer
    (2 places)."""
    latest = reviews.groupBy("order_id").agg(F.max(review_rank()).alias("_latest"))
    answered = latest.select(
        F.col("_latest.review_score").alias("review_score"),
        floor_days(F.col("_latest.review_answer_timestamp"), F.col("_latest.review_creation_date")).alias("days"),
    ).filter(F.col("days").isNotNull())
    per_score = answered.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.sum("days").alias("_days"))
    return per_score.select(
        "review_score", "reviews", ratio_half_up(F.col("_days"), F.col("reviews"), 2).alias("avg_answer_days")
    ).orderBy("review_score")

# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Each constant states a metric directly over the raw tables, in the plain
# join-then-aggregate form; the tests compare the operators above with it.


OVERALL_KPIS_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS total_orders,
       CAST(COUNT(DISTINCT c.customer_unique_id) AS BIGINT) AS unique_customers,
       CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue,
       {sql_half_up(sql_cents('SUM(d.price)'), 'COUNT(DISTINCT d.order_id) * 100', 2)} AS avg_order_value
FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id
"""

MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH {DELIVERED_ITEMS_CTE},
months AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, SUM(price) AS revenue
  FROM delivered_items GROUP BY 1),
growth AS (
  SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev FROM months)
SELECT month, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       {sql_half_up(sql_cents('(revenue - prev) * 100'), sql_cents('prev'), 1)} AS mom_growth_pct
FROM growth ORDER BY month
"""

CATEGORY_REVENUE_CTE = f"""{PRODUCT_CATEGORY_CTE},
{DELIVERED_ITEMS_CTE},
per_category AS (
  SELECT pc.category, COUNT(DISTINCT d.order_id) AS orders, SUM(d.price) AS revenue
  FROM delivered_items d JOIN product_category pc ON pc.product_id = d.product_id
  GROUP BY pc.category),
ranked AS (
  SELECT *, SUM(revenue) OVER () AS total FROM per_category)"""

TOP_CATEGORIES_SQL = f"""
WITH {CATEGORY_REVENUE_CTE}
SELECT category, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       {sql_half_up(sql_cents('revenue * 100'), sql_cents('total'), 1)} AS revenue_share_pct
FROM ranked ORDER BY revenue DESC, category LIMIT 10
"""

CATEGORY_CONCENTRATION_SQL = f"""
WITH {CATEGORY_REVENUE_CTE},
top AS (SELECT * FROM ranked ORDER BY revenue DESC, category LIMIT 10)
SELECT category,
       {sql_half_up(sql_cents('revenue'), 'orders * 100', 2)} AS revenue_per_order,
       {sql_half_up(sql_cents('SUM(revenue) OVER () * 100'), sql_cents('total'), 1)} AS top_share_pct
FROM top ORDER BY revenue DESC, category
"""

TOP_STATES_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT c.customer_state, CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id
GROUP BY c.customer_state ORDER BY SUM(d.price) DESC, c.customer_state LIMIT 10
"""

PAYMENT_METHODS_SQL = f"""
SELECT payment_type, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(28,2)) AS total_value,
       {sql_half_up('SUM(payment_installments)', 'COUNT(payment_installments)', 1)} AS avg_installments
FROM payments GROUP BY payment_type ORDER BY orders DESC, payment_type
"""

PAYMENT_INSTALLMENT_MIX_SQL = """
SELECT payment_type, payment_installments, CAST(COUNT(*) AS BIGINT) AS payments,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(28,2)) AS total_value
FROM payments GROUP BY payment_type, payment_installments ORDER BY payment_type, payment_installments
"""

DELAY_VS_REVIEW_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{REVIEWED_DELAYS_CTE}
SELECT delivery_bucket, CAST(COUNT(*) AS BIGINT) AS orders,
       {sql_half_up('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review_score
FROM reviewed_delays GROUP BY delivery_bucket ORDER BY delivery_bucket
"""

STATE_DELAY_VS_REVIEW_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{REVIEWED_DELAYS_CTE}
SELECT c.customer_state, delivery_bucket, CAST(COUNT(*) AS BIGINT) AS orders,
       {sql_half_up('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review_score
FROM reviewed_delays r JOIN customers c ON c.customer_id = r.customer_id
GROUP BY c.customer_state, delivery_bucket ORDER BY 1, 2
"""

LATE_DELIVERY_SHARE_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{REVIEWED_DELAYS_CTE}
SELECT CAST(COUNT(*) FILTER (WHERE delay_days >= 1) AS BIGINT) AS late_orders,
       CAST(COUNT(*) AS BIGINT) AS orders,
       {sql_half_up('COUNT(*) FILTER (WHERE delay_days >= 1) * 100', 'COUNT(*)', 1)} AS late_pct
FROM reviewed_delays
"""

MONTHLY_LATE_SHARE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE {DELAY} >= 1) AS BIGINT) AS late_orders,
       {sql_half_up(f'COUNT(*) FILTER (WHERE {DELAY} >= 1) * 100', 'COUNT(*)', 1)} AS late_pct
FROM shop_orders WHERE order_status = 'delivered' AND {DELAY} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

TOP_SELLERS_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{DELIVERED_ITEMS_CTE}
SELECT d.seller_id, s.seller_state, CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue,
       {sql_half_up('SUM(r.review_score)', 'COUNT(r.review_score)', 2)} AS avg_review
FROM delivered_items d JOIN sellers s ON s.seller_id = d.seller_id
LEFT JOIN latest_reviews r ON r.order_id = d.order_id
GROUP BY d.seller_id, s.seller_state ORDER BY SUM(d.price) DESC, d.seller_id LIMIT 10
"""

SELLER_DELIVERY_REVIEW_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{DELIVERED_ITEMS_CTE},
pairs AS (
  SELECT DISTINCT d.seller_id, d.order_id, {DELAY} AS delay_days, r.review_score
  FROM delivered_items d LEFT JOIN latest_reviews r ON r.order_id = d.order_id
  WHERE {DELAY} IS NOT NULL)
SELECT seller_id, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COUNT(*) FILTER (WHERE delay_days >= 1) AS BIGINT) AS late_orders,
       {sql_half_up('COUNT(*) FILTER (WHERE delay_days >= 1) * 100', 'COUNT(*)', 1)} AS late_pct,
       {sql_half_up('SUM(review_score)', 'COUNT(review_score)', 2)} AS avg_review
FROM pairs JOIN sellers USING (seller_id) GROUP BY seller_id ORDER BY seller_id
"""

DELIVERY_TIME_BY_STATE_SQL = f"""
SELECT c.customer_state, CAST(COUNT(*) AS BIGINT) AS orders,
       {sql_half_up(f'SUM({DELIVERY})', 'COUNT(*)', 2)} AS avg_delivery_days,
       {sql_half_up(f'SUM({DELAY})', f'COUNT({DELAY})', 2)} AS avg_delay_days
FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND {DELIVERY} IS NOT NULL
GROUP BY c.customer_state ORDER BY c.customer_state
"""

MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH {PRODUCT_CATEGORY_CTE},
{DELIVERED_ITEMS_CTE}
SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, pc.category,
       CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders, CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items d JOIN product_category pc ON pc.product_id = d.product_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_STATE_REVENUE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, c.customer_state,
       CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders, CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id
GROUP BY 1, 2 ORDER BY 1, 2
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
{PRODUCT_CATEGORY_CTE},
{DELIVERED_ITEMS_CTE}
SELECT pc.category, CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS items,
       {sql_half_up('SUM(r.review_score)', 'COUNT(r.review_score)', 2)} AS avg_review
FROM delivered_items d JOIN product_category pc ON pc.product_id = d.product_id
JOIN latest_reviews r ON r.order_id = d.order_id
GROUP BY pc.category ORDER BY pc.category
"""

MONTHLY_SELLER_REVENUE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, seller_id,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue
FROM delivered_items GROUP BY 1, 2 ORDER BY 1, 2
"""

FREIGHT_BY_STATE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}
SELECT c.customer_state, CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(SUM(d.price) AS DECIMAL(28,2)) AS revenue, CAST(SUM(d.freight_value) AS DECIMAL(28,2)) AS freight,
       {sql_half_up(sql_cents('SUM(d.freight_value) * 100'), sql_cents('SUM(d.price)'), 1)} AS freight_pct
FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id
GROUP BY c.customer_state ORDER BY c.customer_state
"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH {LATEST_REVIEWS_CTE}
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS reviews,
       {sql_half_up('COUNT(*) * 100', 'SUM(COUNT(*)) OVER ()', 1)} AS share_pct
FROM latest_reviews GROUP BY review_score ORDER BY review_score
"""

STATE_FLOW_DELAYS_SQL = f"""
WITH routes AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, {DELAY} AS delay_days
  FROM shop_orders o
  JOIN order_items i ON i.order_id = o.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND {DELAY} IS NOT NULL)
SELECT seller_state, customer_state, CAST(COUNT(*) AS BIGINT) AS orders,
       {sql_half_up('SUM(delay_days)', 'COUNT(*)', 2)} AS avg_delay_days,
       {sql_half_up('COUNT(*) FILTER (WHERE delay_days >= 1) * 100', 'COUNT(*)', 1)} AS late_pct
FROM routes GROUP BY 1, 2 ORDER BY 1, 2
"""

REVIEW_ANSWER_DAYS_SQL = f"""
WITH {LATEST_REVIEWS_CTE},
answered AS (
  SELECT review_score, {sql_floor_days('review_answer_timestamp', 'review_creation_date')} AS days
  FROM latest_reviews WHERE review_answer_timestamp IS NOT NULL)
SELECT review_score, CAST(COUNT(*) AS BIGINT) AS reviews,
       {sql_half_up('SUM(days)', 'COUNT(*)', 2)} AS avg_answer_days
FROM answered GROUP BY review_score ORDER BY review_score
"""
