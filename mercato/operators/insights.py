"""Questions beyond the standard reports: payments that don't add up, sales
subtotals, seller scorecards, sales by area, reordering and reviews' words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.rounding import ratio_half_up
from mercato.functions.sqltext import (
    DELAY, DELIVERED_ITEMS_CTE, LATEST_REVIEWS_CTE, PRODUCT_CATEGORY_CTE, REVIEWED_DELAYS_CTE, sql_floor_days, sql_half_up,
)
from mercato.functions.timefn import SECONDS_PER_DAY, floor_days, month_key
from mercato.operators.cleaning import geolocation_centroids, latest_review_per_order, latest_review_scores, product_categories
from mercato.operators.facts import delivered_items, order_revenue
from mercato.operators.metrics import reviewed_delays
from mercato.schemas import MONEY_SUM

# Words are unbroken runs of letters and combining marks of any script.
WORD_PATTERN = r"[\p{L}\p{M}]+"


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from their items' prices and freight.

    Items and payments are summed per order before they meet, so neither
    multiplies the other. Orders missing from any of the tables count too.
    """
    bought = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    paid = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_payments"), F.sum("payment_value").alias("paid_total"))
    both = orders.select("order_id", "order_status").join(bought, "order_id", "full").join(paid, "order_id", "full")
    money = lambda c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM)
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return both.where(money("items_total") != money("paid_total")).select(
        "order_id",
        "order_status",
        count("n_items"),
        count("n_payments"),
        money("items_total").alias("items_total"),
        money("paid_total").alias("paid_total"),
        (money("paid_total") - money("items_total")).cast(MONEY_SUM).alias("difference"),
    )


def sales_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Delivered orders, customers and revenue by month, state and category,
    with every subtotal; null stands for all values of a dimension.

    Items are rolled up per order and category first, so the eight groupings
    repeat those rows only.
    """
    base = delivered_items(orders, items).join(product_categories(products, translation), "product_id")
    rolled = base.groupBy("order_id", "customer_id", "order_purchase_timestamp", "category").agg(F.sum("price").alias("revenue"))
    named = rolled.join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return named.withColumn("month", month_key(F.col("order_purchase_timestamp"))).cube("month", "customer_state", "category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_unique_id").alias("customers"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
    ).where("orders > 0")


def seller_scorecard(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: delivered orders, revenue, late share, mean review over item
    rows, and the share of buyers who ordered from the seller again.

    Rows are rolled up per order, then per buyer, then per seller, so a large
    seller's rows are spread over its buyers until the last step.
    """
    delay = floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    base = delivered_items(orders, items).join(latest_review_scores(reviews), "order_id", "left")
    per_order = base.groupBy("seller_id", "order_id", "customer_id").agg(
        F.sum("price").alias("revenue"),
        F.max(delay).alias("delay"),
        F.sum("review_score").alias("score"),
        F.count("review_score").alias("scored"),
    )
    named = per_order.join(customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    per_buyer = named.groupBy("seller_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.count_if(F.col("delay") >= 1).alias("late"),
        F.count("delay").alias("timed"),
        F.sum("score").alias("score"),
        F.sum("scored").alias("scored"),
    )
    sums = [F.sum(c).alias(c) for c in ("orders", "revenue", "late", "timed", "score", "scored")]
    per_seller = per_buyer.groupBy("seller_id").agg(
        *sums,
        F.count("customer_unique_id").alias("buyers"),
        F.count_if(F.col("customer_unique_id").isNotNull() & (F.col("orders") >= 2)).alias("repeat"),
    )
    return per_seller.join(sellers.select("seller_id", "seller_state"), "seller_id").select(
        "seller_id",
        "seller_state",
        "orders",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        ratio_half_up(F.col("late") * 100, F.col("timed"), 1).alias("late_pct"),
        ratio_half_up(F.col("score"), F.col("scored"), 2).alias("avg_review"),
        ratio_half_up(F.col("repeat") * 100, F.col("buyers"), 1).alias("repeat_buyer_pct"),
    )


def customer_geography(orders: DataFrame, items: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Delivered revenue per customer zip prefix with the prefix's centroid,
    null where no point is known."""
    prefix = "customer_zip_code_prefix"
    named = order_revenue(orders, items).join(customers.select("customer_id", "customer_unique_id", prefix), "customer_id")
    per_person = named.groupBy(prefix, "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    per_prefix = per_person.groupBy(prefix).agg(
        F.count("customer_unique_id").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")
    )
    points = geolocation_centroids(geolocation).toDF(prefix, "lat", "lng")
    return per_prefix.join(points, prefix, "left").select(prefix, "lat", "lng", "customers", "orders", "revenue")


def category_delay_vs_review(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Mean review score per English category and delay bucket. An order counts
    once in each category found among its items."""
    found = items.select("order_id", "product_id").join(product_categories(products, translation), "product_id")
    joined = reviewed_delays(orders, reviews).join(found.select("order_id", "category").distinct(), "order_id")
    per = joined.groupBy("category", "delivery_bucket").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored")
    )
    return per.select("category", "delivery_bucket", "orders", ratio_half_up(F.col("score"), F.col("scored"), 2).alias("avg_review_score"))


def repeat_order_timing(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """After how many days customers order again.

    Per day on which someone's second order came: how many returned, how many
    could have (seen that long and not back earlier), their ratio, and the
    share expected to have returned by then (a Kaplan-Meier estimate). People
    are followed until a day after the latest delivered purchase.
    """
    at = F.col("order_purchase_timestamp")
    base = order_revenue(orders, items).join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    nth = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy(at))
    first_two = base.select("customer_unique_id", at, nth.alias("nth")).where("nth <= 2")
    people = first_two.groupBy("customer_unique_id").agg(
        F.min(at).alias("first"), F.max(F.when(F.col("nth") == 2, at)).alias("second")
    )
    end = base.agg(F.max(at) + F.make_dt_interval(secs=F.lit(SECONDS_PER_DAY))).scalar()
    # A second order always comes before the end, so everyone leaves on one day.
    gap = floor_days(F.col("second"), F.col("first"))
    left = people.select(F.coalesce(gap, floor_days(end, F.col("first"))).alias("day"), gap.isNotNull().alias("back"))
    per_day = left.groupBy("day").agg(F.count_if("back").alias("returned"), F.count(F.lit(1)).alias("n"))
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = per_day.withColumn("at_risk", F.sum("n").over(later)).where("returned > 0")
    return known.select(
        "day",
        "returned",
        "at_risk",
        (F.lit(100.0) * F.col("returned") / F.col("at_risk")).alias("return_pct"),
        (100 * (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(until))).alias("reordered_pct"),
    )


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products in the same delivered order, with their lift: how much
    more often they meet than if orders picked products independently.

    Only orders of several products are paired, each within itself.
    """
    held = delivered_items(orders, items).select("order_id", "product_id").distinct()
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.countDistinct("order_id")).scalar()
    baskets = held.groupBy("order_id").agg(F.collect_list("product_id").alias("products")).where(F.size("products") > 1)
    one = baskets.select("products", F.explode("products").alias("product_a"))
    pairs = one.select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: sold.select(F.col("product_id").alias(f"product_{side}"), F.col("n").cast("double").alias(f"n_{side}"))
    joined = counted.join(of("a"), "product_a").join(of("b"), "product_b")
    return joined.select("product_a", "product_b", "orders", (F.col("orders") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """Per lower-cased word: the reviews that have it in title or message, and
    their mean score. One review per order counts."""
    words = lambda c: F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    both = F.concat(words("review_comment_title"), words("review_comment_message"))
    found = latest_review_per_order(reviews).select("review_score", F.explode(F.array_distinct(F.transform(both, F.lower))).alias("word"))
    return found.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))


# ---------------------------------------------------------------- the same results as SQL statements

PAYMENT_RECONCILIATION_SQL = """
WITH entries AS (
  SELECT order_id, 1 AS item, 0 AS payment, price + freight_value AS due, 0 AS paid FROM order_items
  UNION ALL SELECT order_id, 0, 1, 0, payment_value FROM payments)
SELECT e.order_id, any_value(o.order_status) AS order_status, SUM(item)::BIGINT AS n_items, SUM(payment)::BIGINT AS n_payments,
       SUM(due) AS items_total, SUM(paid) AS paid_total, SUM(paid) - SUM(due) AS difference
FROM entries e LEFT JOIN shop_orders o ON o.order_id = e.order_id
GROUP BY e.order_id HAVING SUM(paid) <> SUM(due)"""

SALES_CUBE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}, {PRODUCT_CATEGORY_CTE}
SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, customer_state, category, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_unique_id) AS customers, SUM(price) AS revenue
FROM delivered_items d JOIN customers USING (customer_id) JOIN product_category USING (product_id)
GROUP BY CUBE (1, 2, 3) HAVING COUNT(*) > 0"""

SELLER_SCORECARD_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}, {LATEST_REVIEWS_CTE},
wide AS (SELECT d.*, {DELAY} AS delay, c.customer_unique_id, r.review_score FROM delivered_items d
  LEFT JOIN customers c ON c.customer_id = d.customer_id LEFT JOIN latest_reviews r ON r.order_id = d.order_id),
buyers AS (SELECT seller_id, COUNT(*) AS n, COUNT(*) FILTER (k >= 2) AS again FROM (
  SELECT seller_id, customer_unique_id, COUNT(DISTINCT order_id) AS k FROM wide WHERE customer_unique_id IS NOT NULL GROUP BY ALL)
  GROUP BY seller_id),
totals AS (SELECT seller_id, COUNT(DISTINCT order_id) AS orders, SUM(price) AS revenue,
  COUNT(DISTINCT order_id) FILTER (delay >= 1) AS late, COUNT(DISTINCT order_id) FILTER (delay IS NOT NULL) AS timed,
  SUM(review_score) AS score, COUNT(review_score) AS scored FROM wide GROUP BY seller_id)
SELECT t.seller_id, s.seller_state, orders, revenue, {sql_half_up("late * 100", "timed", 1)} AS late_pct,
       {sql_half_up("score", "scored", 2)} AS avg_review, {sql_half_up("again * 100", "n", 1)} AS repeat_buyer_pct
FROM totals t JOIN sellers s ON s.seller_id = t.seller_id LEFT JOIN buyers b ON b.seller_id = t.seller_id"""

CUSTOMER_GEOGRAPHY_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}, points AS (
  SELECT geolocation_zip_code_prefix AS zip, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng FROM geolocation GROUP BY 1)
SELECT customer_zip_code_prefix, any_value(lat) AS lat, any_value(lng) AS lng, COUNT(DISTINCT customer_unique_id) AS customers,
       COUNT(DISTINCT order_id) AS orders, SUM(price) AS revenue
FROM delivered_items JOIN customers USING (customer_id) LEFT JOIN points ON zip = customer_zip_code_prefix GROUP BY 1"""

CATEGORY_DELAY_VS_REVIEW_SQL = f"""
WITH {LATEST_REVIEWS_CTE}, {PRODUCT_CATEGORY_CTE}, {REVIEWED_DELAYS_CTE},
found AS (SELECT DISTINCT order_id, category FROM order_items JOIN product_category USING (product_id))
SELECT category, delivery_bucket, COUNT(*) AS orders, {sql_half_up("SUM(review_score)", "COUNT(review_score)", 2)} AS avg_review_score
FROM reviewed_delays JOIN found USING (order_id) GROUP BY category, delivery_bucket"""

REPEAT_ORDER_TIMING_SQL = f"""
WITH {DELIVERED_ITEMS_CTE},
bought AS (SELECT DISTINCT customer_unique_id AS person, order_id, order_purchase_timestamp AS bought_at
  FROM delivered_items JOIN customers USING (customer_id)),
people AS (SELECT person, list_sort(list(bought_at)) AS times FROM bought GROUP BY person),
gaps AS (SELECT {sql_floor_days("times[2]", "times[1]")} AS gap,
  {sql_floor_days("(SELECT MAX(bought_at) + INTERVAL 24 HOUR FROM bought)", "times[1]")} AS seen FROM people),
days AS (SELECT gap AS day, COUNT(*) AS returned,
  (SELECT COUNT(*) FROM gaps g WHERE g.seen >= gaps.gap AND (g.gap IS NULL OR g.gap >= gaps.gap)) AS at_risk
  FROM gaps WHERE gap IS NOT NULL GROUP BY gap)
SELECT day, returned, at_risk, 100.0 * returned / at_risk AS return_pct,
       100 * (1 - product(1 - returned / at_risk) OVER (ORDER BY day)) AS reordered_pct FROM days"""

BOUGHT_TOGETHER_SQL = f"""
WITH {DELIVERED_ITEMS_CTE}, held AS (SELECT DISTINCT order_id, product_id FROM delivered_items),
sold AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM held) / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id GROUP BY 1, 2"""

REVIEW_WORD_SCORES_SQL = f"""
WITH {LATEST_REVIEWS_CTE}, found AS (
  SELECT DISTINCT order_id, review_score, lower(unnest(regexp_extract_all(
    concat_ws(' ', review_comment_title, review_comment_message), '{WORD_PATTERN}'))) AS word FROM latest_reviews)
SELECT word, COUNT(*) AS reviews, AVG(review_score) AS avg_review_score FROM found GROUP BY word"""
