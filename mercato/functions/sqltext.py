"""SQL text for the same exact expressions in DuckDB, used by the SQL
queries that the tests compare each DataFrame operator with."""

from __future__ import annotations


def sql_floor_days(end: str, start: str) -> str:
    """Floored whole days from ``start`` to ``end``."""
    return f"CAST(floor(date_diff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def sql_cents(money: str) -> str:
    return f"CAST(({money}) * 100 AS HUGEINT)"


def sql_half_up(num: str, den: str, places: int) -> str:
    """``num / den`` of whole numbers rounded half away from zero, as double."""
    n, d, s = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)", 10**places
    q = f"((2 * abs({n}) * {s} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
        f"::DOUBLE / {s}.0"
    )


def sql_half_even(num: str, den: str, places: int) -> str:
    """``num / den`` of whole numbers rounded half to even, as double."""
    n, d, s = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)", 10**places
    a, b = f"(abs({n}) * {s})", f"abs({d})"
    q = f"({a} // {b})"
    r2 = f"(2 * ({a} - {q} * {b}))"
    rounded = f"(CASE WHEN {r2} > {b} OR ({r2} = {b} AND {q} % 2 = 1) THEN {q} + 1 ELSE {q} END)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL WHEN ({n} < 0) <> ({d} < 0) THEN -{rounded} ELSE {rounded} END)"
        f"::DOUBLE / {s}.0"
    )


# Shared building blocks of the SQL statements.
LATEST_REVIEWS_CTE = """latest_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY (review_answer_timestamp IS NULL) DESC,
               review_answer_timestamp DESC NULLS LAST, review_id DESC NULLS LAST,
               review_score DESC NULLS LAST, review_creation_date DESC NULLS LAST,
               review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST) AS rn
    FROM reviews)
  WHERE rn = 1)"""

PRODUCT_CATEGORY_CTE = """product_category AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products p LEFT JOIN category_translation t
    ON t.product_category_name = p.product_category_name)"""

DELIVERED_ITEMS_CTE = """delivered_items AS (
  SELECT o.*, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value
  FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE o.order_status = 'delivered')"""

DELAY = sql_floor_days("order_delivered_customer_date", "order_estimated_delivery_date")
DELIVERY = sql_floor_days("order_delivered_customer_date", "order_purchase_timestamp")

BUCKET = f"""CASE WHEN {DELAY} <= 0 THEN '1. On time / early'
     WHEN {DELAY} <= 7 THEN '2. Late 1-7 days'
     ELSE '3. Late 8+ days' END"""

REVIEWED_DELAYS_CTE = f"""reviewed_delays AS (
  SELECT o.order_id, o.customer_id, {DELAY} AS delay_days, r.review_score, {BUCKET} AS delivery_bucket
  FROM shop_orders o JOIN latest_reviews r ON r.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND {DELAY} IS NOT NULL)"""
