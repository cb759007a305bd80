"""Small raw tables built row by row for the edge-case tests."""

import datetime as dt
from decimal import Decimal

from mercato.schemas import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> Decimal:
    return Decimal(text)


def make(spark, name: str, rows: list[dict]):
    """A raw table with the declared schema; unnamed columns are null."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


# Ids below are made up for the tests.
def order(oid, cust=None, status="delivered", purchase="2017-01-10 10:00:00", delivered=None, estimated="2017-01-20 00:00:00"):
    return {
        "order_id": oid,
        "customer_id": cust or f"c{oid}",
        "order_status": status,
        "order_purchase_timestamp": ts(purchase),
        "order_delivered_customer_date": ts(delivered) if delivered else None,
        "order_estimated_delivery_date": ts(estimated),
    }


def item(oid, n, price, product="p1", seller="s1", freight="1.00"):
    return {
        "order_id": oid,
        "order_item_id": n,
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": ts("2017-01-11 00:00:00"),
        "price": money(price),
        "freight_value": money(freight),
    }


def customer(cid, uid=None, state="SP", prefix="01000"):
    return {
        "customer_id": cid,
        "customer_unique_id": uid or f"u{cid}",
        "customer_zip_code_prefix": prefix,
        "customer_state": state,
    }


def review(rid, oid, score, answered="2017-02-01 00:00:00", created="2017-01-30 00:00:00"):
    return {
        "review_id": rid,
        "order_id": oid,
        "review_score": score,
        "review_creation_date": ts(created),
        "review_answer_timestamp": ts(answered) if answered else None,
    }
