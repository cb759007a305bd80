"""Keys and references between the raw tables, checked before they are loaded.

A file store has no primary or foreign keys, so repeated keys and dangling
references go unnoticed until a join drops or repeats rows. Every rule here
finds the rows that break it, so that they can be set aside for repair.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``columns`` of ``table`` are a key, or with ``parent`` must occur there."""

    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_column: str | None = None

    @property
    def kind(self) -> str:
        return "parent" if self.parent else "unique"

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)

    def applies(self) -> Column:
        """Rows with a null in the checked columns are not checked."""
        return F.forall(F.array(*(F.col(c).isNotNull() for c in self.columns)), lambda known: known)


RULES: tuple[Rule, ...] = (
    Rule("shop_orders", ("order_id",)),
    Rule("customers", ("customer_id",)),
    Rule("products", ("product_id",)),
    Rule("sellers", ("seller_id",)),
    Rule("category_translation", ("product_category_name",)),
    Rule("order_items", ("order_id", "order_item_id")),
    Rule("payments", ("order_id", "payment_sequential")),
    Rule("shop_orders", ("customer_id",), "customers", "customer_id"),
    Rule("order_items", ("order_id",), "shop_orders", "order_id"),
    Rule("order_items", ("product_id",), "products", "product_id"),
    Rule("order_items", ("seller_id",), "sellers", "seller_id"),
    Rule("payments", ("order_id",), "shop_orders", "order_id"),
    Rule("reviews", ("order_id",), "shop_orders", "order_id"),
    Rule("products", ("product_category_name",), "category_translation", "product_category_name"),
    Rule("customers", ("customer_zip_code_prefix",), "geolocation", "geolocation_zip_code_prefix"),
    Rule("sellers", ("seller_zip_code_prefix",), "geolocation", "geolocation_zip_code_prefix"),
)


def breaking_rows(catalog: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The whole rows that break ``rule``; of a repeated key all its rows.

    Keys are counted and parents made distinct map-side, so only the checked
    rows themselves meet in the join, where adaptive execution splits a value
    that many of them share.
    """
    table, keys = catalog[rule.table], list(rule.columns)
    checked = table.where(rule.applies())
    if rule.parent:
        known = catalog[rule.parent].select(F.col(rule.parent_column).alias(keys[0])).distinct()
        return checked.join(known, keys, "left_anti").select(*table.columns)
    repeated = checked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*keys)
    return checked.join(repeated, keys, "left_semi").select(*table.columns)


def quarantined_rows(catalog: Mapping[str, DataFrame], table: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The bad rows of one table, each once for every rule that it breaks,
    with ``broken_rule`` and ``broken_columns``."""
    found = [
        breaking_rows(catalog, r).withColumns({"broken_rule": F.lit(r.kind), "broken_columns": F.lit(r.column_name)})
        for r in rules
        if r.table == table
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def checked_rows(table: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """How many rows each rule checks, counted in one pass."""
    counts = table.agg(*(F.count_if(r.applies()) for r in rules)).first()
    return dict(zip(rules, counts))


# ---------------------------------------------------------------- the same results as SQL (DuckDB)


def _rule_sql(rule: Rule) -> str:
    keys = ", ".join(rule.columns)
    known = " AND ".join(f"{c} IS NOT NULL" for c in rule.columns)
    if rule.parent:
        bad = f"{keys} NOT IN (SELECT {rule.parent_column} FROM {rule.parent} WHERE {rule.parent_column} IS NOT NULL)"
    else:
        bad = f"COUNT(*) OVER (PARTITION BY {keys}) > 1"
    return f"""SELECT '{rule.table}' AS table_name, '{rule.column_name}' AS column_name, '{rule.kind}' AS rule,
  COUNT(*) AS n_rows, CAST(COALESCE(SUM(CAST(bad AS INT)), 0) AS BIGINT) AS n_bad
FROM (SELECT {bad} AS bad FROM {rule.table} WHERE {known})"""


LOAD_CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join(map(_rule_sql, RULES))
