"""Approximate queries stay within their stated error of the exact values."""

import pytest

from mercato.operators import rfm
from mercato.plans import analytics
from tests.conftest import data_dir, duckdb_over


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cut_points_are_close_in_rank(spark, scale):
    folder = data_dir(scale)
    rows = duckdb_over(folder).execute(f"WITH r AS ({rfm.RFM_RECENCY_SQL}) SELECT recency, monetary FROM r").fetchall()
    values = {"recency": sorted(r[0] for r in rows), "monetary": sorted(float(r[1]) for r in rows)}
    n = len(rows)
    for cut in analytics.approx_rfm_score_cuts(spark, folder).collect():
        measure = values[cut.measure]
        share = sum(1 for v in measure if v <= cut.value) / n
        exact = measure[(cut.cut * (n - 1)) // 5]
        assert abs(share - cut.cut / 5) <= 0.01 or cut.value == exact, cut


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, scale):
    folder = data_dir(scale)
    approx, exact = analytics.approx_overall_kpis(spark, folder).first(), analytics.overall_kpis(spark, folder).first()
    assert approx.revenue == exact.revenue
    assert abs(approx.total_orders / exact.total_orders - 1) <= 0.05
    assert abs(approx.unique_customers / exact.unique_customers - 1) <= 0.05
    assert approx.avg_order_value == round(float(approx.revenue) / approx.total_orders + 1e-12, 2)
    top = analytics.top_categories(spark, folder).collect()
    fast = analytics.approx_category_orders(spark, folder).collect()
    assert [r.category for r in fast] == [r.category for r in top]
    assert [r.revenue for r in fast] == [r.revenue for r in top]
    assert [r.revenue_share_pct for r in fast] == [r.revenue_share_pct for r in top]
    assert all(abs(f.orders / t.orders - 1) <= 0.05 for f, t in zip(fast, top))
