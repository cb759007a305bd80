"""Property tests: exact quintile bins and exact rounding against brute force."""

import datetime as dt
import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercato.functions.rounding import ratio_half_even, ratio_half_up
from mercato.functions.timefn import floor_days
from mercato.operators import rfm


def brute_bins(values):
    n = len(values)
    if n == 1:
        return [1]
    return [max(1, math.ceil(5 * sum(1 for w in values if w < v) / (n - 1))) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-5, max_value=40), min_size=1, max_size=60))
def test_exact_bins_match_rank_formula(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    cuts = rfm.exact_cut_points(df, "v", widths=(0.1,)).scalar()["v"]
    got = [r.b for r in df.select("i", rfm.bin_by_cuts(F.col("v"), cuts).alias("b")).orderBy("i").collect()]
    assert got == brute_bins(values)


pairs = st.tuples(st.integers(min_value=-10**12, max_value=10**12), st.integers(min_value=1, max_value=10**7))


@settings(max_examples=20, deadline=None)
@given(st.lists(pairs, min_size=1, max_size=30), st.integers(min_value=0, max_value=3))
def test_ratio_rounding_is_exact(spark, rows, places):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(ratio_half_up(F.col("n"), F.col("d"), places), ratio_half_even(F.col("n"), F.col("d"), places)).collect()
    for (n, d), (up, even) in zip(rows, got):
        assert up == float(_exact(n, d, places, ROUND_HALF_UP)), (n, d)
        assert even == float(_exact(n, d, places, ROUND_HALF_EVEN)), (n, d)


def _exact(n, d, places, mode):
    f = Fraction(n, d) * 10**places
    whole = math.floor(abs(f))
    rest = abs(f) - whole
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and (mode == ROUND_HALF_UP or whole % 2 == 1)):
        whole += 1
    return Decimal(whole if f >= 0 else -whole).scaleb(-places)


stamps = st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2020, 12, 31))


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(stamps, stamps), min_size=1, max_size=40))
def test_floor_days_matches_elapsed_time_floor(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(floor_days(F.col("b"), F.col("a")).alias("d")).collect()]
    assert got == [(b - a) // dt.timedelta(days=1) for a, b in pairs]
