"""Row comparison shared by the tests."""

import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(values):
    return [tuple(_norm(x) for x in r) for r in values]


def assert_same_rows(got, expected, ordered=False):
    """Equal multisets (or sequences) of rows; doubles to 1e-9 relative."""
    got, expected = rows_of(got), rows_of(expected)
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), (a, b)
