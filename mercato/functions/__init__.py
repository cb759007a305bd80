"""Column expressions shared by the operators."""

from mercato.functions.rounding import ratio_half_even, ratio_half_up, to_cents
from mercato.functions.timefn import floor_days, month_key, parse_timestamp_text

__all__ = [
    "floor_days",
    "month_key",
    "parse_timestamp_text",
    "ratio_half_even",
    "ratio_half_up",
    "to_cents",
]
