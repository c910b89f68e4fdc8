"""Column-level building blocks: strict parsers and exact money arithmetic."""

from tillroll.functions.money import exact_total, rounded_mean
from tillroll.functions.parsing import (
    strict_date,
    strict_integer,
    strict_scaled_decimal,
    strip_blanks,
)

__all__ = [
    "exact_total",
    "rounded_mean",
    "strict_date",
    "strict_integer",
    "strict_scaled_decimal",
    "strip_blanks",
]
