"""Column expressions shared by the operators (text cleaning, exact ratios, formatting)."""

from tickerlens.functions.numeric import (
    EXACT,
    exact,
    pct_change,
    round_ratio,
    rounded_mean,
)
from tickerlens.functions.text import (
    clean_text,
    label_missing,
    missing_to_null,
    plain_number,
    strip_space,
)

__all__ = [
    "EXACT", "exact", "pct_change", "round_ratio", "rounded_mean",
    "clean_text", "label_missing", "missing_to_null",
    "plain_number", "strip_space",
]
