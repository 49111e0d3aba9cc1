"""Column expressions built from Spark's own functions (JVM side, code-generated)."""

from statmart.functions.columns import (
    full_name,
    impact_score,
    is_blank,
    null_safe_equal,
    per_unit,
    rounded_ratio,
    rounded_sum,
)
from statmart.functions.text import csv_fields, parse_typed, unquote_csv_field

__all__ = [
    "csv_fields",
    "full_name",
    "impact_score",
    "is_blank",
    "null_safe_equal",
    "parse_typed",
    "per_unit",
    "rounded_ratio",
    "rounded_sum",
    "unquote_csv_field",
]
