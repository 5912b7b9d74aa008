"""Column expressions shared by every layer (all JVM-side built-ins)."""

from tally.functions.casts import json_lenient_double, json_lenient_long, lenient_int, lenient_long, usable_int_text
from tally.functions.arith import (
    abs_gap,
    case_flag,
    floor_hour,
    ceil_hour,
    int_divide,
    null_safe_ratio,
    percent,
    stamp_updated_at,
    timestamp_literal,
)

__all__ = [
    "abs_gap",
    "case_flag",
    "ceil_hour",
    "floor_hour",
    "int_divide",
    "json_lenient_double",
    "json_lenient_long",
    "lenient_int",
    "lenient_long",
    "null_safe_ratio",
    "percent",
    "stamp_updated_at",
    "timestamp_literal",
    "usable_int_text",
]
