"""Arithmetic helpers with the semantics the reports rely on.

- Integer division truncates toward zero (`div`), as the warehouse's `bigint / bigint` does.
- A zero or missing divisor gives NULL instead of an error, whatever the ANSI setting.
- Percentages are fractional doubles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_flag(cond: Column) -> Column:
    """1 when `cond` is true; 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def int_divide(a: Column | str, b: Column | str) -> Column:
    """Truncating BIGINT division (`a div b`); NULL when `b` is 0 or NULL or `a` is NULL."""
    den = F.nullif(_c(b).cast("bigint"), F.lit(0).cast("bigint"))
    return F.call_function("div", _c(a).cast("bigint"), den)


def null_safe_ratio(a: Column | str, b: Column | str) -> Column:
    """`coalesce`/`nullif` guarded `a div b`: a zero or missing divisor gives NULL."""
    return int_divide(a, b)


def percent(part: Column | str, whole: Column | str) -> Column:
    """`part * 100.0 / whole` as a double; NULL for a zero or NULL divisor."""
    whole_d = F.nullif(_c(whole).cast("double"), F.lit(0.0))
    return (_c(part).cast("double") * F.lit(100.0)) / whole_d


def abs_gap(a: Column | str, b: Column | str) -> Column:
    """Absolute difference; NULL if either side is NULL."""
    return F.abs(_c(a) - _c(b))


def floor_hour(ts: Column | str) -> Column:
    """Whole hour at or before a TIMESTAMP_NTZ, computed without any time zone."""
    t = _c(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def ceil_hour(ts: Column | str) -> Column:
    """Whole hour at or after a TIMESTAMP_NTZ, computed without any time zone."""
    t = _c(ts)
    fl = floor_hour(t)
    return F.when(fl == t, fl).otherwise(fl + F.expr("INTERVAL 1 HOUR"))


def timestamp_literal(at: _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that shows the same clock time in every time zone."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_updated_at(at: _dt.datetime | None = None) -> Column:
    """Load time column: the given instant, or the query's local timestamp."""
    if at is None:
        return F.localtimestamp()
    return timestamp_literal(at)
