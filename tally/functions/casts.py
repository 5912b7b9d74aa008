"""Lenient integer casts for ids and counts that feeds send as text.

Feeds send integer ids as text with padding, a decimal part or junk. The rule used
throughout: trim the text; an optional sign and digits, optionally followed by a point
and digits, give the integer part; anything else, or a value outside the target type,
gives NULL. The result does not depend on the session's ANSI setting, because the
pattern is checked first and the final cast is a `try_cast`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text as the feeds send it: sign, digits, optional fraction.
INTEGER_TEXT = r"^([+-]?[0-9]+)([.][0-9]+)?$"

# How `from_json` writes a decimal number of ten million and more as text.
LARGE_DECIMAL = r"^-?[0-9][.][0-9]+E[0-9]+$"

# A decimal number, with or without an exponent; not `NaN` or `1.5d`.
NUMBER_TEXT = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_part(c: Column | str) -> Column:
    # One regex pass: a non-matching text extracts as '', which the final try_cast
    # turns into NULL.
    return F.regexp_extract(F.trim(_as_col(c).cast("string")), INTEGER_TEXT, 1)


def lenient_int(c: Column | str) -> Column:
    """Text or number to INT by the lenient rule; NULL when unusable."""
    return _integer_part(c).try_cast("int")


def lenient_long(c: Column | str) -> Column:
    """Text or number to BIGINT by the lenient rule; NULL when unusable."""
    return _integer_part(c).try_cast("bigint")


def usable_int_text(c: Column | str) -> Column:
    """True when a non-NULL value survives `lenient_int`; NULL input gives NULL."""
    return F.when(_as_col(c).isNotNull(), lenient_int(c).isNotNull())


def json_lenient_long(raw: Column | str, target: str = "bigint") -> Column:
    """A JSON scalar extracted as text (a number or a numeric string) to an integer.

    `from_json` with a STRING field keeps both `7` and `"7"` as the text `7`, but writes a
    large decimal such as `12345678.0` as `1.2345678E7`; that form goes through a decimal.
    Arrays and objects never match the pattern.
    """
    text = _as_col(raw)
    large = F.when(text.rlike(LARGE_DECIMAL), text.try_cast("decimal(38,10)").cast("string"))
    return _integer_part(F.coalesce(large, text)).try_cast(target)


def json_lenient_double(raw: Column | str) -> Column:
    """A JSON scalar extracted as text to a DOUBLE; NULL unless it is a plain number."""
    text = F.trim(_as_col(raw))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))
