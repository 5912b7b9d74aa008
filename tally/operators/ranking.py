"""Ranking helpers.

Votes are nullable, and the warehouse the reports were written for sorts NULL as the
largest value, so a descending rank puts NULL first. Every helper spells out its NULL
ordering instead of relying on an engine default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_first(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_first()


def asc_nulls_last(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rnk"
) -> DataFrame:
    """`rank()` with ties and gaps within each key group."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*keys).orderBy(*order)))


def top_rank_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Every row ranked 1 within its group, ties included."""
    return rank_within(df, keys, order, "_top_rank").filter("_top_rank = 1").drop("_top_rank")


def first_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    position: str = "position",
) -> DataFrame:
    """The first `n` rows of each group in a total order, numbered 1..n in `position`.

    The filter on `row_number` lets Catalyst insert a partial `WindowGroupLimit`, so each
    map task forwards at most `n` rows per group to the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


def nth_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, n: int = 2,
    name: str = "nth_value",
) -> DataFrame:
    """The `value` of the n-th row of each group (NULL-free keys), one row per group that has it."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_nth_rn", F.row_number().over(w))
        .filter(F.col("_nth_rn") == n)
        .select(*keys, F.col(value).alias(name))
    )
