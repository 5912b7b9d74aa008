"""Current version of cumulative snapshots.

Results arrive as repeated cumulative snapshots. The current one per key is the row with
the latest `reported_at`; exact copies count once, and a report fetched late never
replaces a newer one because arrival time is not used at all.

Plan shape: `row_number() = 1` over the key. Catalyst turns the filter into a
`WindowGroupLimit` that runs before the shuffle as well as after it, so each map task
forwards only its latest row per key: the shuffle carries one row per key and task, not
every snapshot. No key is hot: a key is one constituency of one election.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str = "reported_at"
) -> DataFrame:
    """One row per key: the row with the greatest `order_col` (copies count once)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (
        df.withColumn("_latest_rn", F.row_number().over(w))
        .filter(F.col("_latest_rn") == 1)
        .drop("_latest_rn")
    )


def current_cons_reports(cons_results: DataFrame) -> DataFrame:
    """Current report of every constituency of every election."""
    return latest_per_key(cons_results, ["election_id", "cons_id"])


def current_province_reports(province_results: DataFrame) -> DataFrame:
    """Current report of every province of every election."""
    return latest_per_key(province_results, ["election_id", "prov_id"])
