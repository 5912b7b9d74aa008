"""Seat allocation.

All work happens on one row per party and election, so the windows here partition by
election over at most a few hundred rows each; the fact tables are reduced by a
partially aggregated `groupBy` before any window runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import int_divide


def party_list_votes(fvp: DataFrame) -> DataFrame:
    """(election_id, party_id, v): summed list votes per party; NULL if all NULL."""
    return fvp.groupBy("election_id", "party_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("v")
    )


def constituency_seat_counts(fvc: DataFrame) -> DataFrame:
    """(election_id, party_id, constituency_seats): stored rank-1 rows per party, 0 kept."""
    return fvc.groupBy("election_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).cast("bigint").alias("constituency_seats")
    )


def with_largest_remainder(
    df: DataFrame,
    seats: int = 100,
    group: str | list[str] = "election_id",
    key: str = "party_id",
    votes: str = "v",
    eligible: Column | None = None,
    name: str = "list_seats",
) -> DataFrame:
    """Add `name`, the largest-remainder seats of each row, computed in place.

    Each eligible party gets `(v*seats) div T`; the L seats left over go one each to
    the eligible parties with the largest `(v*seats) mod T`, ties to more votes, then
    the smaller key. Exact integer arithmetic throughout. Rows that are not eligible
    take part in nothing and get NULL. A NULL remainder sorts first, and NULL `v` or a
    zero or NULL total give NULL seats.
    """
    groups = [group] if isinstance(group, str) else list(group)
    ok = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    w = Window.partitionBy(*groups)
    v = F.when(ok, F.col(votes).cast("bigint"))
    staged = (
        df.withColumn("_ok", ok)
        .withColumn("_v", v)
        .withColumn("_T", F.sum("_v").over(w))
        .withColumn("_floor", F.when(F.col("_ok"), int_divide(scaled_of("_v", seats), "_T")))
        .withColumn(
            "_rem",
            F.when(F.nullif(F.col("_T"), F.lit(0)).isNotNull(), scaled_of("_v", seats) % F.col("_T")),
        )
        .withColumn("_left", F.lit(seats) - F.coalesce(F.sum("_floor").over(w), F.lit(0)))
    )
    order = Window.partitionBy(*groups).orderBy(
        F.col("_ok").desc(),
        F.col("_rem").desc_nulls_first(),
        F.col("_v").desc_nulls_first(),
        F.col(key).asc_nulls_last(),
    )
    seat = F.when(
        F.col("_ok") & F.nullif(F.col("_T"), F.lit(0)).isNotNull() & F.col("_v").isNotNull(),
        F.col("_floor") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0),
    ).cast("bigint")
    return (
        staged.withColumn("_pos", F.row_number().over(order))
        .withColumn(name, seat)
        .drop("_ok", "_v", "_T", "_floor", "_rem", "_left", "_pos")
    )


def apportion_largest_remainder(
    totals: DataFrame,
    seats: int = 100,
    group: str | list[str] = "election_id",
    key: str = "party_id",
    votes: str = "v",
) -> DataFrame:
    """Largest-remainder apportionment of `seats` per `group`, no threshold.

    Returns (group..., key, list_seats); see `with_largest_remainder`.
    """
    groups = [group] if isinstance(group, str) else list(group)
    return with_largest_remainder(totals.select(*groups, key, votes), seats, groups, key, votes).select(
        *groups, key, "list_seats"
    )


def scaled_of(col: str, seats: int):
    """`col * seats` as BIGINT."""
    return F.col(col) * F.lit(seats).cast("bigint")


def list_seats(fvp: DataFrame, seats: int = 100) -> DataFrame:
    """(election_id, party_id, list_seats) from the list-ballot fact."""
    return apportion_largest_remainder(party_list_votes(fvp), seats)


def total_seats(fvc: DataFrame, fvp: DataFrame, seats: int = 100, how: str = "inner") -> DataFrame:
    """Constituency seats plus list seats per party.

    `how="inner"` keeps only parties on both ballots and leaves NULL list seats NULL
    (the dashboard's definition); `how="full"` keeps every party and counts a missing
    side or a NULL count as 0.
    """
    cons = constituency_seat_counts(fvc)
    lst = list_seats(fvp, seats)
    keys = ["election_id", "party_id"]
    if how == "inner":
        return cons.join(lst, keys, "inner").select(
            *keys,
            "constituency_seats",
            "list_seats",
            (F.col("constituency_seats") + F.col("list_seats")).alias("total_seats"),
        )
    if how != "full":
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    joined = cons.join(lst, keys, "full")
    cs = F.coalesce("constituency_seats", F.lit(0)).cast("bigint")
    ls = F.coalesce("list_seats", F.lit(0)).cast("bigint")
    return joined.select(
        *keys, cs.alias("constituency_seats"), ls.alias("list_seats"), (cs + ls).alias("total_seats")
    )


def apportion_highest_averages(
    totals: DataFrame,
    seats: int = 100,
    group: str = "election_id",
    key: str = "party_id",
    votes: str = "v",
) -> DataFrame:
    """Highest-averages (D'Hondt) apportionment, exact.

    Awarding seats one at a time to the largest `v / (s + 1)` is the same as taking the
    `seats` largest quotients `v / d` under the order (quotient desc, v desc, key asc),
    because each party's quotients fall strictly as d grows. Quotients are compared as
    decimals, which orders them exactly for divisors up to `seats`.

    Only useful quotients are generated: with S seats, P parties with votes and total
    T, the last winning quotient exceeds T / (S + P), so a party wins at most
    `v * (S + P) div T` seats and needs no divisor beyond that plus one. Parties with
    v <= 0 or NULL get no seat; every party with rows is returned, 0 kept.
    """
    w = Window.partitionBy(group)
    base = totals.select(group, key, F.coalesce(F.col(votes).cast("bigint"), F.lit(0)).alias("_v"))
    has_votes = F.col("_v") > 0
    total = F.sum(F.when(has_votes, F.col("_v"))).over(w)
    parties = F.count_if(has_votes).over(w)
    bound = F.least(
        F.lit(seats).cast("bigint"),
        F.call_function("div", F.col("_v") * (F.lit(seats) + parties), total) + 1,
    )
    divisors = F.when(has_votes, F.sequence(F.lit(1).cast("bigint"), F.col("_d_max")))
    # Parties without votes stay as one row with no divisor, so every party is kept
    # without joining back.
    bounded = base.withColumn("_d_max", bound)
    quotients = bounded.select(group, key, "_v", F.explode_outer(divisors).alias("_d")).withColumn(
        "_q", F.col("_v").cast("decimal(20,0)") / F.col("_d").cast("decimal(20,0)")
    )
    order = Window.partitionBy(group).orderBy(
        F.col("_q").desc_nulls_last(), F.col("_v").desc(), F.col(key).asc_nulls_last()
    )
    return (
        quotients.withColumn("_pos", F.row_number().over(order))
        .groupBy(group, key)
        .agg(F.count_if((F.col("_pos") <= seats) & F.col("_d").isNotNull()).cast("bigint").alias("seats"))
    )
