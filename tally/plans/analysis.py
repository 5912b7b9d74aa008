"""Election analysis beyond the dashboard: scorecards, winners, races, fragmentation.

Every report starts from the star facts (current reports only), reduces them with a
partially aggregated `groupBy` to one row per party or constituency, and only then
ranks, joins labels or computes shares. Per-election top-k lists use `row_number`
filters, which Spark executes with a map-side `WindowGroupLimit`, so no task ever
holds a whole election's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import percent
from tally.operators import seats as seat_ops
from tally.operators.ballots import party_seats
from tally.operators.current import current_province_reports
from tally.operators.ranking import first_n_per_group
from tally.plans.star import Star

PARTY_KEYS = ["election_id", "party_id"]
CONS_KEYS = ["election_id", "cons_id"]


def _party_names(star: Star) -> DataFrame:
    return star.party_labels.select("party_id", "name")


def _seat_table(star: Star, seats: int) -> DataFrame:
    return seat_ops.total_seats(star.fvc, star.fvp, seats, how="full")


def party_scorecard_of(star: Star, seats: int = 100) -> DataFrame:
    """One row per election and party: list votes and share, candidates and seats."""
    table = party_seats(star.party_totals, ["election_id"], seats)
    election_total = F.sum("list_votes").over(Window.partitionBy("election_id"))
    return table.join(_party_names(star), "party_id", "left").select(
        "election_id",
        "party_id",
        "name",
        "list_votes",
        percent("list_votes", election_total).alias("list_share"),
        "candidates",
        "constituency_seats",
        "list_seats",
        "total_seats",
    )


def constituency_winners_of(star: Star, candidate_info: DataFrame) -> DataFrame:
    """Elected constituency members (stored rank 1) with trimmed candidate names."""
    names = candidate_info.select(
        "election_id",
        F.col("mp_app_id").alias("mp_candidate_id"),
        F.regexp_replace("mp_app_name", r"^\s+|\s+$", "").alias("candidate_name"),
    ).dropDuplicates(["election_id", "mp_candidate_id"])
    winners = star.fvc.filter(F.col("mp_app_rank") == 1)
    return (
        winners.join(names, ["election_id", "mp_candidate_id"], "left")
        .join(star.party_labels.select("party_id", F.col("name").alias("party_name")), "party_id", "left")
        .select(
            "election_id",
            "cons_id",
            "prov_id",
            "mp_candidate_id",
            "party_id",
            F.col("mp_candidate_vote").alias("votes"),
            "candidate_name",
            "party_name",
        )
    )


def elected_list_members_of(star: Star, party_lists: DataFrame, seats: int = 100) -> DataFrame:
    """Each party's list seats filled from the top of its list."""
    won = seat_ops.list_seats(star.fvp, seats).filter(F.col("list_seats") > 0)
    won = won.join(star.party_labels.select("party_id", "party_no"), "party_id", "inner")
    members = (
        party_lists.filter(F.col("party_no").isNotNull())
        .distinct()
        .select("election_id", "party_no", F.inline("party_list_candidates"))
        .filter(F.col("list_no").isNotNull())
    )
    order = [F.col("list_no").asc(), F.col("name").asc_nulls_last(), F.col("image_url").asc_nulls_last()]
    ranked = members.join(won, ["election_id", "party_no"], "inner").withColumn(
        "seat_rank", F.row_number().over(Window.partitionBy("election_id", "party_id").orderBy(*order))
    )
    return ranked.filter(F.col("seat_rank") <= F.col("list_seats")).select(
        "election_id", "party_id", "seat_rank", "list_no", "name"
    )


def close_races_of(star: Star, k: int = 10) -> DataFrame:
    """Per election, the k constituencies with the narrowest top-two vote gap."""
    votes = star.fvc.filter(F.col("mp_candidate_vote").isNotNull())
    top2 = first_n_per_group(votes, CONS_KEYS, [F.col("mp_candidate_vote").desc()], 2, "_r")
    pairs = top2.groupBy(*CONS_KEYS).agg(
        F.max(F.when(F.col("_r") == 1, F.col("mp_candidate_vote"))).cast("bigint").alias("top_votes"),
        F.max(F.when(F.col("_r") == 2, F.col("mp_candidate_vote"))).cast("bigint").alias("second_votes"),
    ).filter(F.col("second_votes").isNotNull())
    pairs = pairs.withColumn("margin", F.col("top_votes") - F.col("second_votes"))
    order = [F.col("margin").asc(), F.col("cons_id").asc()]
    return first_n_per_group(pairs, ["election_id"], order, k).select(
        "election_id", "position", "cons_id", "top_votes", "second_votes", "margin"
    )


def candidate_leaderboard_of(star: Star, k: int = 10) -> DataFrame:
    """Per election, the k constituency candidates with most votes."""
    rows = star.fvc.filter(F.col("mp_candidate_vote").isNotNull())
    order = [F.col("mp_candidate_vote").desc(), F.col("cons_id").asc(), F.col("mp_candidate_id").asc()]
    return first_n_per_group(rows, ["election_id"], order, k).select(
        "election_id",
        "position",
        "cons_id",
        "mp_candidate_id",
        "party_id",
        F.col("mp_candidate_vote").alias("votes"),
    )


def province_turnout_of(province_results: DataFrame, province_info: DataFrame) -> DataFrame:
    """Turnout, invalid and blank rates from each province's current report."""
    cols = ["election_id", "prov_id", "reported_at", "turn_out", "total_registered_vote",
            "percent_count", "invalid_votes", "blank_votes"]
    current = current_province_reports(province_results.select(*cols))
    return current.join(province_info.select("prov_id", "province"), "prov_id", "left").select(
        "election_id",
        "prov_id",
        "province",
        "turn_out",
        "total_registered_vote",
        "percent_count",
        percent("turn_out", "total_registered_vote").alias("turnout_percent"),
        percent("invalid_votes", "turn_out").alias("invalid_percent"),
        percent("blank_votes", "turn_out").alias("blank_percent"),
    )


def _ballot_sums(star: Star, keys: list[str]) -> DataFrame:
    """Per key and party: candidate votes and list votes side by side (NULL-skipping sums).

    Built as a union of the two per-party aggregates and one regrouping, instead of a
    full outer join, so the result stays partitioned like the facts.
    """
    cand = star.fvc.groupBy(*keys, "party_id").agg(
        F.sum("mp_candidate_vote").cast("bigint").alias("cand_votes"),
        F.count("*").cast("bigint").alias("cand_rows"),
        F.lit(None).cast("bigint").alias("list_votes"),
        F.lit(0).cast("bigint").alias("list_rows"),
    )
    lst = star.fvp.groupBy(*keys, "party_id").agg(
        F.lit(None).cast("bigint").alias("cand_votes"),
        F.lit(0).cast("bigint").alias("cand_rows"),
        F.sum("party_list_vote").cast("bigint").alias("list_votes"),
        F.count("*").cast("bigint").alias("list_rows"),
    )
    return cand.unionByName(lst).groupBy(*keys, "party_id").agg(
        F.sum("cand_votes").alias("cand_votes"),
        F.sum("cand_rows").alias("cand_rows"),
        F.sum("list_votes").alias("list_votes"),
        F.sum("list_rows").alias("list_rows"),
    )


def ticket_splitting_index_of(star: Star) -> DataFrame:
    """Per constituency: 50 x the summed absolute gaps between ballot shares (0-100)."""
    sums = _ballot_sums(star, CONS_KEYS)
    w = Window.partitionBy(*CONS_KEYS)
    cv = F.coalesce("cand_votes", F.lit(0))
    lv = F.coalesce("list_votes", F.lit(0))
    shares = sums.select(
        *CONS_KEYS,
        cv.alias("cv"),
        lv.alias("lv"),
        F.sum("cand_votes").over(w).alias("ct"),
        F.sum("list_votes").over(w).alias("lt"),
        F.sum("cand_rows").over(w).alias("crows"),
        F.sum("list_rows").over(w).alias("lrows"),
    ).filter((F.col("crows") > 0) & (F.col("lrows") > 0))
    gap = F.abs(
        F.col("cv").cast("double") / F.nullif(F.col("ct").cast("double"), F.lit(0.0))
        - F.col("lv").cast("double") / F.nullif(F.col("lt").cast("double"), F.lit(0.0))
    )
    return shares.groupBy(*CONS_KEYS).agg(
        F.when(
            F.max(F.col("ct")).isNotNull() & (F.max("ct") != 0) & F.max("lt").isNotNull() & (F.max("lt") != 0),
            F.lit(50.0) * F.sum(gap),
        ).alias("split_index")
    )


def effective_number_of_parties_of(star: Star, seats: int = 100) -> DataFrame:
    """Per election: 1 / sum of squared shares, by list votes and by total seats."""
    table = _seat_table(star, seats)
    votes = star.fvp.groupBy(*PARTY_KEYS).agg(F.sum("party_list_vote").cast("bigint").alias("_v"))
    rows = table.join(votes, PARTY_KEYS, "left")
    w = Window.partitionBy("election_id")
    shares = rows.select(
        "election_id",
        (F.coalesce("_v", F.lit(0)).cast("double") / F.nullif(F.sum("_v").over(w).cast("double"), F.lit(0.0))).alias("s"),
        (F.col("total_seats").cast("double") / F.nullif(F.sum("total_seats").over(w).cast("double"), F.lit(0.0))).alias("t"),
    )
    return shares.groupBy("election_id").agg(
        (F.lit(1.0) / F.sum(F.col("s") * F.col("s"))).alias("enp_votes"),
        (F.lit(1.0) / F.sum(F.col("t") * F.col("t"))).alias("enp_seats"),
    )


def disproportionality_index_of(star: Star, seats: int = 100) -> DataFrame:
    """Per election: least-squares gap between list-vote and seat percentages."""
    table = _seat_table(star, seats)
    votes = star.fvp.groupBy(*PARTY_KEYS).agg(F.sum("party_list_vote").cast("bigint").alias("_v"))
    rows = table.join(votes, PARTY_KEYS, "left")
    w = Window.partitionBy("election_id")
    pct = rows.select(
        "election_id",
        percent(F.coalesce("_v", F.lit(0)), F.sum("_v").over(w)).alias("vp"),
        percent("total_seats", F.sum("total_seats").over(w)).alias("sp"),
    )
    diff = F.col("vp") - F.col("sp")
    return pct.groupBy("election_id").agg(F.sqrt(F.lit(0.5) * F.sum(diff * diff)).alias("index"))


def party_strongholds_of(star: Star, k: int = 3) -> DataFrame:
    """Per election and party: its k constituencies with the highest local list share."""
    rows = star.fvp.filter(F.col("party_list_vote").isNotNull())
    total = F.sum("party_list_vote").over(Window.partitionBy(*CONS_KEYS))
    shares = rows.withColumn("_total", total).filter(F.col("_total") != 0).withColumn(
        "share", percent("party_list_vote", "_total")
    )
    order = [F.col("share").desc(), F.col("cons_id").asc()]
    return first_n_per_group(shares, PARTY_KEYS, order, k).select(
        "election_id", "party_id", "position", "cons_id", "share"
    )


def ballot_vote_comparison_of(star: Star) -> DataFrame:
    """Per election and party: list votes against candidate votes, and seats contested."""
    contested = star.fvc.groupBy(*PARTY_KEYS).agg(F.count_distinct("cons_id").cast("bigint").alias("_contested"))
    sums = _ballot_sums(star, ["election_id"])
    lv = F.coalesce("list_votes", F.lit(0)).cast("bigint")
    cv = F.coalesce("cand_votes", F.lit(0)).cast("bigint")
    return sums.join(contested, PARTY_KEYS, "left").select(
        "election_id",
        "party_id",
        lv.alias("list_votes"),
        cv.alias("candidate_votes"),
        (lv - cv).alias("difference"),
        F.coalesce("_contested", F.lit(0)).cast("bigint").alias("contested"),
    )


def highest_averages_allocation_of(star: Star, seats: int = 100) -> DataFrame:
    """What-if list seats by highest averages (D'Hondt), per election and party."""
    return seat_ops.apportion_highest_averages(seat_ops.party_list_votes(star.fvp), seats)


# (spark, folder) jobs -----------------------------------------------------------------


def party_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return party_scorecard_of(Star.from_folder(spark, folder))


def constituency_winners(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return constituency_winners_of(star, star.feeds.candidate_info)


def elected_list_members(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return elected_list_members_of(star, star.feeds.party_lists)


def close_races(spark: SparkSession, folder: str) -> DataFrame:
    return close_races_of(Star.from_folder(spark, folder))


def candidate_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_leaderboard_of(Star.from_folder(spark, folder))


def province_turnout(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return province_turnout_of(star.feeds.province_results, star.feeds.province_info)


def ticket_splitting_index(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_splitting_index_of(Star.from_folder(spark, folder))


def effective_number_of_parties(spark: SparkSession, folder: str) -> DataFrame:
    return effective_number_of_parties_of(Star.from_folder(spark, folder))


def disproportionality_index(spark: SparkSession, folder: str) -> DataFrame:
    return disproportionality_index_of(Star.from_folder(spark, folder))


def party_strongholds(spark: SparkSession, folder: str) -> DataFrame:
    return party_strongholds_of(Star.from_folder(spark, folder))


def ballot_vote_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return ballot_vote_comparison_of(Star.from_folder(spark, folder))


def highest_averages_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return highest_averages_allocation_of(Star.from_folder(spark, folder))


def seat_allocation_comparison_of(star: Star, seats: int = 100) -> DataFrame:
    """Per election and party with list rows: list seats by largest remainders and by
    highest averages, and highest averages minus largest remainders."""
    totals = seat_ops.party_list_votes(star.fvp)
    lr = seat_ops.apportion_largest_remainder(totals, seats)
    ha = seat_ops.apportion_highest_averages(totals, seats)
    return lr.join(ha, PARTY_KEYS, "inner").select(
        "election_id",
        "party_id",
        F.col("list_seats").alias("largest_remainder_seats"),
        F.col("seats").alias("highest_averages_seats"),
        (F.col("seats") - F.col("list_seats")).alias("difference"),
    )


def seat_allocation_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return seat_allocation_comparison_of(Star.from_folder(spark, folder))
