"""The six analytical questions and eight dashboard views over the star schema.

Shared rules:

- A descending rank puts NULL first (NULL is the largest value), and `rank` keeps ties,
  so a group can have several leaders.
- Seats trust the feed's stored rank (`mp_app_rank = 1`); "tops the list ballot"
  ranks list votes instead.
- Zero or missing divisors give NULL; integer percentages truncate toward zero.
- Facts are reduced by `groupBy` (partial aggregation before the shuffle) before labels
  are joined; label tables are small fixed dimensions that Spark broadcasts by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import abs_gap, int_divide, percent
from tally.operators import seats as seat_ops
from tally.operators.ballots import party_seats
from tally.operators.current import current_province_reports
from tally.operators.ranking import first_n_per_group, top_rank_rows
from tally.plans import silver
from tally.plans.star import Star
from tally.sources.tables import Feeds


def _labels_party(star: Star, *cols: str) -> DataFrame:
    return star.party_labels.select("party_id", *cols)


def _labels_province(star: Star, *cols: str) -> DataFrame:
    return star.province_labels.select("prov_id", *cols)


# Questions ----------------------------------------------------------------------------


def list_ballot_wins_of(star: Star) -> DataFrame:
    """Per election and party: constituencies where it tops the list ballot (ties all win)."""
    w = Window.partitionBy("election_id", "cons_id").orderBy(F.col("party_list_vote").desc_nulls_first())
    wins = (
        star.fvp.withColumn("_r", F.rank().over(w))
        .groupBy("election_id", "party_id")
        .agg(F.count_if(F.col("_r") == 1).cast("bigint").alias("total_wins"))
    )
    return wins.join(_labels_party(star, "party_no", "name"), "party_id", "left").select(
        "election_id", "party_id", "party_no", "name", "total_wins"
    )


def province_list_totals(fvp: DataFrame) -> DataFrame:
    """(election_id, prov_id, party_id, total) of list votes; NULL if all NULL."""
    return fvp.groupBy("election_id", "prov_id", "party_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("total")
    )


def province_margin_of(star: Star) -> DataFrame:
    """Per election and province: the leading party's list-vote lead over the next one."""
    totals = province_list_totals(star.fvp)
    w = Window.partitionBy("election_id", "prov_id").orderBy(F.col("total").desc_nulls_first())
    ranked = totals.withColumn("_r", F.rank().over(w)).withColumn("_next", F.lead("total").over(w))
    leaders = ranked.filter(F.col("_r") == 1).select(
        "election_id", "prov_id", (F.col("total") - F.col("_next")).alias("vote_diff")
    )
    return leaders.join(_labels_province(star, "province"), "prov_id", "left").select(
        "election_id", "prov_id", "province", "vote_diff"
    )


def votes_per_seat_of(star: Star) -> DataFrame:
    """Per election and party on both ballots: list votes per constituency seat, truncated."""
    wins = star.fvc.groupBy("election_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).cast("bigint").alias("total_cons_wins")
    )
    votes = star.fvp.groupBy("election_id", "party_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("total_party_vote")
    )
    both = wins.join(votes, ["election_id", "party_id"], "inner")
    return both.join(_labels_party(star, "name"), "party_id", "left").select(
        "election_id",
        "party_id",
        "name",
        "total_party_vote",
        "total_cons_wins",
        int_divide("total_party_vote", "total_cons_wins").alias("votes_per_seat"),
    )


def lowest_winning_votes_of(star: Star) -> DataFrame:
    """Every stored-rank-1 candidate with its votes, share and constituency number."""
    winners = star.fvc.filter(F.col("mp_app_rank") == 1)
    cons_no = star.dim_constituency.select("election_id", "cons_id", "cons_no").distinct()
    return winners.join(cons_no, ["election_id", "cons_id"], "left").select(
        "election_id",
        "prov_id",
        "cons_id",
        "cons_no",
        "mp_candidate_id",
        "mp_candidate_vote",
        "mp_app_vote_percent",
    )


def split_ticket_gap_of(star: Star) -> DataFrame:
    """Per candidate: stored share minus its party's local list share over joined rows."""
    keys = ["election_id", "prov_id", "cons_id", "party_id"]
    pairs = star.fvc.join(star.fvp, keys, "inner")
    s = F.sum("party_list_vote").over(Window.partitionBy("election_id", "cons_id"))
    with_share = pairs.withColumn("party_vote_percent", percent("party_list_vote", s))
    return with_share.select(
        *keys,
        "mp_candidate_id",
        "mp_app_vote_percent",
        "party_vote_percent",
        abs_gap("mp_app_vote_percent", "party_vote_percent").alias("vote_gap"),
    )


def province_dominance_of(star: Star) -> DataFrame:
    """Per election, province and party: truncated seat share and candidate-vote share."""
    fvc = star.fvc
    per_party = fvc.groupBy("election_id", "prov_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).cast("bigint").alias("_seats"),
        F.sum("mp_candidate_vote").cast("bigint").alias("_votes"),
    )
    per_prov = fvc.groupBy("election_id", "prov_id").agg(
        F.count_distinct("cons_id").cast("bigint").alias("_cons"),
        F.sum("mp_candidate_vote").cast("bigint").alias("_pvotes"),
    )
    joined = per_party.join(per_prov, ["election_id", "prov_id"], "left")
    return (
        joined.join(_labels_province(star, "province"), "prov_id", "left")
        .join(_labels_party(star, "name"), "party_id", "left")
        .select(
            "election_id",
            "prov_id",
            "party_id",
            "province",
            "name",
            int_divide(F.col("_seats") * 100, "_cons").alias("party_percent"),
            int_divide(F.col("_votes") * 100, "_pvotes").alias("vote_percent"),
        )
    )


def province_party_current_of(province_results: DataFrame, province_info: DataFrame, party_info: DataFrame) -> DataFrame:
    """Per election, province and party: list votes of the current province report, with
    the labels that a province map shows."""
    current = current_province_reports(
        province_results.select("election_id", "prov_id", "reported_at", "result_party")
    )
    votes = (
        silver.province_party_result(current)
        .filter(F.col("party_id").isNotNull())
        .groupBy("election_id", "prov_id", "party_id", "reported_at")
        .agg(F.sum("party_list_vote").cast("bigint").alias("party_list_vote"))
    )
    provinces = province_info.select("prov_id", "province").distinct()
    parties = party_info.select(F.col("id").alias("party_id"), "name", "color").distinct()
    return votes.join(provinces, "prov_id", "left").join(parties, "party_id", "left").select(
        "election_id", "prov_id", "party_id", "province", "name", "color", "reported_at", "party_list_vote"
    )


# Dashboard views ----------------------------------------------------------------------


def total_voter_of(star: Star) -> DataFrame:
    """Total list-ballot votes per election (column named `sum`)."""
    return star.fvp.groupBy("election_id").agg(F.sum("party_list_vote").cast("bigint").alias("sum"))


def top_party_constituency_of(star: Star) -> DataFrame:
    """The (name, color) label with most list votes in each election."""
    per_party = star.fvp.groupBy("election_id", "party_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("_v")
    )
    labelled = per_party.join(_labels_party(star, "name", "color"), "party_id", "left")
    groups = labelled.groupBy("election_id", "name", "color").agg(
        F.sum("_v").cast("bigint").alias("total_vote")
    )
    order = [
        F.col("total_vote").desc_nulls_first(),
        F.col("name").asc_nulls_last(),
        F.col("color").asc_nulls_last(),
    ]
    return first_n_per_group(groups, ["election_id"], order, 1, "_pos").select(
        "election_id", "name", "color", "total_vote"
    )


def apportion_largest_remainder_of(star: Star, seats: int = 100) -> DataFrame:
    """Largest-remainder list seats per election and party."""
    return seat_ops.list_seats(star.fvp, seats)


def total_seats_of(star: Star, seats: int = 100) -> DataFrame:
    """Constituency, list and total seats for every party on either ballot."""
    return party_seats(star.party_totals, ["election_id"], seats).select(
        "election_id", "party_id", "constituency_seats", "list_seats", "total_seats"
    )


def view_bar_party_seat_of(star: Star, seats: int = 100) -> DataFrame:
    """Total seats of parties on both ballots, with labels."""
    both = party_seats(star.party_totals, ["election_id"], seats).filter("candidates > 0 and listed > 0")
    return both.withColumn("total_seats", F.col("won") + F.col("allotted")).join(_labels_party(star, "name", "color"), "party_id", "left").select(
        "election_id", "party_id", "name", "color", "total_seats"
    )


def v_kpi_top_party_seat_of(star: Star, seats: int = 100) -> DataFrame:
    """The party with most total seats in each election (one row)."""
    order = [
        F.col("total_seats").desc_nulls_first(),
        F.col("name").asc_nulls_last(),
        F.col("color").asc_nulls_last(),
        F.col("party_id").asc_nulls_last(),
    ]
    return first_n_per_group(view_bar_party_seat_of(star, seats), ["election_id"], order, 1, "_pos").select(
        "election_id", "name", "color", "total_seats"
    )


def v_heatmap_province_party_of(star: Star) -> DataFrame:
    """Each party name's share of each province's list votes."""
    per_party = province_list_totals(star.fvp)
    labelled = per_party.join(_labels_province(star, "province"), "prov_id", "inner").join(
        _labels_party(star, "name"), "party_id", "inner"
    )
    groups = labelled.groupBy("election_id", "province", "name").agg(
        F.sum("total").cast("bigint").alias("_votes")
    )
    whole = F.sum("_votes").over(Window.partitionBy("election_id", "province"))
    return groups.select("election_id", "province", "name", percent("_votes", whole).alias("vote_percent"))


def v_scatter_competition_of(star: Star) -> DataFrame:
    """Per constituency: candidates, votes, top vote and its lead over the second row.

    All figures are window functions over (election_id, cons_id), the partitioning the
    fact already has, so no further shuffle is needed.
    """
    rows = star.fvc.join(_labels_province(star, "province"), "prov_id", "inner")
    whole = Window.partitionBy("election_id", "cons_id")
    ordered = whole.orderBy(F.col("mp_candidate_vote").desc_nulls_first())
    frame = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    vote = F.col("mp_candidate_vote")
    return (
        rows.select(
            "election_id",
            "cons_id",
            "province",
            F.count("*").over(whole).cast("bigint").alias("candidate_count"),
            F.sum(vote).over(whole).cast("bigint").alias("total_votes"),
            F.max(vote).over(whole).cast("bigint").alias("winner_votes"),
            F.nth_value(vote, 2).over(frame).alias("_second"),
            F.row_number().over(ordered).alias("_rn"),
        )
        .filter(F.col("_rn") == 1)
        .select(
            "election_id",
            "cons_id",
            "province",
            "candidate_count",
            "total_votes",
            "winner_votes",
            (F.col("winner_votes") - F.col("_second")).cast("bigint").alias("margin_of_victory"),
        )
    )


def v_map_winner_constituency_of(star: Star) -> DataFrame:
    """Per election and province: party with most seats, then most candidate votes."""
    per_party = star.fvc.groupBy("election_id", "prov_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).cast("bigint").alias("total_seat"),
        F.sum("mp_candidate_vote").cast("bigint").alias("_votes"),
    )
    top = top_rank_rows(
        per_party,
        ["election_id", "prov_id"],
        [F.col("total_seat").desc_nulls_first(), F.col("_votes").desc_nulls_first()],
    )
    return (
        top.join(_labels_province(star, "province"), "prov_id", "left")
        .join(_labels_party(star, "name", "color"), "party_id", "left")
        .select("election_id", "prov_id", "party_id", "province", "name", "color", "total_seat")
    )


def v_map_winner_party_of(star: Star) -> DataFrame:
    """Per election and province: party with most list votes; ties all stay."""
    per_party = province_list_totals(star.fvp).withColumnRenamed("total", "party_vote_province")
    top = top_rank_rows(
        per_party, ["election_id", "prov_id"], [F.col("party_vote_province").desc_nulls_first()]
    )
    return (
        top.join(_labels_province(star, "province"), "prov_id", "left")
        .join(_labels_party(star, "name", "color"), "party_id", "left")
        .select("election_id", "prov_id", "party_id", "province", "name", "color", "party_vote_province")
    )


# The dashboard views under the names BI tools query them by.
DASHBOARD_VIEWS = {
    "total_voter": total_voter_of,
    "top_party_constituency": top_party_constituency_of,
    "view_bar_party_seat": view_bar_party_seat_of,
    "v_kpi_top_party_seat": v_kpi_top_party_seat_of,
    "v_heatmap_province_party": v_heatmap_province_party_of,
    "v_scatter_competition": v_scatter_competition_of,
    "v_map_winner_constituency": v_map_winner_constituency_of,
    "v_map_winner_party": v_map_winner_party_of,
}


# (spark, folder) jobs -----------------------------------------------------------------


def list_ballot_wins(spark: SparkSession, folder: str) -> DataFrame:
    return list_ballot_wins_of(Star.from_folder(spark, folder))


def province_margin(spark: SparkSession, folder: str) -> DataFrame:
    return province_margin_of(Star.from_folder(spark, folder))


def votes_per_seat(spark: SparkSession, folder: str) -> DataFrame:
    return votes_per_seat_of(Star.from_folder(spark, folder))


def lowest_winning_votes(spark: SparkSession, folder: str) -> DataFrame:
    return lowest_winning_votes_of(Star.from_folder(spark, folder))


def split_ticket_gap(spark: SparkSession, folder: str) -> DataFrame:
    return split_ticket_gap_of(Star.from_folder(spark, folder))


def province_dominance(spark: SparkSession, folder: str) -> DataFrame:
    return province_dominance_of(Star.from_folder(spark, folder))


def total_voter(spark: SparkSession, folder: str) -> DataFrame:
    return total_voter_of(Star.from_folder(spark, folder))


def top_party_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return top_party_constituency_of(Star.from_folder(spark, folder))


def apportion_largest_remainder(spark: SparkSession, folder: str) -> DataFrame:
    return apportion_largest_remainder_of(Star.from_folder(spark, folder))


def total_seats(spark: SparkSession, folder: str) -> DataFrame:
    return total_seats_of(Star.from_folder(spark, folder))


def view_bar_party_seat(spark: SparkSession, folder: str) -> DataFrame:
    return view_bar_party_seat_of(Star.from_folder(spark, folder))


def v_kpi_top_party_seat(spark: SparkSession, folder: str) -> DataFrame:
    return v_kpi_top_party_seat_of(Star.from_folder(spark, folder))


def v_heatmap_province_party(spark: SparkSession, folder: str) -> DataFrame:
    return v_heatmap_province_party_of(Star.from_folder(spark, folder))


def v_scatter_competition(spark: SparkSession, folder: str) -> DataFrame:
    return v_scatter_competition_of(Star.from_folder(spark, folder))


def v_map_winner_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return v_map_winner_constituency_of(Star.from_folder(spark, folder))


def v_map_winner_party(spark: SparkSession, folder: str) -> DataFrame:
    return v_map_winner_party_of(Star.from_folder(spark, folder))


def province_party_current(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return province_party_current_of(f.province_results, f.province_info, f.party_info)
