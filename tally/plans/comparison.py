"""Comparing an election with a province's previous one.

Elections are ordered by their first report. A province's previous election is the nearest
earlier one in which it cast list votes, which need not be the previous one in the archive:
by-elections and local elections cover some provinces only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.star import fact_vote_party_from
from tally.sources.tables import Feeds


def election_order(cons_results: DataFrame) -> DataFrame:
    """`(election_id, first_report)`; elections follow each other by both."""
    return cons_results.groupBy("election_id").agg(F.min("reported_at").alias("first_report"))


def previous_elections(province_votes: DataFrame, order: DataFrame) -> DataFrame:
    """`(election_id, prov_id, previous_election_id)` of provinces that took part before.

    `province_votes (election_id, prov_id, ...)` has a row per province and election in which
    it took part.
    """
    in_order = Window.partitionBy("prov_id").orderBy("first_report", "election_id")
    return (
        province_votes.select("election_id", "prov_id")
        .join(order, "election_id")
        .withColumn("previous_election_id", F.lag("election_id").over(in_order))
        .filter(F.col("previous_election_id").isNotNull())
        .drop("first_report")
    )


def list_share_swing_of(cons_results: DataFrame) -> DataFrame:
    """Per election, province and party, its list share now and in the previous election.

    Both elections' party rows are added up per province in one pass: each counts once as
    the present and once as the past of the election that follows, so a party on the lists
    of only one of them stays, with a share of 0 in the other.
    """
    party = fact_vote_party_from(cons_results).groupBy("election_id", "prov_id", "party_id").agg(
        F.sum(F.coalesce("party_list_vote", F.lit(0))).cast("bigint").alias("votes")
    )
    province = party.groupBy("election_id", "prov_id").agg(F.sum("votes").alias("all_votes")).filter("all_votes > 0")
    previous = previous_elections(province, election_order(cons_results))
    share = F.col("votes") * F.lit(100.0) / F.col("all_votes")
    shares = party.join(province, ["election_id", "prov_id"]).select("election_id", "prov_id", "party_id", share.alias("share"))
    now = shares.join(previous, ["election_id", "prov_id"]).withColumn("previous_share", F.lit(0.0))
    before = (
        shares.withColumnsRenamed({"election_id": "previous_election_id", "share": "previous_share"})
        .join(previous, ["previous_election_id", "prov_id"])
        .withColumn("share", F.lit(0.0))
    )
    keys = ["election_id", "prov_id", "party_id", "previous_election_id"]
    return (
        now.unionByName(before)
        .groupBy(*keys)
        .agg(F.sum("share").alias("share"), F.sum("previous_share").alias("previous_share"))
        .withColumn("swing", F.col("share") - F.col("previous_share"))
    )


def constituency_zones(constituency_info: DataFrame) -> DataFrame:
    """`(election_id, prov_id, cons_id, zone)`: each constituency's different zones, without
    white space around them."""
    zone = F.nullif(F.btrim("zone", F.lit(" \t\r\n")), F.lit(""))
    return (
        constituency_info.select("election_id", "prov_id", "cons_id", F.explode("zone").alias("zone"))
        .select("election_id", "prov_id", "cons_id", zone.alias("zone"))
        .filter(F.col("zone").isNotNull())
        .distinct()
    )


def votes_on_new_boundaries_of(cons_results: DataFrame, constituency_info: DataFrame) -> DataFrame:
    """Previous list votes, carried over to the constituencies of a province's next election.

    A constituency's votes are split equally among its zones, and a zone's part among the new
    constituencies that list it. Both splits become one weight per pair of an old and a new
    constituency, so party rows meet few weights and never single zones. What has no new
    place goes to a missing `cons_id`.
    """
    votes = (
        fact_vote_party_from(cons_results)
        .groupBy("election_id", "prov_id", "cons_id", "party_id")
        .agg(F.sum(F.coalesce("party_list_vote", F.lit(0))).cast("bigint").alias("votes"))
    )
    province = votes.groupBy("election_id", "prov_id").agg(F.sum("votes").alias("all_votes")).filter("all_votes > 0")
    previous = previous_elections(province, election_order(cons_results))
    zones = constituency_zones(constituency_info)
    sizes = zones.groupBy("election_id", "prov_id", "cons_id").agg(F.count("*").alias("zones"))
    old = (
        previous.join(
            zones.join(sizes, ["election_id", "prov_id", "cons_id"]).withColumnsRenamed(
                {"election_id": "previous_election_id", "cons_id": "old_cons_id"}
            ),
            ["previous_election_id", "prov_id"],
        )
    )
    holders = zones.groupBy("election_id", "prov_id", "zone").agg(F.count("*").alias("holders"))
    new = zones.join(holders, ["election_id", "prov_id", "zone"])
    weights = (
        old.join(new, ["election_id", "prov_id", "zone"], "left")
        .groupBy("election_id", "previous_election_id", "prov_id", "old_cons_id", "cons_id")
        .agg(F.sum(1.0 / (F.col("zones") * F.coalesce("holders", F.lit(1)))).alias("weight"))
    )
    carried = (
        votes.filter("votes > 0")
        .withColumnsRenamed({"election_id": "previous_election_id", "cons_id": "old_cons_id"})
        .join(previous, ["previous_election_id", "prov_id"])
        .join(weights, ["election_id", "previous_election_id", "prov_id", "old_cons_id"], "left")
    )
    return (
        carried.groupBy("election_id", "prov_id", "cons_id", "party_id", "previous_election_id")
        .agg(F.sum(F.col("votes") * F.coalesce("weight", F.lit(1.0))).alias("votes"))
    )


# (spark, folder) jobs -----------------------------------------------------------------


def list_share_swing(spark: SparkSession, folder: str) -> DataFrame:
    return list_share_swing_of(Feeds(spark, folder).cons_results)


def votes_on_new_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return votes_on_new_boundaries_of(f.cons_results, f.constituency_info)
