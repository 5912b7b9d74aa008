"""Silver tables: raw feeds flattened and typed, one job per table.

Silver keeps every snapshot and every repeated row; choosing current reports and
removing copies happens in the star layer. Party ids and registered-voter counts are
cast leniently (see `tally.functions.casts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import json_lenient_double, json_lenient_long, lenient_int
from tally.session import stored
from tally.sources.documents import parse_party_documents
from tally.sources.tables import Feeds

# Placeholder constituency that carries national list votes only.
LIST_PLACEHOLDER_CONS_IDS = ("BKK_0",)

PROVINCE_COUNTERS = (
    "blank_votes",
    "counted_vote_stations",
    "invalid_votes",
    "party_list_blank_votes",
    "party_list_invalid_votes",
    "party_list_percent_turn_out",
    "party_list_turn_out",
    "party_list_valid_votes",
    "pause_report",
    "percent_count",
    "percent_turn_out",
    "total_registered_vote",
    "total_vote_stations",
    "turn_out",
    "valid_votes",
)


def province(province_info: DataFrame) -> DataFrame:
    """Provinces without the Latin name and the two reference counters."""
    return province_info.select("province_id", "prov_id", "province", "abbre_thai")


def constituency(constituency_info: DataFrame) -> DataFrame:
    """One row per zone of every constituency row; registered voters cast to INT."""
    return constituency_info.select(
        "election_id",
        "cons_id",
        "cons_no",
        "prov_id",
        lenient_int("registered_vote").alias("registered_vote"),
        "total_vote_stations",
        F.explode("zone").alias("zone"),
    )


def mp_candidate(candidate_info: DataFrame) -> DataFrame:
    """Constituency candidates with a usable party id, under model names."""
    return candidate_info.select(
        "election_id",
        F.col("mp_app_id").alias("mp_candidate_id"),
        F.col("mp_app_no").alias("mp_candidate_no"),
        lenient_int("mp_app_party_id").alias("mp_candidate_party_id"),
        F.col("mp_app_name").alias("mp_candidate_name"),
        "image_url",
    ).filter(F.col("mp_candidate_party_id").isNotNull())


def party(party_info: DataFrame) -> DataFrame:
    """Parties with `id` renamed to `party_id`."""
    return party_info.select(
        F.col("id").alias("party_id"), "party_no", "abbr", "name", "color", "logo_url"
    )


def party_candidate(party_lists: DataFrame) -> DataFrame:
    """One row per list candidate; party number and list number required."""
    return (
        party_lists.filter(F.col("party_no").isNotNull())
        .select("election_id", "party_no", F.inline("party_list_candidates"))
        .filter(F.col("list_no").isNotNull())
        .select("election_id", "party_no", "list_no", "name", "image_url")
    )


def province_summary(province_results: DataFrame) -> DataFrame:
    """Province report counters, every report kept, without the party array."""
    return province_results.select(
        "election_id", "prov_id", "reported_at", "fetched_at", *PROVINCE_COUNTERS
    )


def province_party_result(province_results: DataFrame) -> DataFrame:
    """Province x party list votes per report; NULL party ids kept."""
    return province_results.select(
        "election_id", "prov_id", "reported_at", F.inline("result_party")
    ).select(
        "election_id",
        "prov_id",
        "reported_at",
        lenient_int("party_id").alias("party_id"),
        "party_list_vote",
    )


def district_candidates_result(cons_results: DataFrame) -> DataFrame:
    """Constituency x candidate votes per report; all four keys required."""
    return (
        cons_results.select(
            "election_id", "prov_id", "cons_id", "reported_at", F.inline("candidates")
        )
        .select(
            "election_id",
            "prov_id",
            "cons_id",
            "reported_at",
            F.col("mp_app_id").alias("mp_candidate_id"),
            lenient_int("party_id").alias("party_id"),
            F.col("mp_app_vote").alias("mp_candidate_vote"),
            "mp_app_rank",
            "mp_app_vote_percent",
        )
        .dropna(subset=["prov_id", "cons_id", "mp_candidate_id", "party_id"])
    )


def district_party_result(
    cons_results: DataFrame, exclude_cons_ids=LIST_PLACEHOLDER_CONS_IDS
) -> DataFrame:
    """Constituency x party list votes per report; placeholder constituencies removed."""
    return (
        cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids))
        .select("election_id", "prov_id", "cons_id", "reported_at", F.inline("result_party"))
        .select(
            "election_id",
            "prov_id",
            "cons_id",
            "reported_at",
            lenient_int("party_id").alias("party_id"),
            "party_list_vote",
            "party_list_vote_percent",
        )
        .dropna(subset=["prov_id", "cons_id", "party_id"])
    )


def party_vote_summary(stats_party_docs: DataFrame) -> DataFrame:
    """National party rows of every valid raw party-result document."""
    parsed = parse_party_documents(stats_party_docs).filter("is_valid")
    return parsed.select(
        "doc_id", "election_id", "fetched_at", F.inline("doc.result_party")
    ).select(
        "doc_id",
        "election_id",
        "fetched_at",
        json_lenient_long("party_id", "int").alias("party_id"),
        F.col("party_name").alias("party_name"),
        json_lenient_long("party_vote").alias("party_vote"),
        json_lenient_double("party_vote_percent").alias("party_vote_percent"),
    )


def candidate_votes_detail(stats_party_docs: DataFrame) -> DataFrame:
    """Candidates nested under each party of every valid raw document.

    A candidate's own `party_id`, when a feed sends one, is never read: the output has
    one `party_id`, the parent party's.
    """
    parsed = parse_party_documents(stats_party_docs).filter("is_valid")
    parties = parsed.select("doc_id", "election_id", F.explode("doc.result_party").alias("p"))
    return parties.filter(F.col("p.candidates").isNotNull()).select(
        "doc_id",
        "election_id",
        json_lenient_long("p.party_id", "int").alias("party_id"),
        F.explode("p.candidates").alias("c"),
    ).select(
        "doc_id",
        "election_id",
        "party_id",
        F.col("c.mp_app_id").alias("mp_app_id"),
        json_lenient_long("c.mp_app_vote").alias("mp_app_vote"),
        json_lenient_long("c.mp_app_rank", "int").alias("mp_app_rank"),
    )


# (spark, folder) jobs -----------------------------------------------------------------
# Each writes its table, in a folder of its own for every run, and returns what was written.


def silver_province(spark: SparkSession, folder: str) -> DataFrame:
    return stored(province(Feeds(spark, folder).province_info))


def silver_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return stored(constituency(Feeds(spark, folder).constituency_info))


def silver_mp_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return stored(mp_candidate(Feeds(spark, folder).candidate_info))


def silver_party(spark: SparkSession, folder: str) -> DataFrame:
    return stored(party(Feeds(spark, folder).party_info))


def silver_party_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return stored(party_candidate(Feeds(spark, folder).party_lists))


def silver_province_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stored(province_summary(Feeds(spark, folder).province_results))


def silver_province_party_result(spark: SparkSession, folder: str) -> DataFrame:
    return stored(province_party_result(Feeds(spark, folder).province_results))


def silver_district_candidates_result(spark: SparkSession, folder: str) -> DataFrame:
    return stored(district_candidates_result(Feeds(spark, folder).cons_results))


def silver_district_party_result(spark: SparkSession, folder: str) -> DataFrame:
    return stored(district_party_result(Feeds(spark, folder).cons_results))


def silver_party_vote_summary(spark: SparkSession, folder: str) -> DataFrame:
    return stored(party_vote_summary(Feeds(spark, folder).stats_party_docs))


def silver_candidate_votes_detail(spark: SparkSession, folder: str) -> DataFrame:
    return stored(candidate_votes_detail(Feeds(spark, folder).stats_party_docs))
