"""Elementary queries: one relational operation each, over the star built from a
folder's raw tables. They are the pieces the reports are made of, exposed on their own
so each can be inspected, tested and reused.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.functions import abs_gap, case_flag, int_divide, lenient_int, percent, stamp_updated_at
from tally.operators import relational as rel
from tally.operators import seats as seat_ops
from tally.operators.ranking import nth_per_group
from tally.plans import silver
from tally.plans.reports import province_list_totals
from tally.plans.star import Star
from tally.session import scratch_folder
from tally.sources import json_feeds
from tally.sources.documents import DOCUMENT_SCHEMA, PARTY_SCHEMA, json_validity
from tally.sources.tables import Feeds

# A fixed load time, so stamped tables are repeatable.
FIXED_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.from_folder(spark, folder)


# Projections and filters ------------------------------------------------------------


def candidate_rows_with_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows with derived columns: winner flag and votes as BIGINT."""
    return _star(spark, folder).fvc.select(
        "election_id", "cons_id", "mp_candidate_id",
        F.col("mp_candidate_vote").cast("bigint").alias("votes"),
        (F.col("mp_app_rank") == 1).alias("is_winner"),
    )


def constituencies_without_zones_column(spark: SparkSession, folder: str) -> DataFrame:
    """Constituency rows with the zone list dropped (a name that is absent is ignored)."""
    return rel.drop_columns(Feeds(spark, folder).constituency_info, ["zone", "no_such_column"])


def candidates_under_model_names(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate feed with its fields renamed to model names."""
    mapping = {
        "mp_app_id": "mp_candidate_id",
        "mp_app_no": "mp_candidate_no",
        "mp_app_party_id": "mp_candidate_party_id",
        "mp_app_name": "mp_candidate_name",
        "image_url": "image_url",
        "no_such_column": "ignored",
    }
    return rel.rename_columns(Feeds(spark, folder).candidate_info, mapping)


def party_id_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Every party id sent with a candidate entry, as sent and as cast leniently."""
    entries = Feeds(spark, folder).cons_results.select(
        "election_id", "cons_id", "reported_at", F.inline("candidates")
    )
    return entries.select(
        "election_id", "cons_id", "reported_at",
        F.col("party_id").alias("raw_party_id"), lenient_int("party_id").alias("party_id"),
    )


def candidate_entries_with_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate entries of every report, keeping those with candidate id and usable party id."""
    entries = Feeds(spark, folder).cons_results.select(
        "election_id", "cons_id", "reported_at", F.inline("candidates")
    ).select("election_id", "cons_id", "reported_at", "mp_app_id", lenient_int("party_id").alias("party_id"))
    return rel.drop_null_keys(entries, ["mp_app_id", "party_id"])


def reports_without_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """Report keys of every constituency report but the list placeholder."""
    reports = Feeds(spark, folder).cons_results.select("election_id", "cons_id", "reported_at", "percent_count")
    return rel.exclude_values(reports, "cons_id", silver.LIST_PLACEHOLDER_CONS_IDS)


def province_reports_with_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Province report keys whose party results are present."""
    return Feeds(spark, folder).province_results.filter(F.col("result_party").isNotNull()).select(
        "election_id", "prov_id", "reported_at"
    )


def national_party_list_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Party rows of valid national documents with `party_list_count` as INT, NULL where
    a document omits it."""
    docs = Feeds(spark, folder).stats_party_docs.filter(json_validity("body"))
    counts = docs.select("doc_id", F.inline(F.from_json("body", DOCUMENT_SCHEMA).result_party)).select(
        "doc_id", lenient_int("party_id").alias("party_id"), lenient_int("party_list_count").alias("party_list_count")
    )
    return rel.optional_column(counts, "party_list_count", T.IntegerType())


def constituency_winner_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows with stored rank 1."""
    return _star(spark, folder).fvc.filter(F.col("mp_app_rank") == 1)


# Joins --------------------------------------------------------------------------------


def candidate_rows_with_party_names(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows labelled with party names; unmatched rows keep a NULL name."""
    star = _star(spark, folder)
    return star.fvc.join(star.party_labels.select("party_id", "name"), "party_id", "left").select(
        "election_id", "cons_id", "mp_candidate_id", "party_id", "name"
    )


def list_rows_with_labels(spark: SparkSession, folder: str) -> DataFrame:
    """List rows with province and party labels; rows without both labels drop."""
    star = _star(spark, folder)
    return (
        star.fvp.join(star.province_labels.select("prov_id", "province"), "prov_id", "inner")
        .join(star.party_labels.select("party_id", "name"), "party_id", "inner")
        .select("election_id", "cons_id", "province", "name", "party_list_vote")
    )


def ballot_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate row paired with its party's list row in the same constituency."""
    star = _star(spark, folder)
    keys = ["election_id", "prov_id", "cons_id", "party_id"]
    return star.fvc.join(star.fvp, keys, "inner").select(
        *keys, "mp_candidate_id", "mp_candidate_vote", "party_list_vote"
    )


def province_party_totals_with_province_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Province x party list totals with the province's total attached."""
    fvp = _star(spark, folder).fvp
    per_party = province_list_totals(fvp)
    per_province = fvp.groupBy("election_id", "prov_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("province_total")
    )
    return per_party.join(per_province, ["election_id", "prov_id"], "left")


def party_share_of_election_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's list votes against its election's total (a per-election constant)."""
    fvp = _star(spark, folder).fvp
    per_party = fvp.groupBy("election_id", "party_id").agg(F.sum("party_list_vote").cast("bigint").alias("votes"))
    totals = fvp.groupBy("election_id").agg(F.sum("party_list_vote").cast("bigint").alias("election_total"))
    return per_party.join(totals, "election_id").withColumn("share", percent("votes", "election_total"))


def runner_up_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Votes of the second candidate row per constituency (votes descending, NULL first)."""
    return nth_per_group(
        _star(spark, folder).fvc, ["election_id", "cons_id"],
        [F.col("mp_candidate_vote").desc_nulls_first()], "mp_candidate_vote", 2, "runner_up_votes",
    )


# Aggregations -------------------------------------------------------------------------


def list_votes_overall(spark: SparkSession, folder: str) -> DataFrame:
    """One row: all list votes of the folder; NULL when there are none."""
    return _star(spark, folder).fvp.agg(F.sum("party_list_vote").cast("bigint").alias("total"))


def list_votes_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """List votes per election and province."""
    return _star(spark, folder).fvp.groupBy("election_id", "prov_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("votes")
    )


def seats_won_per_party(spark: SparkSession, folder: str) -> DataFrame:
    """Stored-rank wins per party, parties without wins kept with 0."""
    return seat_ops.constituency_seat_counts(_star(spark, folder).fvc)


def constituencies_per_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct constituencies with candidate rows per election and province."""
    return _star(spark, folder).fvc.groupBy("election_id", "prov_id").agg(
        F.count_distinct("cons_id").cast("bigint").alias("constituencies")
    )


def candidate_vote_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per constituency: non-NULL vote count, sum and maximum in one pass."""
    return _star(spark, folder).fvc.groupBy("election_id", "cons_id").agg(
        F.count("mp_candidate_vote").cast("bigint").alias("voted"),
        F.sum("mp_candidate_vote").cast("bigint").alias("votes"),
        F.max("mp_candidate_vote").cast("bigint").alias("top"),
    )


def distinct_constituency_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Constituency feed rows without exact repeats (rows sharing only a key both stay)."""
    return rel.drop_columns(Feeds(spark, folder).constituency_info, ["zone"]).distinct()


# Windows ------------------------------------------------------------------------------


def list_rank_in_constituency(spark: SparkSession, folder: str) -> DataFrame:
    """Every list row with its rank in the constituency (NULL votes first, ties share)."""
    w = Window.partitionBy("election_id", "cons_id").orderBy(F.col("party_list_vote").desc_nulls_first())
    return _star(spark, folder).fvp.select(
        "election_id", "cons_id", "party_id", "party_list_vote", F.rank().over(w).cast("bigint").alias("rank")
    )


def party_rank_in_province(spark: SparkSession, folder: str) -> DataFrame:
    """Parties ranked within each province by seats, then candidate votes."""
    per_party = _star(spark, folder).fvc.groupBy("election_id", "prov_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).cast("bigint").alias("seats"),
        F.sum("mp_candidate_vote").cast("bigint").alias("votes"),
    )
    w = Window.partitionBy("election_id", "prov_id").orderBy(
        F.col("seats").desc_nulls_first(), F.col("votes").desc_nulls_first()
    )
    return per_party.withColumn("rank", F.rank().over(w).cast("bigint"))


def next_party_total_in_province(spark: SparkSession, folder: str) -> DataFrame:
    """Each province x party list total with the total of the next party in rank order.

    Parties with equal totals follow each other in `party_id` order, so the result is
    deterministic."""
    totals = province_list_totals(_star(spark, folder).fvp)
    w = Window.partitionBy("election_id", "prov_id").orderBy(F.col("total").desc_nulls_first(), "party_id")
    return totals.withColumn("next_total", F.lead("total").over(w))


def party_seat_order(spark: SparkSession, folder: str) -> DataFrame:
    """Parties numbered 1.. within each election by total seats, then party id."""
    table = seat_ops.total_seats(_star(spark, folder).fvc, _star(spark, folder).fvp, how="full")
    w = Window.partitionBy("election_id").orderBy(F.col("total_seats").desc(), "party_id")
    return table.withColumn("position", F.row_number().over(w))


def constituency_list_totals_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every list row with its constituency's list total."""
    w = Window.partitionBy("election_id", "cons_id")
    return _star(spark, folder).fvp.select(
        "election_id", "cons_id", "party_id", "party_list_vote",
        F.sum("party_list_vote").over(w).cast("bigint").alias("constituency_total"),
    )


def party_share_of_province(spark: SparkSession, folder: str) -> DataFrame:
    """Each party's share of its province's list votes (window over grouped sums)."""
    totals = province_list_totals(_star(spark, folder).fvp)
    whole = F.sum("total").over(Window.partitionBy("election_id", "prov_id"))
    return totals.withColumn("share", percent("total", whole))


# Sorts and top-k ----------------------------------------------------------------------


def candidate_rows_by_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate rows sorted by votes, most first, NULL votes first."""
    return _star(spark, folder).fvc.orderBy(
        F.col("mp_candidate_vote").desc_nulls_first(), "election_id", "cons_id", "mp_candidate_id"
    )


def dominance_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Province dominance sorted by seat share descending, then province ascending."""
    from tally.plans.reports import province_dominance_of

    return province_dominance_of(_star(spark, folder)).orderBy(
        F.col("party_percent").desc_nulls_first(), F.col("province").asc_nulls_last(),
        "election_id", "prov_id", "party_id",
    )


def votes_per_seat_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per seat sorted descending with parties without seats last."""
    from tally.plans.reports import votes_per_seat_of

    return votes_per_seat_of(_star(spark, folder)).orderBy(
        F.col("votes_per_seat").desc_nulls_last(), "election_id", "party_id"
    )


def largest_constituency_turnouts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k constituencies with the most list votes across the folder."""
    totals = _star(spark, folder).fvp.groupBy("election_id", "cons_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("votes")
    )
    return totals.orderBy(F.col("votes").desc_nulls_last(), "election_id", "cons_id").limit(k)


# Scalar expressions -------------------------------------------------------------------


def winner_flags(spark: SparkSession, folder: str) -> DataFrame:
    """1 for a stored-rank winner, else 0 (a NULL rank gives 0)."""
    return _star(spark, folder).fvc.select(
        "election_id", "cons_id", "mp_candidate_id", case_flag(F.col("mp_app_rank") == 1).alias("winner")
    )


def seat_share_truncated(spark: SparkSession, folder: str) -> DataFrame:
    """Per province and party: seats x 100 div constituencies, truncated."""
    fvc = _star(spark, folder).fvc
    per_party = fvc.groupBy("election_id", "prov_id", "party_id").agg(
        F.count_if(F.col("mp_app_rank") == 1).alias("seats")
    )
    per_prov = fvc.groupBy("election_id", "prov_id").agg(F.count_distinct("cons_id").alias("cons"))
    return per_party.join(per_prov, ["election_id", "prov_id"]).select(
        "election_id", "prov_id", "party_id", int_divide(F.col("seats") * 100, "cons").alias("seat_share")
    )


def recomputed_candidate_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate vote percentages recomputed from votes, with the gap to the stored one."""
    fvc = _star(spark, folder).fvc
    total = F.sum("mp_candidate_vote").over(Window.partitionBy("election_id", "cons_id"))
    rows = fvc.withColumn("computed", percent("mp_candidate_vote", total))
    return rows.select(
        "election_id", "cons_id", "mp_candidate_id", "computed",
        abs_gap("mp_app_vote_percent", "computed").alias("gap"),
    )


def top_two_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Per constituency with two votes: top minus second (NULL operands give NULL)."""
    from tally.plans.reports import v_scatter_competition_of

    return v_scatter_competition_of(_star(spark, folder)).select(
        "election_id", "cons_id", "winner_votes", "margin_of_victory",
        (F.col("winner_votes") - F.col("margin_of_victory")).alias("runner_up_votes"),
    )


def list_quota_parts(spark: SparkSession, folder: str, seats: int = 100) -> DataFrame:
    """Per party: the whole and remainder parts of its list-seat quota."""
    totals = seat_ops.party_list_votes(_star(spark, folder).fvp)
    t = F.sum("v").over(Window.partitionBy("election_id"))
    scaled = F.col("v") * F.lit(seats).cast("bigint")
    return totals.withColumn("_t", t).select(
        "election_id", "party_id", "v",
        int_divide(scaled, "_t").alias("whole_seats"),
        F.when(F.nullif(F.col("_t"), F.lit(0)).isNotNull(), scaled % F.col("_t")).alias("remainder"),
    )


def stamped_party_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The party dimension stamped with a fixed load time."""
    return _star(spark, folder).dim_party.withColumn("updated_at", stamp_updated_at(FIXED_LOAD_TIME))


# JSON readers -------------------------------------------------------------------------


def _json_lines(spark: SparkSession, folder: str) -> str:
    """Valid documents rewritten as JSON Lines under a fresh scratch folder."""
    docs = Feeds(spark, folder).stats_party_docs.filter(json_validity("body"))
    path = scratch_folder(spark, f"json-lines-{uuid.uuid4().hex}")
    docs.select(F.to_json(F.from_json("body", DOCUMENT_SCHEMA)).alias("value")).write.text(path)
    return path


def national_parties_from_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Party rows read back from JSON Lines documents through the envelope reader."""
    path = _json_lines(spark, folder)
    return json_feeds.scan_json_envelope(spark, path, "result_party", PARTY_SCHEMA, multi_line=False).select(
        lenient_int("party_id").alias("party_id"), "party_name", "party_vote"
    )


def national_party_arrays_as_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's party array written as one JSON array per line, read back as one
    row per element."""
    docs = Feeds(spark, folder).stats_party_docs.filter(json_validity("body"))
    path = scratch_folder(spark, f"json-arrays-{uuid.uuid4().hex}")
    docs.select(F.to_json(F.from_json("body", DOCUMENT_SCHEMA).result_party).alias("value")).filter(
        F.col("value").isNotNull()
    ).write.text(path)
    return json_feeds.scan_json_records(spark, path, PARTY_SCHEMA, multi_line=False).select(
        lenient_int("party_id").alias("party_id"), "party_name"
    )


def national_documents_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Documents read back with an inferred schema: one nested row each, exploded."""
    path = _json_lines(spark, folder)
    return json_feeds.scan_json_nested(spark, path, multi_line=False).select(F.explode("result_party").alias("p")).select(
        F.col("p.party_name").alias("party_name")
    )


def national_documents_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents parsed in place from their JSON text (invalid ones give NULL)."""
    docs = Feeds(spark, folder).stats_party_docs.filter(json_validity("body"))
    parsed = json_feeds.parse_json_strings(docs, "body", DOCUMENT_SCHEMA, "doc")
    return parsed.select("doc_id", F.size("doc.result_party").alias("parties"))
