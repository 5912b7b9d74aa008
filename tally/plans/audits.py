"""Feed and result audits: late and repeated reports, corrections, stored ranks and
percentages, reconciliation between levels, list-number gaps and unusable party ids.

Audits read every snapshot, not only current reports, so they shuffle the full feed
once by constituency (`(election_id, cons_id)`) and do all sequential logic (previous
report, running maxima) with window functions inside that partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import floor_hour, json_lenient_double, json_lenient_long, lenient_int, percent, usable_int_text
from tally.operators.sequence import max_of_strictly_earlier, previous_value
from tally.operators.current import current_cons_reports, current_province_reports
from tally.plans import silver
from tally.plans.reports import v_scatter_competition_of
from tally.plans.star import Star, dim_constituency_from, fact_vote_party_from
from tally.session import stored
from tally.sources.documents import DOCUMENT_SCHEMA, json_validity, parse_party_documents
from tally.sources.tables import RAW_TABLES, Feeds

CONS_KEYS = ["election_id", "cons_id"]


def late_reports(cons_results: DataFrame) -> DataFrame:
    """Reports fetched after a newer report of the same constituency (copies once).

    The running maximum of `reported_at` over strictly earlier fetches is computed per
    hour of fetch time and carried across hours, so a constituency with very many
    snapshots is not one task.
    """
    rows = cons_results.select("election_id", "cons_id", "reported_at", "fetched_at")
    flagged = max_of_strictly_earlier(
        rows, CONS_KEYS, floor_hour("fetched_at"), "fetched_at", "reported_at", "newer_reported_at"
    )
    return flagged.filter(F.col("newer_reported_at") > F.col("reported_at")).distinct()


def vote_regressions(cons_results: DataFrame) -> DataFrame:
    """Candidates whose cumulative votes fell between successive reports.

    Copies and repeated candidates are merged first (largest vote per candidate and
    report); the previous vote is then found per hour of report time and carried
    across hours.
    """
    votes = (
        cons_results.select(*CONS_KEYS, "reported_at", F.inline("candidates"))
        .filter(F.col("mp_app_id").isNotNull() & F.col("mp_app_vote").isNotNull())
        .groupBy(*CONS_KEYS, "mp_app_id", "reported_at")
        .agg(F.max("mp_app_vote").cast("bigint").alias("votes"))
    )
    with_prev = previous_value(
        votes, [*CONS_KEYS, "mp_app_id"], floor_hour("reported_at"), "reported_at", "votes", "previous_votes"
    )
    return with_prev.filter(F.col("votes") < F.col("previous_votes")).select(
        *CONS_KEYS, "mp_app_id", "reported_at", "previous_votes", "votes"
    )


def report_leader(candidates: str = "candidates"):
    """The mp_app_id with the strictly largest non-NULL vote of a report, else NULL."""
    voted = F.filter(candidates, lambda c: c["mp_app_id"].isNotNull() & c["mp_app_vote"].isNotNull())
    top = F.array_max(F.transform(voted, lambda c: c["mp_app_vote"]))
    leaders = F.filter(voted, lambda c: c["mp_app_vote"] == top)
    return F.when(F.size(leaders) == 1, leaders.getItem(0)["mp_app_id"])


def lead_changes_of(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """Per constituency: reports, how often the leader changed, and the final leader.

    Each report's leader comes from its candidate array (no shuffle); the previous
    leader is found per hour of report time and carried across hours; the counts are a
    partially aggregated `groupBy`.
    """
    reports = cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids)).select(
        *CONS_KEYS, "reported_at", report_leader().alias("leader")
    )
    with_prev = previous_value(reports, CONS_KEYS, floor_hour("reported_at"), "reported_at", "leader", "_prev")
    flagged = with_prev.withColumn(
        "_change", F.col("leader").isNotNull() & F.col("_prev").isNotNull() & (F.col("leader") != F.col("_prev"))
    )
    return flagged.groupBy(*CONS_KEYS).agg(
        F.count_distinct("reported_at").cast("bigint").alias("reports"),
        F.count_if("_change").cast("bigint").alias("lead_changes"),
        F.max_by("leader", "reported_at").alias("final_leader"),
    )


def reporting_completeness_of(constituency_info: DataFrame, cons_results: DataFrame,
                              exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """Per election: listed, reporting, complete, silent and unlisted constituencies."""
    listed = constituency_info.select(*CONS_KEYS).distinct().withColumn("_listed", F.lit(True))
    reporting = current_cons_reports(
        cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids)).select(
            *CONS_KEYS, "reported_at", "percent_count"
        )
    ).select(*CONS_KEYS, F.lit(True).alias("_reporting"), (F.col("percent_count") == 100).alias("_done"))
    both = listed.join(reporting, CONS_KEYS, "full")
    listed_c = F.coalesce("_listed", F.lit(False))
    rep_c = F.coalesce("_reporting", F.lit(False))
    counts = both.groupBy("election_id").agg(
        F.count_if(listed_c).cast("bigint").alias("listed"),
        F.count_if(rep_c).cast("bigint").alias("reporting"),
        F.count_if(rep_c & F.coalesce("_done", F.lit(False))).cast("bigint").alias("complete"),
        F.count_if(listed_c & ~rep_c).cast("bigint").alias("silent"),
        F.count_if(rep_c & ~listed_c).cast("bigint").alias("unlisted"),
    )
    # Elections seen only through placeholder rows still get a row of zeros.
    elections = constituency_info.select("election_id").union(cons_results.select("election_id")).distinct()
    metrics = ["listed", "reporting", "complete", "silent", "unlisted"]
    return elections.join(counts, "election_id", "left").select(
        "election_id", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def latest_national_party_totals_of(stats_party_docs: DataFrame) -> DataFrame:
    """National party totals from each election's latest valid raw document."""
    valid = stats_party_docs.filter(json_validity("body"))
    w = Window.partitionBy("election_id").orderBy(F.col("fetched_at").desc(), F.col("doc_id").desc())
    latest = valid.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    parsed = latest.withColumn("doc", F.from_json("body", DOCUMENT_SCHEMA))
    return parsed.select("election_id", "doc_id", F.inline("doc.result_party")).select(
        "election_id",
        "doc_id",
        json_lenient_long("party_id", "int").alias("party_id"),
        json_lenient_long("party_vote").alias("party_vote"),
        json_lenient_double("party_vote_percent").alias("party_vote_percent"),
    )


def national_list_reconciliation_of(stats_party_docs: DataFrame, cons_results: DataFrame) -> DataFrame:
    """Per election and party: votes of the latest valid national document next to the sum
    of current constituency list votes, and their difference."""
    keys = ["election_id", "party_id"]
    national = latest_national_party_totals_of(stats_party_docs).groupBy(*keys).agg(
        F.sum("party_vote").alias("national_votes")
    )
    listed = fact_vote_party_from(cons_results).groupBy(*keys).agg(
        F.sum("party_list_vote").cast("bigint").alias("constituency_votes")
    )
    return (
        national.join(listed, keys, "full")
        .filter(F.col("party_id").isNotNull())
        .select(*keys, "national_votes", "constituency_votes",
                (F.col("constituency_votes") - F.col("national_votes")).alias("difference"))
    )


def document_validity_counts(stats_party_docs: DataFrame) -> DataFrame:
    """Per election and feed: documents received, valid and invalid."""
    parsed = parse_party_documents(stats_party_docs)
    return parsed.groupBy("election_id", "feed").agg(
        F.count("*").cast("bigint").alias("documents"),
        F.count_if("is_valid").cast("bigint").alias("valid"),
        F.count_if(~F.col("is_valid")).cast("bigint").alias("invalid"),
    )


def stored_rank_check_of(fvc: DataFrame) -> DataFrame:
    """Candidate rows whose stored rank is outside the range their votes allow."""
    rows = fvc.filter(F.col("mp_candidate_vote").isNotNull())
    low = F.rank().over(Window.partitionBy(*CONS_KEYS).orderBy(F.col("mp_candidate_vote").desc()))
    same = F.count("*").over(Window.partitionBy(*CONS_KEYS, "mp_candidate_vote"))
    ranged = rows.withColumn("expected_low", low.cast("bigint")).withColumn(
        "expected_high", (F.col("expected_low") + same - 1).cast("bigint")
    )
    bad = F.col("mp_app_rank").isNull() | (F.col("mp_app_rank") < F.col("expected_low")) | (
        F.col("mp_app_rank") > F.col("expected_high")
    )
    return ranged.filter(bad).select(
        "election_id", "cons_id", "mp_candidate_id", "mp_candidate_vote", "mp_app_rank",
        "expected_low", "expected_high",
    )


def stored_percent_check_of(star: Star, tolerance: float = 0.01) -> DataFrame:
    """Stored percentages on either ballot that disagree with recomputed ones."""

    def flagged(df: DataFrame, vote: str, stored: str, ballot: str, entry) -> DataFrame:
        rows = df.filter(F.col(vote).isNotNull())
        total = F.sum(vote).over(Window.partitionBy(*CONS_KEYS))
        out = rows.select(
            *CONS_KEYS,
            F.lit(ballot).alias("ballot"),
            entry.alias("entry"),
            F.col(stored).alias("stored_percent"),
            percent(vote, total).alias("computed_percent"),
        )
        off = (
            F.col("stored_percent").isNull()
            | F.col("computed_percent").isNull()
            | (F.abs(F.col("stored_percent") - F.col("computed_percent")) > tolerance)
        )
        return out.filter(off)

    cand = flagged(star.fvc, "mp_candidate_vote", "mp_app_vote_percent", "candidate", F.col("mp_candidate_id"))
    lst = flagged(star.fvp, "party_list_vote", "party_list_vote_percent", "list", F.col("party_id").cast("string"))
    return cand.unionByName(lst)


def turnout_reconciliation_of(province_results: DataFrame, fvp: DataFrame) -> DataFrame:
    """Province-reported valid list votes against the sum of constituency list votes."""
    current = current_province_reports(
        province_results.select("election_id", "prov_id", "reported_at", "party_list_valid_votes")
    )
    sums = fvp.groupBy("election_id", "prov_id").agg(
        F.sum("party_list_vote").cast("bigint").alias("constituency_sum")
    )
    return current.join(sums, ["election_id", "prov_id"], "inner").select(
        "election_id",
        "prov_id",
        F.col("party_list_valid_votes").alias("reported_valid"),
        "constituency_sum",
        (F.col("constituency_sum") - F.col("party_list_valid_votes")).alias("difference"),
    )


def registered_overrun_of(fvc: DataFrame, constituency_info: DataFrame) -> DataFrame:
    """Constituencies whose current candidate votes exceed their registered voters."""
    ballots = fvc.groupBy(*CONS_KEYS).agg(F.sum("mp_candidate_vote").cast("bigint").alias("ballots"))
    registered = dim_constituency_from(constituency_info).select(
        *CONS_KEYS, F.col("registered_vote").alias("registered")
    )
    return (
        ballots.join(registered, CONS_KEYS, "inner")
        .filter(F.col("ballots") > F.col("registered"))
        .select("election_id", "cons_id", "registered", "ballots")
    )


def list_number_gaps_of(party_lists: DataFrame) -> DataFrame:
    """Party lists with repeated, missing or NULL list numbers."""
    elements = (
        party_lists.filter(F.col("party_no").isNotNull())
        .distinct()
        .select("election_id", "party_no", F.explode("party_list_candidates").alias("e"))
        .select("election_id", "party_no", F.col("e.list_no").alias("list_no"))
    )
    per_no = elements.groupBy("election_id", "party_no", "list_no").agg(F.count("*").alias("_n"))
    per_list = per_no.groupBy("election_id", "party_no").agg(
        F.sum("_n").cast("bigint").alias("entries"),
        F.coalesce(F.sum(F.when(F.col("list_no").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_list_no"),
        F.max("list_no").alias("max_list_no"),
        F.count_if(F.col("list_no").isNotNull() & (F.col("_n") >= 2)).cast("bigint").alias("duplicated"),
        F.count_if(F.col("list_no") >= 1).cast("bigint").alias("_held"),
    )
    missing = F.when(
        F.col("max_list_no").isNull(), F.lit(0)
    ).otherwise(F.greatest(F.col("max_list_no"), F.lit(0)) - F.col("_held")).cast("bigint")
    return (
        per_list.withColumn("missing", missing)
        .filter((F.col("duplicated") > 0) | (F.col("missing") > 0) | (F.col("null_list_no") > 0))
        .select("election_id", "party_no", "entries", "null_list_no", "max_list_no", "duplicated", "missing")
    )


def bad_party_ids(cons_results: DataFrame) -> DataFrame:
    """Result entries whose party id is present but unusable, with their position."""

    def entries(array: str, ballot: str) -> DataFrame:
        return (
            cons_results.select(*CONS_KEYS, "reported_at", F.posexplode(array).alias("_pos", "_e"))
            .select(
                *CONS_KEYS,
                "reported_at",
                F.lit(ballot).alias("ballot"),
                (F.col("_pos") + 1).cast("int").alias("position"),
                F.col("_e.party_id").alias("raw_party_id"),
            )
            .filter(~usable_int_text("raw_party_id"))
        )

    return entries("candidates", "candidate").unionByName(entries("result_party", "list")).distinct()


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, NULL equal to NULL) and repeats.

    Row hashes are counted first, for all tables at once. Whole rows are compared only
    where a hash is there more than once, so tables with few repeats shuffle hashes alone.
    """
    hashes = [df.select(F.lit(name).alias("table_name"), F.xxhash64(*df.columns).alias("_hash")) for name, df in tables.items()]
    repeated = stored(reduce(DataFrame.unionByName, hashes).groupBy("table_name", "_hash").count().filter("count > 1"))
    parts = []
    for name, df in tables.items():
        own = repeated.filter(F.col("table_name") == name)
        alike = df.withColumn("_hash", F.xxhash64(*df.columns)).join(own.select("_hash"), "_hash", "left_semi")
        groups = alike.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        repeats = groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated"))
        parts.append(
            df.agg(F.count("*").alias("rows")).crossJoin(repeats).select(
                F.lit(name).alias("table_name"), "rows", (F.col("rows") - F.col("repeated")).alias("distinct_rows"), "repeated"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def margin_quantiles_of(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of winning margins per election."""
    margins = v_scatter_competition_of(star).filter(F.col("margin_of_victory").isNotNull())
    q = F.percentile_approx("margin_of_victory", [0.1, 0.5, 0.9], accuracy)
    return margins.groupBy("election_id").agg(F.count("*").cast("bigint").alias("n"), q.alias("_q")).select(
        "election_id",
        "n",
        F.col("_q")[0].cast("bigint").alias("p10"),
        F.col("_q")[1].cast("bigint").alias("p50"),
        F.col("_q")[2].cast("bigint").alias("p90"),
    )


def distinct_candidate_names_of(candidate_info: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trimmed candidate names per election (HyperLogLog++)."""
    names = candidate_info.select(
        "election_id", F.regexp_replace("mp_app_name", r"^\s+|\s+$", "").alias("name")
    ).filter(F.col("name").isNotNull())
    return names.groupBy("election_id").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names")
    )


# (spark, folder) jobs -----------------------------------------------------------------


def late_report_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write late reports to a quarantine table of this run, and return that table."""
    return stored(late_reports(Feeds(spark, folder).cons_results))


def vote_regression_audit(spark: SparkSession, folder: str) -> DataFrame:
    return vote_regressions(Feeds(spark, folder).cons_results)


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return lead_changes_of(Feeds(spark, folder).cons_results)


def reporting_completeness(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return reporting_completeness_of(f.constituency_info, f.cons_results)


def latest_national_party_totals(spark: SparkSession, folder: str) -> DataFrame:
    return latest_national_party_totals_of(Feeds(spark, folder).stats_party_docs)


def stored_rank_check(spark: SparkSession, folder: str) -> DataFrame:
    return stored_rank_check_of(Star.from_folder(spark, folder).fvc)


def stored_percent_check(spark: SparkSession, folder: str) -> DataFrame:
    return stored_percent_check_of(Star.from_folder(spark, folder))


def turnout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return turnout_reconciliation_of(star.feeds.province_results, star.fvp)


def registered_overrun_check(spark: SparkSession, folder: str) -> DataFrame:
    star = Star.from_folder(spark, folder)
    return registered_overrun_of(star.fvc, star.feeds.constituency_info)


def list_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return list_number_gaps_of(Feeds(spark, folder).party_lists)


def bad_party_id_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write entries with an unusable party id to a quarantine table of this run, and
    return that table."""
    return stored(bad_party_ids(Feeds(spark, folder).cons_results))


def national_list_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return national_list_reconciliation_of(f.stats_party_docs, f.cons_results)


def duplicate_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return duplicate_rows({name: f.table(name) for name in RAW_TABLES})


def margin_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return margin_quantiles_of(Star.from_folder(spark, folder))


def distinct_candidate_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_candidate_names_of(Feeds(spark, folder).candidate_info)


def document_validity(spark: SparkSession, folder: str) -> DataFrame:
    return document_validity_counts(Feeds(spark, folder).stats_party_docs)
