"""What every nightly refresh changes in the list-ballot fact.

A refresh at midnight shows each constituency's newest report among those fetched by then.
Copies of the fact elsewhere follow it by these changes alone: applied in order to an empty
table, they give the fact.

A constituency adds at most one report a night, the newest fetched since the night before, and
only if no earlier night had a newer one. Every such report brings its own votes in and takes
the last one's out, so no night's fact is ever built whole.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import lenient_int, timestamp_literal
from tally.operators.current import latest_per_key
from tally.plans import silver
from tally.session import scratch_folder
from tally.sources.tables import Feeds

KEYS = ["election_id", "cons_id"]
CHANGES = (
    "refreshed_at timestamp_ntz, election_id bigint, cons_id string, party_id int, change string, "
    "old_votes bigint, new_votes bigint"
)


def changes_of(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """One row per refresh, constituency and party whose list votes differ from the night before.

    A party's entries are added up and missing votes skipped; votes that are all missing differ
    from every number. Reports without a time of fetching or reporting are left out.
    """
    midnight = F.date_add(F.to_date("fetched_at"), 1).cast("timestamp_ntz")
    reports = cons_results.filter(
        ~F.col("cons_id").isin(*exclude_cons_ids) & F.col("fetched_at").isNotNull() & F.col("reported_at").isNotNull()
    ).select(*KEYS, "reported_at", "result_party", midnight.alias("night"))
    nights = Window.partitionBy(*KEYS).orderBy("night")
    known = F.max("reported_at").over(nights.rowsBetween(Window.unboundedPreceding, -1))
    shown = (
        latest_per_key(reports, [*KEYS, "night"])
        .withColumn("known", known)
        .filter(F.col("known").isNull() | (F.col("reported_at") > F.col("known")))
        .withColumn("replaced", F.lead("night").over(nights))
    )
    votes = (
        shown.select(*KEYS, "night", "replaced", F.inline("result_party"))
        .select(*KEYS, "night", "replaced", lenient_int("party_id").alias("party_id"), "party_list_vote")
        .filter(F.col("party_id").isNotNull())
        .groupBy(*KEYS, "night", "replaced", "party_id")
        .agg(F.sum("party_list_vote").cast("bigint").alias("votes"))
    )
    sides = F.array(
        F.struct(F.col("night").alias("refreshed_at"), F.lit(True).alias("is_new")),
        F.struct(F.col("replaced").alias("refreshed_at"), F.lit(False).alias("is_new")),
    )
    compared = (
        votes.select(*KEYS, "party_id", "votes", F.inline(sides))
        .filter(F.col("refreshed_at").isNotNull())
        .groupBy("refreshed_at", *KEYS, "party_id")
        .agg(
            F.bool_or(~F.col("is_new")).alias("was"),
            F.bool_or("is_new").alias("stays"),
            F.max(F.when(~F.col("is_new"), F.col("votes"))).alias("old_votes"),
            F.max(F.when(F.col("is_new"), F.col("votes"))).alias("new_votes"),
        )
    )
    change = F.when(~F.col("was"), "added").when(~F.col("stays"), "removed").otherwise("changed")
    same = F.col("was") & F.col("stays") & F.col("old_votes").eqNullSafe(F.col("new_votes"))
    return compared.filter(~same).select(
        "refreshed_at", *KEYS, "party_id", change.alias("change"), "old_votes", "new_votes"
    )


def publish_changes(cons_results: DataFrame, table: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Write the changes of the refreshes at midnight of the days `first` to `last` into `table`.

    Each refresh has a folder of its own, which a repeated run replaces, so no change is there
    twice. Without bounds, all refreshes are written. Only elections with reports fetched since
    the night before `first` are read whole.
    """
    reports = cons_results
    if last is not None:
        reports = reports.filter(F.col("fetched_at") < F.lit(last).cast("timestamp_ntz"))
    if first is not None:
        since = F.lit(first - dt.timedelta(days=1)).cast("timestamp_ntz")
        reports = reports.join(reports.filter(F.col("fetched_at") >= since).select("election_id").distinct(), "election_id", "left_semi")
    changes = changes_of(reports)
    if first is not None:
        changes = changes.filter(F.col("refreshed_at") >= F.lit(first).cast("timestamp_ntz"))
    (
        changes.withColumn("refresh_date", F.to_date("refreshed_at"))
        .hint("rebalance", "refresh_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("refresh_date")
        .parquet(table)
    )


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{CHANGES}, refresh_date date").parquet(table).drop("refresh_date")


def fact_at(changes: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """`(election_id, cons_id, party_id, votes)` after all changes up to `at`, or after all."""
    if at is not None:
        changes = changes.filter(F.col("refreshed_at") <= timestamp_literal(at))
    newest = changes.groupBy(*KEYS, "party_id").agg(F.max(F.struct("refreshed_at", "change", "new_votes")).alias("last"))
    return newest.filter(F.col("last.change") != "removed").select(*KEYS, "party_id", F.col("last.new_votes").alias("votes"))


def daily_result_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the changes of the folder's reports in two runs that share one refresh, and
    return the change table."""
    cons_results = Feeds(spark, folder).cons_results
    table = scratch_folder(spark, f"result-changes-{uuid.uuid4().hex}")
    half = cons_results.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    day = half.date() if half is not None else None
    if day is not None:
        publish_changes(cons_results, table, last=day)
    publish_changes(cons_results, table, first=day)
    return read_changes(spark, table)
