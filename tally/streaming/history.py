"""Every result that was ever current, with the period it stood.

Published tables are overwritten with each refresh, so what a dashboard showed last night is
gone. The history keeps it: one row per report that was the newest known one of its
constituency when it was fetched, valid until the next such report was.

New reports are merged with the periods stored so far. A report that was outdated when it
was fetched stays outdated whatever else arrives, so the stored periods stand for all
earlier reports, none of which is read again. For the same reason the order in which
reports are merged does not matter: one fetched earlier than what is stored splits a period.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import floor_hour, timestamp_literal
from tally.operators.sequence import max_of_strictly_earlier, next_value
from tally.session import scratch_folder, stored
from tally.sources.tables import Feeds
from tally.streaming.current_results import report_summary
from tally.streaming.versions import held_rows, newest_commit, write_version

KEYS = ["election_id", "cons_id"]
PAYLOAD = ["prov_id", "percent_count", "counted_vote_stations", "candidate_votes", "list_votes"]
OUTPUT = [*KEYS, "reported_at", "valid_from", "valid_to", *PAYLOAD]
PERIODS = (
    "election_id bigint, cons_id string, reported_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "prov_id string, percent_count double, counted_vote_stations int, candidate_votes bigint, list_votes bigint"
)


def ever_current(fetched: DataFrame) -> DataFrame:
    """The rows of `fetched (election_id, cons_id, reported_at, valid_from, held, ...)` that were
    reported later than all fetched before or with them. Of two rows for the same report, the
    one that is `held` already stays.

    Works per hour of fetch time, so a constituency with very many reports is many tasks. The
    hours and their summaries both start from `at_once`, so it is written first.
    """
    rest = F.struct("reported_at", "held", F.struct(*PAYLOAD).alias("p"))
    at_once = stored(
        fetched.groupBy(*KEYS, "valid_from").agg(F.max(rest).alias("r")).select(
            *KEYS, "valid_from", "r.reported_at", "r.held", "r.p.*"
        )
    )
    known = max_of_strictly_earlier(at_once, KEYS, floor_hour("valid_from"), "valid_from", "reported_at", "_known")
    return known.filter(F.col("_known").isNull() | (F.col("reported_at") > F.col("_known"))).drop("_known")


def merge_reports(spark: SparkSession, cons_results: DataFrame, table: str) -> int:
    """Add reports to the history under `table` and return its version.

    Reports may come in any order and more than once; a run that adds nothing keeps the
    version. Only elections with a new period are written. Reports without a time of fetching
    or reporting are left out.
    """
    reports = (
        report_summary(cons_results).withColumnRenamed("fetched_at", "valid_from")
        .filter(F.col("valid_from").isNotNull() & F.col("reported_at").isNotNull())
        .withColumn("held", F.lit(False))
    )
    head = newest_commit(spark, table)
    version = -1
    if head is not None:
        version = head.first()["version"]
        # A report without a constituency cannot be found again, so it always counts as new.
        held = held_rows(spark, table, head, "periods").withColumn("held", F.col("cons_id").isNotNull())
        reports = reports.unionByName(held.select(reports.columns))
    new = stored(ever_current(reports))
    if head is not None:
        added = stored(new.filter(~F.col("held")).select("election_id").distinct())
        if added.isEmpty():
            return version
        new = new.join(added, "election_id", "left_semi")
    periods = next_value(new, KEYS, floor_hour("valid_from"), "valid_from", "valid_from", "valid_to")
    write_version(spark, table, version + 1, {"periods": periods.select(*OUTPUT)}, head)
    return version + 1


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All periods, closed and open; none for a table that no report was merged into."""
    head = newest_commit(spark, table)
    if head is None:
        return spark.createDataFrame([], PERIODS)
    return held_rows(spark, table, head, "periods").select(*OUTPUT)


def results_as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """What was current at a moment: at most one row per constituency."""
    moment = timestamp_literal(at)
    return history.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def current_results_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's reports in two parts, split at the median fetch time, and return
    the history table."""
    cons_results = Feeds(spark, folder).cons_results
    table = scratch_folder(spark, f"results-history-{uuid.uuid4().hex}")
    half = cons_results.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    if half is not None:
        merge_reports(spark, cons_results.filter(F.col("fetched_at") <= timestamp_literal(half)), table)
    merge_reports(spark, cons_results, table)
    return read_history(spark, table)
