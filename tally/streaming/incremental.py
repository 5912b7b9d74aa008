"""Incremental refresh of the list-ballot fact from newly fetched reports.

Layout under `table`:

- `v=<n>/reports`: the report held per constituency (election_id, cons_id, reported_at),
  including constituencies whose current report has no list rows;
- `v=<n>/fact`: the fact rows of those reports;
- `_commits/<n>`: a one-row record (version, high-water mark of `fetched_at`), written
  only after both data folders of version n are complete.

A run reads the highest committed version, takes only rows fetched after its high-water
mark, keeps the newest report per constituency among them, and replaces a
constituency's rows as one unit when that report is newer than the one held. It writes
version n+1 in full and then its commit record. A run that fails before committing
leaves version n current; the rerun rewrites n+1 from the same input, so the result is
the same. Versions older than the last two can be removed by the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import timestamp_literal
from tally.operators.current import current_cons_reports
from tally.plans import silver
from tally.plans.star import fact_vote_party_from
from tally.session import scratch_folder
from tally.sources.tables import Feeds
from tally.streaming.versions import held_rows, newest_commit, write_version

KEYS = ["election_id", "cons_id"]
FACT_COLUMNS = ["election_id", "prov_id", "cons_id", "party_id", "party_list_vote", "party_list_vote_percent"]


def last_commit(spark: SparkSession, table: str) -> tuple[int, object] | None:
    """(version, high-water mark) of the newest committed version, or None."""
    head = newest_commit(spark, table)
    row = head.select("version", "high_water").first() if head is not None else None
    return (row["version"], row["high_water"]) if row else None


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The list-ballot fact as of the newest committed version."""
    head = newest_commit(spark, table)
    if head is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return held_rows(spark, table, head, "fact").select(*FACT_COLUMNS)


def refresh(spark: SparkSession, cons_results: DataFrame, table: str, until=None,
            exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> int:
    """Merge rows fetched after the last high-water mark (and at or before `until`).

    Only elections with a newer report are written, whole, into the new version; the
    commit says which version holds each election, so files of the others stay as they
    are. Returns the version committed (unchanged if nothing new arrived).
    """
    head = newest_commit(spark, table)
    version, mark = last_commit(spark, table) if head is not None else (-1, None)
    rows = cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids))
    if mark is not None:
        rows = rows.filter(F.col("fetched_at") > timestamp_literal(mark))
    if until is not None:
        rows = rows.filter(F.col("fetched_at") <= timestamp_literal(until))
    high_water = rows.agg(F.max("fetched_at")).first()[0]
    if high_water is None:
        return version
    version += 1
    winners = current_cons_reports(
        rows.select("election_id", "prov_id", "cons_id", "reported_at", "result_party")
    )
    if head is not None:
        held = held_rows(spark, table, head, "reports")
        winners = winners.join(held.withColumnRenamed("reported_at", "_held"), KEYS, "left").filter(
            F.col("_held").isNull() | (F.col("reported_at") > F.col("_held"))
        ).drop("_held")
    reports = winners.select(*KEYS, "reported_at")
    fact = fact_vote_party_from(winners, exclude_cons_ids).select(*FACT_COLUMNS)
    if head is not None:
        touched, replaced = winners.select("election_id").distinct(), winners.select(*KEYS)
        kept = held.join(touched, "election_id", "left_semi").join(replaced, KEYS, "left_anti")
        reports = reports.unionByName(kept.select(*KEYS, "reported_at"))
        kept = held_rows(spark, table, head, "fact").join(touched, "election_id", "left_semi").join(replaced, KEYS, "left_anti")
        fact = fact.unionByName(kept.select(*FACT_COLUMNS))
    write_version(spark, table, version, {"reports": reports, "fact": fact}, head, high_water=timestamp_literal(high_water))
    return version


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the merge twice over the folder's reports (split at the median fetch time)."""
    cons_results = Feeds(spark, folder).cons_results
    table = scratch_folder(spark, f"incremental-fvp-{uuid.uuid4().hex}")
    split = cons_results.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    refresh(spark, cons_results, table, until=split)
    refresh(spark, cons_results, table)
    return read_fact(spark, table)
