"""The history of current results: any split of the reports gives the same periods."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tally.functions import timestamp_literal
from tally.plans.audits import late_reports
from tally.schemas import CONS_RESULTS_SCHEMA
from tally.sources.tables import Feeds
from tally.streaming import current_results, history, streaming_sql
from tests.compare import assert_same_rows, duckdb_over


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_of_folder(spark, root, name):
    folder = os.path.join(root, name)
    assert_same_rows(history.current_results_history(spark, folder), duckdb_over(folder), streaming_sql.CURRENT_RESULTS_HISTORY_SQL)


@pytest.mark.parametrize("split", ["by hash", "newest first"])
def test_any_split_gives_the_same_history(spark, root, tmp_path, split):
    folder, table = os.path.join(root, "odd"), str(tmp_path / "history")
    reports = Feeds(spark, folder).cons_results
    if split == "by hash":
        parts = [reports.filter(F.pmod(F.hash("cons_id", "reported_at"), F.lit(3)) == k) for k in range(3)]
    else:
        half = timestamp_literal(reports.select(F.percentile_approx("fetched_at", 0.5)).first()[0])
        parts = [reports.filter(F.col("fetched_at") > half), reports.filter(F.col("fetched_at") <= half)]
    for part in parts:
        version = history.merge_reports(spark, part, table)
    # A rerun over the same reports adds nothing.
    assert history.merge_reports(spark, reports, table) == version
    periods = history.read_history(spark, table)
    assert_same_rows(periods, duckdb_over(folder), streaming_sql.CURRENT_RESULTS_HISTORY_SQL)
    assert periods.join(late_reports(reports), ["election_id", "cons_id", "reported_at"]).count() == 0
    current = current_results.newest_per_constituency(current_results.report_summary(reports))
    still = periods.filter("valid_to is null").select("election_id", "cons_id", "reported_at", "candidate_votes", "list_votes")
    assert sorted(still.collect(), key=str) == sorted(current.select(still.columns).collect(), key=str)


def test_past_results_can_be_read_again(spark, tmp_path):
    start = datetime(2026, 2, 8, 18)
    # Made-up reports of one constituency: (reported, fetched) in minutes, the third one late.
    times = [(0, 1), (20, 21), (10, 30), (40, 41)]
    rows = [(1, "A", "A_1", start + timedelta(minutes=r), start + timedelta(minutes=f), 1.0, 1, None, None) for r, f in times]
    reports = spark.createDataFrame(rows, CONS_RESULTS_SCHEMA)
    table = str(tmp_path / "history")
    history.merge_reports(spark, reports.limit(0), table)
    for k in (0, 3, 2, 1):
        history.merge_reports(spark, spark.createDataFrame(rows[k : k + 1], CONS_RESULTS_SCHEMA), table)
    periods = history.read_history(spark, table)
    assert periods.count() == 3
    shown = [history.results_as_of(periods, start + timedelta(minutes=m)).collect() for m in (0, 1, 35, 41)]
    assert [[(r.reported_at - start).seconds // 60 for r in rows] for rows in shown] == [[], [0], [20], [40]]


def test_a_merge_reads_its_reports_once(spark, tmp_path):
    start = datetime(2026, 2, 8, 18)
    rows = [(1, "A", f"A_{k}", start, start + timedelta(minutes=k), 1.0, 1, None, None) for k in range(20)]
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(percent):
        read.add(1)
        return percent

    reports = spark.createDataFrame(rows, CONS_RESULTS_SCHEMA).withColumn("percent_count", counted("percent_count"))
    history.merge_reports(spark, reports, str(tmp_path / "history"))
    assert read.value == len(rows)
    history.merge_reports(spark, reports, str(tmp_path / "history"))
    assert read.value == 2 * len(rows)


def test_a_stored_report_keeps_its_values(spark, tmp_path):
    start = datetime(2026, 2, 8, 18)
    table = str(tmp_path / "history")

    # Made-up reports; those without a constituency are never found among the stored ones.
    def merge(*reports):
        rows = [(1, "A", cons, start, start + timedelta(minutes=m), 1.0, stations, None, None) for cons, m, stations in reports]
        return history.merge_reports(spark, spark.createDataFrame(rows, CONS_RESULTS_SCHEMA), table)

    assert merge(("A_1", 5, 3)) == 0
    assert merge(("A_1", 5, 9), ("A_1", 6, 9)) == 0
    assert merge((None, 5, 3)) == 1
    assert merge((None, 5, 9), ("A_1", 5, 9)) == 2
    periods = history.read_history(spark, table).select("cons_id", "counted_vote_stations", "valid_to").collect()
    assert sorted(map(tuple, periods), key=str) == [("A_1", 3, None), (None, 9, None)]
