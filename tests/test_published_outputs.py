"""What users receive: merged facts, CSV files, dashboard tables, numbers from documents."""

import datetime as dt
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from tally.functions import stamp_updated_at
from tally.plans import audits, pipeline, silver
from tally.plans.pipeline import conformed_star
from tally.plans.star import Star
from tally.sources.documents import json_validity
from tally.sources.tables import Feeds
from tally.streaming import incremental


@pytest.fixture
def process_in_new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def reports(spark, rows):
    """Constituency reports `(election, constituency, reported and fetched at, votes)`."""
    party = "array(struct('1' AS party_id, votes AS party_list_vote, 50.0D AS party_list_vote_percent))"
    frame = spark.createDataFrame(rows, "election_id long, cons_id string, at string, votes int")
    return frame.selectExpr(
        "election_id", "'P' AS prov_id", "cons_id", "CAST(at AS timestamp_ntz) AS reported_at",
        "CAST(at AS timestamp_ntz) AS fetched_at", f"{party} AS result_party",
    )


def test_merges_within_a_night_in_another_time_zone(spark, tmp_path, process_in_new_york):
    table = str(tmp_path / "fact")
    rows = [
        (1, "P_1", "2025-03-09 17:00:00.000001", 10),
        (2, "P_1", "2025-03-09 17:30:00.000002", 5),
        (1, "P_2", "2025-03-09 18:00:00.000003", 20),
        (1, "P_1", "2025-03-09 19:00:00.000004", 30),
    ]
    for k in range(1, 5):
        assert incremental.refresh(spark, reports(spark, rows[:k]), table) == k - 1
        assert incremental.refresh(spark, reports(spark, rows[:k]), table) == k - 1  # nothing is new
    got = sorted((r.election_id, r.cons_id, r.party_list_vote) for r in incremental.read_fact(spark, table).collect())
    assert got == [(1, "P_1", 30), (1, "P_2", 20), (2, "P_1", 5)]
    # Election 2 came in one version only; later ones do not hold it.
    holds = {v: spark.read.parquet(f"{table}/v={v}/fact").where("election_id = 2").count() for v in range(4)}
    assert holds == {0: 0, 1: 1, 2: 0, 3: 0}


def test_load_time_is_kept_in_another_time_zone(spark, process_in_new_york):
    at = dt.datetime(2026, 1, 1)
    shown = spark.range(1).select(stamp_updated_at(at).cast("string")).first()[0]
    assert shown == "2026-01-01 00:00:00"


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_exported_files_hold_the_written_values(spark, root, data):
    folder = os.path.join(root, data)
    star = conformed_star(Star.from_folder(spark, folder))
    for row in pipeline.export_gold_csv(spark, folder).collect():
        assert (row.rows, row.unchanged) == (star[row.table_name].count(), True), row.table_name
    lines = [r.value for r in pipeline.candidate_csv_lines(spark, folder).collect()]
    header = ",".join(star["dim_mp_candidate"].columns)
    assert any(line.lstrip("\ufeff") == header for line in lines)
    names = {r[0] for r in star["dim_mp_candidate"].select("mp_candidate_id").where("mp_candidate_id is not null").collect()}
    assert all(any(str(name) in line for line in lines) for name in sorted(names)[:50])


def test_changed_values_show_in_the_content(spark):
    table = spark.createDataFrame([(1, None, "a"), (2, "b", ""), (2, "b", "")], "k int, x string, y string")
    content = lambda frame: pipeline._content(frame, "c").first().c
    assert content(table) == content(table.repartition(3).withColumn("y", F.nullif("y", F.lit(""))))
    assert content(table) != content(table.selectExpr("k", "y AS x", "x AS y"))
    assert content(table) != content(table.distinct())


def test_another_session_reads_the_dashboard(spark, root, tmp_path):
    database = f"dashboard_{uuid.uuid4().hex}"
    star = Star.from_folder(spark, os.path.join(root, "sf0.001"))
    pipeline.publish_views(star, database, str(tmp_path))
    other = spark.newSession()
    assert {t.name for t in other.catalog.listTables(database)} == {
        "total_voter", "top_party_constituency", "view_bar_party_seat", "v_kpi_top_party_seat",
        "v_heatmap_province_party", "v_scatter_competition", "v_map_winner_constituency", "v_map_winner_party",
    }
    assert other.table(f"{database}.view_bar_party_seat").count() > 0


def test_numbers_of_national_documents(spark):
    body = (
        '{"result_party": [{"party_id": 7, "party_vote": 12345678.0, "party_vote_percent": "NaN",'
        ' "candidates": [{"mp_app_id": "a", "mp_app_vote": 12345678.0, "mp_app_rank": 1}]}]}'
    )
    docs = spark.createDataFrame([(1, "stats_party", 5, body)], "doc_id long, feed string, election_id long, body string")
    docs = docs.withColumn("fetched_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    for frame in (silver.party_vote_summary(docs), audits.latest_national_party_totals_of(docs)):
        row = frame.first()
        assert (row.party_id, row.party_vote, row.party_vote_percent) == (7, 12345678, None)
        assert "Python" not in frame._jdf.queryExecution().toString()
    assert silver.candidate_votes_detail(docs).first().mp_app_vote == 12345678


@pytest.mark.parametrize(
    "text, valid",
    [("{}", True), (' {"a": [1, 2]} ', True), ("7", True), ('"x"', True), ("null", True), ('{"a":1} x', False), ("1, 2", False),
     ("{'a': 1}", False), ("NaN", False), ('{"a":', False), ("", False), (None, False), ('"a":1', False), ("[1]]", False)],
)
def test_validity_of_documents(spark, text, valid):
    frame = spark.createDataFrame([(text,)], "body string")
    assert frame.select(json_validity("body")).first()[0] is valid
