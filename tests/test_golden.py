"""Expected rows of every report on the invented golden election (worked out from the
rules, not by running anything), and publishing on clean data."""

import datetime as dt
import os

import pytest

from tally.plans import pipeline, reports
from tally.plans.star import Star
from tests.golden import golden_rows, write_golden

AT = dt.datetime(2026, 2, 9, 0, 0, 0)


@pytest.fixture(scope="module")
def golden(spark, root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_golden(spark, os.path.join(root, "sf0.001"), folder)


def rows(df, *cols):
    out = []
    for r in df.collect():
        vals = tuple(round(r[c], 6) if isinstance(r[c], float) else r[c] for c in cols)
        out.append(vals)
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def expect(*items):
    return sorted(items, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_list_ballot_wins(spark, golden):
    got = rows(reports.list_ballot_wins(spark, golden), "name", "total_wins")
    assert got == expect(("Red", 3), ("Blue", 2), ("Gold", 1), ("Green", 0))


def test_province_margin(spark, golden):
    got = rows(reports.province_margin(spark, golden), "province", "vote_diff")
    assert got == expect(("Beta", 0), ("Alpha", 201), ("Beta", None))


def test_votes_per_seat(spark, golden):
    got = rows(reports.votes_per_seat(spark, golden), "name", "total_party_vote", "total_cons_wins", "votes_per_seat")
    assert got == expect(("Blue", 810, 1, 810), ("Red", 951, 2, 475), ("Green", 199, 0, None))


def test_lowest_winning_votes(spark, golden):
    got = rows(reports.lowest_winning_votes(spark, golden), "prov_id", "cons_no", "mp_candidate_vote", "mp_app_vote_percent")
    assert got == expect(("BBB", 1, 90, 100.0), ("BKK", 3, 250, 62.5), ("BKK", 2, 400, 40.0), ("BKK", 1, 500, 50.0))


def test_split_ticket_gap(spark, golden):
    got = rows(reports.split_ticket_gap(spark, golden), "cons_id", "party_id", "party_vote_percent", "vote_gap")
    assert got == expect(
        ("BKK_1", 3, 12.375, 7.625), ("BKK_1", 2, 37.5, 7.5), ("BKK_2", 3, 12.5, 7.5),
        ("BKK_3", 1, 66.666667, 4.166667), ("BKK_3", 2, 33.333333, 4.166667),
        ("BKK_2", 1, 43.75, 3.75), ("BKK_2", 2, 43.75, 3.75), ("BKK_1", 1, 50.125, 0.125),
    )


def test_province_dominance(spark, golden):
    got = rows(reports.province_dominance(spark, golden), "province", "name", "party_percent", "vote_percent")
    assert got == expect(("Beta", "Grey", 100, 100), ("Alpha", "Red", 66, 47), ("Alpha", "Blue", 33, 35), ("Alpha", "Green", 0, 16))


def test_largest_remainder(spark, golden):
    got = rows(reports.apportion_largest_remainder(spark, golden), "party_id", "list_seats")
    assert got == expect((1, 40), (2, 34), (4, 17), (3, 9))


def test_kpis(spark, golden):
    assert rows(reports.total_voter(spark, golden), "sum") == [(2370,)]
    assert rows(reports.top_party_constituency(spark, golden), "name", "total_vote") == [("Red", 951)]
    assert rows(reports.v_kpi_top_party_seat(spark, golden), "name", "total_seats") == [("Red", 42)]


def test_bar_seats_only_parties_on_both_ballots(spark, golden):
    got = rows(reports.view_bar_party_seat(spark, golden), "name", "total_seats")
    assert got == expect(("Red", 42), ("Blue", 35), ("Green", 9))
    full = rows(reports.total_seats(spark, golden), "party_id", "constituency_seats", "list_seats", "total_seats")
    assert full == expect((1, 2, 40, 42), (2, 1, 34, 35), (3, 0, 9, 9), (4, 0, 17, 17), (5, 1, 0, 1))


def test_heatmap(spark, golden):
    got = rows(reports.v_heatmap_province_party(spark, golden), "province", "name", "vote_percent")
    assert got == expect(
        ("Alpha", "Red", 42.266667), ("Alpha", "Blue", 33.333333), ("Alpha", "Green", 8.844444),
        ("Alpha", "Gold", 15.555556), ("Beta", "Blue", 50.0), ("Beta", "Gold", 50.0),
    )


def test_scatter(spark, golden):
    got = rows(reports.v_scatter_competition(spark, golden), "cons_id", "province", "candidate_count",
               "total_votes", "winner_votes", "margin_of_victory")
    assert got == expect(
        ("BKK_1", "Alpha", 3, 1000, 500, 200), ("BKK_2", "Alpha", 3, 1000, 400, 0),
        ("BKK_3", "Alpha", 2, 400, 250, 100), ("BBB_1", "Beta", 1, 90, 90, None),
    )


def test_maps(spark, golden):
    assert rows(reports.v_map_winner_constituency(spark, golden), "province", "name", "total_seat") == expect(
        ("Alpha", "Red", 2), ("Beta", "Grey", 1))
    assert rows(reports.v_map_winner_party(spark, golden), "province", "name", "party_vote_province") == expect(
        ("Alpha", "Red", 951), ("Beta", "Blue", 60), ("Beta", "Gold", 60))


def test_clean_star_is_published_and_republishing_changes_nothing(spark, golden, tmp_path):
    tables = pipeline.conformed_star(Star.from_folder(spark, golden))
    target = str(tmp_path / "star")
    first = pipeline.publish_star(spark, tables, target, at=AT, staging=str(tmp_path / "stage1")).collect()
    assert all(r.published and r.violations == 0 for r in first)
    snapshot = {n: sorted(spark.read.parquet(os.path.join(target, n)).collect()) for n in tables}
    assert all("updated_at" in spark.read.parquet(os.path.join(target, n)).columns for n in tables if n != "dim_zone")
    pipeline.publish_star(spark, tables, target, at=AT, staging=str(tmp_path / "stage2")).collect()
    assert {n: sorted(spark.read.parquet(os.path.join(target, n)).collect()) for n in tables} == snapshot
    # Reports over the published tables agree with reports over the raw feeds.
    published = pipeline.read_published(spark, target)
    assert rows(reports.view_bar_party_seat_of(published), "party_id", "total_seats") == rows(
        reports.view_bar_party_seat(spark, golden), "party_id", "total_seats")


def test_violations_publish_nothing(spark, golden, tmp_path):
    tables = pipeline.conformed_star(Star.from_folder(spark, golden))
    target = str(tmp_path / "star")
    pipeline.publish_star(spark, tables, target, at=AT, staging=str(tmp_path / "s1")).collect()
    before = sorted(spark.read.parquet(os.path.join(target, "fact_vote_party")).collect())
    # A fact row pointing at a constituency that does not exist.
    orphan = spark.createDataFrame([(1, "BKK", "BKK_9", 1, 5, 1.0)], tables["fact_vote_party"].schema)
    broken = dict(tables, fact_vote_party=tables["fact_vote_party"].unionByName(orphan))
    outcome = {r.table_name: r for r in pipeline.publish_star(spark, broken, target, at=AT, staging=str(tmp_path / "s2")).collect()}
    assert not any(r.published for r in outcome.values())
    assert outcome["fact_vote_party"].violations == 1
    assert sorted(spark.read.parquet(os.path.join(target, "fact_vote_party")).collect()) == before


def test_full_refresh(spark, golden, tmp_path):
    out = {(r.stage, r.table_name): r for r in pipeline.run_refresh(spark, golden, str(tmp_path / "wh"), at=AT).collect()}
    assert out[("star", "fact_vote_party")].published
    assert out[("star", "fact_vote_party")].rows == 12
    assert out[("silver", "silver_party_vote_summary")].rows == 5  # the truncated document is skipped
    landed = spark.read.parquet(str(tmp_path / "wh" / "bronze"))
    assert sorted((r.doc_id, r.is_valid) for r in landed.collect()) == [(1, True), (2, False)]
    assert os.path.isdir(str(tmp_path / "wh" / "bronze" / "feed=stats_party"))


def test_catalog_tables_refresh_twice_equals_once(spark, golden, tmp_path):
    tables = pipeline.conformed_star(Star.from_folder(spark, golden))
    ns = "golden_star"
    pipeline.create_star_tables(spark, ns, str(tmp_path / "catalog"))
    pipeline.full_refresh_catalog(spark, tables, ns, at=AT)
    once = sorted(spark.table(f"{ns}.fact_vote_constituency").collect())
    pipeline.create_star_tables(spark, ns, str(tmp_path / "catalog"))
    pipeline.full_refresh_catalog(spark, tables, ns, at=AT)
    assert sorted(spark.table(f"{ns}.fact_vote_constituency").collect()) == once
    assert spark.table(f"{ns}.dim_zone").count() == 8


def test_jdbc_reload_is_repeatable(spark, golden):
    tables = pipeline.conformed_star(Star.from_folder(spark, golden))
    url = "jdbc:derby:memory:golden_wh;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    pipeline.load_warehouse(tables, url, props, at=AT)
    pipeline.load_warehouse(tables, url, props, at=AT)
    back = spark.read.jdbc(url, "FACT_VOTE_CONSTITUENCY", properties=props)
    assert back.count() == tables["fact_vote_constituency"].count()


def test_missing_feed_fails_the_refresh_and_leaves_published_tables(spark, golden, tmp_path):
    target = str(tmp_path / "wh")
    pipeline.run_refresh(spark, golden, target, at=AT).collect()
    before = sorted(spark.read.parquet(os.path.join(target, "star", "fact_vote_party")).collect())
    rows = golden_rows()
    del rows["party_lists"]
    broken = write_golden(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path / "broken"), rows)
    with pytest.raises(Exception):
        pipeline.run_refresh(spark, broken, target, at=AT).collect()
    assert sorted(spark.read.parquet(os.path.join(target, "star", "fact_vote_party")).collect()) == before


def test_nesting_then_flattening_is_lossless(spark, golden):
    from pyspark.sql import functions as F

    fvc = Star.from_folder(spark, golden).fvc
    nested = fvc.groupBy("election_id", "prov_id", "cons_id").agg(
        F.collect_list(F.struct("mp_candidate_id", "party_id", "mp_app_rank", "mp_candidate_vote",
                                "mp_app_vote_percent")).alias("candidates")
    )
    flat = nested.select("election_id", "prov_id", "cons_id", F.inline("candidates"))
    assert sorted(flat.collect()) == sorted(fvc.collect())
