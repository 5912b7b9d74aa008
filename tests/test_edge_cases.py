"""Small variations of the golden election, one rule each."""

import copy
import os

import pytest
from pyspark.sql import functions as F

from tally.functions import lenient_int
from tally.plans import audits, reports
from tally.plans.star import Star
from tests.golden import golden_rows, write_golden


def _variant(spark, root, tmp_path, change):
    rows = copy.deepcopy(golden_rows())
    change(rows)
    return write_golden(spark, os.path.join(root, "sf0.001"), str(tmp_path / "raw"), rows)


def _set_list(rows, cons, votes):
    out = []
    for r in rows["cons_results"]:
        if r[2] == cons:
            total = sum(v for v in votes.values() if v is not None) or 1
            r = r[:8] + ([(str(p), v, None if v is None else round(v * 100.0 / total, 2)) for p, v in votes.items()],)
        out.append(r)
    rows["cons_results"] = out


def test_null_list_vote_takes_the_win(spark, root, tmp_path):
    folder = _variant(spark, root, tmp_path, lambda r: _set_list(r, "BKK_3", {1: 200, 3: None}))
    wins = {row.party_id: row.total_wins for row in reports.list_ballot_wins(spark, folder).collect()}
    assert wins[3] == 1  # Green's NULL outranks Red's 200


def test_all_zero_list_votes_make_every_party_win(spark, root, tmp_path):
    folder = _variant(spark, root, tmp_path, lambda r: _set_list(r, "BKK_3", {1: 0, 2: 0}))
    wins = {row.party_id: row.total_wins for row in reports.list_ballot_wins(spark, folder).collect()}
    assert wins[1] == 3 and wins[2] == 3  # Red: BKK_1, BKK_2, BKK_3; Blue: BKK_2, BKK_3, BBB_1
    gaps = reports.split_ticket_gap(spark, folder).filter("cons_id = 'BKK_3'").collect()
    assert gaps and all(g.party_vote_percent is None and g.vote_gap is None for g in gaps)


def test_namesakes_merge_by_label(spark, root, tmp_path):
    def rename(rows):
        rows["party_info"] = [(p, no, a, "Red" if p == 4 else n, "red" if p == 4 else c, u)
                              for p, no, a, n, c, u in rows["party_info"]]

    folder = _variant(spark, root, tmp_path, rename)
    top = reports.top_party_constituency(spark, folder).collect()
    assert [(t.name, t.total_vote) for t in top] == [("Red", 951 + 410)]
    wins = {row.party_id: row.total_wins for row in reports.list_ballot_wins(spark, folder).collect()}
    assert wins[1] == 3 and wins[4] == 1  # still separate by party


def test_zoneless_constituency_leaves_the_dimension(spark, root, tmp_path):
    def drop_zone(rows):
        rows["constituency_info"] = [r[:6] + (([] if r[1] == "BKK_3" else r[6]),) for r in rows["constituency_info"]]

    folder = _variant(spark, root, tmp_path, drop_zone)
    star = Star.from_folder(spark, folder)
    assert star.dim_constituency.filter("cons_id = 'BKK_3'").count() == 0
    row = reports.lowest_winning_votes(spark, folder).filter("cons_id = 'BKK_3'").first()
    assert row.cons_no is None


def test_lenient_party_ids(spark):
    df = spark.createDataFrame([("7",), (" 12.7",), ("abc",), ("3000000000",), ("-4",), ("",), ("12.",), (None,)], "x string")
    got = [r[0] for r in df.select(lenient_int("x")).collect()]
    assert got == [7, 12, None, None, -4, None, None, None]


def test_bad_party_ids_are_quarantined_with_their_position(spark, root, tmp_path):
    def dirty(rows):
        rows["cons_results"] = [
            r[:7] + ([("x_1", "n/a", 5, 1, 50.0)] + (r[7] or []),) + r[8:] if r[2] == "BKK_1" else r
            for r in rows["cons_results"]
        ]

    folder = _variant(spark, root, tmp_path, dirty)
    bad = audits.bad_party_id_quarantine(spark, folder).collect()
    assert [(b.cons_id, b.ballot, b.position, b.raw_party_id) for b in bad] == [("BKK_1", "candidate", 1, "n/a")]
    # Quarantined entries stay out of the facts.
    assert Star.from_folder(spark, folder).fvc.filter(F.col("mp_candidate_id") == "x_1").count() == 0


def test_late_report_never_wins(spark, root, tmp_path):
    import datetime as dt

    def late(rows):
        extra = []
        for r in rows["cons_results"]:
            if r[2] == "BKK_1":
                older = list(r)
                older[3] = r[3] - dt.timedelta(minutes=20)  # reported earlier
                older[4] = r[4] + dt.timedelta(hours=3)  # but fetched hours later
                older[8] = [("1", 1, 100.0)]
                extra.append(tuple(older))
        rows["cons_results"] = rows["cons_results"] + extra + extra  # and sent twice

    folder = _variant(spark, root, tmp_path, late)
    assert reports.total_voter(spark, folder).first()["sum"] == 2370
    quarantined = audits.late_report_quarantine(spark, folder).collect()
    assert [(q.cons_id, q.newer_reported_at > q.reported_at) for q in quarantined] == [("BKK_1", True)]


def test_empty_facts_give_empty_reports(spark, root, tmp_path):
    folder = _variant(spark, root, tmp_path, lambda r: r.update(cons_results=[]))
    for job in (reports.total_voter, reports.view_bar_party_seat, reports.list_ballot_wins, reports.v_scatter_competition):
        assert job(spark, folder).count() == 0


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, root, partitions):
    folder = os.path.join(root, "odd")
    before = sorted(reports.view_bar_party_seat(spark, folder).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(reports.view_bar_party_seat(spark, folder).collect()) == before
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_heatmap_shares_sum_to_100(spark, root):
    df = reports.v_heatmap_province_party(spark, os.path.join(root, "sf0.01"))
    sums = df.groupBy("election_id", "province").agg(F.sum("vote_percent").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-6 for r in sums if r.s is not None)


def test_level_top_parties_resolve_by_name(spark, root, tmp_path):
    # Blue's list votes raised to Red's total (951): the KPI takes "Blue" before "Red".
    folder = _variant(spark, root, tmp_path, lambda r: _set_list(r, "BBB_1", {2: 60 + 141, 4: 60}))
    top = reports.top_party_constituency(spark, folder).collect()
    assert [(t.name, t.total_vote) for t in top] == [("Blue", 951)]


def test_level_seats_in_a_province_go_to_more_votes_then_all(spark, root, tmp_path):
    def level(rows):
        # Red and Blue each win one seat of two in Alpha; candidate votes decide.
        rows["cons_results"] = [r for r in rows["cons_results"] if r[2] != "BKK_3"]

    folder = _variant(spark, root, tmp_path, level)
    alpha = [r for r in reports.v_map_winner_constituency(spark, folder).collect() if r.province == "Alpha"]
    # Red 500+400 = 900 candidate votes against Blue 300+400 = 700.
    assert [(r.name, r.total_seat) for r in alpha] == [("Red", 1)]

    def fully_level(rows):
        level(rows)
        rows["cons_results"] = [
            r[:7] + ([(c[0], c[1], 350 if c[1] in ("1", "2") else c[2], c[3], c[4]) for c in r[7]],) + r[8:]
            if r[2] in ("BKK_1", "BKK_2") else r
            for r in rows["cons_results"]
        ]

    folder = _variant(spark, root, tmp_path / "b", fully_level)
    alpha = sorted((r.name, r.total_seat) for r in reports.v_map_winner_constituency(spark, folder).collect()
                   if r.province == "Alpha")
    assert alpha == [("Blue", 1), ("Red", 1)]
