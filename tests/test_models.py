"""The learned share projection (held-out accuracy and laws) and anomaly scores."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tally.plans import anomalies, projection
from tally.sources.tables import Feeds
from tests.test_plans import plan_of


def test_projection_beats_counted_share_on_held_out_constituencies(spark, root):
    cons_results = Feeds(spark, os.path.join(root, "sf0.01")).cons_results
    result = projection.evaluate(cons_results, holdout=0.3, seed=11)
    assert result["rows"] > 1000
    assert result["model_rmse"] <= result["naive_rmse"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_projection_laws(spark, root, scale):
    out = projection.final_share_projection(spark, os.path.join(root, scale))
    sums = out.groupBy("election_id", "cons_id").agg(F.sum("projected_share").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-6 for r in sums if r.s is not None)
    # Complete constituencies keep their counted shares.
    final = out.filter("is_final").select((F.abs(F.col("projected_share") - F.col("current_share")) < 1e-9).alias("ok"))
    assert all(r.ok for r in final.collect())
    assert out.filter(F.col("projected_share") < 0).count() == 0


def _rows(spark, values):
    # Invented constituency metrics for the test.
    return spark.createDataFrame(
        [(1, f"C_{i}", "turnout", v) for i, v in enumerate(values)],
        "election_id bigint, cons_id string, metric string, value double",
    )


def test_planted_outlier_is_flagged(spark):
    values = [0.70 + 0.002 * (i % 10) for i in range(60)] + [0.99]
    scored = {r.cons_id: r for r in anomalies.score(_rows(spark, values)).collect()}
    assert scored["C_60"].flagged
    assert sum(r.flagged for r in scored.values()) == 1
    for r in scored.values():
        assert r.robust_z == pytest.approx((r.value - r.median) / (anomalies.MAD_SCALE * r.mad))


def test_constant_metric_gives_no_score(spark):
    scored = anomalies.score(_rows(spark, [0.5] * 10)).collect()
    assert all(r.robust_z is None and not r.flagged for r in scored)


def test_anomaly_job_covers_current_reports(spark, root):
    folder = os.path.join(root, "odd")
    out = anomalies.result_anomaly_flags(spark, folder)
    assert set(r.metric for r in out.select("metric").distinct().collect()) <= set(anomalies.METRICS)
    per_cons = out.groupBy("election_id", "cons_id", "metric").count().filter("count > 1").count()
    assert per_cons == 0


def test_shares_of_reports_dealt_out_by_constituency_are_not_shuffled_again(spark):
    # Invented reports: a party's entries add up, and its mean share runs over the reports.
    reports = spark.createDataFrame(
        [
            (1, "C_1", dt.datetime(2024, 1, 1, 18), 50.0, [("1", 30), ("2", 50), ("1", 20), ("x", 9)]),
            (1, "C_1", dt.datetime(2024, 1, 1, 20), 100.0, [("1", 150), ("2", 50)]),
        ],
        "election_id long, cons_id string, reported_at timestamp_ntz, percent_count double, "
        "result_party array<struct<party_id string, party_list_vote int>>",
    )
    shares = projection.report_shares(reports.repartition(8, "election_id", "cons_id"))
    assert plan_of(shares).count("hashpartitioning") == 1
    got = {(r.reported_at.hour, r.party_id): r.mean_share for r in shares.collect()}
    assert got == {(18, 1): 50.0, (18, 2): 50.0, (20, 1): 62.5, (20, 2): 37.5}
