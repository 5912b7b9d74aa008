"""Statistical anomaly scores for constituency results.

For each constituency's current report, a few metrics that should look alike across
comparable constituencies of the same election:

- `turnout`: candidate ballots over registered voters;
- `winner_share`: the top candidate's share of candidate ballots;
- `ballot_gap`: list ballots minus candidate ballots, relative to candidate ballots
  (the two ballots are cast together, so their totals should be close);
- `count_lag`: the province's reported count progress minus the constituency's.

Each metric is scored with a robust z-score against its election: (value - median) /
(1.4826 x MAD), medians and MADs from `percentile_approx` (a mergeable sketch, so no
task holds an election's values). |z| above the threshold is flagged. Metrics with a
MAD of 0 give no score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.current import current_cons_reports, current_province_reports
from tally.plans.star import dim_constituency_from
from tally.session import stored
from tally.sources.tables import Feeds
from tally.streaming.current_results import array_vote_sum

METRICS = ["turnout", "winner_share", "ballot_gap", "count_lag"]
MAD_SCALE = 1.4826


def constituency_metrics(cons_results: DataFrame, constituency_info: DataFrame,
                         province_results: DataFrame) -> DataFrame:
    """Long form: (election_id, cons_id, metric, value)."""
    current = (
        cons_results.filter(F.col("cons_id") != "BKK_0")
        .select("election_id", "prov_id", "cons_id", "reported_at", "percent_count", "candidates", "result_party")
    )
    cur = current_cons_reports(current).select(
        "election_id", "prov_id", "cons_id", "percent_count",
        array_vote_sum("candidates", "mp_app_vote").alias("cand"),
        array_vote_sum("result_party", "party_list_vote").alias("lst"),
        F.array_max(F.transform("candidates", lambda c: c["mp_app_vote"])).alias("top"),
    )
    registered = dim_constituency_from(constituency_info).select("election_id", "cons_id", "registered_vote")
    prov = current_province_reports(
        province_results.select("election_id", "prov_id", "reported_at", F.col("percent_count").alias("prov_pc"))
    ).drop("reported_at")
    joined = cur.join(registered, ["election_id", "cons_id"], "left").join(prov, ["election_id", "prov_id"], "left")
    cand = F.nullif(F.col("cand").cast("double"), F.lit(0.0))
    values = F.array(
        F.struct(F.lit("turnout").alias("metric"),
                 (F.col("cand") / F.nullif(F.col("registered_vote").cast("double"), F.lit(0.0))).alias("value")),
        F.struct(F.lit("winner_share").alias("metric"), (F.col("top") / cand).alias("value")),
        F.struct(F.lit("ballot_gap").alias("metric"), ((F.col("lst") - F.col("cand")) / cand).alias("value")),
        F.struct(F.lit("count_lag").alias("metric"), (F.col("prov_pc") - F.col("percent_count")).alias("value")),
    )
    return joined.select("election_id", "cons_id", F.inline(values)).filter(F.col("value").isNotNull())


def score(metrics: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    keys = ["election_id", "metric"]
    med = metrics.groupBy(*keys).agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    dev = metrics.join(med, keys).withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_dev", 0.5, accuracy).alias("mad"))
    scored = dev.join(mad, keys).withColumn(
        "robust_z", (F.col("value") - F.col("median")) / F.nullif(F.col("mad") * MAD_SCALE, F.lit(0.0))
    )
    return scored.select(
        "election_id", "cons_id", "metric", "value", "median", "mad", "robust_z",
        F.coalesce(F.abs(F.col("robust_z")) > threshold, F.lit(False)).alias("flagged"),
    )


def result_anomaly_flags_of(cons_results: DataFrame, constituency_info: DataFrame,
                            province_results: DataFrame, threshold: float = 3.5) -> DataFrame:
    # Medians, deviations and scores all start from the metrics, four narrow rows a constituency.
    return score(stored(constituency_metrics(cons_results, constituency_info, province_results)), threshold)


def result_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return result_anomaly_flags_of(f.cons_results, f.constituency_info, f.province_results)
