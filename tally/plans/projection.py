"""Learned projection of final list-ballot shares from partial counts.

Training rows come from constituencies whose current report is complete
(`percent_count` = 100): every earlier, partial report of such a constituency gives,
per party, the share in that report, the mean of its shares over the constituency's
reports so far (reports carry independent reporting noise, so the mean is steadier
than the latest value), and the count progress; the label is the party's share in the
completed report. A linear model (Spark ML, fitted by distributed aggregation) maps
these features, and their products with the remaining share of the count, to the
final share. Features use only reports up to the one being scored.

Prediction: each constituency's current report. Complete ones keep their share;
incomplete ones get the model's share, clipped at 0 and renormalised to 100 per
constituency. Shares are percentages of the constituency's non-NULL list votes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import lenient_int
from tally.plans import silver
from tally.session import stored
from tally.sources.tables import Feeds

FEATURES = ["share", "mean_share", "progress", "share_x_remaining", "mean_x_remaining"]
PLACE = ["election_id", "cons_id"]
REPORT_KEYS = [*PLACE, "reported_at"]


def share_of_votes() -> Column:
    """A party's percentage of the list votes in a report."""
    return F.col("votes") * 100.0 / F.col("all_votes")


def report_shares(reports: DataFrame) -> DataFrame:
    """Per report and party: its list votes, all list votes and the mean of the party's shares
    so far. Other columns of the reports are kept.

    All steps group by constituency, so that reports which are already dealt out by
    constituency are not shuffled again once there is a row per party.
    """
    kept = [c for c in reports.columns if c != "result_party"]
    rows = (
        reports.select(*kept, F.inline("result_party"))
        .select(*kept, lenient_int("party_id").alias("party_id"), "party_list_vote")
        .filter(F.col("party_id").isNotNull() & F.col("party_list_vote").isNotNull())
        .groupBy(*kept, "party_id")
        .agg(F.sum("party_list_vote").alias("votes"))
    )
    so_far = Window.partitionBy(*PLACE, "party_id").orderBy("reported_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("all_votes", F.sum("votes").over(Window.partitionBy(*REPORT_KEYS)))
        .filter(F.col("all_votes") > 0)
        .withColumn("mean_share", F.avg(share_of_votes()).over(so_far))
    )


def with_features(shares: DataFrame) -> DataFrame:
    """The model's features in place of the votes they follow from."""
    remaining = 1.0 - F.col("progress")
    return (
        shares.withColumn("share", share_of_votes())
        .withColumn("progress", F.least(F.greatest(F.col("percent_count") / 100.0, F.lit(0.0)), F.lit(1.0)))
        .withColumn("share_x_remaining", F.col("share") * remaining)
        .withColumn("mean_x_remaining", F.col("mean_share") * remaining)
        .drop("votes", "all_votes")
    )


@dataclass
class TrainingData:
    partial: DataFrame  # features and label per partial report and party
    current: DataFrame  # current report shares per constituency and party


def training_data(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> TrainingData:
    """Reports are dealt out by constituency once; their shares, labels and current reports
    are all found there. Only rows that train the model or get a projection are stored.

    A report becomes a row per party. The number of partitions is given, as Spark would
    otherwise merge them by the size of the reports.
    """
    partitions = int(cons_results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everywhere = Window.partitionBy(*PLACE)
    reports = (
        cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids) & F.col("election_id").isNotNull())
        .select(*REPORT_KEYS, "percent_count", "result_party")
        .repartition(partitions, *PLACE)
        .dropDuplicates(REPORT_KEYS)
        .withColumn("_final_at", F.max("reported_at").over(everywhere))
        .withColumn("_final_pc", F.max_by("percent_count", "reported_at").over(everywhere))
    )
    is_current = F.col("reported_at") == F.col("_final_at")
    final_share = F.max(F.when(is_current, share_of_votes())).over(Window.partitionBy(*PLACE, "party_id"))
    # Complete, with list votes in the completed report.
    completed = (F.col("_final_pc") == 100) & F.max(is_current).over(everywhere)
    shares = stored(
        report_shares(reports)
        .withColumn("label", F.coalesce(final_share, F.lit(0.0)))
        .withColumn("_completed", completed)
        .withColumn("_current", is_current)
        .filter("_current OR _completed")
        .drop("_final_at", "_final_pc", "_completed")
    )
    return TrainingData(
        partial=with_features(shares.filter("NOT _current").drop("_current")),
        current=with_features(shares.filter("_current").drop("_current", "label")),
    )


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def fit(partial: DataFrame) -> LinearRegressionModel:
    return LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(_assemble(partial))


def project(model: LinearRegressionModel, current: DataFrame) -> DataFrame:
    """Projected final shares for current reports (complete ones keep their share)."""
    scored = model.transform(_assemble(current)).withColumn(
        "_raw",
        F.when(F.col("percent_count") >= 100, F.col("share")).otherwise(F.greatest(F.col("prediction"), F.lit(0.0))),
    )
    norm = F.sum("_raw").over(Window.partitionBy("election_id", "cons_id"))
    return scored.select(
        "election_id", "cons_id", "party_id", "percent_count",
        F.col("share").alias("current_share"),
        F.when(norm > 0, F.col("_raw") * 100.0 / norm).alias("projected_share"),
        (F.col("percent_count") >= 100).alias("is_final"),
    )


def final_share_projection_of(cons_results: DataFrame) -> DataFrame:
    data = training_data(cons_results)
    return project(fit(data.partial), data.current)


def evaluate(cons_results: DataFrame, holdout: float = 0.2, seed: int = 7) -> dict[str, float]:
    """Held-out accuracy: completed constituencies are split by a hash of their key;
    the model is fitted on one part and scored on the other's partial reports, next to
    the naive projection (the share counted so far)."""
    data = training_data(cons_results)
    bucket = F.abs(F.xxhash64("election_id", "cons_id", F.lit(seed))) % 1000
    test_mask = bucket < int(holdout * 1000)
    train, test = data.partial.filter(~test_mask), data.partial.filter(test_mask)
    model = fit(train)
    scored = model.transform(_assemble(test))
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("share") - F.col("label")) ** 2)).alias("naive_rmse"),
        F.count("*").alias("rows"),
    ).first()
    return {"model_rmse": err["model_rmse"], "naive_rmse": err["naive_rmse"], "rows": err["rows"]}


def final_share_projection(spark: SparkSession, folder: str) -> DataFrame:
    return final_share_projection_of(Feeds(spark, folder).cons_results)
