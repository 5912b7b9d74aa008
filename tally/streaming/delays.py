"""How late reports arrive, from hourly summaries that can be added up.

Each run summarises the reports it is given, per election and hour of fetching: their number,
a sketch of the constituencies among them and one of their delays. Summaries merge, so new
reports add theirs to the table, and figures for an hour, an election or the whole archive
come from the summaries without reading any report again.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import floor_hour
from tally.session import scratch_folder
from tally.sources.tables import Feeds

#: Size of the sketches. Distinct counts are off by about 1 %, ranks of quantiles by 0.4 %.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 800


def hourly_summaries(cons_results: DataFrame) -> DataFrame:
    """`(election_id, hour_start, n, constituencies, delays)`, the last two as sketches."""
    delay = F.expr("timestampdiff(MICROSECOND, reported_at, fetched_at)") / F.lit(1e6)
    place = F.concat_ws("/", F.col("election_id").cast("string"), "cons_id")
    return cons_results.groupBy("election_id", floor_hour("fetched_at").alias("hour_start")).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(place, DISTINCT_BITS).alias("constituencies"),
        F.kll_sketch_agg_double(delay, QUANTILE_ITEMS).alias("delays"),
    )


def add_reports(cons_results: DataFrame, table: str, batch: str) -> None:
    """Write the summaries of new reports to their own folder of `table`. A batch that runs
    again under its name replaces what it wrote."""
    hourly_summaries(cons_results).write.mode("overwrite").parquet(os.path.join(table, f"batch={batch}"))


def delay_summary(summaries: DataFrame) -> DataFrame:
    """Delays per hour, per election and for everything, from stored summaries."""
    hour, election = F.col("hour_start"), F.col("election_id")
    merged = summaries.groupingSets([[election, hour], [election], []], election, hour).agg(
        F.grouping("hour_start").alias("all_hours"),
        F.grouping("election_id").alias("all_elections"),
        F.sum("n").alias("n"),
        F.hll_union_agg("constituencies").alias("constituencies"),
        F.kll_merge_agg_double("delays").alias("delays"),
    )
    span = F.when(F.col("all_elections") == 1, "archive").when(F.col("all_hours") == 1, "election").otherwise("hour")
    return merged.filter("n > 0").select(
        span.alias("span"), "election_id", "hour_start", "n",
        F.hll_sketch_estimate("constituencies").alias("constituencies"),
        F.kll_sketch_get_quantile_double("delays", F.lit(0.5)).alias("delay_p50"),
        F.kll_sketch_get_quantile_double("delays", F.lit(0.95)).alias("delay_p95"),
    )


def feed_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the folder's reports in two batches and report from the stored summaries."""
    reports = Feeds(spark, folder).cons_results
    table = scratch_folder(spark, f"feed-delays-{uuid.uuid4().hex}")
    half = F.pmod(F.xxhash64("election_id", "cons_id", "reported_at"), F.lit(2))
    for batch in (0, 1):
        add_reports(reports.filter(half == batch), table, str(batch))
    return delay_summary(spark.read.parquet(table))
