"""Election-night calls from a stream of reports.

A report decides its constituency when the leader is further ahead than all votes still
expected, taking uncounted stations to bring as many votes each as the counted ones. The call
is the earliest deciding report by its own time, whenever it arrives.

State: per constituency the earliest deciding report and the leader of the newest one, a minimum
and a maximum. Neither depends on the order of reports, and repeated ones change nothing, so
nothing has to be remembered of single reports and none is too late to correct a call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import silver
from tally.session import scratch_folder
from tally.streaming import changelog
from tally.streaming.source import cons_results_stream, table_glob

KEYS = ["election_id", "cons_id"]
OUTPUT = [*KEYS, "called_at", "called_for", "percent_count", "held"]


def leaders(reports: DataFrame) -> DataFrame:
    """Each report with `leader`, NULL unless one candidate is ahead of all others, and
    `decides`. Entries without a candidate or votes are ignored."""
    usable = F.filter("candidates", lambda c: c["mp_app_id"].isNotNull() & c["mp_app_vote"].isNotNull())
    entries = F.transform(usable, lambda c: F.struct(c["mp_app_vote"].cast("bigint").alias("votes"), c["mp_app_id"].alias("id")))
    ranked = reports.select(*KEYS, "reported_at", "percent_count", F.sort_array(entries, asc=False).alias("ranked"))
    votes = F.aggregate("ranked", F.lit(0).cast("bigint"), lambda total, c: total + c["votes"])
    first, second = F.get("ranked", F.lit(0)), F.get("ranked", F.lit(1))
    led = ranked.select(
        *KEYS, "reported_at", "percent_count", votes.alias("votes"), first["id"].alias("first"),
        (first["votes"] - F.coalesce(second["votes"], F.lit(0))).alias("lead"),
    )
    ahead = F.col("lead") > 0
    beyond_reach = F.col("lead") * F.col("percent_count") > F.col("votes") * (100 - F.col("percent_count"))
    return led.select(
        *KEYS, "reported_at", "percent_count", F.when(ahead, F.col("first")).alias("leader"),
        F.coalesce(ahead & beyond_reach, F.lit(False)).alias("decides"),
    )


def calls(reports: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """The call of every constituency, from a table or a stream of reports."""
    report = F.struct("reported_at", "leader", "percent_count")
    seen = (
        leaders(reports.filter(~F.col("cons_id").isin(*exclude_cons_ids)))
        .groupBy(*KEYS)
        .agg(F.min(F.when(F.col("decides"), report)).alias("call"), F.max(report).alias("newest"))
    )
    held = F.coalesce(F.col("call.leader") == F.col("newest.leader"), F.lit(False))
    return seen.select(
        *KEYS,
        F.col("call.reported_at").alias("called_at"),
        F.col("call.leader").alias("called_for"),
        F.col("call.percent_count").alias("percent_count"),
        F.when(F.col("call").isNotNull(), held).alias("held"),
    )


def start_race_calls(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from `source`; each batch writes the calls it changed to `table`."""
    writer = (
        calls(cons_results_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda rows, batch_id: changelog.write_batch(rows, table, batch_id, KEYS))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_race_calls(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, KEYS).select(*OUTPUT)


def race_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's reports as a stream and return the calls."""
    run = scratch_folder(spark, f"race-calls-{uuid.uuid4().hex}")
    start_race_calls(spark, table_glob(folder, "cons_results"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_race_calls(spark, f"{run}/table")
