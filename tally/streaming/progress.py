"""Live count progress per election and hour of report time.

Stream: reports (placeholder constituency excluded) -> exact de-duplication on
(election_id, cons_id, reported_at) -> aggregation per (election, hour window,
constituency) of report count and completion. No watermark: a report arriving hours
late still counts in the hour of its `reported_at`. The per-constituency rows go to a
keyed change log; the hourly figures are a small roll-up of that log.

State size: the de-duplication state holds one key per distinct report. Pass
`dedupe_watermark` (a delay on `fetched_at`) to bound it when repeated rows are known
to arrive within that delay of each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans import silver
from tally.session import scratch_folder
from tally.streaming import changelog
from tally.streaming.source import cons_results_stream, table_glob

LOG_KEYS = ["election_id", "window_start", "cons_id"]


def hourly_constituency_counts(reports: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS,
                               dedupe_watermark: str | None = None) -> DataFrame:
    """Per election, hour and constituency: distinct reports and whether one is complete."""
    rows = reports.filter(~F.col("cons_id").isin(*exclude_cons_ids)).select(
        "election_id", "cons_id", "reported_at", "fetched_at", "percent_count"
    )
    if dedupe_watermark:
        rows = rows.withWatermark("fetched_at", dedupe_watermark).dropDuplicatesWithinWatermark(
            ["election_id", "cons_id", "reported_at"]
        )
    else:
        rows = rows.dropDuplicates(["election_id", "cons_id", "reported_at"])
    return rows.groupBy("election_id", F.window("reported_at", "1 hour"), "cons_id").agg(
        F.count("*").cast("bigint").alias("reports"),
        F.max(F.col("percent_count") == 100).alias("complete"),
    ).select(
        "election_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "cons_id",
        "reports",
        "complete",
    )


def roll_up(per_constituency: DataFrame) -> DataFrame:
    """Hourly figures from per-constituency rows."""
    return per_constituency.groupBy("election_id", "window_start", "window_end").agg(
        F.sum("reports").cast("bigint").alias("reports"),
        F.count("*").cast("bigint").alias("constituencies"),
        F.count_if("complete").cast("bigint").alias("completed"),
    )


def start_progress(spark: SparkSession, source: str, table: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   dedupe_watermark: str | None = None):
    stream = hourly_constituency_counts(
        cons_results_stream(spark, source, max_files_per_trigger), dedupe_watermark=dedupe_watermark
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: changelog.write_batch(df, table, batch_id, LOG_KEYS))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_progress(spark: SparkSession, table: str) -> DataFrame:
    return roll_up(changelog.read_current(spark, table, LOG_KEYS))


def count_progress_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's reports as a stream; return the hourly progress table."""
    run = scratch_folder(spark, f"progress-{uuid.uuid4().hex}")
    table, checkpoint = f"{run}/table", f"{run}/checkpoint"
    start_progress(spark, table_glob(folder, "cons_results"), table, checkpoint).awaitTermination()
    return read_progress(spark, table)
