"""When the count in a province paused and went on, from a stream of reports.

Reports reach a log as they arrive. The provinces of each batch are then divided into
stretches of counting anew, so a late report can join two stretches that seemed apart. The
stream keeps no state of its own, and a batch that runs again replaces what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans import silver
from tally.session import scratch_folder
from tally.streaming import changelog
from tally.streaming.source import cons_results_stream, table_glob

KEYS = ["election_id", "prov_id"]
OUTPUT = [*KEYS, "started_at", "ended_at", "reports", "constituencies", "resumed_at"]

#: The longest gap within a stretch of counting.
LONGEST_GAP = "INTERVAL 30 MINUTES"


def counting_stretches(reports: DataFrame) -> DataFrame:
    """Stretches of `reports (election_id, prov_id, cons_id, reported_at)`, each report once.

    The gaps are found among different report times, which are fewer than reports.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("reported_at")
    gap = F.col("reported_at") - F.lag("reported_at").over(in_order)
    starts = F.when(gap.isNull() | (gap > F.expr(LONGEST_GAP)), F.col("reported_at"))
    times = (
        reports.select(*KEYS, "reported_at")
        .distinct()
        .withColumn("starts", starts)
        .select(*KEYS, "reported_at", F.last("starts", ignorenulls=True).over(in_order).alias("started_at"))
    )
    stretches = reports.join(times, [*KEYS, "reported_at"]).groupBy(*KEYS, "started_at").agg(
        F.max("reported_at").alias("ended_at"),
        F.count("*").alias("reports"),
        F.count_distinct("cons_id").alias("constituencies"),
    )
    resumed = F.lead("started_at").over(Window.partitionBy(*KEYS).orderBy("started_at"))
    return stretches.withColumn("resumed_at", resumed).select(*OUTPUT)


def apply_reports(reports: DataFrame, table: str, batch_id: int, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> None:
    """Add one batch of reports to the log and divide its provinces again."""
    spark, columns = reports.sparkSession, [*KEYS, "cons_id", "reported_at"]
    fresh = reports.filter(~F.col("cons_id").isin(*exclude_cons_ids)).select(*columns).distinct()
    changelog.write_batch(fresh, f"{table}/reports", batch_id)
    log = spark.read.parquet(f"{table}/reports").filter(F.col("batch_id") <= batch_id)
    provinces = log.filter(F.col("batch_id") == batch_id).select(*KEYS).distinct()
    known = log.join(provinces, KEYS, "left_semi").select(*columns).distinct()
    changelog.write_batch(counting_stretches(known), f"{table}/stretches", batch_id)


def start_pauses(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream from `source` into `table`."""
    writer = (
        cons_results_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda reports, batch_id: apply_reports(reports, table, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_pauses(spark: SparkSession, table: str) -> DataFrame:
    """Each province's stretches by the last batch that had reports of it."""
    rows = spark.read.parquet(f"{table}/stretches")
    last = rows.groupBy(*KEYS).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*KEYS, "batch_id"], "left_semi").select(*OUTPUT)


def count_pauses(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's reports as a stream and return all stretches of counting."""
    run = scratch_folder(spark, f"count-pauses-{uuid.uuid4().hex}")
    start_pauses(spark, table_glob(folder, "cons_results"), f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_pauses(spark, f"{run}/table")
