"""Current results per constituency, upserted from a stream of reports.

State: a streaming aggregation keyed by (election_id, cons_id) keeps the maximum of a
struct led by `reported_at`, i.e. the newest report seen. A report arriving late, or a
repeated row, cannot displace it. In update mode each micro-batch emits only keys whose
state changed; the sink writes them to a keyed change log. The state holds one row per
constituency, so it grows with the number of constituencies, not with the reports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import scratch_folder
from tally.streaming import changelog
from tally.streaming.source import cons_results_stream, table_glob

KEYS = ["election_id", "cons_id"]
OUTPUT = [
    "election_id", "cons_id", "prov_id", "reported_at", "fetched_at", "percent_count",
    "counted_vote_stations", "candidate_votes", "list_votes",
]


def array_vote_sum(array: str, field: str) -> Column:
    """Sum of a vote field over an array of structs; NULL if none is non-NULL."""
    votes = F.filter(F.transform(array, lambda e: e[field]), lambda v: v.isNotNull())
    total = F.aggregate(votes, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))
    return F.when(F.size(votes) > 0, total)


def report_summary(reports: DataFrame) -> DataFrame:
    """One row per report with its two ballot totals."""
    return reports.select(
        *KEYS, "prov_id", "reported_at", "fetched_at", "percent_count", "counted_vote_stations",
        array_vote_sum("candidates", "mp_app_vote").alias("candidate_votes"),
        array_vote_sum("result_party", "party_list_vote").alias("list_votes"),
    )


def newest_per_constituency(summaries: DataFrame) -> DataFrame:
    """Aggregation (batch or streaming) keeping the newest report per constituency."""
    payload = F.struct(*[c for c in OUTPUT if c not in KEYS and c != "reported_at"])
    return summaries.groupBy(*KEYS).agg(F.max(F.struct("reported_at", payload.alias("p"))).alias("cur")).select(
        *KEYS, "cur.reported_at", "cur.p.*"
    ).select(*OUTPUT)


def start_current_results(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the upsert stream from `source` into the change log `table`."""
    stream = newest_per_constituency(report_summary(cons_results_stream(spark, source, max_files_per_trigger)))
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: changelog.write_batch(df, table, batch_id, KEYS))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current_results(spark: SparkSession, table: str) -> DataFrame:
    return changelog.read_current(spark, table, KEYS).select(*OUTPUT)


def stream_current_results(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's reports as a stream and return the current-results table."""
    run = scratch_folder(spark, f"current-results-{uuid.uuid4().hex}")
    table, checkpoint = f"{run}/table", f"{run}/checkpoint"
    query = start_current_results(spark, table_glob(folder, "cons_results"), table, checkpoint)
    query.awaitTermination()
    return read_current_results(spark, table)
