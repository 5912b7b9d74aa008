"""Bronze landing of raw documents: stored as received, flagged for validity,
partitioned by feed name so each feed can be read (and pruned) on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources.documents import json_validity

LANDED_COLUMNS = ["doc_id", "feed", "election_id", "fetched_at", "payload", "is_valid"]


def land_documents(docs: DataFrame) -> DataFrame:
    """Documents with their text untouched and an `is_valid` JSON flag."""
    return docs.select(
        "doc_id", "feed", "election_id", "fetched_at", F.col("body").alias("payload"),
        json_validity("body").alias("is_valid"),
    )


def write_landed(landed: DataFrame, target: str) -> None:
    """Replace the landed data under `target`, one sub-folder per feed. A rerun over
    the same input leaves the same files' content."""
    landed.write.mode("overwrite").partitionBy("feed").parquet(target)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*LANDED_COLUMNS)


def scan_text_documents(spark: SparkSession, paths: str | list[str], feed_of_path=None) -> DataFrame:
    """Raw documents from text files, one whole file per row, with its file name.

    Each file becomes one row, so parallelism comes from the number of files.
    """
    df = spark.read.option("wholetext", True).text(paths).select(
        F.col("_metadata.file_path").alias("source_path"), F.col("value").alias("body")
    )
    if feed_of_path is not None:
        df = df.withColumn("feed", feed_of_path(F.col("source_path")))
    return df
