"""Raw feed tables as Parquet.

A folder holds one Parquet table per raw feed, named `<feed>.parquet`. Reading is lazy:
`Feeds` opens a table the first time a job touches it, so a report that needs two feeds
never lists the other six. Column pruning and filters reach the Parquet scan because
every job is a plain DataFrame plan on top of these reads.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# The raw feeds of one election archive.
RAW_TABLES = (
    "province_info",
    "party_info",
    "constituency_info",
    "candidate_info",
    "party_lists",
    "cons_results",
    "province_results",
    "stats_party_docs",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from `folder`."""
    return spark.read.parquet(table_path(folder, name))


@dataclass
class Feeds:
    """Lazily opened raw tables of one folder."""

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
