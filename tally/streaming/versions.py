"""Tables that are brought up to date election by election, without changing files.

A run writes the elections that it changes, whole, into a new version, and then a commit that
says which version holds each election:

- `v=<n>/<part>`: the rows of the elections written by version n, one folder per part;
- `_commits/version=<n>`: `(election_id, held_in, ...)`, written last.

Readers follow the newest commit. A run that fails before its commit leaves the table as it
was, and its rerun writes the same version again. Old versions can be removed once no commit
that is still read names them.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_commit(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest commit's rows, or None for a table without any."""
    try:
        commits = spark.read.parquet(os.path.join(table, "_commits"))
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    newest = commits.agg(F.max("version")).first()[0]
    if newest is None:  # only versions without elections
        return None
    return commits.filter(F.col("version") == newest)


def held_rows(spark: SparkSession, table: str, head: DataFrame, part: str) -> DataFrame:
    """The rows of `head`'s elections, each from the version that holds it."""
    versions = [r[0] for r in head.select("held_in").distinct().collect()]
    paths = [os.path.join(table, f"v={v}", part) for v in versions]
    rows = spark.read.option("basePath", table).parquet(*paths)
    holders = head.select("election_id", F.col("held_in").alias("v"))
    return rows.join(holders, ["election_id", "v"], "left_semi").drop("v")


def write_version(spark: SparkSession, table: str, version: int, parts: dict[str, DataFrame],
                  head: DataFrame | None, **values: Column) -> None:
    """Write `parts` as `version` and commit it. The first part names the elections written;
    the others stay where `head` has them. `values` are further columns of the commit."""
    for name, rows in parts.items():
        rows.write.mode("overwrite").parquet(os.path.join(table, f"v={version}", name))
    first = os.path.join(table, f"v={version}", next(iter(parts)))
    written = spark.read.parquet(first).select("election_id").distinct()
    commit = written.withColumn("held_in", F.lit(version).cast("bigint"))
    if head is not None:
        commit = commit.unionByName(head.select("election_id", "held_in").join(written, "election_id", "left_anti"))
    commit.withColumns(values).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(table, "_commits", f"version={version}")
    )
