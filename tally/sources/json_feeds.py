"""Readers for nested JSON feeds.

Multi-line JSON documents are read with an explicit schema whenever one is known, so no
extra pass is spent on inference. One multi-line file is one task; parallelism comes
from many files, or from repartitioning after the first explode. JSON Lines and JSON
strings already in a table go through `parse_json_strings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """A top-level JSON array per document: one row per element. With `multi_line`
    each file is one document; otherwise each line is (JSON Lines)."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def scan_json_nested(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     multi_line: bool = True) -> DataFrame:
    """One nested row per document (schema inferred if not given)."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_json_envelope(spark: SparkSession, path: str, key: str, schema: T.StructType,
                       multi_line: bool = True) -> DataFrame:
    """Rows from the array under one top-level key of each document."""
    wrapped = T.StructType([T.StructField(key, T.ArrayType(schema))])
    return scan_json_nested(spark, path, wrapped, multi_line).select(F.inline(key))


def parse_json_strings(df: DataFrame, col: str, schema: T.DataType, alias: str | None = None) -> DataFrame:
    """One JSON string per row to a nested column; absent fields are NULL."""
    return df.withColumn(alias or col, F.from_json(F.col(col), schema))
