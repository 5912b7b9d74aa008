"""Small relational helpers used across the jobs.

Most building blocks are single Spark calls and are written inline; these few carry a
rule worth naming once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names absent from `df` and identity renames are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns; absent names are ignored."""
    return df.drop(*cols)


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop a row if any key is NULL."""
    return df.dropna(subset=list(keys))


def exclude_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Inequality filter; a NULL in `col` is dropped too."""
    return df.filter(~F.col(col).isin(*values))


def optional_column(df: DataFrame, col: str, data_type: T.DataType) -> DataFrame:
    """Ensure `col` exists: cast it to `data_type`, or add it as NULL if the feed lacks it."""
    if col in df.columns:
        return df.withColumn(col, F.col(col).cast(data_type))
    return df.withColumn(col, F.lit(None).cast(data_type))
