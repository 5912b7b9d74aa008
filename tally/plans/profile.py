"""Which fields raw documents have, and of which types, to notice a changed feed early."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.sources.documents import json_validity
from tally.sources.tables import Feeds

#: Types of JSON values and the Python types that stand for them.
TYPES = {"nulls": type(None), "booleans": bool, "numbers": float, "strings": str, "objects": dict, "lists": list}
FIELDS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), *[T.StructField(name, T.LongType()) for name in TYPES]]))


def field_types(body: str) -> Counter:
    """How many values of a valid JSON text have each `(path, type)`.

    Every number is read as a float, however long it is. The outermost value has no path.
    """
    found, open_values = Counter(), [(None, json.loads(body, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(key if path is None else f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path or ''}[]", v) for v in value]
        else:
            continue
        found.update((p, type(v)) for p, v in inner)
        open_values += inner
    return found


@F.pandas_udf(FIELDS)
def profiled(bodies: pd.Series) -> pd.Series:
    def rows(body):
        found = field_types(body)
        return [
            {"path": path, **{name: found[path, kind] for name, kind in TYPES.items()}}
            for path in dict.fromkeys(path for path, _ in found)
        ]

    return bodies.map(rows)


def document_fields(documents: DataFrame) -> DataFrame:
    """Per feed and path: the documents it occurs in, its values by type, and when the first and
    the last of those documents were fetched. Invalid documents are left out."""
    fields = documents.filter(json_validity("body")).select("feed", "fetched_at", F.inline(profiled("body")))
    return fields.groupBy("feed", "path").agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.sum(name).alias(name) for name in TYPES],
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return document_fields(Feeds(spark, folder).stats_party_docs)
