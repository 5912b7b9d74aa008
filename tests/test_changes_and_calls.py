"""Nightly changes of the fact, election-night calls, fields of raw documents, ticket flows."""

import json
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.plans import profile
from tally.plans.star import fact_vote_party_from
from tally.sources.tables import Feeds
from tally.streaming import calls, changes, streaming_sql
from tests.compare import assert_same_rows, duckdb_over


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, root):
    return os.path.join(root, request.param)


def test_changes_lead_to_the_fact(spark, folder):
    found = changes.daily_result_changes(spark, folder)
    assert_same_rows(found, duckdb_over(folder), streaming_sql.DAILY_RESULT_CHANGES_SQL)
    fact = fact_vote_party_from(Feeds(spark, folder).cons_results).groupBy("election_id", "cons_id", "party_id")
    want = fact.agg(F.sum("party_list_vote").alias("votes"))
    assert sorted(changes.fact_at(found).collect(), key=str) == sorted(want.collect(), key=str)


def test_calls_are_corrected_and_resumed(spark, folder, tmp_path):
    con = duckdb_over(folder)
    assert_same_rows(calls.race_calls(spark, folder), con, streaming_sql.RACE_CALLS_SQL)
    # The newest reports come first, and the stream stops between the two files.
    reports = pq.read_table(os.path.join(folder, "cons_results.parquet"))
    half = len(reports) // 2
    (tmp_path / "in").mkdir()
    for name, part in (("a", reports.slice(half)), ("b", reports.slice(0, half))):
        pq.write_table(part, tmp_path / "in" / f"{name}.parquet")
        calls.start_race_calls(spark, f"{tmp_path}/in", f"{tmp_path}/table", f"{tmp_path}/log").awaitTermination()
    assert_same_rows(calls.read_race_calls(spark, f"{tmp_path}/table"), con, streaming_sql.RACE_CALLS_SQL)


def test_fields_of_documents(spark, folder):
    names = {type(None): "nulls", bool: "booleans", int: "numbers", float: "numbers", str: "strings", dict: "objects", list: "lists"}

    def walk(value, path):
        inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
        for key, v in inner:
            below = path + "[]" if isinstance(value, list) else f"{path}.{key}" if path else key
            yield below, names[type(v)]
            yield from walk(v, below)

    want = defaultdict(lambda: defaultdict(int))
    for row in pq.read_table(os.path.join(folder, "stats_party_docs.parquet")).to_pylist():
        try:
            fields = list(walk(json.loads(row["body"]), ""))
        except (json.JSONDecodeError, TypeError):
            continue
        for path, kind in fields:
            want[row["feed"], path][kind] += 1
        for path in {path for path, _ in fields}:
            want[row["feed"], path]["documents"] += 1
    found = {(r.feed, r.path): r for r in profile.document_field_profile(spark, folder).collect()}
    assert found.keys() == want.keys()
    for key, row in found.items():
        assert all(row[name] == want[key][name] for name in ("documents", *profile.TYPES))
        assert row.first_fetched_at <= row.last_fetched_at


def test_paths_and_types_of_values():
    found = profile.field_types('{"a": [1, "1", null, {"b.c": true, "": [[]]}], "n": ' + "9" * 5000 + "}")
    assert found == {
        ("a", list): 1, ("a[]", float): 1, ("a[]", str): 1, ("a[]", type(None)): 1, ("a[]", dict): 1,
        ("a[].b.c", bool): 1, ("a[].", list): 1, ("a[].[]", list): 1, ("n", float): 1,
    }
    assert profile.field_types("[3]") == {("[]", float): 1} and not profile.field_types("3")
