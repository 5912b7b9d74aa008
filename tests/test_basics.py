"""Elementary queries against their DuckDB statements."""

import inspect
import os

import pytest

from tally.operators.relational import optional_column
from tally.plans import basics, basics_sql
from tests.compare import assert_same_rows, duckdb_over

CASES = sorted(
    name for name, f in inspect.getmembers(basics, inspect.isfunction)
    if f.__module__ == basics.__name__ and not name.startswith("_")
    and hasattr(basics_sql, name.upper() + "_SQL")
)


def test_most_elementary_queries_have_sql():
    assert len(CASES) >= 35


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, root):
    folder = os.path.join(root, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", CASES)
def test_elementary_query_matches_sql(spark, dataset, name):
    folder, con = dataset
    assert_same_rows(getattr(basics, name)(spark, folder), con, getattr(basics_sql, name.upper() + "_SQL"))


def _in_order(rows, *keys):
    """Whether rows follow the keys: (column, descending, NULL first)."""

    def place(row):
        out = []
        for column, descending, null_first in keys:
            value = row[column]
            if value is None:
                out.append((0 if null_first else 2, 0))
            else:
                out.append((1, -value if descending else value))
        return out

    return all(place(a) <= place(b) for a, b in zip(rows, rows[1:]))


def test_sorted_queries_keep_their_order(spark, root):
    folder = os.path.join(root, "odd")
    by_votes = basics.candidate_rows_by_votes(spark, folder).collect()
    assert len(by_votes) > 100 and _in_order(by_votes, ("mp_candidate_vote", True, True), ("election_id", False, False))
    dominance = basics.dominance_sorted(spark, folder).collect()
    assert len(dominance) > 100 and _in_order(dominance, ("party_percent", True, True), ("province", False, False))
    per_seat = basics.votes_per_seat_sorted(spark, folder).collect()
    assert per_seat[0].votes_per_seat is not None and per_seat[-1].votes_per_seat is None
    assert _in_order(per_seat, ("votes_per_seat", True, False), ("election_id", False, False))


def test_optional_column_is_null_where_it_is_absent(spark):
    rows = spark.createDataFrame([(1, "a")], "id int, name string")
    assert optional_column(rows, "id", "string").first().id == "1"
    added = optional_column(rows, "colour", "string")
    assert added.columns == ["id", "name", "colour"] and added.first().colour is None
