"""Candidates by name, and elections compared with a province's previous one."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tally.plans import comparison, comparison_sql, people, people_sql
from tally.session import stored
from tally.sources.tables import Feeds
from tests.compare import assert_same_rows, duckdb_over
from tests.test_plans import plan_of

CASES = {
    "list_share_swing": (comparison.list_share_swing, comparison_sql.LIST_SHARE_SWING_SQL),
    "votes_on_new_boundaries": (comparison.votes_on_new_boundaries, comparison_sql.VOTES_ON_NEW_BOUNDARIES_SQL),
    "double_candidacies": (people.double_candidacies, people_sql.DOUBLE_CANDIDACIES_SQL),
    "candidate_careers": (people.candidate_careers, people_sql.CANDIDATE_CAREERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, root, name, folder):
    job, sql = CASES[name]
    path = os.path.join(root, folder)
    assert_same_rows(job(spark, path), duckdb_over(path), sql)


def test_shares_and_votes_keep_their_sums(spark, root):
    folder = os.path.join(root, "sf0.01")
    sums = comparison.list_share_swing(spark, folder).groupBy("election_id", "prov_id").agg(
        F.sum("share").alias("s"), F.sum("previous_share").alias("p"), F.sum("swing").alias("w")
    )
    rows = sums.collect()
    assert rows and all(abs(r.s - 100) < 1e-6 and abs(r.p - 100) < 1e-6 and abs(r.w) < 1e-6 for r in rows)


def one_edit(a, b):
    """Whether one inserted, removed or replaced character makes two names equal."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def careers_by_hand(candidacies, order):
    """Every candidacy against every other one."""
    elections = defaultdict(set)
    for row in candidacies:
        elections[row["name"]].add(row["election_id"])
    near = defaultdict(list)
    for name in elections:
        near[name] = [other for other in elections if one_edit(name, other)]
    out = []
    for row in candidacies:
        own = row["election_id"]
        matches = [(o, e) for o in [row["name"], *near[row["name"]]] for e in elections[o] if e != own]
        if matches:
            before = [e for _, e in matches if e in order and own in order and order[e] < order[own]]
            out.append((*(row[c] for c in people.CANDIDACY), len({e for _, e in matches}),
                        sorted({o for o, _ in matches if o != row["name"]}), max(before, key=order.get, default=None)))
    return sorted(out, key=str)


def check_careers(spark, candidate_info, party_lists, cons_results):
    got = people.candidate_careers_of(candidate_info, party_lists, cons_results).collect()
    named = people.named_candidacies(candidate_info, party_lists).collect()
    order = {r.election_id: (r.first_report, r.election_id) for r in comparison.election_order(cons_results).collect()}
    want = careers_by_hand(named, order)
    assert sorted((tuple(r) for r in got), key=str) == want
    return got


def test_careers_in_odd_tables(spark, root):
    f = Feeds(spark, os.path.join(root, "odd"))
    assert check_careers(spark, f.candidate_info, f.party_lists, f.cons_results)


def test_planted_spellings_are_found(spark, root):
    f = Feeds(spark, os.path.join(root, "sf0.001"))
    elections = [r[0] for r in comparison.election_order(f.cons_results).sort("first_report", "election_id").collect()]
    # Invented people; the last election has no results.
    names = ["Anna Arun", " Anna  Arun", "Anna Aran", "Ana Arun", "Anna Arunn", "anna arun", "Bo", "B", "o", "ก้อง", "กอง", "", None]
    rows = [(e, f"X_{k}", 1, "1", n, None) for k, n in enumerate(names) for e in [elections[k % len(elections)], 999][: 1 + k % 2]]
    got = check_careers(spark, spark.createDataFrame(rows, f.candidate_info.schema), f.party_lists.limit(0), f.cons_results)
    assert {"Anna Aran", "Ana Arun", "Anna Arunn"} <= {s for r in got if r["name"] == "Anna Arun" for s in r.spellings}


def test_names_are_never_broadcast_to_find_similar_ones(spark):
    names = stored(spark.range(100).select(F.concat(F.lit("name "), "id").alias("name")))
    similar = people.similar_names(names)
    # 15 to 95 without 55, 50 to 59 without 55, and 5.
    assert similar.filter("name = 'name 55'").count() == 8 + 9 + 1
    assert "Broadcast" not in plan_of(similar)


def test_names_are_shuffled_once_to_compare_the_pairs(spark):
    names = stored(spark.range(100).select(F.concat(F.lit("name "), "id").alias("name"), F.col("id").alias("age")))
    similar = people.similar_names(names)
    rows = similar.collect()
    assert rows and all((r.name, r.other) == (f"name {r.age}", f"name {r.other_age}") for r in rows)
    assert "ReusedExchange" in plan_of(similar)


def test_a_missing_election_counts_as_another_one(spark, root):
    f = Feeds(spark, os.path.join(root, "sf0.001"))
    # Invented people; A6 stands only beside a similar name of the same election.
    people_of = [(1, "A1", "Anna Arun"), (1, "A1", "Anna Arun"), (None, "A2", "Anna Arun"), (2, "A3", "Bo Chai"), (None, "A4", "Bo Chay"),
                 (3, "A5", "Dao Dee"), (3, "A6", "Dao Deed"), (3, "A7", None), (4, "A8", " ")]
    candidate_info = spark.createDataFrame([(e, k, 1, "1", n, None) for e, k, n in people_of], f.candidate_info.schema)
    careers = people.candidate_careers_of(candidate_info, f.party_lists.limit(0), f.cons_results)
    got = careers.select("mp_app_id", "other_elections", "spellings", "previous_election_id").sort("mp_app_id").collect()
    assert [tuple(r) for r in got] == [("A1", 1, [], None), ("A3", 1, ["Bo Chay"], None)]
