"""Seat allocation against brute-force definitions, laws, and edge cases."""

import os
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.operators import seats as seat_ops
from tally.plans import analysis
from tally.plans.star import Star


def dhondt_sequential(votes: dict[int, int], seats: int) -> dict[int, int]:
    """One seat at a time to the largest v/(s+1); ties to more votes, then smaller id."""
    won = {p: 0 for p in votes}
    if not any(v > 0 for v in votes.values()):
        return won
    for _ in range(seats):
        best = max(
            (p for p in votes if votes[p] > 0),
            key=lambda p: (Fraction(votes[p], won[p] + 1), votes[p], -p),
        )
        won[best] += 1
    return won


def largest_remainder_reference(votes: dict[int, int], seats: int) -> dict[int, int]:
    total = sum(votes.values())
    floors = {p: v * seats // total for p, v in votes.items()}
    rems = {p: v * seats % total for p, v in votes.items()}
    left = seats - sum(floors.values())
    order = sorted(votes, key=lambda p: (-rems[p], -votes[p], p))
    return {p: floors[p] + (1 if i < left else 0) for i, p in enumerate(order)}


def _totals(spark, elections):
    rows = [(e, p, v) for e, votes in elections.items() for p, v in votes.items()]
    return spark.createDataFrame(rows, "election_id bigint, party_id int, v bigint")


vote_maps = st.dictionaries(st.integers(1, 60), st.integers(0, 5000), min_size=1, max_size=12)


@settings(max_examples=12, deadline=None)
@given(st.lists(vote_maps, min_size=1, max_size=4))
def test_highest_averages_equals_sequential_awarding(spark, elections_list):
    elections = dict(enumerate(elections_list))
    got = {
        (r.election_id, r.party_id): r.seats
        for r in seat_ops.apportion_highest_averages(_totals(spark, elections), 100).collect()
    }
    for e, votes in elections.items():
        want = dhondt_sequential(votes, 100)
        for p in votes:
            assert got[(e, p)] == want[p], (e, p, votes)


@settings(max_examples=12, deadline=None)
@given(st.lists(vote_maps, min_size=1, max_size=4))
def test_largest_remainder_equals_reference_and_obeys_quota(spark, elections_list):
    elections = {e: v for e, v in enumerate(elections_list) if sum(v.values()) > 0}
    if not elections:
        return
    got = {
        (r.election_id, r.party_id): r.list_seats
        for r in seat_ops.apportion_largest_remainder(_totals(spark, elections), 100).collect()
    }
    for e, votes in elections.items():
        want = largest_remainder_reference(votes, 100)
        assert sum(got[(e, p)] for p in votes) == 100
        for p, v in votes.items():
            assert got[(e, p)] == want[p]
            quota = Fraction(v * 100, sum(votes.values()))
            assert got[(e, p)] in (quota.numerator // quota.denominator, -(-quota.numerator // quota.denominator))


def test_equal_votes_give_extra_seat_to_lowest_id(spark):
    got = {r.party_id: r.list_seats for r in seat_ops.apportion_largest_remainder(
        _totals(spark, {1: {3: 10, 1: 10, 2: 10}}), 100).collect()}
    assert got == {1: 34, 2: 33, 3: 33}


def test_null_and_zero_totals(spark):
    df = spark.createDataFrame(
        [(1, 1, None), (1, 2, None), (2, 1, 0), (2, 2, 0)], "election_id bigint, party_id int, v bigint"
    )
    got = {(r.election_id, r.party_id): r.list_seats for r in seat_ops.apportion_largest_remainder(df).collect()}
    assert all(v is None for v in got.values())
    ha = {(r.election_id, r.party_id): r.seats for r in seat_ops.apportion_highest_averages(df).collect()}
    assert all(v == 0 for v in ha.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_elections_obey_the_laws(spark, root, scale):
    star = Star.from_folder(spark, os.path.join(root, scale))
    comparison = analysis.seat_allocation_comparison_of(star).collect()
    by_election = {}
    for r in comparison:
        by_election.setdefault(r.election_id, []).append(r)
    totals = {
        r.election_id: r.total
        for r in star.fvp.groupBy("election_id").agg({"party_list_vote": "sum"}).withColumnRenamed(
            "sum(party_list_vote)", "total").collect()
    }
    for e, rows in by_election.items():
        if totals.get(e):
            assert sum(r.highest_averages_seats for r in rows) == 100
    # More votes never mean fewer seats under highest averages.
    votes = {(r.election_id, r.party_id): r.v or 0 for r in seat_ops.party_list_votes(star.fvp).collect()}
    for e, rows in by_election.items():
        for a in rows:
            for b in rows:
                if votes[(e, a.party_id)] > votes[(e, b.party_id)]:
                    assert a.highest_averages_seats >= b.highest_averages_seats
