"""Drill-down sums, pauses of the count and mergeable delay summaries."""

import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tally.plans import levels, levels_sql
from tally.sources.tables import Feeds
from tally.streaming import delays, pauses, streaming_sql
from tests.compare import assert_same_rows, duckdb_over
from tests.test_plans import plan_of


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_levels_and_pauses(spark, root, name):
    folder = os.path.join(root, name)
    con = duckdb_over(folder)
    assert_same_rows(levels.results_by_level(spark, folder), con, levels_sql.RESULTS_BY_LEVEL_SQL)
    assert_same_rows(pauses.count_pauses(spark, folder), con, streaming_sql.COUNT_PAUSES_SQL)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delays_stay_within_their_error(spark, root, name):
    folder = os.path.join(root, name)
    groups = defaultdict(list)
    for r in Feeds(spark, folder).cons_results.select("election_id", "cons_id", "reported_at", "fetched_at").collect():
        hour = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        row = (r.election_id, r.cons_id), (r.fetched_at - r.reported_at).total_seconds()
        for key in [("hour", r.election_id, hour), ("election", r.election_id, None), ("archive", None, None)]:
            groups[key].append(row)
    found = delays.feed_delay_summary(spark, folder).collect()
    assert len(found) == len(groups)
    for r in found:
        rows = groups[r.span, r.election_id, r.hour_start]
        places, waits = len({p for p, _ in rows}), sorted(w for _, w in rows)
        assert r.n == len(rows) and abs(r.constituencies - places) <= max(1, 0.05 * places)
        for share, value in ((0.5, r.delay_p50), (0.95, r.delay_p95)):
            rank, off = math.ceil(share * r.n), max(1, 0.02 * r.n)
            first, last = bisect_left(waits, value) + 1, bisect_right(waits, value)
            assert first <= last, "not a delay of the group"
            assert first <= rank + off and last >= rank - off


def test_levels_are_added_up_from_finished_constituency_sums(spark, root):
    plan = plan_of(levels.results_by_level(spark, os.path.join(root, "sf0.001")))
    assert "Window" not in plan
