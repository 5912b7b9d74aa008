"""Approximate jobs against exact answers, within their stated error."""

import math
import os

import pytest

from tally.plans import audits, audits_sql, reports_sql
from tests.compare import duckdb_over


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_margin_quantiles_within_rank_error(spark, root, scale):
    folder = os.path.join(root, scale)
    con = duckdb_over(folder)
    margins = {}
    for e, m in con.execute(
        f"SELECT election_id, margin_of_victory FROM ({reports_sql.V_SCATTER_COMPETITION_SQL}) "
        "WHERE margin_of_victory IS NOT NULL"
    ).fetchall():
        margins.setdefault(e, []).append(m)
    got = {r.election_id: r for r in audits.margin_quantiles_approx(spark, folder).collect()}
    assert set(got) == set(margins)
    for e, values in margins.items():
        values.sort()
        n = len(values)
        row = got[e]
        assert row.n == n
        tolerance = max(1, 0.01 * n)
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not one of the margins"
            assert min(abs(r - target) for r in ranks) <= tolerance


def test_exact_quantile_sql_agrees_at_small_scale(spark, root):
    folder = os.path.join(root, "sf0.001")
    exact = {r[0]: r for r in duckdb_over(folder).execute(audits_sql.MARGIN_QUANTILES_EXACT_SQL).fetchall()}
    got = {r.election_id: r for r in audits.margin_quantiles_approx(spark, folder).collect()}
    for e, row in got.items():
        assert (row.n, row.p10, row.p50, row.p90) == exact[e][1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_names_within_five_percent(spark, root, scale):
    folder = os.path.join(root, scale)
    exact = dict(duckdb_over(folder).execute(audits_sql.DISTINCT_CANDIDATE_NAMES_EXACT_SQL).fetchall())
    got = {r.election_id: r.distinct_names for r in audits.distinct_candidate_names_approx(spark, folder).collect()}
    assert set(got) == set(exact)
    for e, value in exact.items():
        assert abs(got[e] - value) <= 0.05 * value
