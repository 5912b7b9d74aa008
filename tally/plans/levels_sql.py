"""Reference SQL (DuckDB dialect) for the drill-down table, one grouped sum per level."""

from __future__ import annotations

from tally.plans.star_sql import FACT_VOTE_CONSTITUENCY_SQL, FACT_VOTE_PARTY_SQL

_LEVELS = {"nation": ("NULL", "NULL"), "province": ("prov_id", "NULL"), "constituency": ("prov_id", "cons_id")}

RESULTS_BY_LEVEL_SQL = f"""
WITH a AS (
  SELECT election_id, prov_id, cons_id, party_id, party_list_vote AS l, NULL AS c, 0 AS s FROM ({FACT_VOTE_PARTY_SQL})
  UNION ALL
  SELECT election_id, prov_id, cons_id, party_id, NULL, mp_candidate_vote, CASE WHEN mp_app_rank = 1 THEN 1 ELSE 0 END
  FROM ({FACT_VOTE_CONSTITUENCY_SQL})
)
""" + " UNION ALL ".join(
    f"""SELECT election_id, '{level}' AS level, {prov} AS prov_id, {cons} AS cons_id, {party} AS party_id,
        CAST(coalesce(sum(l), 0) AS BIGINT) AS list_votes, CAST(coalesce(sum(c), 0) AS BIGINT) AS candidate_votes,
        CAST(sum(s) AS BIGINT) AS constituency_seats FROM a GROUP BY ALL"""
    for level, (prov, cons) in _LEVELS.items()
    for party in ("party_id", "NULL::INT")
)
