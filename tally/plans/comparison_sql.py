"""Reference SQL (DuckDB dialect) for comparisons between elections."""

from __future__ import annotations

from tally.plans.star_sql import FACT_VOTE_PARTY_SQL

ELECTION_PAIRS_SQL = f"""
fvp AS ({FACT_VOTE_PARTY_SQL}),
o AS (SELECT election_id, row_number() OVER (ORDER BY min(reported_at), election_id) AS place FROM cons_results GROUP BY election_id),
pv AS (SELECT election_id, prov_id, sum(party_list_vote) AS total FROM fvp GROUP BY ALL HAVING total > 0),
pairs AS (
  SELECT n.election_id, n.prov_id, n.total, arg_max(p.election_id, op.place) AS previous_election_id, arg_max(p.total, op.place) AS previous_total
  FROM pv n JOIN o ON o.election_id = n.election_id
  JOIN pv p ON p.prov_id = n.prov_id JOIN o op ON op.election_id = p.election_id AND op.place < o.place
  GROUP BY ALL
)
"""

LIST_SHARE_SWING_SQL = f"""
WITH {ELECTION_PAIRS_SQL},
party AS (SELECT election_id, prov_id, party_id, coalesce(sum(party_list_vote), 0) AS v FROM fvp GROUP BY ALL),
k AS (
  SELECT DISTINCT pairs.*, party.party_id FROM pairs JOIN party
    ON party.prov_id = pairs.prov_id AND party.election_id IN (pairs.election_id, pairs.previous_election_id)
)
SELECT k.election_id, k.prov_id, k.party_id, k.previous_election_id,
       coalesce(a.v, 0) * 100.0 / k.total AS share, coalesce(b.v, 0) * 100.0 / k.previous_total AS previous_share,
       coalesce(a.v, 0) * 100.0 / k.total - coalesce(b.v, 0) * 100.0 / k.previous_total AS swing
FROM k LEFT JOIN party a ON a.election_id = k.election_id AND a.prov_id = k.prov_id AND a.party_id = k.party_id
LEFT JOIN party b ON b.election_id = k.previous_election_id AND b.prov_id = k.prov_id AND b.party_id = k.party_id
"""

VOTES_ON_NEW_BOUNDARIES_SQL = f"""
WITH {ELECTION_PAIRS_SQL},
z AS (
  SELECT DISTINCT election_id, prov_id, cons_id, zone FROM (
    SELECT election_id, prov_id, cons_id, trim(unnest(zone), E' \\t\\r\\n') AS zone FROM constituency_info) WHERE zone <> ''
),
f AS (
  SELECT pairs.election_id, pairs.prov_id, pairs.previous_election_id, fvp.cons_id AS old, fvp.party_id, fvp.party_list_vote AS v
  FROM fvp JOIN pairs ON fvp.election_id = pairs.previous_election_id AND fvp.prov_id = pairs.prov_id WHERE fvp.party_list_vote IS NOT NULL
),
parts AS (
  SELECT f.*, oz.zone, f.v * 1.0 / greatest((SELECT count(*) FROM z WHERE z.election_id = f.previous_election_id AND z.prov_id = f.prov_id AND z.cons_id = f.old), 1) AS part
  FROM f LEFT JOIN z oz ON oz.election_id = f.previous_election_id AND oz.prov_id = f.prov_id AND oz.cons_id = f.old
),
placed AS (
  SELECT p.election_id, p.prov_id, nz.cons_id, p.party_id, p.previous_election_id,
         p.part / greatest((SELECT count(*) FROM z WHERE z.election_id = p.election_id AND z.prov_id = p.prov_id AND z.zone = p.zone), 1) AS part
  FROM parts p LEFT JOIN z nz ON nz.election_id = p.election_id AND nz.prov_id = p.prov_id AND nz.zone = p.zone
)
SELECT election_id, prov_id, cons_id, party_id, previous_election_id, sum(part) AS votes
FROM placed GROUP BY ALL HAVING votes > 0
"""
