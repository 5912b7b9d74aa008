"""Reference SQL (DuckDB dialect) for the hourly seat projection, written as an as-of
join of an hour grid to each constituency's reports."""

from __future__ import annotations

from tally.plans.star_sql import lenient_int_sql

SEAT_PROJECTION_BY_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT ON (election_id, cons_id, reported_at) * FROM cons_results),
b AS (
  SELECT election_id,
         date_trunc('hour', min(reported_at)) + CASE WHEN min(reported_at) = date_trunc('hour', min(reported_at)) THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END AS f,
         date_trunc('hour', max(reported_at)) + CASE WHEN max(reported_at) = date_trunc('hour', max(reported_at)) THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END AS l
  FROM cons_results GROUP BY ALL
),
h AS (SELECT election_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS as_of FROM b),
g AS (SELECT DISTINCT h.election_id, r.cons_id, h.as_of FROM h JOIN r USING (election_id)),
cur AS (
  SELECT g.election_id, g.cons_id, g.as_of, r.candidates, r.result_party
  FROM g ASOF JOIN r ON g.election_id = r.election_id AND g.cons_id = r.cons_id AND g.as_of >= r.reported_at
),
fvc AS (
  SELECT election_id, as_of, {lenient_int_sql('c.party_id')} AS party_id, c.mp_app_rank AS mp_app_rank
  FROM (SELECT election_id, as_of, unnest(candidates) AS c FROM cur)
  WHERE c.mp_app_id IS NOT NULL AND {lenient_int_sql('c.party_id')} IS NOT NULL
),
fvp AS (
  SELECT election_id, as_of, {lenient_int_sql('x.party_id')} AS party_id, x.party_list_vote AS party_list_vote
  FROM (SELECT election_id, as_of, unnest(result_party) AS x FROM cur WHERE cons_id <> 'BKK_0')
  WHERE {lenient_int_sql('x.party_id')} IS NOT NULL
),
cs AS (SELECT election_id, as_of, party_id, count(*) FILTER (WHERE mp_app_rank = 1) AS constituency_seats FROM fvc GROUP BY ALL),
pv AS (SELECT election_id, as_of, party_id, CAST(sum(party_list_vote) AS BIGINT) AS v FROM fvp GROUP BY ALL),
pq AS (
  SELECT *, CASE WHEN T <> 0 THEN (v * 100) // T END AS fl, CASE WHEN T <> 0 THEN (v * 100) % T END AS rem
  FROM (SELECT *, CAST(sum(v) OVER (PARTITION BY election_id, as_of) AS BIGINT) AS T FROM pv)
),
pl AS (
  SELECT *, 100 - coalesce(sum(fl) OVER (PARTITION BY election_id, as_of), 0) AS lft,
         row_number() OVER (PARTITION BY election_id, as_of ORDER BY rem DESC NULLS FIRST, v DESC NULLS FIRST, party_id) AS pos
  FROM pq
),
ls AS (
  SELECT election_id, as_of, party_id,
         CASE WHEN T <> 0 AND v IS NOT NULL THEN fl + CASE WHEN pos <= lft THEN 1 ELSE 0 END END AS list_seats
  FROM pl
)
SELECT election_id, as_of, party_id,
       CAST(coalesce(cs.constituency_seats, 0) AS BIGINT) AS constituency_seats,
       CAST(coalesce(ls.list_seats, 0) AS BIGINT) AS list_seats,
       CAST(coalesce(cs.constituency_seats, 0) + coalesce(ls.list_seats, 0) AS BIGINT) AS total_seats
FROM cs FULL OUTER JOIN ls USING (election_id, as_of, party_id)
"""

TURNOUT_BY_HOUR_SQL = f"""
WITH r AS (SELECT DISTINCT ON (election_id, cons_id, reported_at) * FROM cons_results WHERE reported_at IS NOT NULL),
b AS (
  SELECT election_id, date_trunc('hour', min(reported_at) + INTERVAL 3599999999 MICROSECOND) AS f,
         date_trunc('hour', max(reported_at) + INTERVAL 3599999999 MICROSECOND) AS l
  FROM r GROUP BY ALL
),
h AS (SELECT election_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS as_of FROM b),
v AS (
  SELECT election_id, cons_id, max({lenient_int_sql('registered_vote')}) AS voters
  FROM constituency_info WHERE cons_id <> 'BKK_0' GROUP BY ALL HAVING voters IS NOT NULL
),
g AS (SELECT h.election_id, h.as_of, v.cons_id, v.voters FROM h JOIN v USING (election_id)),
cur AS (
  SELECT g.*, (SELECT sum(c.mp_app_vote) FROM (SELECT unnest(r.candidates) AS c)) AS ballots
  FROM g ASOF JOIN r ON g.election_id = r.election_id AND g.cons_id = r.cons_id AND g.as_of >= r.reported_at
),
t AS (
  SELECT h.election_id, h.as_of, count(cur.cons_id) AS constituencies,
         CAST(coalesce(sum(ballots), 0) AS BIGINT) AS ballots, CAST(coalesce(sum(voters), 0) AS BIGINT) AS registered
  FROM h LEFT JOIN cur USING (election_id, as_of) GROUP BY ALL
)
SELECT *, CASE WHEN registered <> 0 THEN ballots * 100.0::DOUBLE / registered END AS turnout_percent FROM t
"""
