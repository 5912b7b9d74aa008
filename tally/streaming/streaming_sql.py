"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from __future__ import annotations

from tally.plans.star_sql import FACT_VOTE_PARTY_SQL, lenient_int_sql

STREAM_CURRENT_RESULTS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY election_id, cons_id ORDER BY reported_at DESC) AS rn
                 FROM cons_results) WHERE rn = 1
)
SELECT election_id, cons_id, prov_id, reported_at, fetched_at, percent_count, counted_vote_stations,
       CAST((SELECT sum(x.mp_app_vote) FROM (SELECT unnest(candidates) AS x)) AS BIGINT) AS candidate_votes,
       CAST((SELECT sum(x.party_list_vote) FROM (SELECT unnest(result_party) AS x)) AS BIGINT) AS list_votes
FROM cur
"""

COUNT_PROGRESS_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT election_id, cons_id, reported_at, percent_count FROM cons_results WHERE cons_id <> 'BKK_0')
SELECT election_id, date_trunc('hour', reported_at) AS window_start,
       date_trunc('hour', reported_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS reports,
       CAST(count(DISTINCT cons_id) AS BIGINT) AS constituencies,
       CAST(count(DISTINCT cons_id) FILTER (WHERE percent_count = 100) AS BIGINT) AS completed
FROM r GROUP BY ALL
"""

INCREMENTAL_FACT_REFRESH_SQL = FACT_VOTE_PARTY_SQL

CURRENT_RESULTS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT ON (election_id, cons_id, reported_at) * FROM cons_results ORDER BY fetched_at),
kept AS (
  SELECT * FROM r WHERE NOT EXISTS (
    SELECT 1 FROM r AS o WHERE o.election_id = r.election_id AND o.cons_id = r.cons_id
      AND o.fetched_at <= r.fetched_at AND o.reported_at > r.reported_at)
)
SELECT election_id, cons_id, reported_at, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY election_id, cons_id ORDER BY fetched_at) AS valid_to,
       prov_id, percent_count, counted_vote_stations,
       CAST((SELECT sum(x.mp_app_vote) FROM (SELECT unnest(candidates) AS x)) AS BIGINT) AS candidate_votes,
       CAST((SELECT sum(x.party_list_vote) FROM (SELECT unnest(result_party) AS x)) AS BIGINT) AS list_votes
FROM kept
"""

COUNT_PAUSES_SQL = """
WITH r AS (SELECT DISTINCT election_id, prov_id, cons_id, reported_at FROM cons_results WHERE cons_id <> 'BKK_0'),
g AS (
  SELECT *, CASE WHEN reported_at - lag(reported_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM r WINDOW w AS (PARTITION BY election_id, prov_id ORDER BY reported_at, cons_id)
),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY election_id, prov_id ORDER BY reported_at, cons_id) AS k FROM g),
t AS (
  SELECT election_id, prov_id, k, min(reported_at) AS started_at, max(reported_at) AS ended_at,
         count(*) AS reports, count(DISTINCT cons_id) AS constituencies
  FROM s GROUP BY ALL
)
SELECT election_id, prov_id, started_at, ended_at, reports, constituencies,
       lead(started_at) OVER (PARTITION BY election_id, prov_id ORDER BY started_at) AS resumed_at
FROM t
"""

DAILY_RESULT_CHANGES_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (election_id, cons_id, reported_at) * FROM cons_results WHERE cons_id <> 'BKK_0' ORDER BY fetched_at
),
nights AS (SELECT DISTINCT election_id, cons_id, date_trunc('day', fetched_at) + INTERVAL 1 DAY AS refreshed_at FROM r),
shown AS (
  SELECT n.election_id, n.cons_id, n.refreshed_at, max(r.reported_at) AS after,
         max(r.reported_at) FILTER (WHERE r.fetched_at < n.refreshed_at - INTERVAL 1 DAY) AS before
  FROM nights AS n JOIN r ON r.election_id = n.election_id AND r.cons_id = n.cons_id AND r.fetched_at < n.refreshed_at
  GROUP BY ALL
),
entries AS (SELECT election_id, cons_id, reported_at, unnest(result_party) AS e FROM r),
votes AS (
  SELECT election_id, cons_id, reported_at, {lenient_int_sql('e.party_id')} AS party_id,
         CAST(sum(e.party_list_vote) AS BIGINT) AS votes
  FROM entries WHERE {lenient_int_sql('e.party_id')} IS NOT NULL GROUP BY ALL
),
o AS (SELECT s.refreshed_at, v.*, true AS there FROM shown AS s JOIN votes AS v
      ON v.election_id = s.election_id AND v.cons_id = s.cons_id AND v.reported_at = s.before),
n AS (SELECT s.refreshed_at, v.*, true AS there FROM shown AS s JOIN votes AS v
      ON v.election_id = s.election_id AND v.cons_id = s.cons_id AND v.reported_at = s.after)
SELECT refreshed_at, election_id, cons_id, party_id,
       CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.votes AS old_votes, n.votes AS new_votes
FROM o FULL JOIN n USING (refreshed_at, election_id, cons_id, party_id)
WHERE o.there IS NULL OR n.there IS NULL OR o.votes IS DISTINCT FROM n.votes
"""

RACE_CALLS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (election_id, cons_id, reported_at) * FROM cons_results WHERE cons_id <> 'BKK_0' ORDER BY fetched_at
),
entries AS (SELECT election_id, cons_id, reported_at, percent_count, unnest(candidates) AS c FROM r),
ranked AS (
  SELECT election_id, cons_id, reported_at, percent_count, c.mp_app_id AS id, c.mp_app_vote AS v,
         row_number() OVER (PARTITION BY election_id, cons_id, reported_at ORDER BY c.mp_app_vote DESC) AS k
  FROM entries WHERE c.mp_app_id IS NOT NULL AND c.mp_app_vote IS NOT NULL
),
led AS (
  SELECT election_id, cons_id, reported_at, percent_count, CAST(sum(v) AS DOUBLE) AS votes, max(id) FILTER (WHERE k = 1) AS leader,
         max(v) FILTER (WHERE k = 1) - coalesce(max(v) FILTER (WHERE k = 2), 0) AS ahead
  FROM ranked GROUP BY ALL
),
called AS (
  SELECT DISTINCT ON (election_id, cons_id) * FROM led
  WHERE ahead > 0 AND ahead * percent_count > votes * (100 - percent_count) ORDER BY reported_at
),
newest AS (SELECT election_id, cons_id, max(reported_at) AS reported_at FROM r GROUP BY ALL)
SELECT n.election_id, n.cons_id, c.reported_at AS called_at, c.leader AS called_for, c.percent_count,
       CASE WHEN c.leader IS NOT NULL THEN coalesce(l.ahead > 0 AND l.leader = c.leader, false) END AS held
FROM newest AS n LEFT JOIN called AS c USING (election_id, cons_id)
LEFT JOIN led AS l ON l.election_id = n.election_id AND l.cons_id = n.cons_id AND l.reported_at = n.reported_at
"""
