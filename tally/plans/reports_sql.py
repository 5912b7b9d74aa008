"""Reference SQL (DuckDB dialect) for the questions, dashboard views and seat counts."""

from __future__ import annotations

from tally.plans.star_sql import DIM_CONSTITUENCY_ROWS_SQL, FACT_CTES, lenient_int_sql

LIST_SEATS_CTES = """,
pv AS (SELECT election_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS v FROM fvp GROUP BY ALL),
pq AS (
  SELECT *, CASE WHEN T <> 0 THEN (v * 100) // T END AS fl, CASE WHEN T <> 0 THEN (v * 100) % T END AS rem
  FROM (SELECT *, CAST(sum(v) OVER (PARTITION BY election_id) AS BIGINT) AS T FROM pv)
),
pl AS (
  SELECT *, 100 - coalesce(sum(fl) OVER (PARTITION BY election_id), 0) AS lft,
         row_number() OVER (PARTITION BY election_id ORDER BY rem DESC NULLS FIRST, v DESC NULLS FIRST, party_id) AS pos
  FROM pq
),
ls AS (
  SELECT election_id, party_id,
         CAST(CASE WHEN T <> 0 AND v IS NOT NULL THEN fl + CASE WHEN pos <= lft THEN 1 ELSE 0 END END AS BIGINT) AS list_seats
  FROM pl
),
cs AS (
  SELECT election_id, party_id, CAST(count(*) FILTER (WHERE mp_app_rank = 1) AS BIGINT) AS constituency_seats
  FROM fvc GROUP BY ALL
)"""

SEAT_CTES = FACT_CTES + LIST_SEATS_CTES

LIST_BALLOT_WINS_SQL = FACT_CTES + """
SELECT w.election_id, w.party_id, p.party_no, p.name, w.total_wins FROM (
  SELECT election_id, party_id, CAST(count(*) FILTER (WHERE r = 1) AS BIGINT) AS total_wins
  FROM (SELECT *, rank() OVER (PARTITION BY election_id, cons_id ORDER BY party_list_vote DESC NULLS FIRST) AS r FROM fvp)
  GROUP BY ALL) w
LEFT JOIN party_info p ON p.id = w.party_id
"""

PROVINCE_MARGIN_SQL = FACT_CTES + """,
t AS (SELECT election_id, prov_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS total FROM fvp GROUP BY ALL),
r AS (
  SELECT *, rank() OVER w AS rk, lead(total) OVER w AS nxt
  FROM t WINDOW w AS (PARTITION BY election_id, prov_id ORDER BY total DESC NULLS FIRST)
)
SELECT r.election_id, r.prov_id, p.province, CAST(r.total - r.nxt AS BIGINT) AS vote_diff
FROM r LEFT JOIN province_info p ON p.prov_id = r.prov_id WHERE r.rk = 1
"""

VOTES_PER_SEAT_SQL = FACT_CTES + """,
w AS (SELECT election_id, party_id, CAST(count(*) FILTER (WHERE mp_app_rank = 1) AS BIGINT) AS total_cons_wins FROM fvc GROUP BY ALL),
v AS (SELECT election_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS total_party_vote FROM fvp GROUP BY ALL)
SELECT w.election_id, w.party_id, p.name, v.total_party_vote, w.total_cons_wins,
       CAST(CASE WHEN w.total_cons_wins <> 0 THEN v.total_party_vote // w.total_cons_wins END AS BIGINT) AS votes_per_seat
FROM w JOIN v USING (election_id, party_id) LEFT JOIN party_info p ON p.id = w.party_id
"""

LOWEST_WINNING_VOTES_SQL = FACT_CTES + "," + DIM_CONSTITUENCY_ROWS_SQL + """
SELECT f.election_id, f.prov_id, f.cons_id, d.cons_no, f.mp_candidate_id, f.mp_candidate_vote, f.mp_app_vote_percent
FROM fvc f LEFT JOIN (SELECT DISTINCT election_id, cons_id, cons_no FROM dcons) d
  ON d.election_id = f.election_id AND d.cons_id = f.cons_id
WHERE f.mp_app_rank = 1
"""

SPLIT_TICKET_GAP_SQL = FACT_CTES + """,
pr AS (
  SELECT c.election_id, c.prov_id, c.cons_id, c.party_id, c.mp_candidate_id, c.mp_app_vote_percent, l.party_list_vote,
         sum(l.party_list_vote) OVER (PARTITION BY c.election_id, c.cons_id) AS s
  FROM fvc c JOIN fvp l ON c.election_id = l.election_id AND c.prov_id = l.prov_id
                       AND c.cons_id = l.cons_id AND c.party_id = l.party_id
)
SELECT election_id, prov_id, cons_id, party_id, mp_candidate_id, mp_app_vote_percent,
       CAST(party_list_vote AS DOUBLE) * 100.0 / CAST(nullif(s, 0) AS DOUBLE) AS party_vote_percent,
       abs(mp_app_vote_percent - CAST(party_list_vote AS DOUBLE) * 100.0 / CAST(nullif(s, 0) AS DOUBLE)) AS vote_gap
FROM pr
"""

PROVINCE_DOMINANCE_SQL = FACT_CTES + """,
pp AS (SELECT election_id, prov_id, party_id, count(*) FILTER (WHERE mp_app_rank = 1) AS seats,
              sum(mp_candidate_vote) AS votes FROM fvc GROUP BY ALL),
pv AS (SELECT election_id, prov_id, count(DISTINCT cons_id) AS cons, sum(mp_candidate_vote) AS pvotes FROM fvc GROUP BY ALL)
SELECT pp.election_id, pp.prov_id, pp.party_id, pr.province, pa.name,
       CAST(CASE WHEN pv.cons <> 0 THEN (pp.seats * 100) // pv.cons END AS BIGINT) AS party_percent,
       CAST(CASE WHEN pv.pvotes <> 0 THEN (pp.votes * 100) // pv.pvotes END AS BIGINT) AS vote_percent
FROM pp LEFT JOIN pv USING (election_id, prov_id)
LEFT JOIN province_info pr ON pr.prov_id = pp.prov_id
LEFT JOIN party_info pa ON pa.id = pp.party_id
"""

TOTAL_VOTER_SQL = FACT_CTES + """
SELECT election_id, CAST(sum(party_list_vote) AS BIGINT) AS sum FROM fvp GROUP BY ALL
"""

TOP_PARTY_CONSTITUENCY_SQL = FACT_CTES + """,
g AS (
  SELECT f.election_id, p.name, p.color, CAST(sum(f.party_list_vote) AS BIGINT) AS total_vote
  FROM fvp f LEFT JOIN party_info p ON p.id = f.party_id GROUP BY ALL
)
SELECT election_id, name, color, total_vote FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id
      ORDER BY total_vote DESC NULLS FIRST, name ASC NULLS LAST, color ASC NULLS LAST) AS pos FROM g)
WHERE pos = 1
"""

APPORTION_LARGEST_REMAINDER_SQL = SEAT_CTES + "\nSELECT election_id, party_id, list_seats FROM ls"

TOTAL_SEATS_SQL = SEAT_CTES + """
SELECT election_id, party_id,
       CAST(coalesce(cs.constituency_seats, 0) AS BIGINT) AS constituency_seats,
       CAST(coalesce(ls.list_seats, 0) AS BIGINT) AS list_seats,
       CAST(coalesce(cs.constituency_seats, 0) + coalesce(ls.list_seats, 0) AS BIGINT) AS total_seats
FROM cs FULL OUTER JOIN ls USING (election_id, party_id)
"""

BAR_SEATS_CTE = """,
bar AS (
  SELECT election_id, party_id, p.name, p.color,
         CAST(cs.constituency_seats + ls.list_seats AS BIGINT) AS total_seats
  FROM cs JOIN ls USING (election_id, party_id) LEFT JOIN party_info p ON p.id = party_id
)"""

VIEW_BAR_PARTY_SEAT_SQL = SEAT_CTES + BAR_SEATS_CTE + "\nSELECT * FROM bar"

V_KPI_TOP_PARTY_SEAT_SQL = SEAT_CTES + BAR_SEATS_CTE + """
SELECT election_id, name, color, total_seats FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id ORDER BY total_seats DESC NULLS FIRST,
         name ASC NULLS LAST, color ASC NULLS LAST, party_id ASC NULLS LAST) AS pos FROM bar)
WHERE pos = 1
"""

V_HEATMAP_PROVINCE_PARTY_SQL = FACT_CTES + """,
g AS (
  SELECT f.election_id, pr.province, pa.name, sum(f.party_list_vote) AS votes
  FROM fvp f JOIN province_info pr ON pr.prov_id = f.prov_id JOIN party_info pa ON pa.id = f.party_id
  GROUP BY ALL
)
SELECT election_id, province, name,
       CAST(votes AS DOUBLE) * 100.0 / CAST(nullif(sum(votes) OVER (PARTITION BY election_id, province), 0) AS DOUBLE) AS vote_percent
FROM g
"""

V_SCATTER_COMPETITION_SQL = FACT_CTES + """,
r AS (
  SELECT f.*, pr.province,
         row_number() OVER (PARTITION BY f.election_id, f.cons_id ORDER BY f.mp_candidate_vote DESC NULLS FIRST) AS rn
  FROM fvc f JOIN province_info pr ON pr.prov_id = f.prov_id
),
s AS (
  SELECT election_id, cons_id, province, CAST(count(*) AS BIGINT) AS candidate_count,
         CAST(sum(mp_candidate_vote) AS BIGINT) AS total_votes, CAST(max(mp_candidate_vote) AS BIGINT) AS winner_votes
  FROM r GROUP BY ALL
)
SELECT s.*, CAST(s.winner_votes - r2.mp_candidate_vote AS BIGINT) AS margin_of_victory
FROM s LEFT JOIN (SELECT election_id, cons_id, mp_candidate_vote FROM r WHERE rn = 2) r2 USING (election_id, cons_id)
"""

V_MAP_WINNER_CONSTITUENCY_SQL = FACT_CTES + """,
pp AS (
  SELECT election_id, prov_id, party_id, CAST(count(*) FILTER (WHERE mp_app_rank = 1) AS BIGINT) AS total_seat,
         sum(mp_candidate_vote) AS votes FROM fvc GROUP BY ALL
)
SELECT r.election_id, r.prov_id, r.party_id, pr.province, pa.name, pa.color, r.total_seat FROM (
  SELECT *, rank() OVER (PARTITION BY election_id, prov_id ORDER BY total_seat DESC NULLS FIRST, votes DESC NULLS FIRST) AS rk FROM pp) r
LEFT JOIN province_info pr ON pr.prov_id = r.prov_id LEFT JOIN party_info pa ON pa.id = r.party_id
WHERE r.rk = 1
"""

V_MAP_WINNER_PARTY_SQL = FACT_CTES + """,
pp AS (SELECT election_id, prov_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS party_vote_province FROM fvp GROUP BY ALL)
SELECT r.election_id, r.prov_id, r.party_id, pr.province, pa.name, pa.color, r.party_vote_province FROM (
  SELECT *, rank() OVER (PARTITION BY election_id, prov_id ORDER BY party_vote_province DESC NULLS FIRST) AS rk FROM pp) r
LEFT JOIN province_info pr ON pr.prov_id = r.prov_id LEFT JOIN party_info pa ON pa.id = r.party_id
WHERE r.rk = 1
"""

PROVINCE_PARTY_CURRENT_SQL = f"""
WITH cur AS (
  SELECT DISTINCT ON (election_id, prov_id) election_id, prov_id, reported_at, result_party
  FROM province_results ORDER BY election_id, prov_id, reported_at DESC NULLS LAST
),
votes AS (
  SELECT election_id, prov_id, reported_at, {lenient_int_sql('r.party_id')} AS party_id,
         CAST(sum(r.party_list_vote) AS BIGINT) AS party_list_vote
  FROM (SELECT election_id, prov_id, reported_at, unnest(result_party) AS r FROM cur) GROUP BY ALL
)
SELECT election_id, prov_id, party_id,
       (SELECT min(province) FROM province_info i WHERE i.prov_id = votes.prov_id) AS province,
       (SELECT min(name) FROM party_info i WHERE i.id = votes.party_id) AS name,
       (SELECT min(color) FROM party_info i WHERE i.id = votes.party_id) AS color,
       reported_at, party_list_vote
FROM votes WHERE party_id IS NOT NULL
"""
