"""Reference SQL (DuckDB dialect) for the analysis reports."""

from __future__ import annotations

from tally.plans.reports_sql import SEAT_CTES
from tally.plans.star_sql import CURRENT_PROVINCE_SQL, FACT_CTES

TOTAL_SEATS_CTE = """,
ts AS (
  SELECT election_id, party_id,
         CAST(coalesce(cs.constituency_seats, 0) AS BIGINT) AS constituency_seats,
         CAST(coalesce(ls.list_seats, 0) AS BIGINT) AS list_seats,
         CAST(coalesce(cs.constituency_seats, 0) + coalesce(ls.list_seats, 0) AS BIGINT) AS total_seats
  FROM cs FULL OUTER JOIN ls USING (election_id, party_id)
)"""

PARTY_SCORECARD_SQL = SEAT_CTES + TOTAL_SEATS_CTE + """,
lv AS (SELECT election_id, party_id, sum(party_list_vote) AS v FROM fvp GROUP BY ALL),
cn AS (SELECT election_id, party_id, count(*) AS c FROM fvc GROUP BY ALL),
t AS (
  SELECT ts.*, CAST(coalesce(lv.v, 0) AS BIGINT) AS list_votes, CAST(coalesce(cn.c, 0) AS BIGINT) AS candidates
  FROM ts LEFT JOIN lv USING (election_id, party_id) LEFT JOIN cn USING (election_id, party_id)
)
SELECT t.election_id, t.party_id, p.name, t.list_votes,
       CAST(t.list_votes AS DOUBLE) * 100.0 / CAST(nullif(sum(t.list_votes) OVER (PARTITION BY t.election_id), 0) AS DOUBLE) AS list_share,
       t.candidates, t.constituency_seats, t.list_seats, t.total_seats
FROM t LEFT JOIN party_info p ON p.id = t.party_id
"""

CONSTITUENCY_WINNERS_SQL = FACT_CTES + """,
nm AS (SELECT DISTINCT election_id, mp_app_id, trim(mp_app_name) AS candidate_name FROM candidate_info)
SELECT f.election_id, f.cons_id, f.prov_id, f.mp_candidate_id, f.party_id, f.mp_candidate_vote AS votes,
       nm.candidate_name, p.name AS party_name
FROM fvc f LEFT JOIN nm ON nm.election_id = f.election_id AND nm.mp_app_id = f.mp_candidate_id
LEFT JOIN party_info p ON p.id = f.party_id
WHERE f.mp_app_rank = 1
"""

ELECTED_LIST_MEMBERS_SQL = SEAT_CTES + """,
won AS (SELECT ls.election_id, ls.party_id, ls.list_seats, p.party_no FROM ls JOIN party_info p ON p.id = ls.party_id WHERE ls.list_seats > 0),
plist AS (SELECT DISTINCT * FROM party_lists WHERE party_no IS NOT NULL),
el AS (SELECT election_id, party_no, e.list_no AS list_no, e.name AS name, e.image_url AS image_url
       FROM (SELECT election_id, party_no, unnest(party_list_candidates) AS e FROM plist) WHERE e.list_no IS NOT NULL),
rk AS (
  SELECT won.election_id, won.party_id, won.list_seats, el.list_no, el.name,
         row_number() OVER (PARTITION BY won.election_id, won.party_id
                            ORDER BY el.list_no, el.name ASC NULLS LAST, el.image_url ASC NULLS LAST) AS seat_rank
  FROM el JOIN won ON won.election_id = el.election_id AND won.party_no = el.party_no
)
SELECT election_id, party_id, CAST(seat_rank AS INTEGER) AS seat_rank, list_no, name FROM rk WHERE seat_rank <= list_seats
"""

CLOSE_RACES_SQL = FACT_CTES + """,
r AS (SELECT election_id, cons_id, mp_candidate_vote AS v,
             row_number() OVER (PARTITION BY election_id, cons_id ORDER BY mp_candidate_vote DESC) AS rn
      FROM fvc WHERE mp_candidate_vote IS NOT NULL),
p AS (SELECT election_id, cons_id, CAST(max(v) FILTER (WHERE rn = 1) AS BIGINT) AS top_votes,
             CAST(max(v) FILTER (WHERE rn = 2) AS BIGINT) AS second_votes FROM r GROUP BY ALL),
m AS (SELECT *, top_votes - second_votes AS margin FROM p WHERE second_votes IS NOT NULL)
SELECT election_id, CAST(position AS INTEGER) AS position, cons_id, top_votes, second_votes, margin FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id ORDER BY margin, cons_id) AS position FROM m)
WHERE position <= 10
"""

CANDIDATE_LEADERBOARD_SQL = FACT_CTES + """
SELECT election_id, CAST(position AS INTEGER) AS position, cons_id, mp_candidate_id, party_id, mp_candidate_vote AS votes FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id ORDER BY mp_candidate_vote DESC, cons_id, mp_candidate_id) AS position
  FROM fvc WHERE mp_candidate_vote IS NOT NULL)
WHERE position <= 10
"""

PROVINCE_TURNOUT_SQL = "WITH " + CURRENT_PROVINCE_SQL + """
SELECT c.election_id, c.prov_id, p.province, c.turn_out, c.total_registered_vote, c.percent_count,
       CAST(c.turn_out AS DOUBLE) * 100.0 / CAST(nullif(c.total_registered_vote, 0) AS DOUBLE) AS turnout_percent,
       CAST(c.invalid_votes AS DOUBLE) * 100.0 / CAST(nullif(c.turn_out, 0) AS DOUBLE) AS invalid_percent,
       CAST(c.blank_votes AS DOUBLE) * 100.0 / CAST(nullif(c.turn_out, 0) AS DOUBLE) AS blank_percent
FROM pcur c LEFT JOIN province_info p ON p.prov_id = c.prov_id
"""

TICKET_SPLITTING_INDEX_SQL = FACT_CTES + """,
c AS (SELECT election_id, cons_id, party_id, sum(mp_candidate_vote) AS cv FROM fvc GROUP BY ALL),
l AS (SELECT election_id, cons_id, party_id, sum(party_list_vote) AS lv FROM fvp GROUP BY ALL),
ct AS (SELECT election_id, cons_id, sum(mp_candidate_vote) AS t FROM fvc GROUP BY ALL),
lt AS (SELECT election_id, cons_id, sum(party_list_vote) AS t FROM fvp GROUP BY ALL),
j AS (SELECT election_id, cons_id, party_id, coalesce(c.cv, 0) AS cv, coalesce(l.lv, 0) AS lv
      FROM c FULL OUTER JOIN l USING (election_id, cons_id, party_id))
SELECT j.election_id, j.cons_id,
       CASE WHEN ct.t IS NOT NULL AND ct.t <> 0 AND lt.t IS NOT NULL AND lt.t <> 0 THEN
         50.0 * sum(abs(CAST(j.cv AS DOUBLE) / CAST(ct.t AS DOUBLE) - CAST(j.lv AS DOUBLE) / CAST(lt.t AS DOUBLE))) END AS split_index
FROM j JOIN ct USING (election_id, cons_id) JOIN lt USING (election_id, cons_id)
GROUP BY j.election_id, j.cons_id, ct.t, lt.t
"""

EFFECTIVE_NUMBER_OF_PARTIES_SQL = SEAT_CTES + TOTAL_SEATS_CTE + """,
lv AS (SELECT election_id, party_id, sum(party_list_vote) AS v FROM fvp GROUP BY ALL),
r AS (
  SELECT ts.election_id,
         CAST(coalesce(lv.v, 0) AS DOUBLE) / CAST(nullif(sum(lv.v) OVER (PARTITION BY ts.election_id), 0) AS DOUBLE) AS s,
         CAST(ts.total_seats AS DOUBLE) / CAST(nullif(sum(ts.total_seats) OVER (PARTITION BY ts.election_id), 0) AS DOUBLE) AS t
  FROM ts LEFT JOIN lv USING (election_id, party_id)
)
SELECT election_id, 1.0 / sum(s * s) AS enp_votes, 1.0 / sum(t * t) AS enp_seats FROM r GROUP BY ALL
"""

DISPROPORTIONALITY_INDEX_SQL = SEAT_CTES + TOTAL_SEATS_CTE + """,
lv AS (SELECT election_id, party_id, sum(party_list_vote) AS v FROM fvp GROUP BY ALL),
r AS (
  SELECT ts.election_id,
         CAST(coalesce(lv.v, 0) AS DOUBLE) * 100.0 / CAST(nullif(sum(lv.v) OVER (PARTITION BY ts.election_id), 0) AS DOUBLE) AS vp,
         CAST(ts.total_seats AS DOUBLE) * 100.0 / CAST(nullif(sum(ts.total_seats) OVER (PARTITION BY ts.election_id), 0) AS DOUBLE) AS sp
  FROM ts LEFT JOIN lv USING (election_id, party_id)
)
SELECT election_id, sqrt(0.5 * sum((vp - sp) * (vp - sp))) AS "index" FROM r GROUP BY ALL
"""

PARTY_STRONGHOLDS_SQL = FACT_CTES + """,
s AS (
  SELECT election_id, party_id, cons_id, party_list_vote,
         sum(party_list_vote) OVER (PARTITION BY election_id, cons_id) AS total
  FROM fvp WHERE party_list_vote IS NOT NULL
),
sh AS (SELECT election_id, party_id, cons_id,
              CAST(party_list_vote AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) AS share FROM s WHERE total <> 0)
SELECT election_id, party_id, CAST(position AS INTEGER) AS position, cons_id, share FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id, party_id ORDER BY share DESC, cons_id) AS position FROM sh)
WHERE position <= 3
"""

BALLOT_VOTE_COMPARISON_SQL = FACT_CTES + """,
c AS (SELECT election_id, party_id, sum(mp_candidate_vote) AS cv, count(DISTINCT cons_id) AS contested FROM fvc GROUP BY ALL),
l AS (SELECT election_id, party_id, sum(party_list_vote) AS lv FROM fvp GROUP BY ALL)
SELECT election_id, party_id, CAST(coalesce(lv, 0) AS BIGINT) AS list_votes, CAST(coalesce(cv, 0) AS BIGINT) AS candidate_votes,
       CAST(coalesce(lv, 0) - coalesce(cv, 0) AS BIGINT) AS difference, CAST(coalesce(contested, 0) AS BIGINT) AS contested
FROM c FULL OUTER JOIN l USING (election_id, party_id)
"""
