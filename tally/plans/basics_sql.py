"""Reference SQL (DuckDB dialect) for the elementary queries."""

from __future__ import annotations

from tally.plans.reports_sql import (
    PROVINCE_DOMINANCE_SQL,
    SEAT_CTES,
    V_SCATTER_COMPETITION_SQL,
    VOTES_PER_SEAT_SQL,
)
from tally.plans.star_sql import FACT_CTES, lenient_int_sql

CANDIDATE_ROWS_WITH_FLAGS_SQL = FACT_CTES + """
SELECT election_id, cons_id, mp_candidate_id, CAST(mp_candidate_vote AS BIGINT) AS votes, mp_app_rank = 1 AS is_winner FROM fvc
"""

CONSTITUENCIES_WITHOUT_ZONES_COLUMN_SQL = "SELECT * EXCLUDE (zone) FROM constituency_info"

CANDIDATES_UNDER_MODEL_NAMES_SQL = """
SELECT election_id, mp_app_id AS mp_candidate_id, mp_app_no AS mp_candidate_no, mp_app_party_id AS mp_candidate_party_id,
       mp_app_name AS mp_candidate_name, image_url FROM candidate_info
"""

PARTY_ID_CASTS_SQL = f"""
SELECT election_id, cons_id, reported_at, c.party_id AS raw_party_id, {lenient_int_sql('c.party_id')} AS party_id
FROM (SELECT election_id, cons_id, reported_at, unnest(candidates) AS c FROM cons_results)
"""

CANDIDATE_ENTRIES_WITH_KEYS_SQL = f"""
SELECT * FROM (
  SELECT election_id, cons_id, reported_at, c.mp_app_id AS mp_app_id, {lenient_int_sql('c.party_id')} AS party_id
  FROM (SELECT election_id, cons_id, reported_at, unnest(candidates) AS c FROM cons_results))
WHERE mp_app_id IS NOT NULL AND party_id IS NOT NULL
"""

REPORTS_WITHOUT_PLACEHOLDER_SQL = """
SELECT election_id, cons_id, reported_at, percent_count FROM cons_results WHERE cons_id <> 'BKK_0'
"""

PROVINCE_REPORTS_WITH_PARTIES_SQL = """
SELECT election_id, prov_id, reported_at FROM province_results WHERE result_party IS NOT NULL
"""

NATIONAL_PARTY_LIST_COUNTS_SQL = f"""
WITH p AS (SELECT doc_id, unnest(from_json(json_extract(body, '$.result_party'), '["JSON"]')) AS p
           FROM stats_party_docs WHERE json_valid(body))
SELECT doc_id, {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
       {lenient_int_sql("json_extract_string(p, '$.party_list_count')")} AS party_list_count
FROM p
"""

CONSTITUENCY_WINNER_ROWS_SQL = FACT_CTES + "\nSELECT * FROM fvc WHERE mp_app_rank = 1"

CANDIDATE_ROWS_WITH_PARTY_NAMES_SQL = FACT_CTES + """
SELECT f.election_id, f.cons_id, f.mp_candidate_id, f.party_id, p.name FROM fvc f LEFT JOIN party_info p ON p.id = f.party_id
"""

LIST_ROWS_WITH_LABELS_SQL = FACT_CTES + """
SELECT f.election_id, f.cons_id, pr.province, pa.name, f.party_list_vote
FROM fvp f JOIN province_info pr ON pr.prov_id = f.prov_id JOIN party_info pa ON pa.id = f.party_id
"""

BALLOT_PAIRS_SQL = FACT_CTES + """
SELECT c.election_id, c.prov_id, c.cons_id, c.party_id, c.mp_candidate_id, c.mp_candidate_vote, l.party_list_vote
FROM fvc c JOIN fvp l ON c.election_id = l.election_id AND c.prov_id = l.prov_id AND c.cons_id = l.cons_id AND c.party_id = l.party_id
"""

PROVINCE_PARTY_TOTALS_WITH_PROVINCE_TOTALS_SQL = FACT_CTES + """,
t AS (SELECT election_id, prov_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS total FROM fvp GROUP BY ALL),
p AS (SELECT election_id, prov_id, CAST(sum(party_list_vote) AS BIGINT) AS province_total FROM fvp GROUP BY ALL)
SELECT t.*, p.province_total FROM t LEFT JOIN p USING (election_id, prov_id)
"""

PARTY_SHARE_OF_ELECTION_TOTAL_SQL = FACT_CTES + """,
v AS (SELECT election_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS votes FROM fvp GROUP BY ALL),
t AS (SELECT election_id, CAST(sum(party_list_vote) AS BIGINT) AS election_total FROM fvp GROUP BY ALL)
SELECT v.election_id, v.party_id, v.votes, t.election_total,
       CAST(v.votes AS DOUBLE) * 100.0 / CAST(nullif(t.election_total, 0) AS DOUBLE) AS share
FROM v JOIN t USING (election_id)
"""

RUNNER_UP_VOTES_SQL = FACT_CTES + """
SELECT election_id, cons_id, mp_candidate_vote AS runner_up_votes FROM (
  SELECT *, row_number() OVER (PARTITION BY election_id, cons_id ORDER BY mp_candidate_vote DESC NULLS FIRST) AS rn FROM fvc)
WHERE rn = 2
"""

LIST_VOTES_OVERALL_SQL = FACT_CTES + "\nSELECT CAST(sum(party_list_vote) AS BIGINT) AS total FROM fvp"

LIST_VOTES_BY_PROVINCE_SQL = FACT_CTES + """
SELECT election_id, prov_id, CAST(sum(party_list_vote) AS BIGINT) AS votes FROM fvp GROUP BY ALL
"""

SEATS_WON_PER_PARTY_SQL = SEAT_CTES + "\nSELECT * FROM cs"

CONSTITUENCIES_PER_PROVINCE_SQL = FACT_CTES + """
SELECT election_id, prov_id, CAST(count(DISTINCT cons_id) AS BIGINT) AS constituencies FROM fvc GROUP BY ALL
"""

CANDIDATE_VOTE_SUMMARY_SQL = FACT_CTES + """
SELECT election_id, cons_id, CAST(count(mp_candidate_vote) AS BIGINT) AS voted,
       CAST(sum(mp_candidate_vote) AS BIGINT) AS votes, CAST(max(mp_candidate_vote) AS BIGINT) AS top
FROM fvc GROUP BY ALL
"""

DISTINCT_CONSTITUENCY_ROWS_SQL = "SELECT DISTINCT * EXCLUDE (zone) FROM constituency_info"

LIST_RANK_IN_CONSTITUENCY_SQL = FACT_CTES + """
SELECT election_id, cons_id, party_id, party_list_vote,
       CAST(rank() OVER (PARTITION BY election_id, cons_id ORDER BY party_list_vote DESC NULLS FIRST) AS BIGINT) AS rank
FROM fvp
"""

PARTY_RANK_IN_PROVINCE_SQL = FACT_CTES + """,
p AS (SELECT election_id, prov_id, party_id, CAST(count(*) FILTER (WHERE mp_app_rank = 1) AS BIGINT) AS seats,
             CAST(sum(mp_candidate_vote) AS BIGINT) AS votes FROM fvc GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY election_id, prov_id ORDER BY seats DESC NULLS FIRST, votes DESC NULLS FIRST) AS BIGINT) AS rank
FROM p
"""

NEXT_PARTY_TOTAL_IN_PROVINCE_SQL = FACT_CTES + """,
t AS (SELECT election_id, prov_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS total FROM fvp GROUP BY ALL)
SELECT *, lead(total) OVER (PARTITION BY election_id, prov_id ORDER BY total DESC NULLS FIRST, party_id) AS next_total FROM t
"""

PARTY_SEAT_ORDER_SQL = SEAT_CTES + """,
ts AS (
  SELECT election_id, party_id,
         CAST(coalesce(cs.constituency_seats, 0) AS BIGINT) AS constituency_seats,
         CAST(coalesce(ls.list_seats, 0) AS BIGINT) AS list_seats,
         CAST(coalesce(cs.constituency_seats, 0) + coalesce(ls.list_seats, 0) AS BIGINT) AS total_seats
  FROM cs FULL OUTER JOIN ls USING (election_id, party_id)
)
SELECT *, CAST(row_number() OVER (PARTITION BY election_id ORDER BY total_seats DESC, party_id) AS INTEGER) AS position FROM ts
"""

CONSTITUENCY_LIST_TOTALS_ON_ROWS_SQL = FACT_CTES + """
SELECT election_id, cons_id, party_id, party_list_vote,
       CAST(sum(party_list_vote) OVER (PARTITION BY election_id, cons_id) AS BIGINT) AS constituency_total
FROM fvp
"""

PARTY_SHARE_OF_PROVINCE_SQL = FACT_CTES + """,
t AS (SELECT election_id, prov_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS total FROM fvp GROUP BY ALL)
SELECT *, CAST(total AS DOUBLE) * 100.0
          / CAST(nullif(sum(total) OVER (PARTITION BY election_id, prov_id), 0) AS DOUBLE) AS share
FROM t
"""

CANDIDATE_ROWS_BY_VOTES_SQL = FACT_CTES + "\nSELECT * FROM fvc"

DOMINANCE_SORTED_SQL = PROVINCE_DOMINANCE_SQL

VOTES_PER_SEAT_SORTED_SQL = VOTES_PER_SEAT_SQL

LARGEST_CONSTITUENCY_TURNOUTS_SQL = FACT_CTES + """
SELECT election_id, cons_id, CAST(sum(party_list_vote) AS BIGINT) AS votes FROM fvp GROUP BY ALL
ORDER BY votes DESC NULLS LAST, election_id, cons_id LIMIT 10
"""

WINNER_FLAGS_SQL = FACT_CTES + """
SELECT election_id, cons_id, mp_candidate_id, CASE WHEN mp_app_rank = 1 THEN 1 ELSE 0 END AS winner FROM fvc
"""

SEAT_SHARE_TRUNCATED_SQL = FACT_CTES + """,
p AS (SELECT election_id, prov_id, party_id, count(*) FILTER (WHERE mp_app_rank = 1) AS seats FROM fvc GROUP BY ALL),
c AS (SELECT election_id, prov_id, count(DISTINCT cons_id) AS cons FROM fvc GROUP BY ALL)
SELECT election_id, prov_id, party_id, CAST(CASE WHEN cons <> 0 THEN (seats * 100) // cons END AS BIGINT) AS seat_share
FROM p JOIN c USING (election_id, prov_id)
"""

RECOMPUTED_CANDIDATE_PERCENT_SQL = FACT_CTES + """,
r AS (SELECT *, CAST(mp_candidate_vote AS DOUBLE) * 100.0
               / CAST(nullif(sum(mp_candidate_vote) OVER (PARTITION BY election_id, cons_id), 0) AS DOUBLE) AS computed FROM fvc)
SELECT election_id, cons_id, mp_candidate_id, computed, abs(mp_app_vote_percent - computed) AS gap FROM r
"""

TOP_TWO_MARGINS_SQL = "SELECT election_id, cons_id, winner_votes, margin_of_victory, " \
    "winner_votes - margin_of_victory AS runner_up_votes FROM (" + V_SCATTER_COMPETITION_SQL + ")"

LIST_QUOTA_PARTS_SQL = FACT_CTES + """,
pv AS (SELECT election_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS v FROM fvp GROUP BY ALL),
t AS (SELECT *, sum(v) OVER (PARTITION BY election_id) AS T FROM pv)
SELECT election_id, party_id, v, CAST(CASE WHEN T <> 0 THEN (v * 100) // T END AS BIGINT) AS whole_seats,
       CAST(CASE WHEN T <> 0 THEN (v * 100) % T END AS BIGINT) AS remainder
FROM t
"""

STAMPED_PARTY_DIMENSION_SQL = """
SELECT id AS party_id, party_no, abbr, name, color, logo_url, TIMESTAMP '2026-01-01 00:00:00' AS updated_at FROM party_info
"""

_DOC_PARTIES = """
WITH p AS (SELECT doc_id, unnest(from_json(json_extract(body, '$.result_party'), '["JSON"]')) AS p
           FROM stats_party_docs WHERE json_valid(body))"""

NATIONAL_PARTIES_FROM_JSON_LINES_SQL = _DOC_PARTIES + f"""
SELECT {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
       json_extract_string(p, '$.party_name') AS party_name, json_extract_string(p, '$.party_vote') AS party_vote
FROM p
"""

NATIONAL_PARTY_ARRAYS_AS_RECORDS_SQL = _DOC_PARTIES + f"""
SELECT {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
       json_extract_string(p, '$.party_name') AS party_name
FROM p
"""

NATIONAL_DOCUMENTS_PARSED_SQL = """
SELECT doc_id, CAST(json_array_length(json_extract(body, '$.result_party')) AS INTEGER) AS parties
FROM stats_party_docs WHERE json_valid(body)
"""
