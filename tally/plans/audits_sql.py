"""Reference SQL (DuckDB dialect) for the audits with exact results."""

from __future__ import annotations

from tally.plans.reports_sql import V_SCATTER_COMPETITION_SQL
from tally.plans.star_sql import (
    CURRENT_PROVINCE_SQL,
    DIM_CONSTITUENCY_ROWS_SQL,
    FACT_CTES,
    FACT_VOTE_PARTY_SQL,
    lenient_int_sql,
)

LATE_REPORT_QUARANTINE_SQL = """
SELECT DISTINCT a.election_id, a.cons_id, a.reported_at, a.fetched_at,
       (SELECT max(b.reported_at) FROM cons_results b
        WHERE b.election_id = a.election_id AND b.cons_id = a.cons_id AND b.fetched_at < a.fetched_at) AS newer_reported_at
FROM cons_results a
WHERE EXISTS (SELECT 1 FROM cons_results b WHERE b.election_id = a.election_id AND b.cons_id = a.cons_id
              AND b.reported_at > a.reported_at AND b.fetched_at < a.fetched_at)
"""

VOTE_REGRESSION_AUDIT_SQL = """
WITH v AS (
  SELECT election_id, cons_id, c.mp_app_id AS mp_app_id, reported_at, CAST(max(c.mp_app_vote) AS BIGINT) AS votes
  FROM (SELECT election_id, cons_id, reported_at, unnest(candidates) AS c FROM cons_results)
  WHERE c.mp_app_id IS NOT NULL AND c.mp_app_vote IS NOT NULL
  GROUP BY ALL
),
l AS (SELECT *, lag(votes) OVER (PARTITION BY election_id, cons_id, mp_app_id ORDER BY reported_at) AS previous_votes FROM v)
SELECT election_id, cons_id, mp_app_id, reported_at, previous_votes, votes FROM l WHERE votes < previous_votes
"""

LEAD_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT election_id, cons_id, reported_at, candidates FROM cons_results WHERE cons_id <> 'BKK_0'),
c AS (
  SELECT election_id, cons_id, reported_at, x.mp_app_id AS id, x.mp_app_vote AS v
  FROM (SELECT election_id, cons_id, reported_at, unnest(candidates) AS x FROM r)
  WHERE x.mp_app_id IS NOT NULL AND x.mp_app_vote IS NOT NULL
),
m AS (SELECT election_id, cons_id, reported_at, max(v) AS top FROM c GROUP BY ALL),
t AS (
  SELECT c.election_id, c.cons_id, c.reported_at, CASE WHEN count(*) = 1 THEN min(c.id) END AS leader
  FROM c JOIN m USING (election_id, cons_id, reported_at) WHERE c.v = m.top GROUP BY ALL
),
rl AS (SELECT r.election_id, r.cons_id, r.reported_at, t.leader FROM r LEFT JOIN t USING (election_id, cons_id, reported_at)),
p AS (
  SELECT *, last_value(leader IGNORE NULLS) OVER (PARTITION BY election_id, cons_id ORDER BY reported_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM rl
)
SELECT election_id, cons_id, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE leader IS NOT NULL AND prev IS NOT NULL AND leader <> prev) AS BIGINT) AS lead_changes,
       arg_max_null(leader, reported_at) AS final_leader
FROM p GROUP BY ALL
"""

REPORTING_COMPLETENESS_SQL = """
WITH e AS (SELECT election_id FROM constituency_info UNION SELECT election_id FROM cons_results),
l AS (SELECT DISTINCT election_id, cons_id FROM constituency_info),
cur AS (
  SELECT * FROM (SELECT election_id, cons_id, percent_count,
                        row_number() OVER (PARTITION BY election_id, cons_id ORDER BY reported_at DESC) AS rn
                 FROM cons_results WHERE cons_id <> 'BKK_0') WHERE rn = 1
)
SELECT e.election_id,
  CAST((SELECT count(*) FROM l WHERE l.election_id = e.election_id) AS BIGINT) AS listed,
  CAST((SELECT count(*) FROM cur WHERE cur.election_id = e.election_id) AS BIGINT) AS reporting,
  CAST((SELECT count(*) FROM cur WHERE cur.election_id = e.election_id AND cur.percent_count = 100) AS BIGINT) AS complete,
  CAST((SELECT count(*) FROM l WHERE l.election_id = e.election_id AND NOT EXISTS
        (SELECT 1 FROM cur WHERE cur.election_id = l.election_id AND cur.cons_id = l.cons_id)) AS BIGINT) AS silent,
  CAST((SELECT count(*) FROM cur WHERE cur.election_id = e.election_id AND NOT EXISTS
        (SELECT 1 FROM l WHERE l.election_id = cur.election_id AND l.cons_id = cur.cons_id)) AS BIGINT) AS unlisted
FROM e
"""

STORED_RANK_CHECK_SQL = FACT_CTES + """,
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY election_id, cons_id ORDER BY mp_candidate_vote DESC) AS BIGINT) AS expected_low,
         count(*) OVER (PARTITION BY election_id, cons_id, mp_candidate_vote) AS same
  FROM fvc WHERE mp_candidate_vote IS NOT NULL
)
SELECT election_id, cons_id, mp_candidate_id, mp_candidate_vote, mp_app_rank, expected_low,
       CAST(expected_low + same - 1 AS BIGINT) AS expected_high
FROM r WHERE mp_app_rank IS NULL OR mp_app_rank < expected_low OR mp_app_rank > expected_low + same - 1
"""

STORED_PERCENT_CHECK_SQL = FACT_CTES + """,
c AS (
  SELECT election_id, cons_id, 'candidate' AS ballot, mp_candidate_id AS entry, mp_app_vote_percent AS stored_percent,
         CAST(mp_candidate_vote AS DOUBLE) * 100.0
           / CAST(nullif(sum(mp_candidate_vote) OVER (PARTITION BY election_id, cons_id), 0) AS DOUBLE) AS computed_percent
  FROM fvc WHERE mp_candidate_vote IS NOT NULL
),
l AS (
  SELECT election_id, cons_id, 'list' AS ballot, CAST(party_id AS VARCHAR) AS entry, party_list_vote_percent AS stored_percent,
         CAST(party_list_vote AS DOUBLE) * 100.0
           / CAST(nullif(sum(party_list_vote) OVER (PARTITION BY election_id, cons_id), 0) AS DOUBLE) AS computed_percent
  FROM fvp WHERE party_list_vote IS NOT NULL
)
SELECT * FROM (SELECT * FROM c UNION ALL SELECT * FROM l)
WHERE stored_percent IS NULL OR computed_percent IS NULL OR abs(stored_percent - computed_percent) > 0.01
"""

TURNOUT_RECONCILIATION_SQL = FACT_CTES + "," + CURRENT_PROVINCE_SQL + """,
s AS (SELECT election_id, prov_id, CAST(sum(party_list_vote) AS BIGINT) AS constituency_sum FROM fvp GROUP BY ALL)
SELECT p.election_id, p.prov_id, p.party_list_valid_votes AS reported_valid, s.constituency_sum,
       CAST(s.constituency_sum - p.party_list_valid_votes AS BIGINT) AS difference
FROM pcur p JOIN s USING (election_id, prov_id)
"""

REGISTERED_OVERRUN_CHECK_SQL = FACT_CTES + "," + DIM_CONSTITUENCY_ROWS_SQL + """,
b AS (SELECT election_id, cons_id, CAST(sum(mp_candidate_vote) AS BIGINT) AS ballots FROM fvc GROUP BY ALL)
SELECT b.election_id, b.cons_id, d.registered_vote AS registered, b.ballots
FROM b JOIN dcons d USING (election_id, cons_id)
WHERE b.ballots > d.registered_vote
"""

LIST_NUMBER_GAPS_SQL = """
WITH pl AS (SELECT DISTINCT * FROM party_lists WHERE party_no IS NOT NULL),
e AS (SELECT election_id, party_no, x.list_no AS list_no FROM (SELECT election_id, party_no, unnest(party_list_candidates) AS x FROM pl)),
g AS (
  SELECT election_id, party_no, CAST(count(*) AS BIGINT) AS entries,
         CAST(count(*) FILTER (WHERE list_no IS NULL) AS BIGINT) AS null_list_no,
         max(list_no) AS max_list_no,
         count(DISTINCT list_no) FILTER (WHERE list_no >= 1) AS held
  FROM e GROUP BY ALL
),
d AS (SELECT election_id, party_no, count(*) AS duplicated FROM (
        SELECT election_id, party_no, list_no FROM e WHERE list_no IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) GROUP BY ALL)
SELECT g.election_id, g.party_no, g.entries, g.null_list_no, g.max_list_no,
       CAST(coalesce(d.duplicated, 0) AS BIGINT) AS duplicated,
       CAST(CASE WHEN g.max_list_no IS NULL THEN 0 ELSE greatest(g.max_list_no, 0) - g.held END AS BIGINT) AS missing
FROM g LEFT JOIN d USING (election_id, party_no)
WHERE coalesce(d.duplicated, 0) > 0 OR g.null_list_no > 0
   OR (CASE WHEN g.max_list_no IS NULL THEN 0 ELSE greatest(g.max_list_no, 0) - g.held END) > 0
"""

BAD_PARTY_ID_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT DISTINCT election_id, cons_id, reported_at, 'candidate' AS ballot, CAST(pos AS INTEGER) AS position, x.party_id AS raw_party_id
  FROM (SELECT election_id, cons_id, reported_at, unnest(candidates) AS x,
               unnest(generate_series(1, len(candidates))) AS pos FROM cons_results)
  WHERE x.party_id IS NOT NULL AND {lenient_int_sql('x.party_id')} IS NULL
),
l AS (
  SELECT DISTINCT election_id, cons_id, reported_at, 'list' AS ballot, CAST(pos AS INTEGER) AS position, x.party_id AS raw_party_id
  FROM (SELECT election_id, cons_id, reported_at, unnest(result_party) AS x,
               unnest(generate_series(1, len(result_party))) AS pos FROM cons_results)
  WHERE x.party_id IS NOT NULL AND {lenient_int_sql('x.party_id')} IS NULL
)
SELECT * FROM c UNION ALL SELECT * FROM l
"""

DUPLICATE_FEED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS repeated"
    for t in (
        "province_info", "party_info", "constituency_info", "candidate_info",
        "party_lists", "cons_results", "province_results", "stats_party_docs",
    )
)

# Exact quantiles at rank ceil(q*n); the approximate job must land within its error bound.
MARGIN_QUANTILES_EXACT_SQL = "WITH scatter AS (" + V_SCATTER_COMPETITION_SQL + """),
m AS (SELECT election_id, margin_of_victory AS m,
             row_number() OVER (PARTITION BY election_id ORDER BY margin_of_victory) AS rk,
             count(*) OVER (PARTITION BY election_id) AS n
      FROM scatter WHERE margin_of_victory IS NOT NULL)
SELECT election_id, CAST(max(n) AS BIGINT) AS n,
       CAST(max(m) FILTER (WHERE rk = ceil(0.1 * n)) AS BIGINT) AS p10,
       CAST(max(m) FILTER (WHERE rk = ceil(0.5 * n)) AS BIGINT) AS p50,
       CAST(max(m) FILTER (WHERE rk = ceil(0.9 * n)) AS BIGINT) AS p90
FROM m GROUP BY ALL
"""

DISTINCT_CANDIDATE_NAMES_EXACT_SQL = """
SELECT election_id, CAST(count(DISTINCT trim(mp_app_name)) AS DOUBLE) AS distinct_names
FROM candidate_info WHERE mp_app_name IS NOT NULL GROUP BY ALL
"""

LATEST_NATIONAL_PARTY_TOTALS_SQL = f"""
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY election_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
                 FROM stats_party_docs WHERE json_valid(body)) WHERE rn = 1
),
p AS (SELECT election_id, doc_id, unnest(from_json(json_extract(body, '$.result_party'), '["JSON"]')) AS p FROM v)
SELECT election_id, doc_id,
       {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
       {lenient_int_sql("json_extract_string(p, '$.party_vote')", 'BIGINT')} AS party_vote,
       TRY_CAST(json_extract_string(p, '$.party_vote_percent') AS DOUBLE) AS party_vote_percent
FROM p
"""

DOCUMENT_VALIDITY_COUNTS_SQL = """
SELECT election_id, feed, CAST(count(*) AS BIGINT) AS documents,
       CAST(count(*) FILTER (WHERE json_valid(body)) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT json_valid(body)) AS BIGINT) AS invalid
FROM stats_party_docs GROUP BY ALL
"""

NATIONAL_LIST_RECONCILIATION_SQL = f"""
WITH national AS (
  SELECT election_id, party_id, CAST(sum(party_vote) AS BIGINT) AS national_votes
  FROM ({LATEST_NATIONAL_PARTY_TOTALS_SQL}) WHERE party_id IS NOT NULL GROUP BY ALL
),
listed AS (
  SELECT election_id, party_id, CAST(sum(party_list_vote) AS BIGINT) AS constituency_votes
  FROM ({FACT_VOTE_PARTY_SQL}) GROUP BY ALL
)
SELECT election_id, party_id, national_votes, constituency_votes, constituency_votes - national_votes AS difference
FROM national FULL JOIN listed USING (election_id, party_id)
"""
