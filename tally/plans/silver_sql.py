"""Reference SQL (DuckDB dialect) for the silver tables that need no JSON parsing."""

from __future__ import annotations

from tally.plans.star_sql import PROVINCE_COUNTER_COLUMNS, lenient_int_sql

SILVER_PROVINCE_SQL = "SELECT province_id, prov_id, province, abbre_thai FROM province_info"

SILVER_CONSTITUENCY_SQL = f"""
SELECT election_id, cons_id, cons_no, prov_id, {lenient_int_sql('registered_vote')} AS registered_vote,
       total_vote_stations, z AS zone
FROM (SELECT *, unnest(zone) AS z FROM constituency_info)
"""

SILVER_MP_CANDIDATE_SQL = f"""
SELECT election_id, mp_app_id AS mp_candidate_id, mp_app_no AS mp_candidate_no,
       {lenient_int_sql('mp_app_party_id')} AS mp_candidate_party_id,
       mp_app_name AS mp_candidate_name, image_url
FROM candidate_info WHERE {lenient_int_sql('mp_app_party_id')} IS NOT NULL
"""

SILVER_PARTY_SQL = "SELECT id AS party_id, party_no, abbr, name, color, logo_url FROM party_info"

SILVER_PARTY_CANDIDATE_SQL = """
SELECT election_id, party_no, e.list_no AS list_no, e.name AS name, e.image_url AS image_url
FROM (SELECT election_id, party_no, unnest(party_list_candidates) AS e
      FROM party_lists WHERE party_no IS NOT NULL)
WHERE e.list_no IS NOT NULL
"""

SILVER_PROVINCE_SUMMARY_SQL = f"""
SELECT election_id, prov_id, reported_at, fetched_at, {PROVINCE_COUNTER_COLUMNS}
FROM province_results
"""

SILVER_PROVINCE_PARTY_RESULT_SQL = f"""
SELECT election_id, prov_id, reported_at, {lenient_int_sql('r.party_id')} AS party_id,
       r.party_list_vote AS party_list_vote
FROM (SELECT election_id, prov_id, reported_at, unnest(result_party) AS r FROM province_results)
"""

SILVER_DISTRICT_CANDIDATES_RESULT_SQL = f"""
SELECT * FROM (
  SELECT election_id, prov_id, cons_id, reported_at, c.mp_app_id AS mp_candidate_id,
         {lenient_int_sql('c.party_id')} AS party_id, c.mp_app_vote AS mp_candidate_vote,
         c.mp_app_rank AS mp_app_rank, c.mp_app_vote_percent AS mp_app_vote_percent
  FROM (SELECT election_id, prov_id, cons_id, reported_at, unnest(candidates) AS c FROM cons_results))
WHERE prov_id IS NOT NULL AND cons_id IS NOT NULL AND mp_candidate_id IS NOT NULL AND party_id IS NOT NULL
"""

SILVER_DISTRICT_PARTY_RESULT_SQL = f"""
SELECT * FROM (
  SELECT election_id, prov_id, cons_id, reported_at, {lenient_int_sql('r.party_id')} AS party_id,
         r.party_list_vote AS party_list_vote, r.party_list_vote_percent AS party_list_vote_percent
  FROM (SELECT election_id, prov_id, cons_id, reported_at, unnest(result_party) AS r
        FROM cons_results WHERE cons_id <> 'BKK_0'))
WHERE prov_id IS NOT NULL AND cons_id IS NOT NULL AND party_id IS NOT NULL
"""

# Raw documents: valid JSON only; leaves read as text and converted leniently.
DOC_PARTIES_SQL = """
docs AS (
  SELECT doc_id, election_id, fetched_at, unnest(from_json(json_extract(body, '$.result_party'), '["JSON"]')) AS p
  FROM stats_party_docs WHERE json_valid(body)
)"""

SILVER_PARTY_VOTE_SUMMARY_SQL = "WITH " + DOC_PARTIES_SQL + f"""
SELECT doc_id, election_id, fetched_at,
       {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
       json_extract_string(p, '$.party_name') AS party_name,
       {lenient_int_sql("json_extract_string(p, '$.party_vote')", 'BIGINT')} AS party_vote,
       TRY_CAST(json_extract_string(p, '$.party_vote_percent') AS DOUBLE) AS party_vote_percent
FROM docs
"""

SILVER_CANDIDATE_VOTES_DETAIL_SQL = "WITH " + DOC_PARTIES_SQL + f""",
cands AS (
  SELECT doc_id, election_id, {lenient_int_sql("json_extract_string(p, '$.party_id')")} AS party_id,
         unnest(from_json(json_extract(p, '$.candidates'), '["JSON"]')) AS c
  FROM docs WHERE json_type(json_extract(p, '$.candidates')) = 'ARRAY'
)
SELECT doc_id, election_id, party_id, json_extract_string(c, '$.mp_app_id') AS mp_app_id,
       {lenient_int_sql("json_extract_string(c, '$.mp_app_vote')", 'BIGINT')} AS mp_app_vote,
       {lenient_int_sql("json_extract_string(c, '$.mp_app_rank')")} AS mp_app_rank
FROM cands
"""
