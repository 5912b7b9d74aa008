"""Reference SQL (DuckDB dialect) for the star tables, used by the tests as an
independent statement of what each job returns. Raw tables are views under their names.

`lenient_int_sql` states the lenient integer rule in SQL; `FACT_CTES` defines the two
facts (current report per constituency, flattened) for reuse by report SQL.
"""

from __future__ import annotations

INTEGER_TEXT_SQL = "'^([+-]?[0-9]+)([.][0-9]+)?$'"


def lenient_int_sql(expr: str, target: str = "INTEGER") -> str:
    """The lenient integer rule as a DuckDB expression."""
    t = f"trim(CAST({expr} AS VARCHAR))"
    return (
        f"(CASE WHEN regexp_matches({t}, {INTEGER_TEXT_SQL}) "
        f"THEN TRY_CAST(regexp_extract({t}, {INTEGER_TEXT_SQL}, 1) AS {target}) END)"
    )


CURRENT_CONS_SQL = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY election_id, cons_id ORDER BY reported_at DESC) AS rn
    FROM cons_results) WHERE rn = 1
)"""

FVP_SQL = f"""
fvp AS (
  SELECT election_id, prov_id, cons_id, {lenient_int_sql('r.party_id')} AS party_id,
         r.party_list_vote AS party_list_vote, r.party_list_vote_percent AS party_list_vote_percent
  FROM (SELECT election_id, prov_id, cons_id, unnest(result_party) AS r FROM cur WHERE cons_id <> 'BKK_0')
  WHERE {lenient_int_sql('r.party_id')} IS NOT NULL
)"""

FVC_SQL = f"""
fvc AS (
  SELECT election_id, prov_id, cons_id, c.mp_app_id AS mp_candidate_id,
         {lenient_int_sql('c.party_id')} AS party_id, c.mp_app_rank AS mp_app_rank,
         c.mp_app_vote AS mp_candidate_vote, c.mp_app_vote_percent AS mp_app_vote_percent
  FROM (SELECT election_id, prov_id, cons_id, unnest(candidates) AS c FROM cur)
  WHERE c.mp_app_id IS NOT NULL AND {lenient_int_sql('c.party_id')} IS NOT NULL
)"""

FACT_CTES = "WITH " + ",".join([CURRENT_CONS_SQL, FVP_SQL, FVC_SQL])

DIM_CONSTITUENCY_ROWS_SQL = f"""
dcons AS (
  SELECT DISTINCT election_id, cons_id, cons_no, prov_id,
         {lenient_int_sql('registered_vote')} AS registered_vote, total_vote_stations
  FROM constituency_info WHERE len(zone) > 0
)"""

FACT_VOTE_PARTY_SQL = FACT_CTES + "\nSELECT * FROM fvp"

FACT_VOTE_CONSTITUENCY_SQL = FACT_CTES + "\nSELECT * FROM fvc"

DIM_CONSTITUENCY_SQL = "WITH " + DIM_CONSTITUENCY_ROWS_SQL + "\nSELECT * FROM dcons"

DIM_ZONE_SQL = """
SELECT election_id, cons_id, z AS zone
FROM (SELECT election_id, cons_id, unnest(zone) AS z FROM constituency_info)
"""

DIM_PARTY_SQL = """
SELECT id AS party_id, party_no, abbr, name, color, logo_url FROM party_info
"""

DIM_MP_CANDIDATE_SQL = f"""
SELECT election_id, mp_app_id AS mp_candidate_id, mp_app_name AS mp_candidate_name,
       mp_app_no AS mp_candidate_no, {lenient_int_sql('mp_app_party_id')} AS mp_candidate_party_id,
       image_url
FROM candidate_info WHERE {lenient_int_sql('mp_app_party_id')} IS NOT NULL
"""

DIM_PARTY_CANDIDATE_SQL = """
SELECT election_id, party_no, e.list_no AS list_no, e.name AS name, e.image_url AS image_url
FROM (SELECT election_id, party_no, unnest(party_list_candidates) AS e
      FROM party_lists WHERE party_no IS NOT NULL)
WHERE e.list_no IS NOT NULL
"""

PROVINCE_COUNTER_COLUMNS = (
    "blank_votes, counted_vote_stations, invalid_votes, party_list_blank_votes, "
    "party_list_invalid_votes, party_list_percent_turn_out, party_list_turn_out, "
    "party_list_valid_votes, pause_report, percent_count, percent_turn_out, "
    "total_registered_vote, total_vote_stations, turn_out, valid_votes"
)

CURRENT_PROVINCE_SQL = """
pcur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY election_id, prov_id ORDER BY reported_at DESC) AS rn
    FROM province_results) WHERE rn = 1
)"""

DIM_PROVINCE_SQL = f"""
WITH {CURRENT_PROVINCE_SQL}
SELECT p.province_id, p.prov_id, p.province, p.abbre_thai, c.election_id,
       {', '.join('c.' + x.strip() for x in PROVINCE_COUNTER_COLUMNS.split(','))}
FROM province_info p LEFT JOIN pcur c ON p.prov_id = c.prov_id
"""
