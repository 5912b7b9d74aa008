"""Reference SQL (DuckDB dialect) for the integrity checks over the star tables."""

from __future__ import annotations

from tally import schemas
from tally.plans.star_sql import (
    DIM_CONSTITUENCY_SQL,
    DIM_MP_CANDIDATE_SQL,
    DIM_PARTY_CANDIDATE_SQL,
    DIM_PARTY_SQL,
    DIM_PROVINCE_SQL,
    DIM_ZONE_SQL,
    FACT_VOTE_CONSTITUENCY_SQL,
    FACT_VOTE_PARTY_SQL,
)

_STAR_SQL = {
    "dim_province": DIM_PROVINCE_SQL,
    "dim_party": DIM_PARTY_SQL,
    "dim_constituency": DIM_CONSTITUENCY_SQL,
    "dim_zone": DIM_ZONE_SQL,
    "dim_mp_candidate": DIM_MP_CANDIDATE_SQL,
    "dim_party_candidate": DIM_PARTY_CANDIDATE_SQL,
    "fact_vote_constituency": FACT_VOTE_CONSTITUENCY_SQL,
    "fact_vote_party": FACT_VOTE_PARTY_SQL,
}

STAR_CTES = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in _STAR_SQL.items())

CHECK_NOT_NULL_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t, cols in schemas.REQUIRED_COLUMNS.items()
    for c in cols
)


def _unique_sql(table: str, key: tuple[str, ...]) -> str:
    has_election = "election_id" in schemas.STAR_SCHEMAS[table].fieldNames()
    group = (["election_id"] if has_election else []) + list(key)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(key)}' AS key_columns, CAST(count(*) AS BIGINT) AS violations "
        f"FROM (SELECT {', '.join(group)} FROM {table} WHERE {not_null} GROUP BY {', '.join(group)} HAVING count(*) > 1)"
    )


CHECK_UNIQUE_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(_unique_sql(t, k) for t, k in schemas.UNIQUE_KEYS)


def _fk_sql(child: str, ccol: str, parent: str, pcol: str, same_election: bool) -> str:
    cond = f"p.{pcol} = c.{ccol}" + (" AND p.election_id IS NOT DISTINCT FROM c.election_id" if same_election else "")
    return (
        f"SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table, "
        f"CAST(count(*) AS BIGINT) AS violations FROM {child} c "
        f"WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {cond})"
    )


CHECK_FOREIGN_KEY_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(_fk_sql(*fk) for fk in schemas.FOREIGN_KEYS)

CHECK_COLUMN_TYPES_SQL = STAR_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_chars, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS violations FROM {t}"
    for t, c, n in schemas.text_limits()
)

BRONZE_LAND_DOCUMENTS_SQL = """
SELECT doc_id, feed, election_id, fetched_at, body AS payload, json_valid(body) AS is_valid FROM stats_party_docs
"""
