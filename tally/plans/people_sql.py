"""Reference SQL (DuckDB dialect) for candidates compared by name."""

from __future__ import annotations

NAMED_CANDIDACIES_SQL = """
n AS (
  SELECT *, nullif(trim(regexp_replace(raw, '[ \\t\\r\\n]+', ' ', 'g'), ' '), '') AS name FROM (
    SELECT DISTINCT ON (election_id, mp_app_id) election_id, 'candidate' AS ballot, mp_app_id, NULL::INT AS party_no, NULL::INT AS list_no, mp_app_name AS raw
    FROM candidate_info
    UNION ALL
    SELECT election_id, 'list', NULL, party_no, c.list_no, c.name
    FROM (SELECT election_id, party_no, unnest(party_list_candidates) AS c FROM (SELECT DISTINCT * FROM party_lists))
  ) WHERE name IS NOT NULL
)
"""

DOUBLE_CANDIDACIES_SQL = f"""
WITH {NAMED_CANDIDACIES_SQL}
SELECT election_id, name, ballot, mp_app_id, party_no, list_no, candidacies FROM (
  SELECT *, count(*) OVER (PARTITION BY election_id, name) AS candidacies FROM n) WHERE candidacies > 1
"""

#: Names match where they are equal, lack a character of the other, or are equal without the one at the same place.
CANDIDATE_CAREERS_SQL = f"""
WITH {NAMED_CANDIDACIES_SQL},
stood AS (SELECT DISTINCT name, election_id FROM n),
cut AS (
  SELECT name, i, left(name, i - 1) || substr(name, i + 1) AS rest
  FROM (SELECT name, unnest(range(1, length(name) + 2)) AS i FROM (SELECT DISTINCT name FROM n))
),
near AS (
  SELECT DISTINCT a.name, b.name AS other FROM cut a JOIN cut b ON a.rest = b.rest
  WHERE a.rest = a.name OR a.rest = b.name OR (a.i = b.i AND length(a.name) = length(b.name))
),
placed AS (SELECT election_id, row_number() OVER (ORDER BY min(reported_at), election_id) AS place FROM cons_results GROUP BY election_id),
careers AS (
  SELECT s.name, s.election_id, count(DISTINCT o.election_id) AS other_elections,
    coalesce(list_sort(list(DISTINCT o.name) FILTER (o.name <> s.name)), []) AS spellings,
    max_by(o.election_id, p.place) FILTER (p.place < q.place) AS previous_election_id
  FROM stood s JOIN near USING (name) JOIN stood o ON o.name = near.other AND o.election_id <> s.election_id
  LEFT JOIN placed p ON p.election_id = o.election_id LEFT JOIN placed q ON q.election_id = s.election_id
  GROUP BY s.name, s.election_id
)
SELECT election_id, ballot, mp_app_id, party_no, list_no, name, other_elections, spellings, previous_election_id
FROM n JOIN careers USING (name, election_id)
"""
