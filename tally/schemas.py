"""Declared schemas and keys of the star tables.

These declarations drive table creation, conforming casts, and the integrity checks
that run before anything is published.
"""

from __future__ import annotations

from pyspark.sql import types as T

_COUNTERS = [
    ("blank_votes", T.IntegerType()),
    ("counted_vote_stations", T.IntegerType()),
    ("invalid_votes", T.IntegerType()),
    ("party_list_blank_votes", T.IntegerType()),
    ("party_list_invalid_votes", T.IntegerType()),
    ("party_list_percent_turn_out", T.DoubleType()),
    ("party_list_turn_out", T.IntegerType()),
    ("party_list_valid_votes", T.IntegerType()),
    ("pause_report", T.BooleanType()),
    ("percent_count", T.DoubleType()),
    ("percent_turn_out", T.DoubleType()),
    ("total_registered_vote", T.IntegerType()),
    ("total_vote_stations", T.IntegerType()),
    ("turn_out", T.IntegerType()),
    ("valid_votes", T.IntegerType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_province": _struct(
        [("province_id", T.IntegerType()), ("prov_id", T.StringType()), ("province", T.StringType()),
         ("abbre_thai", T.StringType()), ("election_id", T.LongType())] + _COUNTERS
    ),
    "dim_party": _struct(
        [("party_id", T.IntegerType()), ("party_no", T.IntegerType()), ("abbr", T.StringType()),
         ("name", T.StringType()), ("color", T.StringType()), ("logo_url", T.StringType())]
    ),
    "dim_constituency": _struct(
        [("election_id", T.LongType()), ("cons_id", T.StringType()), ("cons_no", T.IntegerType()),
         ("prov_id", T.StringType()), ("registered_vote", T.IntegerType()), ("total_vote_stations", T.IntegerType())]
    ),
    "dim_zone": _struct([("election_id", T.LongType()), ("cons_id", T.StringType()), ("zone", T.StringType())]),
    "dim_mp_candidate": _struct(
        [("election_id", T.LongType()), ("mp_candidate_id", T.StringType()), ("mp_candidate_name", T.StringType()),
         ("mp_candidate_no", T.IntegerType()), ("mp_candidate_party_id", T.IntegerType()), ("image_url", T.StringType())]
    ),
    "dim_party_candidate": _struct(
        [("election_id", T.LongType()), ("party_no", T.IntegerType()), ("list_no", T.IntegerType()),
         ("name", T.StringType()), ("image_url", T.StringType())]
    ),
    "fact_vote_constituency": _struct(
        [("election_id", T.LongType()), ("prov_id", T.StringType()), ("cons_id", T.StringType()),
         ("mp_candidate_id", T.StringType()), ("party_id", T.IntegerType()), ("mp_app_rank", T.IntegerType()),
         ("mp_candidate_vote", T.IntegerType()), ("mp_app_vote_percent", T.DoubleType())]
    ),
    "fact_vote_party": _struct(
        [("election_id", T.LongType()), ("prov_id", T.StringType()), ("cons_id", T.StringType()),
         ("party_id", T.IntegerType()), ("party_list_vote", T.IntegerType()), ("party_list_vote_percent", T.DoubleType())]
    ),
}

# Publication order: every parent before its children.
PUBLISH_ORDER = (
    "dim_province",
    "dim_party",
    "dim_constituency",
    "dim_zone",
    "dim_mp_candidate",
    "dim_party_candidate",
    "fact_vote_constituency",
    "fact_vote_party",
)

# Every table but the zone table carries its load time.
STAMPED_TABLES = tuple(t for t in PUBLISH_ORDER if t != "dim_zone")

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_province": ("province_id", "prov_id", "province", "abbre_thai"),
    "dim_constituency": ("cons_id", "cons_no", "prov_id"),
    "dim_zone": ("cons_id", "zone"),
    "dim_party": ("party_id", "party_no"),
    "dim_mp_candidate": ("mp_candidate_id", "mp_candidate_name"),
    "dim_party_candidate": ("party_no", "list_no", "name"),
    "fact_vote_party": ("prov_id", "cons_id", "party_id"),
    "fact_vote_constituency": ("prov_id", "cons_id", "mp_candidate_id", "party_id"),
}

# Primary and unique keys; each is checked within an election where the table has one.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("dim_province", ("province_id",)),
    ("dim_province", ("prov_id",)),
    ("dim_province", ("province",)),
    ("dim_province", ("abbre_thai",)),
    ("dim_constituency", ("cons_id",)),
    ("dim_zone", ("cons_id", "zone")),
    ("dim_party", ("party_id",)),
    ("dim_party", ("party_no",)),
    ("dim_mp_candidate", ("mp_candidate_id",)),
    ("dim_party_candidate", ("party_no", "list_no")),
    ("fact_vote_party", ("prov_id", "cons_id", "party_id")),
    ("fact_vote_constituency", ("prov_id", "cons_id", "mp_candidate_id", "party_id")),
)

# (child table, child column, parent table, parent column, match within election).
FOREIGN_KEYS: tuple[tuple[str, str, str, str, bool], ...] = (
    ("dim_constituency", "prov_id", "dim_province", "prov_id", False),
    ("fact_vote_party", "prov_id", "dim_province", "prov_id", False),
    ("fact_vote_constituency", "prov_id", "dim_province", "prov_id", False),
    ("dim_zone", "cons_id", "dim_constituency", "cons_id", True),
    ("fact_vote_party", "cons_id", "dim_constituency", "cons_id", True),
    ("fact_vote_constituency", "cons_id", "dim_constituency", "cons_id", True),
    ("fact_vote_constituency", "mp_candidate_id", "dim_mp_candidate", "mp_candidate_id", True),
    ("dim_mp_candidate", "mp_candidate_party_id", "dim_party", "party_id", False),
    ("fact_vote_party", "party_id", "dim_party", "party_id", False),
    ("fact_vote_constituency", "party_id", "dim_party", "party_id", False),
    ("dim_party_candidate", "party_no", "dim_party", "party_no", False),
)

# Text length limits in characters: short codes and names.
SHORT_TEXT_COLUMNS = ("prov_id", "cons_id", "mp_candidate_id", "abbre_thai", "abbr", "color")
SHORT_TEXT_LIMIT = 50
LONG_TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_province": ("province",),
    "dim_zone": ("zone",),
    "dim_party": ("name",),
    "dim_mp_candidate": ("mp_candidate_name",),
    "dim_party_candidate": ("name",),
}
LONG_TEXT_LIMIT = 200


def text_limits() -> list[tuple[str, str, int]]:
    """(table, column, max characters) for every limited column of the star."""
    out = []
    for table in PUBLISH_ORDER:
        cols = STAR_SCHEMAS[table].fieldNames()
        for c in cols:
            if c in SHORT_TEXT_COLUMNS:
                out.append((table, c, SHORT_TEXT_LIMIT))
        for c in LONG_TEXT_COLUMNS.get(table, ()):
            out.append((table, c, LONG_TEXT_LIMIT))
    return out


# Raw constituency result snapshots, as the feed delivers them (streams need it up front).
CONS_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("election_id", T.LongType()),
        T.StructField("prov_id", T.StringType()),
        T.StructField("cons_id", T.StringType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("percent_count", T.DoubleType()),
        T.StructField("counted_vote_stations", T.IntegerType()),
        T.StructField(
            "candidates",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("mp_app_id", T.StringType()),
                        T.StructField("party_id", T.StringType()),
                        T.StructField("mp_app_vote", T.IntegerType()),
                        T.StructField("mp_app_rank", T.IntegerType()),
                        T.StructField("mp_app_vote_percent", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "result_party",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("party_id", T.StringType()),
                        T.StructField("party_list_vote", T.IntegerType()),
                        T.StructField("party_list_vote_percent", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)
