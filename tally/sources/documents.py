"""Raw national party-result documents (JSON text).

Validity is decided by a strict JSON parser: one complete value, JSON white space
around it allowed, nothing after it, no `NaN`/`Infinity`. Spark's own lenient parsers
accept trailing text after the first value, so the check reads the text inside a list and
an object; the structure is then read with `from_json` and an explicit schema.

Leaves are read as text so that numbers sent either as JSON numbers or as strings both
survive; the jobs convert them with the lenient integer rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("mp_app_id", T.StringType()),
        T.StructField("mp_app_vote", T.StringType()),
        T.StructField("mp_app_rank", T.StringType()),
        T.StructField("party_id", T.StringType()),
    ]
)

PARTY_SCHEMA = T.StructType(
    [
        T.StructField("party_id", T.StringType()),
        T.StructField("party_name", T.StringType()),
        T.StructField("party_vote", T.StringType()),
        T.StructField("party_vote_percent", T.StringType()),
        T.StructField("party_list_count", T.StringType()),
        T.StructField("candidates", T.ArrayType(CANDIDATE_SCHEMA)),
    ]
)

DOCUMENT_SCHEMA = T.StructType([T.StructField("result_party", T.ArrayType(PARTY_SCHEMA))])


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "allowUnquotedControlChars": "false"}


def json_validity(body: Column | str) -> Column:
    """True when the text is exactly one syntactically valid JSON value.

    As the only element of a list and as the only value of an object, a single value gives
    a size of 1 each time; text after the value breaks one or the other.
    """
    text = F.col(body) if isinstance(body, str) else body
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"k":'), text, F.lit("}")), "map<string,string>", _STRICT)
    return F.coalesce((F.size(listed) == 1) & (F.size(named) == 1), F.lit(False))


def parse_party_documents(docs: DataFrame, body: str = "body") -> DataFrame:
    """Documents with `is_valid` and the parsed `doc` struct (NULL when invalid)."""
    flagged = docs.withColumn("is_valid", json_validity(body))
    return flagged.withColumn(
        "doc", F.when(F.col("is_valid"), F.from_json(F.col(body), DOCUMENT_SCHEMA))
    )
