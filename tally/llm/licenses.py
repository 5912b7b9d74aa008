"""License scans by digests of whole texts.

A text is put in a canonical form, in which case, punctuation, white space, copyright
lines and variant spellings make no difference, and its digest is looked up among those
of known licenses. Each document is looked up as a whole and line by line, so that a
license notice on a line of its own is found as well. Only column expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.license_texts import KNOWN_TEXTS
from tally.sources.tables import read_table

#: Variant spellings and what they become, after lower-casing.
SPELLINGS = {
    "licence": "license",
    "licencing": "licensing",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "favour": "favor",
    "merchantibility": "merchantability",
    "non-commercial": "noncommercial",
    "sub-license": "sublicense",
    "copyright owner": "copyright holder",
    "https:": "http:",
    "&": " and ",
}

#: One of these stands in every license text, known ones included; nothing else is digested.
ANCHORS = ("licen", "permission", "redistribution")

#: Lines that name a copyright holder. A line of the terms can begin with the same words,
#: depending on where it was wrapped, and is told by the words that follow.
COPYRIGHT_LINE = (
    r"(?m)^\W*(?:copyright\b(?!\W*(?:holders?|notices?|and|laws?|owner|ownership|line|disclaimer|interests?|resulting|on|"
    r"permission|licenses?|also|like|those|treaty|are|if|or|of|doctrines|patent|statement|the (?:software|library|program)|"
    r"c\W+(?:year|19yy|19xx))\b)|\(c\)(?!\W*(?:the|under|you|representations|year|19yy|19xx)\b)|©).*$"
)

#: Where the Free Software Foundation was or is, in canonical form; its licenses differ in it.
FOUNDATION_ADDRESS = r"\b(?:(?:675 mass ave|59 temple place|51 franklin st)[a-z0-9 ]{0,60}? usa|http fsf org)\b ?"


def canonical(text: Column) -> Column:
    """The canonical form of a text: its lower-case letters and digits, single-spaced."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE + r"|all\s+rights\s+reserved\.?", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    for variant, spelling in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(spelling))
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), FOUNDATION_ADDRESS, ""))


def text_digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = KNOWN_TEXTS) -> DataFrame:
    """`(license_id, digest)` of known texts, each in the same canonical form.

    Digests are computed at once, so that plans do not carry the texts."""
    rows = [(name, t) for name, all_ in texts.items() for t in all_]
    known = spark.createDataFrame(rows, "license_id string, known string")
    found = known.select("license_id", text_digest(F.col("known"))).distinct().collect()
    pairs = [F.struct(F.lit(name).alias("license_id"), F.lit(digest).alias("digest")) for name, digest in sorted(found)]
    return spark.range(1).select(F.inline(F.array(*pairs)))


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """`(doc_id, line, license_id)` for each known text among `docs (doc_id, text)`.

    `line` is 0 where the whole text is a license, else the number of the line from 1.
    Documents without a license, missing and empty texts give no row; repeated rows give
    their rows each.
    """
    may_match = lambda t: F.lower(t).rlike("|".join(ANCHORS))
    lines = F.split("text", "\n")
    numbered = F.transform(lines, lambda t, k: F.struct((k + 1).alias("line"), t.alias("part")))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("text").alias("part")))
    parts = F.when(F.size(lines) > 1, F.concat(whole, F.filter(numbered, lambda p: may_match(p["part"])))).otherwise(whole)
    return (
        docs.select("doc_id", "text")
        .where(may_match(F.col("text")))
        .select("doc_id", F.inline(parts))
        .withColumn("digest", text_digest(F.col("part")))
        .join(known, "digest")
        .select("doc_id", "line", "license_id")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that documents consist of or state on a line of their own."""
    return find_licenses(read_table(spark, folder, "documents"), known_digests(spark))
