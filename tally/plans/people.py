"""Candidates by name: double candidacies within an election and careers across elections.

A candidacy is an entry on either ballot. Feeds give people no id, so they are found by name;
namesakes are not told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.comparison import election_order
from tally.session import stored
from tally.sources.tables import Feeds

#: Spaces, tabs and line breaks.
WHITE_SPACE = r"[ \t\r\n]+"

CANDIDACY = ["election_id", "ballot", "mp_app_id", "party_no", "list_no", "name"]


def compared_name(name: Column | str) -> Column:
    """A name without white space around it and with single spaces inside; NULL if empty."""
    return F.nullif(F.btrim(F.regexp_replace(name, WHITE_SPACE, " "), F.lit(" ")), F.lit(""))


def named_candidacies(candidate_info: DataFrame, party_lists: DataFrame) -> DataFrame:
    """One row per candidacy with a name, on either ballot; repeated feed rows count once."""
    return candidacies(candidate_info, party_lists).filter(F.col("name").isNotNull())


def candidacies(candidate_info: DataFrame, party_lists: DataFrame) -> DataFrame:
    nothing = F.lit(None)
    single = candidate_info.dropDuplicates(["election_id", "mp_app_id"]).select(
        "election_id", F.lit("candidate").alias("ballot"), "mp_app_id",
        nothing.cast("int").alias("party_no"), nothing.cast("int").alias("list_no"),
        compared_name("mp_app_name").alias("name"),
    )
    listed = party_lists.distinct().select("election_id", "party_no", F.inline("party_list_candidates")).select(
        "election_id", F.lit("list").alias("ballot"), nothing.cast("string").alias("mp_app_id"),
        "party_no", "list_no", compared_name("name").alias("name"),
    )
    return single.unionByName(listed)


def double_candidacies_of(candidate_info: DataFrame, party_lists: DataFrame) -> DataFrame:
    """Every candidacy whose name has two or more in its election.

    Names are counted before the counts meet the candidacies again, so a very common name is
    one row on one side of that join, and its candidacies can be split over many tasks.
    """
    named = named_candidacies(candidate_info, party_lists)
    often = named.groupBy("election_id", "name").agg(F.count("*").alias("candidacies")).filter("candidacies > 1")
    return named.join(often, ["election_id", "name"]).select(
        "election_id", "name", "ballot", "mp_app_id", "party_no", "list_no", "candidacies"
    )


def similar_names(names: DataFrame) -> DataFrame:
    """`(name, other)` for all pairs of different names that one inserted, removed or replaced
    character makes equal, in both directions. `names` holds each name once; its further
    columns come along, those of the other name with `other_` before them.

    Two such names become equal when each loses one character or none, so they meet in a group
    of equal names without one character each; no name is compared with all others. There is a
    row per character, so these rows carry numbers in place of names and are shuffled once. A
    group holds only names that add one character to the same text, or none.
    """
    numbered = stored(names.withColumn("id", F.monotonically_increasing_id()))
    without_one = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda k: F.concat(F.substring("name", F.lit(1), k - 1), F.substring("name", k + 1, F.length("name"))),
    )
    keys = F.array_distinct(F.transform(F.array_append(without_one, F.col("name")), lambda part: F.xxhash64(part)))
    keyed = numbered.select("id", F.explode(keys).alias("key"))
    group = F.collect_list("id").over(Window.partitionBy("key"))
    met = keyed.select("id", group.alias("ids")).filter(F.size("ids") > 1).select("id", F.explode("ids").alias("other_id"))
    others = {c: "other" if c == "name" else f"other_{c}" for c in names.columns}
    # Both joins take the same columns of `numbered` by the same key, so it is shuffled once.
    pairs = (
        met.filter("id < other_id").distinct()
        .join(numbered.hint("merge"), "id")
        .select(F.col("other_id").alias("id"), *[F.col(c).alias(other) for c, other in others.items()])
        .join(numbered.hint("merge"), "id")
        .filter(F.levenshtein("name", "other", 1) == 1)
    )
    opposite = others | {other: c for c, other in others.items()}
    both = F.array(F.struct(*opposite), F.struct(*[F.col(there).alias(here) for here, there in opposite.items()]))
    return pairs.select(F.inline(both))


def candidate_careers_of(candidate_info: DataFrame, party_lists: DataFrame, cons_results: DataFrame) -> DataFrame:
    """Every candidacy with an equal or nearly equal name in another election.

    Work is done per different name and election, and only for names that have a match;
    candidacies join at the end. Both sides of these joins grow with the candidacies, and names
    take far more memory than their files suggest, so none is broadcast.
    """
    named = stored(named_candidacies(candidate_info, party_lists))
    # As structs, so that a missing election counts as one.
    names = stored(named.groupBy("name").agg(F.collect_set(F.struct("election_id")).alias("elections")))
    several = F.size("elections") > 1
    # Names that stood in one and the same election only are no match.
    similar = stored(similar_names(names).filter(several | (F.col("elections") != F.col("other_elections"))))
    only = F.when(F.size("other_elections") == 1, F.col("other_elections")[0]["election_id"])
    spellings = similar.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("other", only.alias("only")))).alias("others"))
    own_elections = names.filter(several).unionByName(similar.select("name", "elections"))
    matched = (
        own_elections.select("name", F.inline("elections"), F.lit(True).alias("own"))
        .unionByName(similar.select("name", F.inline("other_elections"), F.lit(False).alias("own")))
        .groupBy("name", "election_id").agg(F.max("own").alias("own"))
    )
    # Per name, all elections of its matches in their order; those without results come first
    # and are nobody's previous election.
    placed = matched.join(election_order(cons_results), "election_id", "left")
    by_name = Window.partitionBy("name")
    earlier = by_name.orderBy(F.col("first_report").asc_nulls_first(), "election_id").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("first_report").isNotNull(), F.col("election_id"))
    careers = (
        placed.withColumn("other_elections", F.count("*").over(by_name) - 1)
        .withColumn("previous_election_id", F.when(F.col("first_report").isNotNull(), F.last(known, ignorenulls=True).over(earlier)))
        .filter("own")
        .select("name", "election_id", "other_elections", "previous_election_id")
    )
    own = F.filter("others", lambda o: o["only"].isNull() | (o["only"] != F.col("election_id")))
    return (
        named.hint("merge").join(careers.join(spellings.hint("merge"), "name", "left"), ["name", "election_id"])
        .withColumn("spellings", F.coalesce(F.transform(own, lambda o: o["other"]), F.array().cast("array<string>")))
        .select(*CANDIDACY, "other_elections", "spellings", "previous_election_id")
    )


# (spark, folder) jobs -----------------------------------------------------------------


def double_candidacies(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return double_candidacies_of(f.candidate_info, f.party_lists)


def candidate_careers(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return candidate_careers_of(f.candidate_info, f.party_lists, f.cons_results)
