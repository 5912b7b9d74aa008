"""Votes and seats at every level of an election, in one drill-down table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.star import ballot_rows_from
from tally.session import stored
from tally.sources.tables import Feeds


def results_by_level_of(cons_results: DataFrame) -> DataFrame:
    """Per election, area and party, and for all parties of an area together: list votes,
    candidate votes and constituency seats.

    Entries are added up per constituency and party first. Those sums are rows of the result
    as they are; only the few rows of the other levels are grouped again.
    """
    area = ["election_id", "prov_id", "cons_id"]
    sums = {"list_votes": "list_votes", "candidate_votes": "candidate_votes", "won": "constituency_seats"}
    local = stored(
        ballot_rows_from(cons_results).groupBy(*area, "party_id").agg(*[F.sum(m).alias(name) for m, name in sums.items()])
    )
    levels = [[F.col(c) for c in keys] for keys in (area[:1], [*area[:1], "party_id"], area[:2], [*area[:2], "party_id"], area)]
    level = (
        F.when(F.grouping("prov_id") == 1, "nation").when(F.grouping("cons_id") == 1, "province").otherwise("constituency")
    )
    totals = local.groupingSets(levels, *area, "party_id").agg(
        level.alias("level"), *[F.sum(name).alias(name) for name in sums.values()]
    )
    columns = ["election_id", "level", "prov_id", "cons_id", "party_id", *sums.values()]
    return local.withColumn("level", F.lit("constituency")).select(*columns).unionByName(totals.select(*columns))


def results_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return results_by_level_of(Feeds(spark, folder).cons_results)
