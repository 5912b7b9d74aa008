"""Star schema: six dimensions and two facts per election.

Facts hold each constituency's *current* report only (latest `reported_at`; copies
once; late arrivals never win). Dimensions are the silver reference tables, conformed.

`Star` builds every table lazily from the raw feeds of one folder, or wraps tables
already published, so reports can run over either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import lenient_int
from tally.operators.ballots import MEASURES, ballot_entries
from tally.operators.current import current_cons_reports, current_province_reports
from tally.plans import silver
from tally.session import stored
from tally.sources.tables import Feeds

STAR_TABLES = (
    "dim_province",
    "dim_party",
    "dim_constituency",
    "dim_zone",
    "dim_mp_candidate",
    "dim_party_candidate",
    "fact_vote_constituency",
    "fact_vote_party",
)


def fact_vote_party_from(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """List-ballot rows of each constituency's current report."""
    current = current_cons_reports(
        cons_results.filter(~F.col("cons_id").isin(*exclude_cons_ids)).select(
            "election_id", "prov_id", "cons_id", "reported_at", "result_party"
        )
    )
    return (
        current.select("election_id", "prov_id", "cons_id", F.inline("result_party"))
        .select(
            "election_id",
            "prov_id",
            "cons_id",
            lenient_int("party_id").alias("party_id"),
            "party_list_vote",
            "party_list_vote_percent",
        )
        .filter(F.col("party_id").isNotNull())
    )


def fact_vote_constituency_from(cons_results: DataFrame) -> DataFrame:
    """Constituency-ballot rows of each constituency's current report."""
    current = current_cons_reports(
        cons_results.select("election_id", "prov_id", "cons_id", "reported_at", "candidates")
    )
    return (
        current.select("election_id", "prov_id", "cons_id", F.inline("candidates"))
        .select(
            "election_id",
            "prov_id",
            "cons_id",
            F.col("mp_app_id").alias("mp_candidate_id"),
            lenient_int("party_id").alias("party_id"),
            "mp_app_rank",
            F.col("mp_app_vote").alias("mp_candidate_vote"),
            "mp_app_vote_percent",
        )
        .filter(F.col("mp_candidate_id").isNotNull() & F.col("party_id").isNotNull())
    )


def ballot_rows_from(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """Both ballots of each constituency's current report, from one read: per entry its
    party and the measures of `tally.operators.ballots`."""
    return ballot_reports_from(cons_results, exclude_cons_ids).select("election_id", "prov_id", "cons_id", F.inline("entries"))


def ballot_reports_from(cons_results: DataFrame, exclude_cons_ids=silver.LIST_PLACEHOLDER_CONS_IDS) -> DataFrame:
    """Each constituency's current report as one row, with the `entries` of both ballots.

    Finding the current reports sorts them, so they hold only the fields that count, as one
    array a field, which takes a fraction of the memory of an array of entries.
    """
    fields = {
        "candidates": ["mp_app_id", "party_id", "mp_app_rank", "mp_app_vote"],
        "result_party": ["party_id", "party_list_vote"],
    }
    place = ["election_id", "prov_id", "cons_id"]
    slim = [F.struct(*[F.col(f"{ballot}.{name}").alias(name) for name in names]).alias(ballot) for ballot, names in fields.items()]
    current = current_cons_reports(cons_results.select(*place, "reported_at", *slim))
    entries = [F.arrays_zip(*[f"{ballot}.{name}" for name in names]).alias(ballot) for ballot, names in fields.items()]
    return current.select(*place, *entries).select(*place, ballot_entries(exclude_cons_ids).alias("entries"))


def dim_province_from(province_info: DataFrame, province_results: DataFrame) -> DataFrame:
    """Provinces with the counters of their current report in each election."""
    current = current_province_reports(
        province_results.select("election_id", "prov_id", "reported_at", *silver.PROVINCE_COUNTERS)
    ).drop("reported_at")
    return silver.province(province_info).join(current, "prov_id", "left").select(
        "province_id", "prov_id", "province", "abbre_thai", "election_id", *silver.PROVINCE_COUNTERS
    )


def dim_constituency_from(constituency_info: DataFrame) -> DataFrame:
    """Constituencies rebuilt from zone rows; zoneless ones are absent."""
    return (
        constituency_info.filter(F.size("zone") > 0)
        .select(
            "election_id",
            "cons_id",
            "cons_no",
            "prov_id",
            lenient_int("registered_vote").alias("registered_vote"),
            "total_vote_stations",
        )
        .distinct()
    )


def dim_zone_from(constituency_info: DataFrame) -> DataFrame:
    """Constituency-zone pairs, repeated rows and zones included."""
    return constituency_info.select("election_id", "cons_id", F.explode("zone").alias("zone"))


def dim_party_from(party_info: DataFrame) -> DataFrame:
    return silver.party(party_info)


def dim_mp_candidate_from(candidate_info: DataFrame) -> DataFrame:
    return silver.mp_candidate(candidate_info).select(
        "election_id",
        "mp_candidate_id",
        "mp_candidate_name",
        "mp_candidate_no",
        "mp_candidate_party_id",
        "image_url",
    )


def dim_party_candidate_from(party_lists: DataFrame) -> DataFrame:
    return silver.party_candidate(party_lists)


@dataclass
class Star:
    """The eight star tables, built on first use from raw feeds or given directly."""

    feeds: Feeds | None = None
    tables: dict = field(default_factory=dict)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Star":
        return cls(feeds=Feeds(spark, folder))

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Star":
        return cls(feeds=None, tables=dict(tables))

    def _build(self, name: str) -> DataFrame:
        f = self.feeds
        if f is None:
            raise KeyError(f"star table {name} was not given")
        builders = {
            "dim_province": lambda: dim_province_from(f.province_info, f.province_results),
            "dim_party": lambda: dim_party_from(f.party_info),
            "dim_constituency": lambda: dim_constituency_from(f.constituency_info),
            "dim_zone": lambda: dim_zone_from(f.constituency_info),
            "dim_mp_candidate": lambda: dim_mp_candidate_from(f.candidate_info),
            "dim_party_candidate": lambda: dim_party_candidate_from(f.party_lists),
            "fact_vote_constituency": lambda: fact_vote_constituency_from(f.cons_results),
            "fact_vote_party": lambda: fact_vote_party_from(f.cons_results),
        }
        return builders[name]()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in STAR_TABLES:
            raise AttributeError(name)
        if name not in self.tables:
            self.tables[name] = self._build(name)
        return self.tables[name]

    @property
    def fvp(self) -> DataFrame:
        return self.fact_vote_party

    @property
    def fvc(self) -> DataFrame:
        return self.fact_vote_constituency

    @property
    def party_totals(self) -> DataFrame:
        """Per election and party on either ballot, the sums of all ballot measures."""
        if self.feeds is not None:
            rows = ballot_rows_from(self.feeds.cons_results)
        else:
            zero, voted = F.lit(0), F.col("party_list_vote").isNotNull().cast("int")
            won = F.when(F.col("mp_app_rank") == 1, 1).otherwise(0)
            keys = ["election_id", "party_id"]
            single = [won, F.lit(1), F.coalesce("mp_candidate_vote", zero), zero, zero, zero]
            listed = [zero, zero, zero, F.coalesce("party_list_vote", zero), voted, F.lit(1)]
            rows = self.fvc.select(*keys, *map(Column.alias, single, MEASURES)).unionByName(
                self.fvp.select(*keys, *map(Column.alias, listed, MEASURES))
            )
        return rows.groupBy("election_id", "party_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])

    # Reference tables used only for labels.
    @property
    def province_labels(self) -> DataFrame:
        if self.feeds is not None:
            return silver.province(self.feeds.province_info)
        return self.dim_province.select("province_id", "prov_id", "province", "abbre_thai").distinct()

    @property
    def party_labels(self) -> DataFrame:
        return self.dim_party


# (spark, folder) jobs -----------------------------------------------------------------
# Each writes its table, in a folder of its own for every run, and returns what was written.


def fact_vote_party(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).fact_vote_party)


def fact_vote_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).fact_vote_constituency)


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_province)


def dim_constituency(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_constituency)


def dim_zone(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_zone)


def dim_party(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_party)


def dim_mp_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_mp_candidate)


def dim_party_candidate(spark: SparkSession, folder: str) -> DataFrame:
    return stored(Star.from_folder(spark, folder).dim_party_candidate)
