"""The daily refresh: raw feeds -> bronze -> silver -> validated, published star.

Order of work, all inside one Spark application:

1. Land the raw documents (bronze), partitioned by feed.
2. Build the silver tables and the eight conformed star tables.
3. Stage the star tables as Parquet under the session's checkpoint folder. This cuts
   the lineage (a lost executor recomputes from the staged files, not from the raw
   feeds) and makes validation and publication see the same rows.
4. Run the integrity checks on the staged tables.
5. Only if every check is clean, stamp `updated_at` and overwrite the published tables,
   parents first. Otherwise nothing is written and the violations are returned.

Publishing eight tables is not atomic: a crash between two overwrites leaves a mix of
snapshots until the next run, which repairs it.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import schemas
from tally.functions import stamp_updated_at
from tally.operators import quality
from tally.plans import reports, silver
from tally.plans.star import STAR_TABLES, Star
from tally.session import scratch_folder, stored
from tally.sources import bronze
from tally.sources.files import scan_csv, scan_jdbc, sink_csv, sink_jdbc
from tally.sources.tables import Feeds


def conformed_star(star: Star) -> dict[str, DataFrame]:
    """The eight star tables cast to their declared schemas, in publication order."""
    out = {}
    for name in schemas.PUBLISH_ORDER:
        schema = schemas.STAR_SCHEMAS[name]
        df = getattr(star, name)
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def stage_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table once under `folder` and return readers over the written files."""
    staged = {}
    for name, df in tables.items():
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        staged[name] = spark.read.parquet(path)
    return staged


def publish_star(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    at: dt.datetime | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Validate, then publish the star tables under `target/<table>`.

    Returns one row per table: (table_name, rows, violations, published). `violations`
    counts every check that involves the table; any violation anywhere blocks all
    publication.
    """
    staging = staging or scratch_folder(spark, f"star-staging-{uuid.uuid4().hex}")
    staged = stage_tables(spark, tables, staging)
    summary = quality.violation_summary(staged).groupBy("table_name").agg(
        F.sum("violations").cast("bigint").alias("violations")
    )
    per_table = {r["table_name"]: r["violations"] for r in summary.collect()}
    clean = sum(per_table.values()) == 0
    loaded_at = at or dt.datetime.now().replace(microsecond=0)
    rows = {}
    for name in schemas.PUBLISH_ORDER:
        df = staged[name]
        rows[name] = df.count()
        if clean:
            out = df.withColumn("updated_at", stamp_updated_at(loaded_at)) if name in schemas.STAMPED_TABLES else df
            out.write.mode("overwrite").parquet(os.path.join(target, name))
    result = [
        (name, int(rows[name]), int(per_table.get(name, 0)), clean) for name in schemas.PUBLISH_ORDER
    ]
    return spark.createDataFrame(
        result, "table_name string, rows bigint, violations bigint, published boolean"
    )


def read_published(spark: SparkSession, target: str) -> Star:
    """A `Star` over published tables (for running the reports on them)."""
    return Star.from_tables({n: spark.read.parquet(os.path.join(target, n)) for n in STAR_TABLES})


def write_silver(feeds: Feeds, target: str) -> dict[str, str]:
    """Write the eleven silver tables under `target/<name>`; returns their paths."""
    jobs = {
        "silver_province": lambda: silver.province(feeds.province_info),
        "silver_constituency": lambda: silver.constituency(feeds.constituency_info),
        "silver_mp_candidate": lambda: silver.mp_candidate(feeds.candidate_info),
        "silver_party": lambda: silver.party(feeds.party_info),
        "silver_party_candidate": lambda: silver.party_candidate(feeds.party_lists),
        "silver_province_summary": lambda: silver.province_summary(feeds.province_results),
        "silver_province_party_result": lambda: silver.province_party_result(feeds.province_results),
        "silver_district_candidates_result": lambda: silver.district_candidates_result(feeds.cons_results),
        "silver_district_party_result": lambda: silver.district_party_result(feeds.cons_results),
        "silver_party_vote_summary": lambda: silver.party_vote_summary(feeds.stats_party_docs),
        "silver_candidate_votes_detail": lambda: silver.candidate_votes_detail(feeds.stats_party_docs),
    }
    paths = {}
    for name, job in jobs.items():
        path = os.path.join(target, name)
        job().write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def run_refresh(spark: SparkSession, raw_folder: str, target: str, at: dt.datetime | None = None) -> DataFrame:
    """Full daily refresh from the raw tables of `raw_folder` into `target`.

    Writes `target/bronze`, `target/silver/<table>` and, when every check passes,
    `target/star/<table>`. Returns (stage, table_name, rows, violations, published).
    """
    feeds = Feeds(spark, raw_folder)
    landed = bronze.land_documents(feeds.stats_party_docs)
    bronze.write_landed(landed, os.path.join(target, "bronze"))
    silver_paths = write_silver(feeds, os.path.join(target, "silver"))
    outcome = publish_star(spark, conformed_star(Star(feeds=feeds)), os.path.join(target, "star"), at)
    silver_rows = [
        ("silver", name, spark.read.parquet(path).count(), 0, True) for name, path in silver_paths.items()
    ]
    silver_df = spark.createDataFrame(
        silver_rows, "stage string, table_name string, rows bigint, violations bigint, published boolean"
    )
    return silver_df.unionByName(outcome.select(F.lit("star").alias("stage"), "*"))


def create_star_tables(spark: SparkSession, namespace: str, location: str | None = None) -> list[str]:
    """Create the namespace and its eight typed Parquet tables if they do not exist."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    created = []
    for name in schemas.PUBLISH_ORDER:
        schema = schemas.STAR_SCHEMAS[name]
        cols = [f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields]
        if name in schemas.STAMPED_TABLES:
            cols.append("`updated_at` TIMESTAMP_NTZ")
        loc = f" LOCATION '{os.path.join(location, name)}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({', '.join(cols)}) USING parquet{loc}")
        created.append(f"{namespace}.{name}")
    return created


def full_refresh_catalog(
    spark: SparkSession, tables: dict[str, DataFrame], namespace: str, at: dt.datetime | None = None
) -> None:
    """Overwrite each catalog table by name, parents first; repeatable."""
    loaded_at = at or dt.datetime.now().replace(microsecond=0)
    for name in schemas.PUBLISH_ORDER:
        df = tables[name]
        if name in schemas.STAMPED_TABLES:
            df = df.withColumn("updated_at", stamp_updated_at(loaded_at))
        view = f"_tally_load_{name}"
        df.createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {namespace}.{name} BY NAME SELECT * FROM {view}")
        spark.catalog.dropTempView(view)


def export_csv(tables: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Each table as UTF-8 CSV with a header under `target/<table>`."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(target, name)
        sink_csv(df, path)
        paths[name] = path
    return paths


def load_warehouse(tables: dict[str, DataFrame], url: str, properties: dict,
                   at: dt.datetime | None = None) -> None:
    """Empty and reload the warehouse tables over JDBC, parents first.

    Existing tables are truncated (cascading to children) and appended to, so their
    declared types and constraints stay; absent tables are created by Spark.
    """
    loaded_at = at or dt.datetime.now().replace(microsecond=0)
    for name in schemas.PUBLISH_ORDER:
        df = tables[name]
        if name in schemas.STAMPED_TABLES:
            df = df.withColumn("updated_at", stamp_updated_at(loaded_at))
        sink_jdbc(df, url, name, properties, mode="overwrite")


def publish_views(star: Star, database: str, target: str) -> list[str]:
    """Publish the eight dashboard reports in `database` under their view names.

    Each is a catalog table with its files under `target`, computed once per publish, so
    that other sessions and BI tools read finished rows.
    """
    spark = star.dim_party.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for view, job in reports.DASHBOARD_VIEWS.items():
        name = f"{database}.{view}"
        job(star).write.mode("overwrite").option("path", os.path.join(target, view)).saveAsTable(name)
        names.append(name)
    return names


# (spark, folder) jobs -----------------------------------------------------------------


def _star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The conformed star of `folder`. Each check reads every table at most a few times,
    so they run on the plans directly; `publish_star`, which runs all checks and then
    writes, stages the tables first."""
    return conformed_star(Star.from_folder(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_star_tables(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_star_tables(spark, folder))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_key(_star_tables(spark, folder))


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_column_types(_star_tables(spark, folder))


def bronze_land_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Land the raw party-result documents and return what was landed."""
    target = scratch_folder(spark, f"bronze-{uuid.uuid4().hex}")
    bronze.write_landed(bronze.land_documents(Feeds(spark, folder).stats_party_docs), target)
    return bronze.read_landed(spark, target)


def publish_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and publish the star built from `folder`; returns the outcome per table."""
    target = scratch_folder(spark, f"star-{uuid.uuid4().hex}")
    return publish_star(spark, _star_tables(spark, folder), target)


def refresh_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Daily full refresh of everything built from the raw tables of `folder`."""
    return run_refresh(spark, folder, scratch_folder(spark, f"refresh-{uuid.uuid4().hex}"))


def create_star_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Create the catalog tables (if absent), reload them from `folder`, report their rows."""
    run = uuid.uuid4().hex[:12]
    namespace = f"tally_star_{run}"
    location = scratch_folder(spark, f"catalog-star-{run}")
    create_star_tables(spark, namespace, location)
    tables = _star_tables(spark, folder)
    full_refresh_catalog(spark, tables, namespace)
    parts = [
        spark.table(f"{namespace}.{name}").agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in schemas.PUBLISH_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star tables as CSV. Per table: the rows read back from its files, and
    whether they hold the values that were written."""
    target = scratch_folder(spark, f"csv-{uuid.uuid4().hex}")
    tables = {name: stored(table) for name, table in _star_tables(spark, folder).items()}
    parts = []
    for name, path in export_csv(tables, target).items():
        written, back = tables[name], scan_csv(spark, path, schemas.STAR_SCHEMAS[name])
        parts.append(
            _content(written, "written").crossJoin(_content(back.select(*written.columns), "back")).select(
                F.lit(name).alias("table_name"), F.col("back.rows").alias("rows"),
                F.col("written").eqNullSafe(F.col("back")).alias("unchanged"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _content(table: DataFrame, name: str) -> DataFrame:
    """One struct of the number of rows and the sum of their hashes, in any order of rows.
    CSV does not tell empty texts from missing ones, so neither does this."""
    values = [F.nullif(F.col(c), F.lit("")) if kind == "string" else F.col(c) for c, kind in table.dtypes]
    # The place of a missing value counts, which the hash function alone leaves out.
    row_hash = F.xxhash64(*[F.struct(v.isNull(), v) for v in values]).cast("decimal(38,0)")
    return table.agg(F.struct(F.count("*").alias("rows"), F.sum(row_hash).alias("hashes")).alias(name))


def list_votes_through_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The list-ballot fact, written as CSV and read back with its schema."""
    path = scratch_folder(spark, f"csv-{uuid.uuid4().hex}")
    fact = _star_tables(spark, folder)["fact_vote_party"]
    sink_csv(fact, path)
    return scan_csv(spark, path, schemas.STAR_SCHEMAS["fact_vote_party"]).select(*fact.columns)


def candidate_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the candidates' CSV files, header lines included, as other programs see them."""
    path = scratch_folder(spark, f"csv-{uuid.uuid4().hex}")
    sink_csv(_star_tables(spark, folder)["dim_mp_candidate"], path)
    return spark.read.text(path)


def load_warehouse_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Reload an in-process Derby warehouse from `folder` and report rows read back.

    A real deployment passes its own JDBC URL and credentials to `load_warehouse`.
    """
    url = f"jdbc:derby:memory:tally_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = _star_tables(spark, folder)
    load_warehouse(tables, url, props)
    parts = [
        scan_jdbc(spark, url, name.upper(), props).agg(F.count("*").cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in schemas.PUBLISH_ORDER
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard views over the star built from `folder`; report their rows."""
    target = scratch_folder(spark, f"dashboard-{uuid.uuid4().hex}")
    names = publish_views(Star.from_folder(spark, folder), "election_dashboard", target)
    parts = [
        spark.table(v).agg(F.count("*").cast("bigint").alias("rows")).select(F.lit(v.split(".")[-1]).alias("view_name"), "rows")
        for v in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
