"""Integrity checks that run before publishing.

Each check is one Spark job over the star tables and returns one row per rule with a
violation count, so a clean run is a table of zeros. Per table, all columns are checked
in a single aggregate pass; all keys of a table are counted in one grouping; references
and the parents' keys meet in one shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally import schemas


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _stack_counts(agg_row: DataFrame, labels: list[tuple], names: list[str], value_cols: list[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per label (an unpivot)."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(label, names)], F.col(c).cast("bigint").alias("violations"))
        for label, c in zip(labels, value_cols)
    ]
    return agg_row.select(F.inline(F.array(*structs)))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): NULLs in every required column."""
    parts = []
    for table, cols in schemas.REQUIRED_COLUMNS.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        parts.append(
            _stack_counts(agg, [(table, c) for c in cols], ["table_name", "column_name"],
                          [f"_n{i}" for i in range(len(cols))])
        )
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, violations): key values held by two or more rows.

    A table is read once for all its keys: each row gives one entry per key, and equal
    entries are counted before the shuffle. Keys with a NULL part are left out.
    """
    keys_of: dict[str, list[tuple]] = {}
    for table, key in schemas.UNIQUE_KEYS:
        keys_of.setdefault(table, []).append(tuple(key))
    parts = []
    for table, keys in keys_of.items():
        df = tables[table]
        scope = F.col("election_id") if "election_id" in df.columns else F.lit(None).cast("bigint")
        entries = [
            F.struct(F.lit(i).alias("_key"), scope.alias("_scope"), F.array(*[F.col(c).cast("string") for c in key]).alias("_held"))
            for i, key in enumerate(keys)
        ]
        repeated = (
            df.select(F.inline(F.array(*entries)))
            .filter(~F.exists("_held", lambda v: v.isNull()))
            .groupBy("_key", "_scope", "_held")
            .count()
            .filter(F.col("count") > 1)
            .agg(*[F.count_if(F.col("_key") == i).alias(f"_n{i}") for i in range(len(keys))])
        )
        parts.append(
            _stack_counts(repeated, [(table, ",".join(key)) for key in keys], ["table_name", "key_columns"],
                          [f"_n{i}" for i in range(len(keys))])
        )
    return _union(parts)


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, parent_table, violations): non-NULL references without a parent.

    NULL references pass, as they do under a foreign-key constraint. All references
    are checked in one shuffle: each child's references are counted per value, each
    parent contributes its distinct keys, and both meet in a window over the key, which
    tells whether a parent holds it. A value held by a large share of the rows (the
    capital's province code) arrives as one row per child column, not as its rows.
    """
    spark = tables[schemas.FOREIGN_KEYS[0][0]].sparkSession
    cols = ["parent_table", "parent_column", "scope", "ref", "child_table", "child_column", "n", "is_parent"]

    def scope(same_election: bool):
        return F.col("election_id") if same_election else F.lit(None).cast("bigint")

    def entry(parent, pcol, same, child, ccol, is_parent):
        return F.struct(
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            scope(same).alias("scope"),
            (F.col(pcol) if is_parent else F.col(ccol)).cast("string").alias("ref"),
            F.lit(child).cast("string").alias("child_table"), F.lit(ccol).cast("string").alias("child_column"),
            F.lit(0 if is_parent else 1).cast("bigint").alias("n"), F.lit(is_parent).alias("is_parent"),
        )

    # Each table is read once: all its references (as a child) and all its keys (as a
    # parent) are unpivoted in one pass.
    entries: dict[str, list] = {}
    for child, ccol, parent, pcol, same in schemas.FOREIGN_KEYS:
        entries.setdefault(child, []).append(entry(parent, pcol, same, child, ccol, False))
    for parent, pcol, same in sorted({(p, pc, same) for _, _, p, pc, same in schemas.FOREIGN_KEYS}):
        entries.setdefault(parent, []).append(entry(parent, pcol, same, None, None, True))
    parts = [
        tables[name].select(F.inline(F.array(*items))).filter(F.col("ref").isNotNull())
        for name, items in entries.items()
    ]
    # Partial aggregation collapses repeated values map-side before the shuffle.
    everything = _union([p.select(*cols) for p in parts]).groupBy(*[c for c in cols if c != "n"]).agg(
        F.sum("n").alias("n")
    )
    key = Window.partitionBy("parent_table", "parent_column", "scope", "ref")
    orphans = (
        everything.withColumn("_has_parent", F.max("is_parent").over(key))
        .filter(~F.col("is_parent") & ~F.col("_has_parent"))
        .groupBy("child_table", "child_column").agg(F.sum("n").alias("_v"))
    )
    rules = spark.createDataFrame(
        [(c, cc, p) for c, cc, p, _, _ in schemas.FOREIGN_KEYS],
        "child_table string, child_column string, parent_table string",
    )
    return rules.join(orphans, ["child_table", "child_column"], "left").select(
        "child_table", "child_column", "parent_table",
        F.coalesce("_v", F.lit(0)).cast("bigint").alias("violations"),
    )


def check_column_types(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, max_chars, violations): text longer than its limit."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, col, limit in schemas.text_limits():
        by_table.setdefault(table, []).append((col, limit))
    parts = []
    for table, cols in by_table.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(F.char_length(c) > limit).alias(f"_n{i}") for i, (c, limit) in enumerate(cols)])
        stacked = _stack_counts(
            agg, [(table, c, limit) for c, limit in cols], ["table_name", "column_name", "max_chars"],
            [f"_n{i}" for i in range(len(cols))],
        )
        parts.append(stacked.withColumn("max_chars", F.col("max_chars").cast("int")))
    return _union(parts)


def violation_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """All four checks as (check, table_name, rule, violations)."""
    nn = check_not_null(tables).select(F.lit("not_null").alias("check"), "table_name",
                                       F.col("column_name").alias("rule"), "violations")
    un = check_unique(tables).select(F.lit("unique").alias("check"), "table_name",
                                     F.col("key_columns").alias("rule"), "violations")
    fk = check_foreign_key(tables).select(
        F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
        F.concat_ws("->", "child_column", "parent_table").alias("rule"), "violations")
    ln = check_column_types(tables).select(F.lit("text_length").alias("check"), "table_name",
                                           F.col("column_name").alias("rule"), "violations")
    return nn.unionByName(un).unionByName(fk).unionByName(ln)
