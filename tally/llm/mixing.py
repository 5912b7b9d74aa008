"""Mixing sources to target weights.

Every source gets a budget of words from its weight. Its documents are put in a random
order that is the same in every run, their sizes are summed along it, and the order is
cut where the budget ends. A budget above a source's size takes the source whole and goes
round again. The running sum is computed in two steps, over ranges of the random order and
within each range, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.words import WORD_PATTERN
from tally.session import stored
from tally.sources.tables import read_table

#: Weights by a source's place in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)

#: Documents of a source that one range of the random order holds, on average.
RANGE_ROWS = 20_000


def word_count(text: str | Column) -> Column:
    """Words of a text; none for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """`(source, rows_in_source, source_size, target)`, one row per source.

    All targets together are `share` times all sizes, in proportion to the weights. None
    exceeds `most` times its source's size; what is over goes to the others by weight.
    The missing source comes last in the order of weights.
    """
    sources = sized.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows_in_source"), F.sum("size").alias("source_size")
    )
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place - 1, F.lit(len(weights))) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    # The level of words per weight is the highest one found when sources are closed at
    # their caps in the order in which a rising level reaches them.
    reached = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    closed = F.sum("cap").over(reached) - F.col("cap")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(reached) + F.col("weight")
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sources.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("level", (budget - closed) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "rows_in_source",
            "source_size",
            F.least("cap", F.col("level") * F.col("weight")).alias("target"),
        )
    )


def _place(seed: int, size: str) -> Column:
    """A document's place in the random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", size), 33)


def mix_sources(sized: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """`sized` with `source_size`, `target` and `taken`, the words that the mix takes.

    `sized` has `doc_id`, `source` and `size`; columns of the new names are replaced.
    The document at the cut counts in part, so that a source's taken words are its
    target, rounded. Documents without words are taken with 0 words. Rows without an id and rows
    that repeat one are documents of their own.
    """
    sized = sized.drop("source_size", "target", "taken", "rows_in_source", "place", "range", "before")
    budgets = source_targets(sized, **targets)
    ranges = F.ceil(F.col("rows_in_source") / RANGE_ROWS)
    budgets = stored(budgets)  # its size is known then, and it is sent to all tasks
    placed = (
        sized.join(budgets, sized["source"].eqNullSafe(budgets["source"]))
        .drop(budgets["source"])
        .withColumn("place", _place(seed, "size"))
        .withColumn("range", F.floor(F.col("place") * ranges / F.lit(2.0**31)).cast("long"))
    )
    sums = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("of"),
        F.col("range").alias("in"),
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"),
    )
    within = (
        Window.partitionBy("source", "range")
        .orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - F.col("rounds") * F.col("source_size"))
    start = F.col("before") + F.col("upto") - F.col("size")
    return (
        placed.withColumn("upto", F.sum("size").over(within))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
        .withColumn("rounds", rounds)
        .withColumn(
            "taken",
            (F.col("rounds") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - start))).cast("long"),
        )
        .drop("of", "in", "before", "upto", "rounds", "range", "place", "rows_in_source")
    )


def mixed_documents(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mix itself: whole documents as often as it takes them, with the columns of `docs`.

    The document at a source's cut is taken or left, whichever is nearer to the target.
    Documents without words are left out. Sizes alone are shuffled: what a source takes ends
    at one place of its random order, and every document is compared with that.
    """
    sized = docs.withColumn("_size", word_count("text")).where("_size > 0")
    mixed = mix_sources(stored(sized.select("doc_id", "source", F.col("_size").alias("size"))), seed, **targets)
    mixed = mixed.withColumn("rounds", F.floor(F.col("target") / F.col("source_size")))
    again = F.round(F.col("taken") / F.col("size")) > F.col("rounds")
    order = F.struct(_place(seed, "size").alias("place"), "doc_id", F.col("size"))
    cuts = stored(
        mixed.groupBy(F.col("source").alias("_of")).agg(F.max("rounds").alias("_rounds"), F.max(F.when(again, order)).alias("_last"))
    )
    own = F.struct(_place(seed, "_size").alias("place"), "doc_id", F.col("_size").alias("size"))
    copies = F.col("_rounds") + F.when(own <= F.col("_last"), 1).otherwise(0)
    return (
        sized.join(cuts, F.col("source").eqNullSafe(F.col("_of")))
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
