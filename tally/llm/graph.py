"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """`(node, root)` for every node of an undirected edge table `(a, b)` of longs.

    Nodes of one component get the same root. In every round each node hooks to its
    smallest neighbour, edges are redrawn between the hooks and loops vanish, so the
    table shrinks quickly if node numbers are in no order along chains: pass hashed
    numbers. All groupings combine before they shuffle and write one row a node, so a
    node with very many neighbours needs no large task. Each round is written and read
    again, which keeps the lineage short and lets a lost executor's part be recovered.
    """
    edges = stored(_undirected(edges))
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min("b").alias("b"))
            .select("node", F.least("node", "b").alias("root"))
        )
        redrawn = (
            edges.join(hooks.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        )
        edges = stored(_undirected(redrawn))
        roots = hooks if roots is None else _follow(roots, hooks)
    if roots is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stored(roots)


def _undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _follow(roots: DataFrame, hooks: DataFrame) -> DataFrame:
    onward = hooks.select(F.col("node").alias("root"), F.col("root").alias("onward"))
    return roots.join(onward, "root", "left").select(
        "node", F.coalesce("onward", "root").alias("root")
    )
