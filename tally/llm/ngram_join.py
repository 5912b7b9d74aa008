"""Exact Jaccard join of documents on word shingles, by prefix filters in several orders.

Two sets with a Jaccard similarity of at least t share a token among the first
`n - ceil(t*n) + 1` of each, whatever order all tokens are put in. The join uses this
several times over:

1. *Rarest first, over the corpus.* Texts are reduced to one per word sequence. A fixed
   share of all tokens, chosen by their hash, comes first in the order, rarest first, so
   only that share is counted and shuffled. A text whose prefix holds tokens that no
   other text has can be dropped at once. Texts that share a prefix token fall into one
   candidate group; groups are found with one edge per text and token, never with pairs.
   A group too large for one task is drawn anew with all tokens counted, rarest first
   within such groups, which parts texts that only share passages.
2. *Other orders, within a group.* Texts of a group are compared only if they also share
   a prefix token in each of two further orders and their sizes allow a link.
3. *Verification* counts the common shingles. Texts that are already joined by other
   links need no further comparison, so a group yields fewer links than texts.

A group that is still too large is split into blocks, and every pair of blocks becomes a
task. Nothing is capped or sampled: no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.graph import component_roots
from tally.session import stored
from tally.llm.words import mix, shingle_set, split_words
from tally.sources.tables import read_table

PROFILE = "doc_id long, text_key binary, n_shingles long, behind int, tokens array<long>"

#: Shingles that one comparing task takes at most; its memory is about 60 bytes a shingle.
TASK_SHINGLES = 2_000_000


def prefix_length(sizes, percent: int):
    """Tokens of a set of each size that any linked set must touch: n - ceil(t*n) + 1."""
    return sizes - -(-sizes * percent // 100) + 1


def leading_tokens(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The tokens of a set that can be in its corpus-wide prefix, and how many of them,
    counted from the most frequent, lie behind it.

    Tokens whose hash falls under a fixed bound come first in the order. If a set has
    fewer of them than its prefix needs, the next tokens by hash fill the prefix.
    """
    bound = np.uint64(min(1.0, 1.6 * (100 - percent) / 100 + 0.02) * (2**64 - 2**11))
    order = mix(shingles, 1)
    first = shingles[order <= bound]
    need = prefix_length(len(shingles), percent)
    if len(first) < need:
        return shingles[np.argsort(order)[:need]], 0
    return first, len(first) - need


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 90 % of their runs of three words, by group."""
    return similar_groups(read_table(spark, folder, "documents"), words=3, percent=90)


def _profiles(words: int, percent: int, all_tokens: bool = False):
    """Reduces texts to a key, a size and the tokens that their prefix is chosen from."""

    def choose(shingles: np.ndarray) -> tuple[np.ndarray, int]:
        if all_tokens or not len(shingles):
            return shingles, len(shingles) - min(len(shingles), prefix_length(len(shingles), percent))
        return leading_tokens(shingles, percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, spare, tokens = [], [], [], []
            for text in batch.column("text").to_pylist():
                parts = split_words(text)
                shingles = shingle_set(parts, words)
                lead, behind = choose(shingles)
                keys.append(xxhash.xxh3_128_digest(b" ".join(parts)))
                sizes.append(len(shingles))
                spare.append(behind)
                tokens.append(lead.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in tokens]))).astype(np.int32)
            flat = np.concatenate(tokens) if tokens else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(keys, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(spare, pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                names=["doc_id", "text_key", "n_shingles", "behind", "tokens"],
            )

    return run


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`(doc_id, n_shingles, component_id)`, one row per row of `docs (doc_id, text)`.

    Documents link when 100 * common shingles >= percent * shingles of both together;
    `component_id` is the smallest id that links lead to, the document's own included.
    Further columns of `docs` are ignored.

    A missing or empty text has no shingles and links with nothing. A missing id gives a
    missing component. Rows that repeat an id count as one document where links are
    followed. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(docs.mapInArrow(_profiles(words, percent), PROFILE))
    firsts = stored(
        profiles.where("doc_id is not null and n_shingles > 0")
        .groupBy("text_key", "n_shingles")
        .agg(F.min("doc_id").alias("first_id"))
    )
    groups = stored(
        firsts.withColumn("node", F.xxhash64("text_key"))
        .join(candidate_groups(profiles), "node")
        .select(F.col("first_id").alias("doc_id"), "node", "n_shingles", "candidates")
    )
    links = linked_texts(docs, tighter_groups(docs, groups, words, percent), words, percent)
    roots = component_roots(
        links.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    )
    linked = (
        firsts.withColumn("node", F.xxhash64("first_id"))
        .join(roots, "node")
        .select("text_key", "first_id", "root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    components = firsts.join(
        linked.join(smallest, "root").select("text_key", "smallest_id"), "text_key", "left"
    ).select("text_key", F.coalesce("smallest_id", "first_id").alias("component_id"))
    return (
        profiles.select("doc_id", "n_shingles", "text_key")
        .join(components, "text_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def candidate_groups(profiles: DataFrame) -> DataFrame:
    """`(node, candidates)` for texts that share a prefix token, rarest first, directly or
    through others; texts that share none are left out. A node is the hash of a text's
    key, so copies are one node."""
    named = profiles.where("doc_id is not null").withColumn("node", F.xxhash64("text_key"))
    tokens = named.select("node", F.explode("tokens").alias("token"))
    shared = stored(
        tokens.groupBy("token")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("node").alias("low"),
            F.max("node").alias("high"),
            F.bit_xor("node").alias("bits"),
        )
        .where("low < high")
    )
    # Most shared tokens are in two or three rows, which these columns name already. Only
    # for the others are the texts looked up, without a shuffle while that table is small.
    few = shared.where("rows <= 3").select(
        F.explode(F.expr("if(rows = 2, array(low, high), array(low, high, low ^ high ^ bits))")).alias("node"), "token", "rows"
    )
    frequent = stored(shared.where("rows > 3").select("token", "rows"))
    found = few.unionByName(tokens.join(frequent, "token"))
    # Of the tokens that others have too, the most frequent lie behind the prefix.
    frequent_first = F.sort_array(F.collect_set(F.struct("rows", "token")), asc=False)
    prefixes = stored(
        found.groupBy("node")
        .agg(frequent_first.alias("found"))
        .join(named.select("node", "behind").distinct(), "node")
        .where(F.size("found") > F.col("behind"))
        .select("node", F.explode(F.slice("found", F.col("behind") + 1, F.size("found"))).alias("found"))
        .select("node", "found.token")
    )
    hubs = prefixes.groupBy("token").agg(F.min("node").alias("hub"))
    roots = component_roots(prefixes.join(hubs, "token").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    return roots.select("node", F.col("root").alias("candidates"))


def tighter_groups(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """`groups`, those too large for one task parted by a second order of all their tokens.

    Texts stay together if both orders put them into one group. The cost grows with the
    tokens of the large groups, and not, as comparing blocks of texts does, with the square.
    """
    sizes = groups.groupBy("candidates").agg(F.sum("n_shingles").alias("total"))
    large = stored(sizes.where(F.col("total") > TASK_SHINGLES // 2).select("candidates"))
    if large.isEmpty():
        return groups
    members = stored(groups.join(large, "candidates"))
    texts = likely_members(docs, members).join(members.select("doc_id"), "doc_id", "left_semi")
    parted = candidate_groups(stored(texts.mapInArrow(_profiles(words, percent, all_tokens=True), PROFILE)))
    again = members.join(parted.withColumnRenamed("candidates", "parted"), "node").select(
        "doc_id", "node", "n_shingles", F.xxhash64("candidates", "parted").alias("candidates")
    )
    return stored(groups.join(large, "candidates", "left_anti").unionByName(again))


def linked_texts(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """`(a, b)`: links that hold each group's similar texts together."""
    sizes = groups.groupBy("candidates").agg(F.sum("n_shingles").alias("total"))
    all_shingles = groups.agg(F.sum("n_shingles")).first()[0] or 0
    bins = int(all_shingles // TASK_SHINGLES + 1) * 2
    blocks = F.ceil(F.col("total") * 2 / TASK_SHINGLES).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    # A group of one block shares a task with others; of a larger group, each pair of blocks is a task.
    placed = (
        groups.join(sizes.withColumn("blocks", F.greatest(blocks, F.lit(1))), "candidates")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "doc_id",
            "own",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidates"), F.lit(bins)))
            .otherwise(F.col("candidates"))
            .alias("task"),
            "blocks",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )
    return (
        placed.join(likely_members(docs, groups), "doc_id")
        .groupBy("task", F.col("blocks") == 1, "low", "high")
        .applyInPandas(_compare(words, percent), "a long, b long")
    )


def likely_members(docs: DataFrame, chosen: DataFrame, bits: int = 1 << 22) -> DataFrame:
    """The rows of `docs` whose hashed `doc_id` is that of a chosen one, and a few others.

    The hashes are sent to all tasks as a bitmap of fixed size, half a megabyte, which
    spares most other texts the shuffle of a join. With very many chosen documents the
    bitmap fills up and lets everything pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    word, bit = F.floor(place / 64).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    bitmap = chosen.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bitmap"))
    return (
        docs.withColumn("word", word)
        .join(F.broadcast(bitmap), "word")
        .where(F.col("bitmap").bitwiseAND(bit) != 0)
        .drop("word", "bitmap")
    )


def _compare(words: int, percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        sets = [shingle_set(split_words(t), words) for t in group["text"]]
        ids = group["doc_id"].to_numpy()
        pairs = similar_pairs(sets, percent)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of positions that link, as few as hold each component together."""
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2:
        return np.empty((0, 2), np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    flat = np.concatenate(sets)
    by_token = np.argsort(flat, kind="stable")
    ordered = flat[by_token]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    number = np.cumsum(new) - 1
    token = np.empty(len(flat), np.int64)
    token[by_token] = number
    texts = np.bincount(token)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    prefixes = prefix_length(sizes, percent)
    distinct = ordered[new]
    orders = [
        _prefix_index(owner, token, rank, starts, prefixes, texts)
        for rank in (_ranks(texts, mix(distinct, 2)), _ranks(texts // 4, mix(distinct, 3)), _ranks(mix(distinct, 4)))
    ]
    parent = np.arange(len(sets))
    marked = np.zeros(len(texts), bool)
    found = []
    for u in range(len(sets)):
        near = None
        for mine, postings in orders:
            seen = [p[: np.searchsorted(p, u)] for p in (postings[t] for t in mine[u])]
            seen = np.concatenate(seen) if seen else np.empty(0, np.int64)
            hit = np.zeros(u, bool)
            hit[seen] = True
            near = hit if near is None else near & hit
            if not near.any():
                break
        near = np.flatnonzero(near)
        if not len(near):
            continue
        small, large = np.minimum(sizes[near], sizes[u]), np.maximum(sizes[near], sizes[u])
        near = near[100 * small >= percent * large]
        own = token[starts[u] : starts[u + 1]]
        marked[own] = True
        while len(near):
            v = near[0]
            common = int(marked[token[starts[v] : starts[v + 1]]].sum())
            if 100 * common >= percent * (sizes[u] + sizes[v] - common):
                found.append((v, u))
                joined = parent[v]
                near = near[parent[near] != joined]
                parent[parent == parent[u]] = joined
            else:
                near = near[1:]
        marked[own] = False
    return np.array(found, np.int64).reshape(-1, 2)


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Each token's place in an order by the first key, then by the next."""
    rank = np.empty(len(keys[0]), np.int64)
    rank[np.lexsort(keys[::-1])] = np.arange(len(rank))
    return rank


def _prefix_index(owner, token, rank, starts, prefixes, texts):
    """Each set's prefix tokens that other sets have too, and the sets by prefix token."""
    order = np.lexsort((rank[token], owner))
    place = np.arange(len(token)) - np.repeat(starts[:-1], np.diff(starts))
    kept = order[place < np.repeat(prefixes, np.diff(starts))]
    kept = kept[texts[token[kept]] > 1]
    who, what = owner[kept], token[kept]
    mine = np.split(what, np.cumsum(np.bincount(who, minlength=len(starts) - 1))[:-1])
    by = np.lexsort((who, what))
    values, at = np.unique(what[by], return_index=True)
    return mine, dict(zip(values.tolist(), np.split(who[by], at[1:])))
