"""Operators on whole tables against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tally.llm import mixing, neighbors, ngram_join
from tally.llm.graph import component_roots
from tally.llm.words import shingle_set, split_words


def brute_components(docs, words, percent):
    docs = sorted(docs)
    sets = [set(shingle_set(split_words(t), words).tolist()) for _, t in docs]
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {d: docs[r][0] for (d, _), r in zip(docs, root)}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_similar_groups_equal_brute_force(spark, root, data, words, percent):
    docs = spark.read.parquet(os.path.join(root, data, "documents.parquet")).select("doc_id", "text")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, words, percent).collect()}
    assert got == brute_components([tuple(r) for r in docs.collect()], words, percent)


def test_similar_groups_in_blocks(spark, monkeypatch):
    # Made-up chain of texts: each is like its neighbours only, so the group has no hub.
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 400)
    words = [f"w{k}" for k in range(500)]
    rows = [(100 - k, " ".join(words[3 * k : 3 * k + 100]), 0) for k in range(60)]
    rows += [(500, "short one", 0), (501, "Short  ONE", 0), (502, None, 0), (503, "", 0), (None, "short one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs, 3, 90).collect()}
    assert got == {**{100 - k: 41 for k in range(60)}, 500: 500, 501: 500, 502: 502, 503: 503, None: None}
    assert ngram_join.similar_groups(docs.limit(0), 3, 90).count() == 0


def test_component_roots_of_a_chain_and_a_star(spark):
    chain = [(int(h), int(g)) for h, g in zip(*(lambda x: (x[:-1], x[1:]))(np.random.default_rng(1).permutation(300)))]
    edges = spark.createDataFrame([*chain, *((1000, k) for k in range(1001, 1100)), (5000, 5000)], "a long, b long")
    roots = component_roots(edges).collect()
    assert len(roots) == 400 and len({r.root for r in roots}) == 2


def test_mix_follows_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [None, "a", "b", "c"][k % 4 if k % 7 else 1], int(rng.integers(0, 90)), "x") for k in range(3000)]
    rows += rows[:20] + [(None, "a", 5, "x"), (9999, "empty", 0, "x")]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    mixed = mixing.mix_sources(sized)
    assert mixed.count() == len(rows)
    again = mixing.mix_sources(sized.repartition(7))
    assert mixed.exceptAll(again.select(mixed.columns)).isEmpty()
    sources = {
        r.source: r
        for r in mixed.groupBy("source")
        .agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"), F.max(F.col("taken") - 2 * F.col("size")).alias("over"))
        .collect()
    }
    assert all(abs(r.taken - r.target) <= 0.5 and r.over <= 0 for r in sources.values())
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r.size for r in sources.values()))
    open_ = [r for r in sources.values() if r.target < 2 * r.size]
    weights = dict(zip(["a", "b", "c", "empty", None], [3, 1, 2, 3, 1]))
    levels = [r.target / weights[r.source] for r in open_]
    assert max(levels) == pytest.approx(min(levels))


def test_mixed_documents_are_whole(spark):
    rng = np.random.default_rng(5)
    rows = [(k, f"one two\n  three {k} " + "word " * int(rng.integers(0, 60)), "ab"[k % 2], k) for k in range(400)]
    rows += [(7, "another text of the same id", "a", 1), (None, "no id", None, 2), (900, None, "a", 3), (901, "", "c", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.join(docs, mixed.text.eqNullSafe(docs.text) & mixed.doc_id.eqNullSafe(docs.doc_id), "left_anti").isEmpty()
    taken = mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("taken"))
    sized = docs.withColumn("size", mixing.word_count("text"))
    targets = mixing.mix_sources(sized).groupBy("source").agg(F.first("target").alias("target"), F.max("size").alias("longest"))
    for r in targets.join(taken.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).collect():
        assert abs(r.taken - r.target) <= r.longest / 2 + 1
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_one_of_similar_stays_whatever_its_id(spark):
    text = " ".join(f"w{k}" for k in range(200))
    near = text.replace("w199", "other")
    rows = [(1, text), (1, "a different text that has the same id as the first one"), (2, near), (None, near), (None, "short"), (3, None), (3, text)]
    docs = spark.createDataFrame([(k, t, "en", "s", 0) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs.coalesce(1), "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert len(texts) == 4 and sum(t in (text, near) for t in texts) == 1


def test_neighbors_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))).round(3)
    vectors[100:140] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0, 2.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbors.nearest(table.where("vec_id % 100 = 0"), table, k=20).toPandas()
    assert set(found["query_id"]) == set(range(0, 3000, 100))
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += len(set(best) & set(own["vec_id"]))
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and len(own) == 20
        assert np.allclose(own["score"], scores[own["vec_id"]])
    assert hits / (30 * 20) > 0.9
    assert neighbors.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbors_beside_many_copies(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 64))
    vectors *= rng.uniform(0.5, 2, (3000, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[0] *= 2 / np.linalg.norm(vectors[0])
    vectors[rng.permutation(3000)[:1000]] = vectors[0]
    # Queries that meet the copies early but have 20 nearer vectors.
    near = vectors @ vectors[0] / np.linalg.norm(vectors, axis=1)
    asked = [q for q in np.argsort(-near) if (vectors @ vectors[q] > vectors[0] @ vectors[q] + 1e-9).sum() > 20][:60]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbors.nearest(table.where(F.col("vec_id").isin([int(q) for q in asked])), table, k=20).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own["vec_id"]))
    assert hits / (60 * 20) > 0.9
    copies = neighbors.nearest(table.where("vec_id = 0"), table, k=20).orderBy("rank").toPandas()
    assert list(copies["vec_id"]) == np.flatnonzero((vectors == vectors[0]).all(axis=1))[1:21].tolist()


def test_neighbors_tie_across_shards_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SHARD_VECTORS", 50)
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((400, 24))
    vectors[::4] = vectors[0]
    rows = [(k, v.tolist(), 1.0, 2) for k, v in enumerate(vectors)]
    # Columns that are named like those of the result, and a row that is there twice.
    table = spark.createDataFrame(rows + rows[4:5], "vec_id long, embedding array<double>, score double, shard int")
    found = neighbors.nearest(table.where("vec_id = 0"), table, k=20).orderBy("rank").toPandas()
    assert list(found["vec_id"]) == [4, 4, *range(8, 80, 4)]
    assert found["score"].nunique() == 1


def test_clear_neighbors_need_few_verifications():
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((200, 64))
    vectors = np.repeat(centres, 30, axis=0) + 0.1 * rng.standard_normal((6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = neighbors.CollisionIndex(vectors, 1.0)
    hits = 0
    for query in range(0, 6000, 60):
        near, scores, verified = index.search(vectors[query], 21)
        assert verified < 600 and np.allclose(scores, vectors[near] @ vectors[query])
        hits += len(set(near) & set(np.argsort(-(vectors @ vectors[query]))[:21]))
    assert hits / (100 * 21) > 0.9
