"""Token alignment against sets of bytes, token by token."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tally.llm.alignment import align_ends, align_texts, count_pairs, document_alignment, score_links
from tally.llm.pieces import byte_characters, open_tokenizer
from tally.session import stored
from tally.sources.tables import read_table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH_A, PATH_B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def brute_groups(a, b):
    """Groups and links by looking at every pair of tokens."""
    spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
    links = [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
    common = sorted(set(a) & set(b))
    return [(sum(e <= c for e in a), sum(e <= c for e in b)) for c in common], links


def test_ends_equal_brute_force():
    rng = random.Random(3)
    for trial in range(400):
        length = rng.randint(1, 60)
        keep = rng.random()
        a, b = (sorted({e for e in range(1, length) if rng.random() < keep} | {length}) for _ in range(2))
        if trial % 3 == 0:
            b = [e for e in a if rng.random() < 0.9 or e == length]
        to_a, to_b, links_a, links_b = align_ends(np.array(a), np.array(b))
        groups, links = brute_groups(a, b)
        assert list(zip(to_a, to_b)) == groups
        single = [(x - 1, y - 1) for (x, y), (u, v) in zip(groups, [(0, 0), *groups]) if x - u == y - v == 1]
        assert sorted([*zip(links_a, links_b), *single]) == links


def brute_rows(texts):
    """What the query returns, from the libraries' own encodings of whole texts."""
    tokenizer, pieces = open_tokenizer(PATH_A), SentencePieceProcessor(model_file=PATH_B)
    to_byte = {character: byte for byte, character in byte_characters().items()}
    found, counts = [], Counter()
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        data_a = [bytes(to_byte[c] for c in tokenizer.id_to_token(i)) for i in a]
        names = [pieces.id_to_piece(i) for i in b]
        data_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        whole = b" " + (text or "").encode()
        if not text or b"".join(data_a) != whole or b"".join(data_b) != whole:
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(d) for d in data]).tolist() for data in (data_a, data_b))
        groups, links = brute_groups(ends_a, ends_b)
        parts, x, y = [], 0, 0
        for u, v in groups:
            parts.append(",".join(map(str, a[x:u])) + "|" + ",".join(map(str, b[y:v])))
            x, y = u, v
        linked = [(a[i], b[j]) for i, j in links]
        counts.update(linked)
        found.append((len(a), len(b), len(groups), linked, ";".join(parts)))
    most = defaultdict(int)
    for (_, b), times in counts.items():
        most[b] = max(most[b], times)
    rows = []
    for row in found:
        if row is None:
            rows.append((0, 0, 0, 0, 0, 0, ""))
        else:
            sums = sum(counts[p] == most[p[1]] for p in row[3]), sum(counts[p] for p in row[3])
            rows.append((*row[:3], len(row[3]), *sums, sha256(row[4].encode()).hexdigest()))
    return rows


# Made-up texts: missing, empty, repeated, with marks of special tokens, odd spaces and letters.
ODD = [None, "", "A word, again.", "A word, again.", "<s> <|endoftext|> <0x41>", "a  b ", " x", "▁a b", "é日本 ไทย\n\n😀 \t end", "a\r\nb\x00c", "über naïve " * 300]


@pytest.mark.parametrize("sent", [1_000_000, 20])
def test_alignment_of_odd_rows(spark, sent):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, n_a string").repartition(3)
    aligned = stored(align_texts(docs, PATH_A, PATH_B))
    counts = stored(count_pairs(aligned, 32_000))
    rows = aligned.join(score_links(aligned, counts, sent), "row_key").sort("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups and sha256(r.groups.encode()).hexdigest()) for r in rows]
    assert got == brute_rows(ODD)
    assert align_texts(docs.limit(0), PATH_A, PATH_B).count() == 0


def test_alignment_of_documents(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = read_table(spark, folder, "documents").where("length(text) < 3000").sort("doc_id").collect()
    want = dict(zip([d.doc_id for d in docs], brute_rows([d.text for d in docs])))
    rows = {r.doc_id: tuple(r)[1:] for r in document_alignment(spark, folder).collect()}
    assert len(rows) == read_table(spark, folder, "documents").count()
    for doc, row in want.items():
        assert rows[doc][:4] == row[:4] and rows[doc][6] == row[6]
