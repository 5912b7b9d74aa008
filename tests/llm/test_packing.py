"""Packing against its promises, token by token."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm.packing import Schedule, document_sequences, pack_documents
from tally.llm.pieces import TextEncoder, open_tokenizer
from tally.sources.tables import read_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.mark.parametrize("totals", [[5], [3, 2], [70_000, 30_001, 999, 5_003], [10_000_000_000_000, 2_000_000_000_017]])
def test_schedule_keeps_shares_and_places(totals):
    size = 64
    schedule = Schedule(totals, size)
    last = min(sum(totals) // size, 2_000)
    sent = np.array([[schedule._sent(q, s) for q in range(len(totals))] for s in range(last + 1)])
    places = np.minimum(np.arange(last + 1) * size, sum(totals))
    assert (sent.sum(axis=1) == places).all()
    assert (np.diff(sent, axis=0) >= 0).all()
    assert (abs(sent - places[:, None] * (np.array(totals) / sum(totals))) < 1).all()


def check_pieces(rows, texts, size, end_id):
    """Every token once, in order, in sequences without gaps of which all but one are full."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want = Counter((doc, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id])) for doc, text in texts)
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        sequences[row.sequence_id].append((row.offset, row.length))
        documents[row.doc_id].append((row.start, row.doc_tokens, ids))
    lengths = []
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        lengths.append(end)
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(length == size for length in sorted(lengths)[1:]) and max(lengths, default=0) <= size
    for doc, pieces in documents.items():
        whole = [ids for d, ids in want.elements() if d == doc]
        if len(whole) == 1:
            assert [t for _, _, ids in sorted(pieces) for t in ids] == list(whole[0])
        assert sorted(t for _, _, ids in pieces for t in ids) == sorted(t for ids in whole for t in ids)
        assert {total for _, total, _ in pieces} == set(map(len, whole))
    assert set(documents) == {doc for doc, _ in want}


# Made-up rows: missing values, an empty text, repeated rows and ids, a clashing column.
ODD = [(1, None, "a", 1), (2, "", None, 2), (3, "A word, again.", "a", 3), (3, "A word, again.", "a", 3), (None, "é日本 \n  end  ", "b", 4)]


@pytest.mark.parametrize("together", [1, 5])
@pytest.mark.parametrize("rows", [ODD, [], [(n, f"text {n} " * (n % 40), f"s{n % 7}" if n % 50 else f"rare{n}", 0) for n in range(400)] + [(999, "long text " * 20_000, "s1", 0)]])
def test_packs_odd_rows(spark, rows, together):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, offset int")
    packed = pack_documents(docs, TOKENIZER, end_id=0, size=32, together=together).collect()
    check_pieces(packed, [row[:2] for row in rows], 32, 0)


def test_all_documents_keep_the_mix(spark, root):
    folder = os.path.join(root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    packed = pack_documents(docs, TOKENIZER, end_id=0).collect()
    check_pieces(packed, [(r.doc_id, r.text) for r in docs.collect()], 1024, 0)
    shares, full = Counter(), defaultdict(Counter)
    for row in packed:
        shares[row.source] += row.length
        full[row.sequence_id][row.source] += row.length
    for sequence in list(full)[:-1]:
        for source, tokens in shares.items():
            assert abs(full[sequence][source] - 1024 * tokens / shares.total()) < 2 or sequence == max(full)
    assert document_sequences(spark, folder).count() == len(packed)


def test_marks_are_merged_once():
    tokenizer = open_tokenizer(TOKENIZER)
    encoder, merged = TextEncoder(tokenizer), []
    encoder._merge = lambda piece: merged.append(piece) or tokenizer.model.tokenize(piece)
    text = "One, two, three, four, é, 5,\n six,"
    assert encoder([text, None, text]) == [np.array(ids, "<u4").tobytes() for ids in (tokenizer.encode(text).ids, [], tokenizer.encode(text).ids)]
    assert merged.count(",") == 1


def test_chunks_beyond_the_capacity_are_forgotten():
    tokenizer = open_tokenizer(TOKENIZER)
    encoder = TextEncoder(tokenizer, capacity=3)
    for text in ("a few words", "then more new words, and then more", "a few words again  and\t more "):
        assert encoder([text]) == [np.array(tokenizer.encode(text).ids, "<u4").tobytes()]
        assert len(encoder._known) <= 3
