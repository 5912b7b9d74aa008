"""Operators on single texts against brute force, other libraries and exact round trips."""

import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tally.llm import chat, language, licenses, pii, prefix_bpe, simhash, wavelet

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")

# Made-up rows: a missing and an empty text, repeated rows, a clashing extra column.
ODD_ROWS = [(1, None, "x"), (2, "", "y"), (3, "Word, word.", None), (3, "Word, word.", None), (None, "é日本 \n  end  ", "z")]


@pytest.fixture
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, "doc_id long, text string, ids string")


def pieces(seed, parts, count, longest):
    rng = random.Random(seed)
    for _ in range(count):
        yield "".join(rng.choice(parts) for _ in range(rng.randint(0, longest)))


def test_prefix_encoding_equals_tiktoken():
    encoder, texts = prefix_bpe.text_encoder(RANKS)
    whole = tiktoken.Encoding("split", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    parts = ["aa", "the ", " ", "  ", "\n", "1", "é", "日本", "'s", "\t", "<|endoftext|>", "ing", "!!", "😀", "x.", "y,"]
    cases = list(pieces(1, parts, 3000, 14)) + ["ab" * 20_000]
    assert [i.tolist() for i in texts(cases)] == [whole.encode_ordinary(c) for c in cases]


def test_edits_keep_the_rest_of_the_table():
    encoder, _ = prefix_bpe.text_encoder(RANKS)
    rng = random.Random(2)
    for text in pieces(3, ["the", "ation", " ", "x", "é", "ing"], 500, 60):
        data = text.encode()
        last = encoder.extend(data, [])
        start = rng.randint(0, len(data))
        stop = rng.randint(start, len(data))
        edited, table = encoder.replace(data, last, start, stop, b"tion")
        assert table == encoder.extend(edited, [])
        assert encoder.decode(encoder.read(table, len(edited))) == edited


def test_encode_and_decode_tables(odd_docs):
    encoded = prefix_bpe.encode_texts(odd_docs, RANKS)
    rows = prefix_bpe.decode_ids(encoded, RANKS).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted((t or "").encode() for _, t, _ in ODD_ROWS)
    assert prefix_bpe.encode_texts(odd_docs.limit(0), RANKS).count() == 0


@pytest.mark.parametrize("size, bits", [(0, 3), (1, 1), (512, 4), (3000, 16), (777, 17)])
def test_wavelet_matrix(size, bits):
    ids = np.random.default_rng(size).integers(0, min(2**bits, 50), size).astype(np.uint32)
    docs, ends, matrix = wavelet.open_shard(wavelet.pack_shard([None], [ids], bits))
    assert docs == [None] and ends.tolist() == [size] and matrix.ids().tolist() == ids.tolist()
    for place in range(0, size, 37):
        token = int(ids[place])
        assert matrix[place] == token
        assert matrix.rank(token, place) == (ids[:place] == token).sum()
        assert matrix.select(token, matrix.rank(token, place)) == place


def test_token_shards_round_trip(spark, odd_docs, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    shards = wavelet.write_shards(odd_docs, str(tmp_path), path, end_id=2, shard_tokens=5)
    rows = sorted(wavelet.read_shards(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3]
    encoder, _ = prefix_bpe.text_encoder(RANKS)
    at = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids[-1]) == (at, len(ids), 2)
        assert encoder.decode(ids[:-1]).decode() in {t or "" for _, t, _ in ODD_ROWS}
        at += len(ids)
    empty = wavelet.write_shards(odd_docs.limit(0), str(tmp_path / "empty"), path, end_id=2)
    assert wavelet.read_shards(empty).count() == 0


def test_token_shards_hold_the_ids_of_the_library(spark, root, tmp_path):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    docs = spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10**9, "a long text, 1 of 3\n" * 20_000)], docs.schema))
    found = wavelet.read_shards(wavelet.write_shards(docs, str(tmp_path), path, end_id=2)).collect()
    library, at = Tokenizer.from_file(path), 0
    rows = sorted(docs.collect())
    assert len(found) == len(rows)
    for own, (doc_id, text) in zip(sorted(found, key=lambda r: r.start), rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (own.doc_id, own.start, np.frombuffer(own.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain_finds(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                or kind == 2 and 16 <= len(digits) <= 19 and pii.passes_luhn(digits)
                or kind == 3 and 8 <= len(digits) <= 15
            ):
                yield kind, m.start(), m.end()


def test_patterns_equal_plain_regular_expressions():
    parts = ["1", "23", "456", "7890", "@", "a", ".", "-", " ", "+", "(", ")", "b.c", "é", "4111111111111111", "255"]
    field = pii.trained_field()
    for text in pieces(4, parts, 5000, 14):
        assert pii.find_patterns(text) == list(plain_finds(text))
        base, added = pii.find_personal_data(text, field)
        spans = sorted((a, b) for _, a, b in base)
        assert all(b <= x or a >= y for _, a, b in added for x, y in spans)


# Made-up personal data.
@pytest.mark.parametrize(
    "text, found",
    [
        ("call (555) 123-4567 now", ["(555) 123-4567"]),
        ("pay 4465758382889437 4465758382889437 x", ["4465758382889437"] * 2),
        ("mail joe (at) site (dot) org ok", ["joe (at) site (dot) org"]),
        ("from 10[.]0[.]0[.]1 to 8 (dot) 8 (dot) 8 (dot) 8 ok", ["10[.]0[.]0[.]1", "8 (dot) 8 (dot) 8 (dot) 8"]),
        ("see 1[.]2 and 3 of 4", []),
        ("on 2024-01-31 it cost 1,234,567.00", []),
        ('key "1eb9c654e721b4f812088970e66a6345cee33dd6"', []),
    ],
)
def test_spans_that_patterns_miss(text, found):
    base, added = pii.find_personal_data(text, pii.trained_field())
    assert base == [] and [text[a:b] for _, a, b in added] == found


def test_held_out_examples_are_found():
    field, right, wrong, missed = pii.trained_field(), 0, 0, 0
    for text, truth in pii._examples(400, seed=99):
        found = set(map(tuple, sum(pii.find_personal_data(text, field), [])))
        right += len(found & set(truth))
        wrong += len(found - set(truth))
        missed += len(set(truth) - found)
    assert right / (right + wrong) > 0.9 and right / (right + missed) > 0.85


def test_redaction_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a@b.c +1 (310) 555-4510 10.0.0.1")]  # made-up contacts
    marked = pii.mark_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.spans, r.redacted) for r in marked] == [
        ("", None), ("", ""), ("email:0:5,ip:24:32,phone:6:23", "<email> <phone> <ip>"),
    ]


def test_chat_marks_are_reversible():
    parts = ["[INST]", "\\", "[", "<s>", "</s>", "<<SYS>>", "<", "/", "INST]", "x", "[ROLE:", "]", "[/ROLE]", "SYS>>", "\n", "s>"]
    for k, text in enumerate(pieces(5, parts, 5000, 8)):
        role = ("user", "system", "assistant", "to]ol\\", "")[k % 5]
        both = chat.format_turn(role, text)[0] + chat.format_turn("user", "next")[0]
        assert [t[:2] for t in chat.parse_turns(both)] == [(role, text), ("user", "next")]


def test_chat_windows_keep_budget_and_mask_repeats():
    turns = [("system", "S", 5)] + [(("user", "assistant")[k % 2], f"t{k}", 10) for k in range(20)] + [("user", "long", 500)]
    seen = []
    for window in chat.windows(turns, budget=60, history=20):
        parsed = [t[1] for t in chat.parse_turns(window["text"])]
        assert parsed[0] == "S"
        assert window["n_tokens"] <= 60 or parsed[window["repeated"] :] == ["long"]
        targets = [window["text"][s["start"] : s["stop"]] for s in window["loss"]]
        assert targets == [t for t in parsed[window["repeated"] :] if t[1:].isdigit() and int(t[1:]) % 2]
        seen += parsed[window["repeated"] :]
    assert seen == [t[1] for t in turns]


def test_conversations_of_odd_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, None, None), (1, 1, "assistant", "yo"), (None, None, "user", "")]  # made-up turns
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in read.items()} == {1: (3, 2), None: (1, 0)}


def test_conversations_say_what_their_turns_said(spark, root):
    turns = spark.read.parquet(os.path.join(root, "sf0.001", "conversations.parquet")).select("conv_id", "turn", "role", "text")
    said = {}
    for conv, _, role, text in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn)):
        said.setdefault(conv, []).append((role, text or ""))
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    read = chat.conversation_digests(chat.format_conversations(turns)).collect()
    assert len(read) == len(said)
    for row in read:
        own = said[row.conv_id]
        targets = [text for role, text in own if role == "assistant"]
        assert (row.n_turns, row.turns_sha256) == (len(own), digest(f"{role}\n{text}\n" for role, text in own))
        assert (row.loss_chars, row.loss_sha256) == (sum(map(len, targets)), digest(targets))


def test_languages_of_held_out_documents(spark, root):
    folder = os.path.join(root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.97


@pytest.mark.parametrize("first, characters", [(0x4E00, 4000), (0xAC00, 2000)])
def test_languages_without_spaces_keep_their_texts(spark, first, characters):
    # Made-up texts: words of one to three characters, common and rare ones, without spaces.
    rng = np.random.default_rng(8)
    letters = lambda n: "".join(chr(first + int(c)) for c in (rng.zipf(1.2, n) * 37) % characters)
    words = [letters(rng.integers(1, 4)) for _ in range(20_000)]
    chance = 1 / np.arange(10, 20_010)
    drawn = rng.choice(len(words), (900, 12, 12), p=chance / chance.sum())
    texts = ["。".join("".join(words[w] for w in part) for part in text) for text in drawn]
    rows = [(k, text, "zz", "s", 0) for k, text in enumerate(texts)] + [(k, f"plain words number {k}", "en", "s", 0) for k in range(900, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.count() == len(rows)
    filters = language.learn_languages(docs)
    assert language.identify(docs, filters).where("lang != lang_pred").isEmpty()


def test_language_of_odd_texts(spark, odd_docs):
    filters = language.LanguageFilters.learn({"a": ["word word"], "b": ["mot mots"]})
    found = {r.text: (r.lang_pred, r.score) for r in language.identify(odd_docs, filters).collect()}
    assert found[None] == found[""] == ("und", 0.0) and found["Word, word."][0] == "a"
    nothing = language.learn_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing.classify("text") == ("und", 0.0)


def test_licenses_in_variant_forms(spark):
    mit = licenses.KNOWN_TEXTS["MIT"][0]
    rows = [
        (1, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(", ", " ,\n")),
        (2, "prose\nReleased under the MIT Licence\nmore"),
        (3, "Released under the MIT License, mostly."),
        (4, None), (5, ""), (6, mit + " But not on Sundays."),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit(0))
    found = licenses.find_licenses(docs, licenses.known_digests(spark))
    assert sorted(map(tuple, found.collect())) == [(1, 0, "MIT"), (2, 2, "MIT")]
    assert "Python" not in found._jdf.queryExecution().toString()


def test_long_licenses_as_whole_texts(spark):
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "GFDL-1.3"]
    full = {n: next(t for t in licenses.KNOWN_TEXTS[n] if len(t) > 5000) for n in names}
    # Paragraphs wrapped anew, but for those that name a copyright holder.
    wrap = lambda p: p if re.search(r"(?im)^\W*copyright \W", p) else textwrap.fill(p, 61)
    rows = [(n, "\n\n".join(map(wrap, re.split(r"\n\s*\n", t)))) for n, t in full.items()]
    moved = full["GPL-2.0"].replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    rows += [("GPL-2.0", moved), ("Apache-2.0", full["Apache-2.0"].partition("   APPENDIX")[0])]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = licenses.find_licenses(docs, licenses.known_digests(spark)).where("line = 0")
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == sorted((n, n) for n, _ in rows)


def test_known_licenses_have_an_anchor():
    assert all(any(a in t.lower() for a in licenses.ANCHORS) for texts in licenses.KNOWN_TEXTS.values() for t in texts)


def test_fingerprints_within_a_radius(spark):
    rng = random.Random(6)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for p in list(prints):
        prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for k in (1, 3, 4)]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed + signed[:5]] + [(None,)], "fingerprint long")
    got = sorted(map(tuple, simhash.within_radius(table.limit(80), table).collect()))
    asked = {r[0] for r in table.limit(80).collect()}
    bits = lambda a, b: ((a ^ b) % (1 << 64)).bit_count()
    assert got == sorted((a, b) for a in asked for b in set(signed) if bits(a, b) <= 3)


def test_fingerprints_of_texts():
    text = " ".join(f"w{k}" for k in range(400))
    near = text.replace("w200 ", "")
    apart = lambda a, b: ((simhash.fingerprint(a) ^ simhash.fingerprint(b)) % (1 << 64)).bit_count()
    assert apart(text, near) < 8 < apart(text, text[::-1])
    assert simhash.fingerprint(None) == simhash.fingerprint("  ") == 0 != simhash.fingerprint("one")
