"""Aligning the tokens of two tokenizers on the same text.

Both token sequences are cut where tokens of both end at the same byte. The aligner walks the
two arrays of token ends by diagonal run skipping: while one token of each side ends at the
same place as the next of the other, their indices differ by a fixed shift, and the length of
such a stretch is found by comparing ever longer blocks of both arrays at that shift. Where the
ends differ, it steps token by token to the next common end and goes on with the new shift.

Tokens that overlap are linked. How often two ids are linked in the whole corpus tells which
tokens correspond, for carrying embeddings or labels from one vocabulary to the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.llm.pieces import TextEncoder, byte_characters, open_tokenizer
from tally.session import stored
from tally.sources.tables import read_table

#: Linked id pairs that are sent to every task; rarer ones are joined.
SENT_PAIRS = 1_000_000

_ADDED = (
    "row_key long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, pair_links binary"
)


class PieceEncoder:
    """Token ids of whole texts by a sentencepiece model, as little-endian uint32 bytes.

    No piece of the vocabulary holds a space behind another character, so words are encoded
    once each; texts with several spaces in a row are encoded whole. At most `capacity`
    words are remembered.
    """

    def __init__(self, model, capacity: int = 300_000):
        names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
        self.token_bytes = [
            bytes([int(name[3:5], 16)]) if model.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]
        self._model, self._capacity = model, capacity
        self._by_word = not any("▁" in name.lstrip("▁") for name in names)
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        known = self._known
        words = [None if "  " in f" {text} " or not self._by_word else text.split(" ") for text in texts]
        fresh = [w for w in set().union(*filter(None, words)) if w not in known]
        known.update(zip(fresh, self._encode(fresh)))
        whole = iter(self._encode([text for text, own in zip(texts, words) if own is None]))
        out = [next(whole) if own is None else b"".join(map(known.__getitem__, own)) for own in words]
        if len(known) > self._capacity:
            for word in fresh:
                del known[word]
        return out


def align_ends(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Groups and links between two arrays of token ends that close at the same place.

    Returns the number of tokens of each side up to the end of every group, and the indices
    of overlapping tokens within the groups of more than two tokens.
    """
    ends_a, ends_b, bytes_a, bytes_b = a.tolist(), b.tolist(), a.tobytes(), b.tobytes()
    width, i, j, last = a.itemsize, 0, 0, len(ends_a)
    to_a, to_b, links_a, links_b = [], [], [], []
    while i < last:
        end_a, end_b = ends_a[i], ends_b[j]
        if end_a == end_b:
            # Blocks of doubling length, then of halving length, at the current shift. Where
            # both arrays end, blocks are cut alike and the length is cut to what is left.
            at_a, at_b, step = (i + 1) * width, (j + 1) * width, width
            while at_a < len(bytes_a) and bytes_a[at_a : at_a + step] == bytes_b[at_b : at_b + step]:
                at_a, at_b, step = at_a + step, at_b + step, step * 2
            while step > width:
                step //= 2
                if bytes_a[at_a : at_a + step] == bytes_b[at_b : at_b + step]:
                    at_a, at_b = at_a + step, at_b + step
            length = min(at_a // width, last) - i
            to_a.extend(range(i + 1, i + length + 1))
            to_b.extend(range(j + 1, j + length + 1))
            i, j = i + length, j + length
            continue
        while end_a != end_b:
            links_a.append(i)
            links_b.append(j)
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        links_a.append(i)
        links_b.append(j)
        i, j = i + 1, j + 1
        to_a.append(i)
        to_b.append(j)
    return to_a, to_b, links_a, links_b


class _Aligner:
    """Both tokenizers with the bytes and decimal numbers of their ids, kept by a worker."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        tokenizer = open_tokenizer(path_a)
        to_byte = {character: byte for byte, character in byte_characters().items()}
        names = [tokenizer.id_to_token(k) or "" for k in range(tokenizer.get_vocab_size())]
        self.bytes_a = [bytes(map(to_byte.__getitem__, n)) if to_byte.keys() >= set(n) else n.encode() for n in names]
        fs, inner = pafs.FileSystem.from_uri(path_b)
        with fs.open_input_stream(inner) as file:
            pieces = PieceEncoder(SentencePieceProcessor(model_proto=file.read()))
        self.encode_a, self.encode_b, self.bytes_b = TextEncoder(tokenizer, 500_000), pieces, pieces.token_bytes
        self.lengths = [np.fromiter(map(len, found), np.int64) for found in (self.bytes_a, self.bytes_b)]
        # An id as it is written inside a group and at its end.
        inside = [[f"{k}," for k in range(len(found))] for found in (self.bytes_a, self.bytes_b)]
        self.written = [*inside[0], *inside[1], *(t[:-1] + "|" for t in inside[0]), *(t[:-1] + ";" for t in inside[1])]

    def __call__(self, texts: list[str | None]) -> Iterator[tuple]:
        texts = [text or "" for text in texts]
        for text, *ids in zip(texts, self.encode_a([" " + t for t in texts]), self.encode_b(texts)):
            a, b = (np.frombuffer(found, "<u4").astype(np.int64) for found in ids)
            data = b" " + text.encode()
            # A byte-level vocabulary changes no text unless the file says to.
            changed = not self.encode_a.exact and b"".join(map(self.bytes_a.__getitem__, a.tolist())) != data
            if not text or changed or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != data:
                yield 0, 0, 0, 0, "", b"", b""
            else:
                yield self._row(a, b)

    def _row(self, a: np.ndarray, b: np.ndarray) -> tuple:
        found = align_ends(np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]))
        to_a, to_b, links_a, links_b = (np.array(values, np.int64) for values in found)
        size_a, size_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        # Each group writes its tokens of the first side, then those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[to_a - 1] = last_b[to_b - 1] = len(self.bytes_a) + len(self.bytes_b)
        order[np.arange(len(a)) + np.repeat(to_b - size_b, size_a)] = a + last_a
        order[np.arange(len(b)) + np.repeat(to_a, size_b)] = b + len(self.bytes_a) + last_b
        single = (size_a == 1) & (size_b == 1)
        linked_a = np.concatenate((a[to_a[single] - 1], a[links_a]))
        linked_b = np.concatenate((b[to_b[single] - 1], b[links_b]))
        pairs, times = np.unique(linked_a * len(self.bytes_b) + linked_b, return_counts=True)
        text = "".join(map(self.written.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), len(to_a), len(linked_a), text, pairs.astype("<u8").tobytes(), times.astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _aligner(path_a: str, path_b: str) -> _Aligner:
    return _Aligner(path_a, path_b)


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """`docs` with the alignment of their texts' tokens by two tokenizers.

    `path_a` is a byte-level `tokenizers` file, which encodes the text behind one space, and
    `path_b` a sentencepiece model, which adds that space itself. Added are `n_a`, `n_b`,
    `n_groups` and `n_links`, `groups` (`a1,a2|b1;a3|b2,b3`, ids in order), `row_key` (a
    number of the row's own), and the different linked pairs with their numbers of links:
    `pairs` as little-endian uint64 `a * size of b's vocabulary + b`, `pair_links` as uint32.

    Texts that are missing or empty, or that a tokenizer changes, have no tokens: zeros and
    empty values. Columns of the added names are replaced, others stay. A long text needs
    memory in proportion to its length. An empty table gives an empty one.
    """
    added = StructType.fromDDL(_ADDED)
    docs = docs.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, key = _aligner(path_a, path_b), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                found = list(zip(*align(rows.column("text").to_pylist())))
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                keys = pa.array(range(key, key + len(rows)), pa.int64())
                key += len(rows)
                columns = [*rows.columns, keys, *map(pa.array, found, kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=[*rows.schema.names, *added.names])

    return docs.mapInArrow(run, StructType([*docs.schema, *added]))


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """`(pair, links, best)` of all linked id pairs: their links in the corpus, and whether no
    other pair with the same id of the second vocabulary, of `size_b` ids, has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are summed here as long as a few million different pairs at most wait.
        waiting, held = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            pairs, places = np.unique(np.concatenate([p for p, _ in waiting]), return_inverse=True)
            return pairs, np.bincount(places, np.concatenate([n for _, n in waiting]), len(pairs)).astype(np.int64)

        def rows(pairs: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(links)], names=["pair", "links"])

        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<u8")
            waiting.append((pairs, np.frombuffer(b"".join(batch.column("pair_links").to_pylist()), "<u4")))
            held += len(pairs)
            if held > 4_000_000:
                waiting = [summed()]
                held = len(waiting[0][0])
                if held > 2_000_000:
                    yield rows(*waiting[0])
                    waiting, held = [], 0
        if waiting:
            yield rows(*summed())

    counts = aligned.select("pairs", "pair_links").mapInArrow(run, "pair long, links long")
    same_b = Window.partitionBy(F.col("pair") % size_b)
    return (
        counts.groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .withColumn("best", F.col("links") == F.max("links").over(same_b))
    )


def score_links(aligned: DataFrame, counts: DataFrame, sent: int = SENT_PAIRS) -> DataFrame:
    """`(row_key, n_best, count_sum)` for every row of `aligned`: how many of its links are of
    a best pair, and the corpus links of their pairs, summed over its links.

    Pairs that hold more than one in `sent` of all links number fewer than `sent`; they go to
    every task (all pairs do, if there are no more than that). Links of rarer pairs are joined
    by pair. `counts` should be stored.
    """
    size = counts.agg(F.count("*").alias("pairs"), F.sum("links").alias("links")).first()
    least = 0 if size["pairs"] <= sent else size["links"] // sent
    table = counts.where(F.col("links") > least).sort("pair").toArrow()
    columns = [table.column(name).to_numpy() for name in ("pair", "links", "best")]
    frequent = aligned.sparkSession.sparkContext.broadcast(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = frequent.value
        for batch in batches:
            found = batch.column("pairs").to_pylist()
            pairs = np.frombuffer(b"".join(found), "<u8").astype(np.int64)
            times = np.frombuffer(b"".join(batch.column("pair_links").to_pylist()), "<u4").astype(np.int64)
            row = np.repeat(np.arange(len(found)), [len(p) // 8 for p in found])
            place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            sure = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            place, own = place[sure], row[sure]
            n_best, count_sum = np.zeros(len(found), np.int64), np.zeros(len(found), np.int64)
            np.add.at(n_best, own, times[sure] * best[place])
            np.add.at(count_sum, own, times[sure] * links[place])
            ends = np.concatenate(([0], np.cumsum(np.bincount(row[~sure], minlength=len(found)))))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~sure]), pa.array(times[~sure])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_key"),
                    pa.array(n_best),
                    pa.array(count_sum),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare),
                ],
                names=["row_key", "n_best", "count_sum", "rare"],
            )

    scored = aligned.select("row_key", "pairs", "pair_links").mapInArrow(
        run, "row_key long, n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    )
    if not least:
        return scored.drop("rare")
    scored = stored(scored)
    joined = scored.select("row_key", F.inline("rare")).join(counts.where(F.col("links") <= least), "pair")
    rest = joined.select(
        "row_key", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("links")).alias("count_sum")
    )
    return (
        scored.drop("rare").unionByName(rest).groupBy("row_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )


def document_alignment(spark: SparkSession, folder: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links between a byte-level vocabulary
    and a sentencepiece one, a digest of the groups, and how well its links agree with the
    whole corpus."""
    path_a = path_a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path_b = path_b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    aligned = align_texts(read_table(spark, folder, "documents").select("doc_id", "text"), path_a, path_b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
    counts = stored(count_pairs(aligned, vocabulary_size(path_b)))
    return aligned.join(score_links(aligned, counts), "row_key").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def vocabulary_size(path: str) -> int:
    """The number of ids of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as file:
        return SentencePieceProcessor(model_proto=file.read()).get_piece_size()
