"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string there is exactly one token that can end its encoding.
The table of these last tokens is enough to read off the encoding of any prefix, so text
can be appended without encoding it anew, and after an edit only the neighbourhood of the
edit is computed again. A token can follow another exactly if merging the bytes of both
never joins across their border.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tally.llm.chunks import ChunkEncoder
from tally.sources.tables import read_table

#: Where a text is split before its bytes are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = 1 << 60


class PrefixEncoder:
    """Encodes byte strings with a table of tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: The two tokens whose merge makes a token; (-1, -1) for a single byte. Tokens that
        #: merging their bytes never gives are left out.
        self.halves = {rank: halves for token, rank in ranks.items() if (halves := self._last_merge(token))}
        #: Pairs of tokens, as one number, and whether the second can follow the first.
        self._follows: dict[int, bool] = {}
        #: A tree of tokens by their bytes from the last to the first, and the token that
        #: ends at each node, or -1.
        self._steps: dict[int, int] = {}
        self._ends = [-1]
        for rank in self.halves:
            node = 0
            for byte in reversed(self.tokens[rank]):
                step = node << 8 | byte
                node = self._steps.get(step, 0)
                if not node:
                    node = self._steps[step] = len(self._ends)
                    self._ends.append(-1)
            self._ends[node] = rank

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        return self.read(self.extend(data, []), len(data))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def extend(self, data: bytes, last: list[int], upto: int | None = None) -> list[int]:
        """Continues `last`, the last token of each prefix of `data`, in place."""
        steps, ends, known = self._steps, self._ends, self._follows
        for stop in range(len(last) + 1, (len(data) if upto is None else upto) + 1):
            node, start = 0, stop
            while True:
                start -= 1
                node = steps[node << 8 | data[start]]
                token = ends[node]
                if token >= 0:
                    if not start:
                        break
                    follows = known.get(last[start - 1] << 32 | token)
                    if follows is None:
                        follows = self.follows(last[start - 1], token)
                    if follows:
                        break
            last.append(token)
        return last

    def encode_all(self, strings: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each string with its encoding, in byte order, so that a string shares the table
        of the one before it as far as both begin alike."""
        before, last = b"", []
        for data in sorted(strings):
            if data in self.ranks:
                yield data, [self.ranks[data]]
                continue
            alike = 0
            for a, b in zip(before, data):
                if a != b:
                    break
                alike += 1
            del last[alike:]
            before = data
            yield data, self.read(self.extend(data, last), len(data))

    def read(self, last: list[int], stop: int) -> list[int]:
        """The encoding of the first `stop` bytes."""
        out = []
        while stop:
            out.append(last[stop - 1])
            stop -= len(self.tokens[out[-1]])
        return out[::-1]

    def replace(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """`data` with bytes `start` to `stop` replaced, and its table.

        Once as many last tokens as the longest token has bytes agree with the old table
        behind the edit, the rest of the old table holds again.
        """
        edited = data[:start] + new + data[stop:]
        table, shift, agreed = last[:start], len(data) - len(edited), 0
        for end in range(start + 1, len(edited) + 1):
            self.extend(edited, table, end)
            behind = end > start + len(new)
            agreed = agreed + 1 if behind and table[-1] == last[end - 1 + shift] else 0
            if agreed > self.longest:
                return edited, table + last[end + shift :]
        return edited, table

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        parts = [token[i : i + 1] for i in range(len(token))]
        if len(parts) == 1:
            return -1, -1
        while len(parts) > 2:
            merges = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(merges)
            if lowest == _NEVER:
                return None
            k = merges.index(lowest)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def follows(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together are encoded as just these two."""
        if len(self._follows) > 2_000_000:
            self._follows.clear()
        holds = self._follows[left << 32 | right] = self._border_holds(left, right)
        return holds

    def _border_holds(self, left: int, right: int) -> bool:
        # Parts at the border, from the whole token down to a byte, each with the rank of
        # the merge that ends it. Of two merges of equal rank the left one comes first.
        at_right = list(self._edge(right, 0))
        for x, x_ends in self._edge(left, 1):
            for y, y_ends in at_right:
                merge = self.ranks.get(x + y)
                if merge is not None and merge < x_ends and merge <= y_ends:
                    return False
        return True

    def _edge(self, token: int, side: int) -> Iterator[tuple[bytes, int]]:
        ends = _NEVER
        while token >= 0:
            yield self.tokens[token], ends
            token, ends = self.halves[token][side], token


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: base64 and a number in each line."""
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as file:
        pairs = map(bytes.split, file.read().splitlines())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=2)
def text_encoder(path: str) -> tuple[PrefixEncoder, ChunkEncoder]:
    """An encoder of byte strings and one of whole texts, kept by each worker."""
    encoder = PrefixEncoder(read_ranks(path))
    split = regex.compile(SPLIT_PATTERN).findall
    pieces: dict[str, list[int]] = {}

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        split_texts = [split(text) for text in texts]
        fresh = {piece.encode("utf-8", "replace"): piece for piece in set().union(*split_texts) if piece not in pieces}
        ids = {fresh[data]: ids for data, ids in encoder.encode_all(fresh)}
        if len(pieces) + len(ids) < 100_000:
            pieces.update(ids)
        out = []
        for parts in split_texts:
            both: list[int] = []
            for piece in parts:
                both += ids[piece] if piece in ids else pieces[piece]
            out.append(np.array(both, np.uint32))
        return out

    return encoder, ChunkEncoder(ids_of)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """`docs` with a column `ids`: the tokens of `text` as little-endian uint32 bytes.

    A missing text counts as empty and has no ids. Other columns stay as they are, but an
    `ids` column that `docs` has already is replaced. Strings that look like special tokens
    are ordinary text.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encode = text_encoder(ranks_path)
        for batch in batches:
            for part in _slices(batch):
                ids = encode(part.column("text").to_pylist())
                yield part.append_column("ids", pa.array([i.tobytes() for i in ids], pa.binary()))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("ids", BinaryType())]))


def _slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """`encoded` with a column `decoded`, the bytes that its `ids` stand for."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(ranks_path).__getitem__
        for batch in batches:
            for part in _slices(batch):
                texts = [b"".join(map(token, np.frombuffer(i or b"", "<u4").tolist())) for i in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.binary()))

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the decoded bytes."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, path).drop("text"), path)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
