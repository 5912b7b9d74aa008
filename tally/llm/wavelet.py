"""Token files as wavelet matrices.

Each shard file holds the ids of consecutive documents as bit planes, one per bit of the
largest id, in which every plane keeps its zeros before its ones. With a count of ones
every 512 bits the file answers, without being unpacked: which token stands at a place,
how often a token occurs before a place, and where its k-th occurrence is. It takes about
1.06 bits per bit of the largest id and token, half of plain 32-bit ids for a vocabulary
of 50,000.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.pieces import text_encoder
from tally.session import scratch_folder
from tally.sources.tables import read_table

MAGIC = b"WMTOKEN1"
_BLOCK = 64  # bytes of a plane between two counts

#: Tokens of one shard file, unless a single document has more.
SHARD_TOKENS = 2_000_000

#: Shard files that one task reads, on average.
SHARDS_PER_TASK = 4


class WaveletMatrix:
    """A sequence of ids as bit planes, from the highest bit to the lowest."""

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, counts: np.ndarray):
        self.length, self.zeros, self.planes, self.counts = length, zeros, planes, counts

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        width = -(-len(ids) // (8 * _BLOCK)) * _BLOCK
        planes = np.zeros((bits, width), np.uint8)
        zeros = np.zeros(bits, np.int64)
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits):
            ones = (ids >> (bits - 1 - level)) & 1 != 0
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            low = ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate((low, ids[ones]))
        blocks = np.bitwise_count(planes).reshape(bits, -1, _BLOCK).sum(axis=2, dtype=np.uint32)
        counts = np.zeros((bits, blocks.shape[1] + 1), np.uint32)
        np.cumsum(blocks, axis=1, out=counts[:, 1:])
        return cls(len(ids), zeros, planes, counts)

    def _ones(self, level: int, place: int) -> int:
        """Ones of a plane before a place."""
        byte, bit = divmod(place, 8)
        block = byte // _BLOCK
        plane = self.planes[level]
        count = int(self.counts[level, block]) + int(np.bitwise_count(plane[block * _BLOCK : byte]).sum())
        return count + (int(plane[byte]) >> (8 - bit)).bit_count() if bit else count

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level, place >> 3]) >> (7 - (place & 7)) & 1
            ones = self._ones(level, place)
            place = int(self.zeros[level]) + ones if bit else place - ones
            value = value << 1 | bit
        return value

    def _descend(self, token: int, place: int) -> tuple[int, int]:
        """Where the last plane would put ids like `token` that stand before `place`."""
        start = 0
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            a, b = self._ones(level, start), self._ones(level, place)
            zeros = int(self.zeros[level])
            start, place = (zeros + a, zeros + b) if bit else (start - a, place - b)
        return start, place

    def rank(self, token: int, place: int) -> int:
        """How often a token occurs before a place."""
        if token >> len(self.planes):
            return 0
        start, stop = self._descend(token, min(place, self.length))
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The place of the k-th occurrence of a token, from 0."""
        if not 0 <= k < self.rank(token, self.length):
            raise IndexError(k)
        place = self._descend(token, 0)[0] + k
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            place = self._find(level, bit, place - int(self.zeros[level]) if bit else place)
        return place

    def _find(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th bit of this kind in a plane."""
        counts = self.counts[level].astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * 8 * _BLOCK - counts
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level, block * _BLOCK : (block + 1) * _BLOCK])
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def ids(self) -> np.ndarray:
        """All ids in order."""
        bits = len(self.planes)
        out = np.zeros(self.length, np.uint16 if bits <= 16 else np.uint32)
        for level in reversed(range(bits)):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            above = np.empty_like(out)
            zeros = int(self.zeros[level])
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << (bits - 1 - level))
            out = above
        return out.astype(np.uint32)


def pack_shard(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """A shard file: the numbers of documents, tokens and planes; the documents' ids, with
    a flag where one is missing, and ends; then for each plane its zeros, counts and bits."""
    matrix = WaveletMatrix.build(np.concatenate(ids), bits)
    return b"".join(
        [
            MAGIC,
            struct.pack("<3q", len(ids), matrix.length, bits),
            np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
            np.array([d is None for d in doc_ids], "<i8").tobytes(),
            np.cumsum([len(i) for i in ids]).astype("<i8").tobytes(),
            matrix.zeros.astype("<i8").tobytes(),
            matrix.counts.astype("<u4").tobytes(),
            matrix.planes.tobytes(),
        ]
    )


def open_shard(data) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The documents' ids, their ends and the tokens of a shard file, read in place."""
    if bytes(data[:8]) != MAGIC:
        raise ValueError("not a token shard")
    docs, length, bits = struct.unpack_from("<3q", data, 8)
    at = 32

    def take(kind: str, *shape: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, int(np.prod(shape)), at).reshape(shape)
        at += values.nbytes
        return values

    doc_ids, missing, ends, zeros = take("<i8", docs), take("<i8", docs), take("<i8", docs), take("<i8", bits)
    blocks = -(-length // (8 * _BLOCK))
    counts = take("<u4", bits, blocks + 1)
    planes = take("u1", bits, blocks * _BLOCK)
    names = [None if gone else doc for doc, gone in zip(doc_ids.tolist(), missing.tolist())]
    return names, ends, WaveletMatrix(length, zeros, planes, counts)


def write_shards(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encodes `docs (doc_id, text)` into shard files under `folder`, in order of `doc_id`.

    Returns the shards in order: `(part, piece, path, n_tokens, start)`, `start` counting
    the tokens of all shards before. The list is kept under `folder` as `shards`. Every
    document ends with `end_id`; a missing or empty text is that id alone. Missing ids
    come first; rows that repeat an id stay separate, in the order of their texts. Other columns
    are left out. A document with more tokens than `shard_tokens` has a file of its own.

    A task that runs twice writes files of different names, and only those of the attempt
    that Spark commits are listed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        bits, end = (encode.size - 1).bit_length(), np.uint32(end_id).tobytes()
        fs, root = pafs.FileSystem.from_uri(folder)
        task, piece, waiting, doc_ids, ids = TaskContext.get(), 0, 0, [], []
        fs.create_dir(f"{root}/tokens", recursive=True)

        def flush() -> pa.RecordBatch:
            name = f"tokens/{task.partitionId():06d}-{piece:04d}-{task.taskAttemptId()}.wm"
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(pack_shard(doc_ids, ids, bits))
            row = [task.partitionId(), piece, name, waiting]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["part", "piece", "name", "n_tokens"])

        for batch in batches:
            for first in range(0, batch.num_rows, 1500):
                rows = batch.slice(first, 1500)
                for doc, found in zip(rows.column("doc_id").to_pylist(), encode(rows.column("text").to_pylist())):
                    found = np.frombuffer(found + end, "<u4")
                    if ids and waiting + len(found) > shard_tokens:
                        yield flush()
                        piece, waiting, doc_ids, ids = piece + 1, 0, [], []
                    doc_ids.append(doc)
                    ids.append(found)
                    waiting += len(found)
        if ids:
            yield flush()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, "part long, piece long, name string, n_tokens long")
        .write.parquet(f"{folder}/shards")
    )
    before = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{folder}/shards").select(
        "part",
        "piece",
        F.concat(F.lit(f"{folder}/"), "name").alias("path"),
        "n_tokens",
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
    )


def read_shards(shards: DataFrame) -> DataFrame:
    """`(doc_id, start, n_tokens, ids)` of every document in the files that `shards` lists;
    `ids` are little-endian uint32 bytes and `start` counts the tokens before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as file:
                    doc_ids, ends, matrix = open_shard(file.read_buffer())
                begins = np.concatenate(([0], ends[:-1]))
                ids = matrix.ids()
                for k in range(0, len(ends), 500):
                    spans = list(zip(begins[k : k + 500].tolist(), ends[k : k + 500].tolist()))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids[k : k + 500], pa.int64()),
                            pa.array([start + a for a, _ in spans], pa.int64()),
                            pa.array([b - a for a, b in spans], pa.int64()),
                            pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids"],
                    )

    tasks = -(-shards.count() // SHARDS_PER_TASK)
    spread = shards.select("path", "start").repartition(max(1, tasks), "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes the documents' tokens as shard files and reads them back: per document its
    place among all tokens, its number of tokens and a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = scratch_folder(spark, f"token-shards-{uuid.uuid4().hex}")
    shards = write_shards(read_table(spark, folder, "documents"), out, path, end_id)
    return read_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
