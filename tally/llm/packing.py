"""Packing documents into training sequences that all hold the same mix of sources.

Every source is a queue of tokens. Sequences are filled by deficit round-robin: each gives
every queue an allowance in proportion to its tokens, a queue sends whole tokens only, and
the fraction it is owed is carried to the next sequence. So every sequence has each source's
share of the corpus to within two tokens, all queues end together, and only the last sequence
is not full.

What a queue has sent before any sequence follows from the number of sequences alone, so the
deficits are carried from one partition to the next without waiting for it: a task that knows
how many tokens of its sources lie in earlier partitions cuts its own documents. Documents are
encoded once, and their ids are never shuffled unless partitions times sources outgrow a
broadcast.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.pieces import text_encoder
from tally.session import stored
from tally.sources.tables import read_table

#: Tokens of a full sequence.
SEQUENCE_TOKENS = 1024

#: Sequences that the schedule works out at once.
_BLOCK = 256


class Schedule:
    """Which tokens of every queue go into which sequence.

    `totals` are the queues' tokens. Each queue must have at least one token for every full
    sequence; `queue_totals` joins smaller sources into one queue.
    """

    def __init__(self, totals: list[int], size: int = SEQUENCE_TOKENS):
        self.totals, self.size, self.all = totals, size, sum(totals)
        self._block = lru_cache(maxsize=16)(self._fill)
        self._turns = lru_cache(maxsize=1024)(self._queue_turns)

    def _fill(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For a block of sequences: what each queue has sent before each, one row a
        sequence, and where the queue's part begins in it."""
        first = block * _BLOCK
        owed = [divmod(first * self.size * total, self.all) for total in self.totals]
        allowance = [divmod(self.size * total, self.all) for total in self.totals]
        (sent, deficit), (whole, part) = np.array(owed, np.int64).T, np.array(allowance, np.int64).T
        turn = np.arange(_BLOCK + 1)[:, None]
        deficit = deficit + turn * part
        sent = sent + turn * whole + deficit // self.all
        deficit = deficit % self.all
        # Places that whole tokens leave open go to the queues that are owed most.
        places = np.minimum((first + turn) * self.size, self.all) - sent.sum(axis=1, keepdims=True)
        order = np.argsort(np.argsort(-deficit, axis=1, kind="stable"), axis=1)
        sent = np.where((first + turn) * self.size >= self.all, self.totals, sent + (order < places))
        lengths = np.diff(sent, axis=0)
        return sent, np.cumsum(lengths, axis=1) - lengths

    def _queue_turns(self, block: int, queue: int) -> tuple[list[int], list[int]]:
        """One queue's columns of a block, as lists: their items are read one by one."""
        sent, begins = self._block(block)
        return sent[:, queue].tolist(), begins[:, queue].tolist()

    def _sent(self, queue: int, sequence: int) -> int:
        return self._turns(sequence // _BLOCK, queue)[0][sequence % _BLOCK]

    def cut(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int, int]]:
        """The pieces of `length` tokens from place `start` of a queue: their sequence, their
        offset there and their length."""
        sequence = start * self.all // (self.totals[queue] * self.size)
        while self._sent(queue, sequence) > start:
            sequence -= 1
        while length:
            sent, begins = self._turns(sequence // _BLOCK, queue)
            row = sequence % _BLOCK
            take = min(length, sent[row + 1] - start)
            if take > 0:
                yield sequence, begins[row] + start - sent[row], take
                start, length = start + take, length - take
            sequence += 1


def encode_sources(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """`(doc_id, source, ids, n_tokens, part, before)` of every row of `docs`: its ids as
    little-endian uint32 bytes, ending with `end_id`, the partition it was read in and the
    tokens of its source before it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, sent = text_encoder(tokenizer_path), np.uint32(end_id).tobytes(), defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                ids = [found + end for found in encode(rows.column("text").to_pylist())]
                lengths, before = [len(i) // 4 for i in ids], []
                for source, length in zip(rows.column("source").to_pylist(), lengths):
                    before.append(sent[source])
                    sent[source] += length
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        rows.column("source"),
                        pa.array(ids, pa.binary()),
                        pa.array(lengths, pa.int64()),
                        pa.array([part] * len(ids), pa.int64()),
                        pa.array(before, pa.int64()),
                    ],
                    names=["doc_id", "source", "ids", "n_tokens", "part", "before"],
                )

    texts = docs.select(*(F.col(name).cast(kind).alias(name) for name, kind in [("doc_id", "long"), ("source", "string"), ("text", "string")]))
    return texts.mapInArrow(run, "doc_id long, source string, ids binary, n_tokens long, part long, before long")


def queue_places(sizes: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`(source, queue, queue_start)`: each source's queue and the place where it begins.

    `sizes (source, tokens)` has one row per source. Sources with less than one token a
    sequence share a queue, one after the other, and the smallest of the others joins them
    if they have less than that together. So there are at most `size` queues.
    """
    everything = Window.partitionBy()
    few = F.col("tokens") * size < F.sum("tokens").over(everything)
    by_size = Window.orderBy(F.col("few").desc(), "tokens", F.col("source").asc_nulls_last())
    earlier = by_size.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("tokens").over(earlier), F.lit(0))
    joined = F.col("few") | ((F.col("before") > 0) & (F.col("before") * size < F.sum("tokens").over(everything)))
    return (
        sizes.withColumn("few", few)
        .withColumn("before", before)
        .withColumn("place", F.row_number().over(by_size))
        .select(
            "source",
            "tokens",
            F.when(joined, 0).otherwise(F.col("place")).alias("queue"),
            F.when(joined, F.col("before")).otherwise(0).alias("queue_start"),
        )
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS, together: int = 1
) -> DataFrame:
    """Packs `docs (doc_id, source, text)` into sequences of `size` tokens.

    Every `together` sequences hold each source's share. With 1, each sequence does, and with
    many sources documents are cut into short pieces; with the sequences of a training batch,
    pieces are as many times longer, and each batch has the mix.

    Returns one row per piece of a document: `doc_id`, `source`, `start` (the document's
    tokens before the piece), `length`, `doc_tokens`, `sequence_id`, `offset` (the piece's
    place in the sequence) and `ids` (little-endian uint32 bytes). Every token lies in one
    piece, and the pieces of a sequence follow each other without gaps.

    A missing or empty text is `end_id` alone; a missing source is a source of its own. Rows
    without an id and rows that repeat one are documents of their own. Other columns are left
    out. An empty table gives no pieces. A document longer than a sequence is spread over as
    many as its source's share of each asks for.
    """
    encoded = stored(encode_sources(docs, tokenizer_path, end_id))
    parts = stored(encoded.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens")))
    window = size * together
    places = stored(queue_places(parts.groupBy("source").agg(F.sum("tokens").alias("tokens")), window))
    totals = {row["queue"]: row["tokens"] for row in places.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    queues = {queue: number for number, queue in enumerate(sorted(totals))}
    schedule_of = [totals[queue] for queue in sorted(totals)]
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, so that Spark knows how small it is before it would shuffle any ids.
    starts = stored(
        parts.withColumn("earlier", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .join(places.select(F.col("source").alias("of"), "queue", "queue_start"), F.col("source").eqNullSafe(F.col("of")))
        .select("of", F.col("part").alias("in"), "queue", (F.col("queue_start") + F.col("earlier")).alias("place"))
    )
    placed = encoded.join(starts, (F.col("part") == F.col("in")) & F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "ids", "queue", (F.col("place") + F.col("before")).alias("place")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schedule = Schedule(schedule_of, window)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                whose, cuts, pieces = [], [], []
                columns = (rows.column(name).to_pylist() for name in ["queue", "place", "ids"])
                for row, (queue, place, ids) in enumerate(zip(*columns)):
                    start, total = 0, len(ids) // 4
                    for number, offset, left in schedule.cut(queues[queue], place, total):
                        while left:
                            sequence, at = divmod(number * window + offset, size)
                            length = min(left, size - at)
                            whose.append(row)
                            cuts.append((start, length, total, sequence, at))
                            pieces.append(ids[4 * start : 4 * (start + length)])
                            start, offset, left = start + length, offset + length, left - length
                named = rows.select(["doc_id", "source"]).take(pa.array(whose, pa.int64()))
                numbers = np.array(cuts, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [*named.columns, *map(pa.array, numbers), pa.array(pieces, pa.binary())],
                    names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    return placed.mapInArrow(
        run,
        "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def document_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """All documents packed into sequences: per piece its place in the document and in its
    sequence, and a checksum of its ids."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), path, end_id).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
