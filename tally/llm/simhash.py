"""SimHash fingerprints, and all fingerprints within a Hamming radius.

Every pair of neighbouring words votes on each of 64 bits with its hash; a bit is set if
the votes for it outweigh those against. Texts that share most pairs differ in few bits.

To search within a radius r, the bits are cut into more than r blocks. Fingerprints that
differ in at most r bits agree in all but r blocks at least, so one table for every choice
of that many blocks, keyed by them, holds every near pair in at least one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tally.llm.words import hash_words, mix, split_words

BITS = 64


def fingerprint(text: str | None) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words.

    A pair that occurs n times has the weight 1 + log2(n), in sixteenths, so that sums are
    exact and equal texts have equal fingerprints everywhere. A text of one word is that
    word.
    """
    terms = hash_words(split_words(text))
    if not len(terms):
        return 0
    if len(terms) > 1:
        terms = terms[:-1] * np.uint64(3) ^ mix(terms[1:], 7)
    terms = np.sort(mix(terms))
    first = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1])))
    weights = np.round(16 * (1 + np.log2(np.diff(np.append(first, len(terms))))))
    bits = np.unpackbits(terms[first].view(np.uint8)).reshape(-1, BITS)
    votes = 2 * (weights @ bits) - weights.sum()
    return int(np.packbits(votes > 0).view(np.int64)[0])


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`docs` with a fingerprint column for each text column: `{text column: new column}`.

    New columns replace those of the same name.
    """
    docs = docs.drop(*columns.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, name in columns.items():
                prints = [fingerprint(t.as_py()) for t in batch.column(text)]
                batch = batch.append_column(name, pa.array(prints, pa.int64()))
            yield batch

    return docs.mapInArrow(run, StructType([*docs.schema, *(StructField(n, LongType()) for n in columns.values())]))


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(float(BITS))


def block_masks(radius: int, blocks: int) -> list[int]:
    """The bits of every choice of `blocks - radius` blocks, as signed 64-bit numbers."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in map(sum, combinations(parts, blocks - radius))]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """`(query, found)`: for each fingerprint in column `fingerprint` of `queries` all
    different ones of `prints` that differ in at most `radius` bits, itself included if
    there.

    Repeated fingerprints count once, so that groups of copies stay small; missing ones
    take no part. A pair comes from the first of the tables in which it meets.
    """
    masks = block_masks(radius, blocks)
    tables = F.array(*map(F.lit, masks))

    def keyed(frame: DataFrame, name: str) -> DataFrame:
        frame = frame.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return frame.select(name, F.posexplode(tables).alias("table", "mask")).select(
            name, "table", F.col(name).bitwiseAND(F.col("mask")).alias("key")
        )

    apart = F.col("query").bitwiseXOR(F.col("found"))
    meets = F.transform(tables, lambda mask: apart.bitwiseAND(mask) == 0)
    left, right = keyed(queries, "query"), keyed(prints, "found")
    return (
        left.join(right, ["table", "key"])
        .where((F.bit_count(apart) <= radius) & (F.array_position(meets, F.lit(True)) == F.col("table") + 1))
        .select("query", "found")
    )
