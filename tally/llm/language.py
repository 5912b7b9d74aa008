"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one table of bit masks, with one bit per language in each slot. The
masks of an n-gram's slots, combined with AND, name all languages that have the n-gram at
once. A text's n-grams are counted per language, the share that a filter would let pass
by chance is taken off, and the largest remaining share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tally.session import stored
from tally.sources.tables import read_table

UNDETERMINED = "und"

#: Labelled documents that a language is learned from, at most.
TRAINING_DOCUMENTS = 400

_N = 4

#: Slots of the filters for each n-gram of the language with most of them, at least, and the
#: least number of slots, in bits.
_ROOM, _LEAST_BITS = 8, 19
_SALTS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter by code point; a space for everything else."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else 32 for k in range(0x110000)], np.uint32)


#: First and last code points of scripts with so many characters that runs of four seldom
#: repeat: kana with Chinese characters, Yi, Hangul syllables, Tangut and rarer characters.
_LARGE_SCRIPTS = ((0x3040, 0x30FF), (0x3400, 0xA4CF), (0xAC00, 0xD7A3), (0xF900, 0xFAFF), (0x17000, 0x18DFF), (0x1B000, 0x1B2FF), (0x20000, 0x3FFFF))


def ngrams(text: str) -> np.ndarray:
    """A number for every run of four letters or gaps of a text.

    Other characters are gaps, runs of gaps are one, and a text begins and ends with a
    gap. A text without letters has none. Characters of large scripts count alone and with
    the next one, in place of the runs of four that they are in.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]
    gap = codes == 32
    if gap.all():
        return np.empty(0, np.uint64)
    codes = codes[~(gap & np.concatenate(([True], gap[:-1])))]
    codes = np.concatenate(([32], codes, [32, 32])).astype(np.uint64)
    out = codes[: len(codes) - _N + 1].copy()
    for k in range(1, _N):
        out = out << np.uint64(16) ^ codes[k : len(codes) - _N + 1 + k]
    if codes.max() < _LARGE_SCRIPTS[0][0]:
        return out
    large = np.logical_or.reduce([(codes >= low) & (codes <= high) for low, high in _LARGE_SCRIPTS])
    small = ~np.logical_or.reduce([large[k : len(codes) - _N + 1 + k] for k in range(_N)])
    at = np.flatnonzero(large)
    return np.concatenate((out[small], codes[at], codes[at] << np.uint64(24) ^ codes[at + 1]))


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * salt) >> np.uint64(64 - bits) for salt in _SALTS]


@dataclass
class LanguageFilters:
    """Bit `k` of a slot's mask belongs to language `k`; there are `2 ** bits` slots."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray
    bits: int

    @classmethod
    def learn(cls, texts: dict[str, list[str]]) -> LanguageFilters:
        """Filters of every n-gram that a language's texts hold."""
        languages = sorted(texts)
        found = [np.unique(np.concatenate([np.empty(0, np.uint64), *map(ngrams, texts[name])])) for name in languages]
        bits = max(_LEAST_BITS, (_ROOM * max(map(len, found), default=0)).bit_length())
        members = np.zeros((len(languages), 1 << bits), bool)
        for own, grams in zip(members, found):
            for slots in _slots(grams, bits):
                own[slots] = True
        chance = members.mean(axis=1) ** len(_SALTS)
        return cls(languages, np.packbits(members, axis=0, bitorder="little").T.copy(), chance, bits)

    def classify(self, text: str | None) -> tuple[str, float]:
        """A language and the share of the text's n-grams that it has."""
        grams = ngrams(text or "")
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        first, second = _slots(grams, self.bits)
        common = self.masks[first] & self.masks[second]
        counts = np.unpackbits(common, axis=1, bitorder="little", count=len(self.languages)).sum(axis=0, dtype=np.int64)
        shares = np.clip((counts / len(grams) - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageFilters:
    """Filters from `labelled (doc_id, text, lang)`, from about `documents` texts of each
    language at most, chosen by a hash of their ids; rows without a text or language are
    left out."""
    labelled = labelled.where("lang is not null and text is not null")
    # Stored, so that Spark knows how small it is and sends it to the texts, not them to it.
    sizes = stored(labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows_in_lang")))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.join(sizes, "lang").where(chance * F.col("rows_in_lang") < documents)
    texts: dict[str, list[str]] = {}
    for lang, text in chosen.select("lang", "text").toLocalIterator():
        texts.setdefault(lang, []).append(text)
    return LanguageFilters.learn(texts)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """`docs` with `lang_pred` and `score`, from `text` alone; columns of these names are
    replaced. A text that is missing or has no letter is `und` with score 0. Repeated rows get
    equal results, long texts are read whole, and an empty table gives an empty one."""
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [filters.classify(text.as_py()) for text in batch.column("text")]
            yield batch.append_column("lang_pred", pa.array([f[0] for f in found], pa.string())).append_column(
                "score", pa.array([f[1] for f in found], pa.float64())
            )

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema, *fields]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its predicted language; a third of the documents is held out."""
    docs = read_table(spark, folder, "documents")
    filters = learn_languages(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
