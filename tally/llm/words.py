"""Words and word shingles as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; only A-Z are lower-cased. Working on UTF-8 bytes gives exactly that,
because `bytes.split` and `bytes.lower` know ASCII alone.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: One word, as a pattern for Spark's regular expression functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_FINISH = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Another well-mixed order of 64-bit values for every salt."""
    out = (values ^ np.uint64(salt * 0x632BE59BD9B4E019 % 2**64)) * _FINISH
    out ^= out >> _HALF
    return out * _STEP


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words.

    A text of fewer words is one shingle, its whole sequence; no words give an empty set.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = hash_words(words)
    last = len(hashes) - size + 1
    out = hashes[:last].copy()
    for k in range(1, size):
        out = (out * _STEP) ^ hashes[k : last + k]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]
