"""Encoding texts by way of their space-separated chunks.

Byte-level vocabularies split a text before they merge bytes, and a split always falls
before a single space that has a word on its right. The tokens of a text are therefore
those of its chunks, each with the space before it, and common chunks need encoding once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

#: A space after and before white space, where splits depend on the whole run.
_RUN = re.compile(r"\s (?:\s|\Z)")


class ChunkEncoder:
    """Token ids of whole texts from an encoder of short strings.

    `encode` turns a list of strings into one array of ids each. Chunks are remembered up
    to `capacity`, which bounds a worker's memory; later ones are encoded per batch.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], capacity: int = 200_000):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}
        self._marks = dict(zip(".,", self._bytes(list(".,"))))

    def _bytes(self, texts: list[str]) -> list[bytes]:
        return [ids.astype("<u4").tobytes() for ids in self._encode(texts)]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """One uint32 array per text; a missing text counts as empty."""
        chunks, whole = [], {}
        for k, text in enumerate(texts):
            text = text or ""
            if _RUN.search(text):
                whole[k] = text
                text = ""
            chunks.append(text.split(" "))
        known = self._known
        fresh = self._learn({c for own in chunks for c in own[1:] if c not in known})
        heads = self._bytes([c[0] for c in chunks])
        out = [np.frombuffer(head + b"".join(map(known.__getitem__, c[1:])), "<u4") for head, c in zip(heads, chunks)]
        for k, ids in zip(whole, self._encode(list(whole.values()))):
            out[k] = ids.astype("<u4")
        if len(known) > self._capacity:
            for chunk in fresh:
                del known[chunk]
        return out

    def _learn(self, chunks: set[str]) -> list[str]:
        """Adds chunks to the known ones and returns what was added. A full stop or comma
        behind a letter is a token of its own, so such a chunk is its word and the mark."""
        known, marks = self._known, self._marks
        marked = [c for c in chunks if c[-1:] in marks and c[-2:-1].isalpha()]
        words = [c for c in chunks.difference(marked).union(c[:-1] for c in marked) if c not in known]
        known.update(zip(words, self._bytes([" " + c for c in words])))
        known.update((c, known[c[:-1]] + marks[c[-1]]) for c in marked)
        return words + marked
