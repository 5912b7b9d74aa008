"""Fast encoding of whole texts with a `tokenizers` file.

Byte-level vocabularies split a text by a pattern before they merge bytes, and a split
always falls before a single space that has a word on its right. So the ids of a text are
those of its space-separated chunks, and those of a chunk are those of its pieces. The
library's model merges the bytes of every different chunk once; a worker remembers the
chunks up to a fixed number.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import pyarrow.fs as pafs
import regex

#: The split of byte-level vocabularies: endings after an apostrophe, letters, digits and
#: other marks, each with a space before, and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space next to a space, where splits depend on the whole run.
_RUN = re.compile(r"\s (?:\s|\Z)")

#: Below this character every version of Unicode agrees on what a letter is.
_SETTLED = "ɐ"


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Chunks(dict):
    """Ids of chunks, each with a space before it, worked out when first asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode
        #: Chunks that are new since this list was last cleared.
        self.added: list[str] = []

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = self._encode(" " + chunk)
        self.added.append(chunk)
        return ids


class TextEncoder:
    """Token ids of whole texts, as little-endian uint32 bytes.

    At most `capacity` chunks are remembered, which bounds a worker's memory; others are
    encoded again whenever a batch holds them. Files that are not byte-level are left to
    the library altogether.
    """

    def __init__(self, tokenizer, capacity: int = 600_000):
        self.size = tokenizer.get_vocab_size()
        self._tokenizer, self._merge = tokenizer, tokenizer.model.tokenize
        settings = json.loads(tokenizer.to_str())
        splits = settings["pre_tokenizer"] or {}
        byte_level = splits.get("type") == "ByteLevel" and splits["use_regex"] and not splits["add_prefix_space"]
        #: Whether the ids stand for exactly the text's bytes.
        self.exact = byte_level and settings["normalizer"] is None
        self._characters = byte_characters()
        self._known = _Chunks(self._ids)
        self._capacity = capacity
        #: Marks and endings are few and follow many words.
        self._unspaced = lru_cache(maxsize=50_000)(self._merged)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """One byte string per text; a missing text counts as empty."""
        texts = [text or "" for text in texts]
        if not self.exact:
            return self._whole(texts)
        known, out = self._known, []
        for text in texts:
            if _RUN.search(text):
                out.append(self._ids(text))
                continue
            first, space, others = text.partition(" ")
            ids = self._ids(first)
            out.append(ids + b"".join(map(known.__getitem__, others.split(" "))) if space else ids)
        if len(known) > self._capacity:
            for chunk in known.added:
                del known[chunk]
        known.added.clear()
        return out

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def _ids(self, text: str) -> bytes:
        if not text.isascii() and max(text) >= _SETTLED:
            return self._whole([text])[0]
        if text[:1] == " " and text[1:].isalpha():
            return self._merged(text)
        known, out = self._known, []
        for piece in self._split(text):
            ids = known.get(piece[1:]) if piece[0] == " " else self._unspaced(piece)
            out.append(self._merged(piece) if ids is None else ids)
        return b"".join(out)

    def _merged(self, piece: str) -> bytes:
        written = piece.encode().decode("latin-1").translate(self._characters)
        return array("I", [token.id for token in self._merge(written)]).tobytes()


def open_tokenizer(path: str):
    """The `tokenizers` object of a JSON file at any path that Arrow can open. Strings of
    special tokens are ordinary text for it."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    fs, inner = pafs.FileSystem.from_uri(path)
    with fs.open_input_stream(inner) as file:
        tokenizer = Tokenizer.from_str(file.read().decode())
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each worker."""
    return TextEncoder(open_tokenizer(path))
