"""Chat formatting in budgeted windows.

A conversation becomes one or more training texts. Running sums of the turns' tokens say
how many whole turns fit a budget; the next window repeats the system turn and as much of
the latest history as its own budget allows. Only assistant turns are targets, and a
repeated turn is not a target again. Turns are read in order from sorted partitions, so a
conversation of any length needs the memory of one window.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.prefix_bpe import text_encoder

#: What stands before and after a turn of each role; other roles are named in their mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_OTHER = ("[ROLE:", "]", "[/ROLE]")

#: Control strings, with any backslashes that escape them.
_CONTROL = r"([\[<])(\\*)(?=/?s>|</?SYS>>|/?INST\]|ROLE:|/ROLE\])"
_ESCAPE = re.compile(_CONTROL)
_UNESCAPE = re.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))
_TURN = re.compile(r"(<<SYS>>|\[INST\]|<s>|\[ROLE:((?:[^\]\\]|\\.)*)\])(.*?)(<</SYS>>|\[/INST\]|</s>|\[/ROLE\])", re.DOTALL)
_ROLES = {start: role for role, (start, _) in MARKS.items()}

TOKEN_BUDGET = 1024
HISTORY_BUDGET = 256

WINDOW_SCHEMA = (
    "conv_id long, window int, text string, repeated int, n_tokens long, loss array<struct<start:int,stop:int>>"
)


def escape(text: str) -> str:
    """A text in which no control string is left: one more backslash goes into each."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where its text starts and stops in it."""
    if role in MARKS:
        before, after = MARKS[role]
    else:
        before, after = _OTHER[0] + re.sub(r"([\]\\])", r"\\\1", role) + _OTHER[1], _OTHER[2]
    body = escape(text)
    return before + body + after, len(before), len(before) + len(body)


def parse_turns(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Role, text and place of each turn in a formatted text."""
    for m in _TURN.finditer(text):
        role = _ROLES.get(m[1])
        yield re.sub(r"\\(.)", r"\1", m[2]) if role is None else role, unescape(m[3]), m.start(3), m.end(3)


def windows(turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[dict]:
    """Windows of a conversation of `(role, text, tokens)`.

    A turn that exceeds the budget by itself stands whole in a window of its own.
    """
    system, held, sums, repeated, number = None, [], [0], 0, 0
    for k, turn in enumerate(turns):
        room = budget - (system[2] if system and number else 0)
        if len(held) > repeated and sums[-1] + turn[2] > room:
            yield _window(number, system if number else None, held, repeated)
            number += 1
            room = budget - (system[2] if system else 0)
            # The latest turns whose tokens fit both the history's budget and the room left.
            allowed = min(history, room - turn[2])
            first = bisect_left(sums, sums[-1] - allowed) if allowed > 0 else len(held)
            if system and number == 1:
                first = max(first, 1)
            held = held[first:]
            sums = [s - sums[first] for s in sums[first:]]
            repeated = len(held)
        if k == 0 and turn[0] == "system":
            system = turn
        held.append(turn)
        sums.append(sums[-1] + turn[2])
    if held:
        yield _window(number, system if number else None, held, repeated)


def _window(number: int, system, held: list, repeated: int) -> dict:
    turns = ([system] if system else []) + held
    repeated += len(turns) - len(held)
    parts, loss, at = [], [], 0
    for k, (role, text, _) in enumerate(turns):
        part, start, stop = format_turn(role, text)
        if role == "assistant" and k >= repeated:
            loss.append({"start": at + start, "stop": at + stop})
        parts.append(part)
        at += len(part)
    return {
        "window": number,
        "text": "".join(parts),
        "repeated": repeated,
        "n_tokens": sum(t[2] for t in turns),
        "loss": loss,
    }


def format_conversations(
    turns: DataFrame, ranks_path: str | None = None, budget: int = TOKEN_BUDGET, history: int = HISTORY_BUDGET
) -> DataFrame:
    """Windows `(conv_id, window, text, repeated, n_tokens, loss)` of all conversations in
    `turns (conv_id, turn, role, text)`.

    `repeated` counts the leading turns that an earlier window has already; `loss` lists
    the targets as code points from start to stop. Missing texts and roles count as
    empty; turns of one number are ordered by role and text; rows without a conversation
    form one of their own. Rows of the result lie in order within their partition.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encode = text_encoder(path)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for first in range(0, batch.num_rows, 500):
                    part = batch.slice(first, 500)
                    texts = [t or "" for t in part.column("text").to_pylist()]
                    sizes = [len(ids) for ids in encode(texts)]
                    yield from zip(part.column("conv_id").to_pylist(), part.column("role").to_pylist(), texts, sizes)

        found = []
        for conv, own in groupby(rows(), key=lambda row: row[0]):
            for window in windows(((role or "", text, size) for _, role, text, size in own), budget, history):
                found.append({"conv_id": conv, **window})
                if len(found) == 200:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("window", pa.int32()),
            ("text", pa.string()),
            ("repeated", pa.int32()),
            ("n_tokens", pa.int64()),
            ("loss", pa.list_(span)),
        ]
    )
    return (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, WINDOW_SCHEMA)
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when they are read back, one row for each.

    `formatted` must come in order, as `format_conversations` returns it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, own in groupby(rows, key=lambda row: row["conv_id"]):
            turns, targets = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = chars = n_windows = 0
            for window in own:
                n_windows += 1
                chars += len(window["text"])
                for k, (role, text, _, _) in enumerate(parse_turns(window["text"])):
                    if k >= window["repeated"]:
                        n_turns += 1
                        turns.update(f"{role}\n{text}\n".encode())
                for span in window["loss"]:
                    target = unescape(window["text"][span["start"] : span["stop"]])
                    loss_chars += len(target)
                    targets.update(target.encode())
            values = [conv, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), chars, n_windows]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_windows"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long, n_windows long",
    )
