"""Personal data by patterns and a semi-Markov conditional random field.

Plain patterns find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms, and what they find stays. Where digits or address signs are left over,
a conditional random field looks at whole candidate spans: their digits, groups,
separators, check digit and surroundings. A dynamic program over spans of bounded length
chooses boundaries and kinds together. It adds what patterns miss, such as two card
numbers in a row, phone numbers without a country code and disguised addresses.

The field is trained on examples made from templates, the same ones in every run.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int, int]  # place in KINDS, start, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def find_patterns(text: str) -> list[Span]:
    """Spans of the plain patterns, leftmost first and without overlaps within a kind."""
    found: list[Span] = []
    done = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(len, _NUMBER.findall(m[0]))) <= 15:
            found.append((3, m.start(), m.end()))
    return found


#: Tokens of a candidate span at most.
MAX_TOKENS = 24

_SEED = re.compile(r"[0-9]+|@|[(\[]at[)\]]")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+|[^0-9A-Za-z]")
_ADDRESS_SIGN = re.compile(r"\s?(?:@|[(\[]at[)\]])\s?")
_DOT = re.compile(r"\s?[(\[](?:dot|\.)[)\]]\s?")
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: IP addresses with disguised dots, which can have few digits.
_OCTETS = re.compile(rf"(?<![0-9]){_OCTET}(?:(?:\.|{_DOT.pattern}){_OCTET}){{3}}(?![0-9])")
#: Characters between two seeds of one stretch, and around a stretch, at most.
_GAP, _REACH = 12, 40


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The stretches that spans cover, in order and without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _within(covered: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """Those of some ordered stretches that reach into another one."""
    low = bisect_right(covered, start, key=lambda c: c[1])
    return covered[low : bisect_left(covered, end, key=lambda c: c[0])]


def regions(text: str, covered: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches around digits and address signs that lie outside all covered ones."""
    seeds = [m.span() for m in _SEED.finditer(text)]
    seeds = [s for s in seeds if not _within(covered, *s)] if covered else seeds
    first = last = 0
    for start, end in [*seeds, (len(text) + _GAP + 1, 0)]:
        if last and (start - last > _GAP or _within(covered, last, start)):
            if (
                sum(map(len, _NUMBER.findall(text, first, last))) >= 7
                or _ADDRESS_SIGN.search(text, first, last)
                or _OCTETS.search(text, first, last)
            ):
                yield max(0, first - _REACH), min(len(text), last + _REACH)
            last = 0
        first, last = first if last else start, end


def candidates(text: str, start: int, end: int, covered: list[tuple[int, int]]) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """The borders of a stretch's tokens, and its candidate spans, each as the numbers of
    its first and last border and its features."""
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, end)]
    borders = [a for a, _ in tokens] + [end]
    digits = np.cumsum([0] + [b - a if text[a].isdigit() else 0 for a, b in tokens]).tolist()
    blocked = [bool(_within(covered, a, b)) for a, b in tokens]
    signs = np.cumsum([0] + [text[a] == "@" or text[a:b] == "at" for a, b in tokens]).tolist()
    octets = {m.span() for m in _OCTETS.finditer(text, start, end)}
    found = []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            if blocked[j] or text[tokens[j][0]] == "\n":
                break
            number = 7 <= digits[j + 1] - digits[i] <= 20 or (a, tokens[j][1]) in octets
            if text[tokens[j][1] - 1].isalnum() and (number or signs[j + 1] > signs[i]):
                found.append((i, j + 1, features(text, a, tokens[j][1])))
    return borders, found


_SLOTS = 4096


@lru_cache(maxsize=None)
def _slot(feature: tuple) -> int:
    return zlib.crc32(repr(feature).encode()) % _SLOTS


def features(text: str, start: int, end: int) -> list[int]:
    """Numbers of the features that hold for a span as a whole."""
    span = text[start:end]
    groups = _NUMBER.findall(span)
    digits = sum(map(len, groups))
    plain = _DOT.sub(".", span)
    address = _ADDRESS_SIGN.split(plain)
    named = len(address) == 2 and all(re.fullmatch(r"[A-Za-z0-9._%+-]+", p) for p in address)
    others = set(re.sub(r"[0-9]", "", span))
    before, after = text[start - 1 : start], text[end : end + 1]
    octets = plain.split(".")
    lengths = tuple(min(len(g), 9) for g in groups)
    holds = (
        ("any",),
        ("digits", min(digits, 20)),
        ("groups", min(len(groups), 6)),
        ("address", named and "." in address[-1], named),
        ("octets", len(octets) == 4 and all(o.isdigit() and len(o) <= 3 and int(o) <= 255 for o in octets)),
        ("check", 16 <= digits <= 19 and passes_luhn("".join(groups))),
        ("even", digits == 16 and (set(lengths) == {4} or len(groups) == 1)),
        ("opens", "+" if span[0] == "+" else "(" if span[0] == "(" else "00" if span[:2] == "00" else "0" if span[0] == "0" else ""),
        ("parts", lengths[-3:] in ((3, 3, 4), (3, 2, 2)), bool(lengths) and lengths[-1] >= 3),
        ("letters", any(c.isalpha() for c in others), bool(others - set(" -.()+/"))),
        ("mixed", len(others & set("-./")) > 1, " " in others),
        ("bracket", span.count("(") == span.count(")")),
        ("before", "w" if before.isalnum() else before if before and before in "+-./@_(#=\"$" else ""),
        ("after", "w" if after.isalnum() else after if after and after in "-/@_%=\"" else ""),
        ("follows digit", bool(re.search(r"[0-9][ .-]?$", text[max(0, start - 2) : start]))),
        ("precedes digit", bool(re.match(r"[ .-]?[0-9]", text[end : end + 2]))),
    )
    return [_slot(f) for f in holds]


class SpanField:
    """A semi-Markov conditional random field: a text is cut into single tokens, which
    score 0, and spans of a kind, which score the sum of their features' weights."""

    def __init__(self):
        self.weights = np.zeros((_SLOTS, len(KINDS)))

    def _scores(self, spans) -> np.ndarray:
        return np.array([self.weights[holds].sum(axis=0) for _, _, holds in spans])

    def gradient(self, borders: list[int], spans, truth: dict[tuple[int, int], int]) -> None:
        """One step up the likelihood of the true spans `{(first, last border): kind}`."""
        scores, n = self._scores(spans), len(borders)
        total = np.logaddexp.reduce(scores, axis=1)
        ends: list[list[int]] = [[] for _ in range(n)]
        starts: list[list[int]] = [[] for _ in range(n)]
        for k, (i, j, _) in enumerate(spans):
            ends[j].append(k)
            starts[i].append(k)
        ahead, back = np.zeros(n), np.zeros(n)
        for at in range(1, n):
            ahead[at] = np.logaddexp.reduce([ahead[at - 1], *(ahead[spans[k][0]] + total[k] for k in ends[at])])
        for at in range(n - 2, -1, -1):
            back[at] = np.logaddexp.reduce([back[at + 1], *(back[spans[k][1]] + total[k] for k in starts[at])])
        for k, (i, j, holds) in enumerate(spans):
            step = -np.exp(ahead[i] + back[j] - ahead[-1] + scores[k])
            kind = truth.get((i, j))
            if kind is not None:
                step[kind] += 1
            self.weights[holds] += 0.1 * step

    def best(self, borders: list[int], spans) -> list[tuple[int, int, int]]:
        """Kind, first and last border of the spans of the likeliest cut."""
        scores = self._scores(spans)
        best, kinds = scores.max(axis=1), scores.argmax(axis=1)
        ends: dict[int, list[int]] = {}
        for k, (_, j, _) in enumerate(spans):
            ends.setdefault(j, []).append(k)
        value, choice = [0.0], [None]
        for at in range(1, len(borders)):
            top, by = value[-1], None
            for k in ends.get(at, ()):
                if value[spans[k][0]] + best[k] > top:
                    top, by = value[spans[k][0]] + best[k], k
            value.append(top)
            choice.append(by)
        out, at = [], len(borders) - 1
        while at > 0:
            k = choice[at]
            if k is None:
                at -= 1
            else:
                out.append((int(kinds[k]), spans[k][0], spans[k][1]))
                at = spans[k][0]
        return out[::-1]


def _examples(count: int, seed: int = 5) -> Iterator[tuple[str, list[Span]]]:
    """Made-up lines with spans of each kind in unusual forms, and with numbers that are
    nobody's."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("aeionrstlmd") for _ in range(rng.randint(2, 8)))

    def card() -> str:
        head = rng.choice("3456") + number(14)
        return next(head + c for c in "0123456789" if passes_luhn(head + c))

    def email() -> str:
        at, dot = rng.choice([("@", "."), ("(at)", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" @ ", ".")])
        return word() + rng.choice([".", "_", "", number(2)]) + word() + at + word() + dot + rng.choice(["com", "org", "net"])

    def ip() -> str:
        return rng.choice([".", "[.]"]).join(str(rng.randint(0, 255)) for _ in range(4))

    def phone() -> str:
        a, b, c = rng.choice("23456789") + number(2), number(3), number(4)
        return rng.choice(
            [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"1-{a}-{b}-{c}", f"+1 ({a}) {b}-{c}", f"0049 {a} {b}{c}", f"0{a}/{b}{c}"]
        )

    def spaced() -> str:
        c = card()
        return rng.choice([c, c, ".".join((c[:4], c[4:8], c[8:12], c[12:])), " ".join((c[:4], c[4:8], c[8:12], c[12:]))])

    def other() -> str:
        return rng.choice(
            [
                f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
                f"{rng.randint(10, 28)}.{rng.randint(10, 12)}.{rng.randint(1900, 2030)}",
                f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{rng.randint(1900, 2030)}",
                number(rng.randint(7, 15)),
                number(rng.randint(7, 20)),
                f"{number(3)},{number(3)},{number(3)}",
                f"{number(3)} {number(3)} {number(3)}",
                f"{number(2)}.{number(7)}",
                f"{rng.randint(1900, 2030)}-{rng.randint(1900, 2030)}",
                f"{rng.randint(1900, 2030)} {rng.randint(1900, 2030)} {rng.randint(1900, 2030)}",
                "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([16, 32, 40]))),
                f'"{number(4)}{word()}{number(6)}"',
                f"@{word()}",
                f"{word()}-{number(8)}",
                f"{number(1)}.{number(2)}.{number(4)}",
                f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
            ]
        )

    makers = (email, ip, spaced, phone)
    for _ in range(count):
        text, spans = word() + rng.choice([" ", ". ", ": "]), []
        for _ in range(rng.randint(1, 2)):
            kind = rng.randrange(7)
            made = makers[kind]() if kind < 4 else other()
            if kind < 4:
                spans.append((kind, len(text), len(text) + len(made)))
            text += made + rng.choice([" ", " ", ", ", ". " + word() + " ", " " + word() + " "])
        yield text + word(), spans


@lru_cache(maxsize=1)
def trained_field(examples: int = 1500, rounds: int = 4) -> SpanField:
    field, cases = SpanField(), []
    for text, truth in _examples(examples):
        borders, spans = candidates(text, 0, len(text), [])
        place = {b: k for k, b in enumerate(borders)}
        if spans:
            cases.append((borders, spans, {(place[a], place[b]): kind for kind, a, b in truth}))
    for _ in range(rounds):
        for case in cases:
            field.gradient(*case)
    return field


def find_personal_data(text: str | None, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns and those that the field adds, each by kind and start."""
    text = text or ""
    base = sorted(find_patterns(text))
    covered, added = _merged(base), []
    for start, end in regions(text, covered):
        if added and added[-1][2] > start:
            start = added[-1][2]
        borders, spans = candidates(text, start, end, _within(covered, start, end))
        if spans:
            added += [(kind, borders[i], borders[j]) for kind, i, j in field.best(borders, spans)]
    return base, sorted(added)


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as `<email>`; of spans that
    overlap the first one names all."""
    out, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with `base_spans`, `spans` and `redacted`, from `text`.

    Spans are written as `kind:start:end` in code points, joined by commas, by kind and
    start; `base_spans` are those of the patterns alone. A missing text has no spans and
    stays missing. Columns of the new names are replaced.
    """
    docs = docs.drop("base_spans", "spans", "redacted")
    field = trained_field()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: tuple[list, list, list] = ([], [], [])
            for value in batch.column("text"):
                text = value.as_py()
                base, added = find_personal_data(text, field)
                columns[0].append(write_spans(base))
                columns[1].append(write_spans(base + added))
                columns[2].append(redact(text, base + added) if text else text)
            for name, values in zip(("base_spans", "spans", "redacted"), columns):
                batch = batch.append_column(name, pa.array(values, pa.string()))
            yield batch

    new = [StructField(name, StringType()) for name in ("base_spans", "spans", "redacted")]
    return docs.mapInArrow(run, StructType([*docs.schema, *new]))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the numbers of pattern finds by kind and all spans of personal data."""
    marked = mark_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return marked.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
