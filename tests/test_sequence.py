"""Bucketed sequential helpers against a plain per-key computation on rows built here,
including copies, NULL values and keys spread over several buckets."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tally.functions import floor_hour
from tally.operators.sequence import max_of_strictly_earlier, next_value, previous_value, running_sum

T0 = dt.datetime(2026, 2, 8, 17, 0, 0)


def _rows(seed=3):
    rnd = random.Random(seed)
    rows = []
    for key in ("A", "B", "C"):
        times = sorted({T0 + dt.timedelta(minutes=rnd.randrange(0, 600)) for _ in range(40)})
        for t in times:
            value = rnd.choice([None, rnd.randrange(0, 50)])
            rows.append((key, t, value))
    rows.append(rows[5])  # an exact copy
    return rows


def test_previous_value_matches_plain_scan(spark):
    rows = sorted({(k, t, v) for k, t, v in _rows()}, key=lambda r: (r[0], r[1]))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = {(r.k, r.t, r.v, r.prev) for r in previous_value(df, ["k"], floor_hour("t"), "t", "v", "prev").collect()}
    want = set()
    for key in {r[0] for r in rows}:
        last = None
        for k, t, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            want.add((k, t, v, last))
            if v is not None:
                last = v
    assert got == want, list(got ^ want)[:6]


def test_next_value_matches_plain_scan(spark):
    rows = sorted({(k, t, v) for k, t, v in _rows()}, key=lambda r: (r[0], r[1]))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = {(r.k, r.t, r.nxt) for r in next_value(df, ["k"], floor_hour("t"), "t", "t", "nxt").collect()}
    want = set()
    for key in {r[0] for r in rows}:
        seq = sorted(r[1] for r in rows if r[0] == key)
        for i, t in enumerate(seq):
            want.add((key, t, seq[i + 1] if i + 1 < len(seq) else None))
    assert got == want


def test_max_of_strictly_earlier_matches_plain_scan(spark):
    rnd = random.Random(5)
    rows = [("A", T0 + dt.timedelta(minutes=rnd.randrange(0, 500)), rnd.randrange(0, 100)) for _ in range(80)]
    rows += rows[:3]  # copies share the fetch time
    df = spark.createDataFrame(rows, "k string, fetched timestamp_ntz, v int")
    got = sorted((r.fetched, r.v, r.m) for r in max_of_strictly_earlier(
        df, ["k"], floor_hour("fetched"), "fetched", "v", "m").collect())
    want = sorted((t, v, max([w for _, s, w in rows if s < t], default=None)) for _, t, v in rows)
    assert got == want
    assert df.select(F.countDistinct(floor_hour("fetched"))).first()[0] > 3


def test_running_sum_matches_plain_scan(spark):
    rows = sorted({(k, t, v) for k, t, v in _rows()}, key=lambda r: (r[0], r[1]))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = {(r.k, r.t, r.s) for r in running_sum(df, ["k"], floor_hour("t"), "t", "v", "s").collect()}
    want = set()
    for key in {r[0] for r in rows}:
        acc = 0
        for k, t, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            acc += v or 0
            want.add((k, t, acc))
    assert got == want
