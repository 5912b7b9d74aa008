"""A four-constituency election, invented for the tests, written as raw feed tables.

Provinces: BKK is Alpha, BBB is Beta, CCC is Gamma (no results). Parties 1-5 are Red,
Blue, Green, Gold and Grey, with party_no = id + 10 and colour the lower-case name.
Gold is only on the list ballot, Grey only on the constituency ballot. BKK_0 is the
list-only placeholder, which the list fact leaves out.
"""

from __future__ import annotations

import datetime as dt
import json
import os

ELECTION = 1
T0 = dt.datetime(2026, 2, 8, 17, 0, 0)
PARTIES = {1: "Red", 2: "Blue", 3: "Green", 4: "Gold", 5: "Grey"}

# cons_id -> (constituency ballot [(party, votes, rank, percent)], list ballot {party: votes})
RESULTS = {
    "BKK_0": ([], {1: 9999}),
    "BKK_1": ([(1, 500, 1, 50.0), (2, 300, 2, 30.0), (3, 200, 3, 20.0)], {1: 401, 2: 300, 3: 99, 4: 200}),
    "BKK_2": ([(2, 400, 1, 40.0), (1, 400, 2, 40.0), (3, 200, 3, 20.0)], {1: 350, 2: 350, 3: 100, 4: 150}),
    "BKK_3": ([(1, 250, 1, 62.5), (2, 150, 2, 37.5)], {1: 200, 2: 100}),
    "BBB_1": ([(5, 90, 1, 100.0)], {2: 60, 4: 60}),
}


def raw_schemas(spark, reference_folder: str) -> dict:
    from tally.sources.tables import RAW_TABLES

    return {n: spark.read.parquet(os.path.join(reference_folder, f"{n}.parquet")).schema for n in RAW_TABLES}


def golden_rows() -> dict[str, list[tuple]]:
    province_info = [
        (1, "BKK", "Alpha", "จ1", "Alpha", 1000, 10),
        (2, "BBB", "Beta", "จ2", "Beta", 500, 5),
        (3, "CCC", "Gamma", "จ3", None, None, None),
    ]
    party_info = [(p, p + 10, n[:2].upper(), n, n.lower(), f"https://example.org/{p}.png") for p, n in PARTIES.items()]
    constituency_info = [
        (ELECTION, cons, int(cons.split("_")[1]), cons.split("_")[0], " 1000 ", 3, [f"Z{cons}_a", f"Z{cons}_b"])
        for cons in RESULTS if cons != "BKK_0"
    ]
    candidate_info = [
        (ELECTION, f"{cons}_{p}", i + 1, str(p), f" Candidate {cons} {p} ", None)
        for cons, (cands, _) in RESULTS.items()
        for i, (p, *_rest) in enumerate(cands)
    ]
    party_lists = [
        (ELECTION, p + 10, [(k, f"{PARTIES[p]} list {k}", None) for k in range(1, 51)]) for p in PARTIES
    ]
    cons_results = []
    for cons, (cands, lst) in RESULTS.items():
        prov = cons.split("_")[0]
        total_list = sum(lst.values())
        cons_results.append((
            ELECTION, prov, cons, T0 + dt.timedelta(minutes=30), T0 + dt.timedelta(minutes=31), 100.0, 3,
            [(f"{cons}_{p}", str(p), v, r, pct) for p, v, r, pct in cands] or None,
            [(str(p), v, round(v * 100.0 / total_list, 2)) for p, v in lst.items()],
        ))
    counters = (1, 3, 2, 1, 1, 70.0, 700, 698, False, 100.0, 70.0, 1000, 10, 700, 697)
    province_results = [
        (ELECTION, "BKK", T0 + dt.timedelta(minutes=40), T0 + dt.timedelta(minutes=41), *counters, [("1", 951)]),
        (ELECTION, "BBB", T0 + dt.timedelta(minutes=40), T0 + dt.timedelta(minutes=41), *counters, [("2", 60)]),
    ]
    body = json.dumps({"result_party": [
        {"party_id": p, "party_name": PARTIES[p], "party_vote": str(1000 * p), "party_vote_percent": 1.5,
         "party_list_count": 3, "candidates": [{"mp_app_id": f"X_{p}", "mp_app_vote": 10, "mp_app_rank": 1}]}
        for p in PARTIES
    ]}, ensure_ascii=False, indent=2)
    stats_party_docs = [
        (1, "stats_party", ELECTION, T0 + dt.timedelta(minutes=50), "https://example.org/stats", body),
        (2, "stats_party", ELECTION, T0 + dt.timedelta(minutes=55), "https://example.org/stats", body[:-20]),
    ]
    return {
        "province_info": province_info,
        "party_info": party_info,
        "constituency_info": constituency_info,
        "candidate_info": candidate_info,
        "party_lists": party_lists,
        "cons_results": cons_results,
        "province_results": province_results,
        "stats_party_docs": stats_party_docs,
    }


def write_golden(spark, reference_folder: str, target: str, rows: dict | None = None) -> str:
    schemas = raw_schemas(spark, reference_folder)
    for name, data in (rows or golden_rows()).items():
        spark.createDataFrame(data, schemas[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(target, f"{name}.parquet")
        )
    return target
