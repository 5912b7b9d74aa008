"""Both ballots of a report as rows of one shape, so that one read serves every total.

Each entry of a report, a candidate or a party's list votes, becomes a row with a party and
additive measures. Sums of these rows give seats and votes at any level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import lenient_int
from tally.operators.seats import with_largest_remainder

#: Seats by stored rank, candidates, their votes; list votes, list entries with votes, list entries.
MEASURES = ("won", "candidates", "candidate_votes", "list_votes", "voted", "listed")


def _entry(party: Column, **measures: Column) -> Column:
    values = [measures.get(name, F.lit(0)).cast("bigint").alias(name) for name in MEASURES]
    return F.struct(lenient_int(party).alias("party_id"), *values)


def ballot_entries(exclude_cons_ids: Sequence[str]) -> Column:
    """A report's usable entries as one array of structs `(party_id, *MEASURES)`.

    List votes of the constituencies to exclude are left out, their candidates are not.
    """
    one = F.lit(1)
    single = F.transform(
        F.filter("candidates", lambda c: c["mp_app_id"].isNotNull() & lenient_int(c["party_id"]).isNotNull()),
        lambda c: _entry(
            c["party_id"],
            won=F.when(c["mp_app_rank"] == 1, 1).otherwise(0),
            candidates=one,
            candidate_votes=F.coalesce(c["mp_app_vote"], F.lit(0)),
        ),
    )
    listed = F.transform(
        F.filter("result_party", lambda e: lenient_int(e["party_id"]).isNotNull()),
        lambda e: _entry(
            e["party_id"],
            list_votes=F.coalesce(e["party_list_vote"], F.lit(0)),
            voted=e["party_list_vote"].isNotNull().cast("int"),
            listed=one,
        ),
    )
    kept = F.when(~F.col("cons_id").isin(*exclude_cons_ids), listed)
    return F.concat(F.coalesce(single, F.array()), F.coalesce(kept, F.array()))


def party_seats(totals: DataFrame, groups: Sequence[str], seats: int = 100) -> DataFrame:
    """`totals (groups..., party_id, *MEASURES)` with `constituency_seats`, `list_seats` and
    `total_seats`; what is missing counts as 0, and list seats are by largest remainders.
    `allotted` has the list seats as they are: NULL without list entries, without a vote on
    record or without votes in the whole group."""
    votes = totals.withColumn("_v", F.when(F.col("voted") > 0, F.col("list_votes")))
    allotted = with_largest_remainder(votes, seats, list(groups), "party_id", "_v", F.col("listed") > 0, "allotted")
    listed = F.coalesce("allotted", F.lit(0)).cast("bigint")
    return (
        allotted.withColumn("constituency_seats", F.col("won"))
        .withColumn("list_seats", listed)
        .withColumn("total_seats", F.col("won") + listed)
        .drop("_v")
    )
