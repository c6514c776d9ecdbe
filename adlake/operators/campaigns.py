"""How campaigns relate: lasting changes of their share of clicks, shared audiences, and paths between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.operators.audience import SESSION_GAP_MINUTES

SHIFT_SCORE = 15.0
OVERLAPS = 10
# Campaigns whose steps among each other are held as a full matrix (32 MB).
HEAD = 2048

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def click_rate_shifts(gold: DataFrame, least_score: float = SHIFT_SCORE) -> DataFrame:
    """Since when each campaign's share of all clicks differs most from before, and by how much.

    Gold's windows are split in two at every window start but the first. A
    split's score compares a campaign's share in both parts with its share in all,
    as the log likelihood ratio of two rates against one. Returns per campaign:
    campaignId, since (the split with the highest score), score, shareBefore,
    shareSince and shifted (whether the score reaches `least_score`).

    While a campaign has no clicks, the score is a convex function of the clicks
    of all campaigns, so it peaks where such a stretch begins or ends. Hence only
    splits right before and right after a campaign's own windows are scored: two
    per row of gold, not one per campaign and window. All campaigns' clicks are
    added up over time in one task, with one row per window of time.
    """
    in_time = Window.orderBy("windowStart")
    totals = (
        gold.groupBy("windowStart")
        .agg(F.sum("clickCount").alias("n"))
        .select(
            "windowStart",
            F.lead("windowStart").over(in_time).alias("next"),
            F.sum("n").over(in_time.rowsBetween(*_UP_TO_HERE)).alias("upto"),
            (F.sum("n").over(in_time.rowsBetween(*_UP_TO_HERE)) - F.col("n")).alias("before"),
            F.sum("n").over(Window.partitionBy()).alias("all"),
        )
    )
    own = Window.partitionBy("campaignId").orderBy("windowStart")
    running = gold.select(
        "campaignId",
        "windowStart",
        F.col("clickCount").alias("clicks"),
        F.sum("clickCount").over(own.rowsBetween(*_UP_TO_HERE)).alias("own"),
        F.sum("clickCount").over(Window.partitionBy("campaignId")).alias("ownAll"),
    )
    splits = F.array(
        F.struct(F.col("windowStart").alias("since"), (F.col("own") - F.col("clicks")).alias("k"), F.col("before").alias("n")),
        F.struct(F.col("next").alias("since"), F.col("own").alias("k"), F.col("upto").alias("n")),
    )
    at = running.join(totals, "windowStart").select("campaignId", "ownAll", "all", F.inline(splits))

    def part(k: Column, n: Column) -> Column:
        return F.when(k > 0, k * F.log(k * F.col("all") / (F.col("ownAll") * n))).otherwise(0.0)

    k2, n2 = F.col("ownAll") - F.col("k"), F.col("all") - F.col("n")
    real = F.col("since").isNotNull() & (F.col("n") > 0)
    score = F.when(real, part(F.col("k"), F.col("n")) + part(k2, n2))
    best = F.max(F.struct("score", (-F.unix_micros("since")).alias("early"), "since", "k", "n", "ownAll", "all")).alias("best")
    found = at.withColumn("score", score).groupBy("campaignId").agg(best).select("campaignId", "best.*")
    return found.select(
        "campaignId",
        F.when(F.col("score").isNotNull(), F.col("since")).alias("since"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.when(F.col("score").isNotNull(), F.col("k") / F.col("n")).alias("shareBefore"),
        F.when(F.col("score").isNotNull(), k2 / n2).alias("shareSince"),
        (F.coalesce("score", F.lit(0.0)) >= least_score).alias("shifted"),
    )


def audience_overlap(silver: DataFrame, n: int = OVERLAPS) -> DataFrame:
    """The `n` other campaigns that reach most of each campaign's known users.

    Returns campaignId, place (from 1), otherCampaignId, audience (the
    campaign's users) and sharedUsers; ties go by the other campaign's id.

    Users who clicked the same campaigns are counted together, and pairs are
    formed per such set of campaigns and added up before they are shuffled. So
    what is sent grows with the pairs of campaigns, not with those of any user.
    """
    sets = (
        silver.where("userId != '' and campaignId is not null")
        .groupBy("userId")
        .agg(F.array_sort(F.collect_set("campaignId")).alias("campaigns"))
        .groupBy("campaigns")
        .agg(F.count("*").alias("users"))
    )
    pairs = (
        sets.select("campaigns", "users", F.explode("campaigns").alias("campaignId"))
        .select("campaignId", "users", F.explode("campaigns").alias("other"))
        .groupBy("campaignId", "other")
        .agg(F.sum("users").alias("sharedUsers"))
    )
    itself = F.col("campaignId") == F.col("other")
    audience = F.max(F.when(itself, F.col("sharedUsers"))).over(Window.partitionBy("campaignId"))
    place = F.row_number().over(Window.partitionBy("campaignId", itself).orderBy(F.desc("sharedUsers"), "other"))
    return (
        pairs.withColumns({"audience": audience, "place": place})
        .where(~itself & (F.col("place") <= n))
        .select("campaignId", "place", F.col("other").alias("otherCampaignId"), "audience", "sharedUsers")
    )


def campaign_steps(silver: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Steps of all visits from one click to the next: campaignId, next (null at the end of a visit), n.

    A visit is a known user's clicks of which none follows the one before by more
    than the gap, by click time and then campaign. Clicks are put in order within
    slots of the gap's length, and slots within a user. So the clicks of one
    user, however many, are never sorted in one task.
    """
    gap = gap_minutes * 60 * 1_000_000
    clicks = silver.where("userId != ''").select(
        "userId", F.floor(F.unix_micros("clickTS") / F.lit(gap)).alias("slot"), F.unix_micros("clickTS").alias("at"), "campaignId"
    )
    in_slot = Window.partitionBy("userId", "slot").orderBy("at", "campaignId")
    within = clicks.select("campaignId", F.lead("campaignId").over(in_slot).alias("next")).where("next is not null")
    click = F.struct("at", "campaignId")
    ends = clicks.groupBy("userId", "slot").agg(F.min(click).alias("first"), F.max(click).alias("last"))
    later = F.lead("first").over(Window.partitionBy("userId").orderBy("slot"))
    across = ends.withColumn("later", later).select(
        F.col("last.campaignId").alias("campaignId"),
        F.when(F.col("later.at") - F.col("last.at") <= gap, F.col("later.campaignId")).alias("next"),
    )
    return within.unionByName(across).groupBy("campaignId", "next").agg(F.count("*").alias("n"))


def campaign_paths(silver: DataFrame, at_once: int = 64, head: int = HEAD) -> DataFrame:
    """Clicks that would be missing if visits ended before they reach a campaign: campaignId, clicks, lostClicks.

    Visits are taken for a Markov chain: from a campaign they go on, perhaps to
    the same one, or end, with the shares observed. A campaign's lost clicks are
    the visits that reach it, times the clicks expected from there to the end.
    Visits that reach it are its clicks over the times that a visit, once there,
    comes by.

    The steps between campaigns, at most the square of their number and mostly far
    fewer, are broadcast. The campaigns are dealt to tasks, each of which works out
    `at_once` of them together. Most steps lead between the `head` most clicked
    campaigns, for which each task inverts a matrix once.
    """
    steps = campaign_steps(silver).toArrow()
    start, end = (steps[name].combine_chunks().dictionary_encode() for name in ("campaignId", "next"))
    ids = start.dictionary.to_pylist()
    start, n = start.indices.to_numpy(), steps["n"].to_numpy()
    clicks = np.zeros(len(ids), np.int64)
    np.add.at(clicks, start, n)
    # Campaigns are numbered from the most clicked one on.
    order = sorted(range(len(ids)), key=lambda i: (-clicks[i], ids[i]))
    rows = [(ids[i], number, int(clicks[i])) for number, i in enumerate(order)]
    numbers = {name: number for name, number, _ in rows}
    places = np.array([numbers[name] for name in end.dictionary.to_pylist()], np.int64)
    moves = end.is_valid().to_numpy(zero_copy_only=False)
    share = n[moves] / clicks[start[moves]]
    start, end = np.argsort(order)[start[moves]], places[end.indices.drop_null().to_numpy()]
    by_start = np.lexsort((end, start))
    spark = silver.sparkSession
    shared = spark.sparkContext.broadcast((len(rows), start[by_start], end[by_start], share[by_start]))

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        visits = None
        for batch in batches:
            for at in range(0, len(batch), at_once):
                some = batch.iloc[at : at + at_once]
                visits = visits or Visits(*shared.value, head)
                number, column = some["number"].to_numpy(), np.arange(len(some))
                value = np.ones((shared.value[0], len(some) + 1))
                value[:, :-1] = 0
                value[number, column] = 1
                found = visits.until_end(value)[number]
                yield pd.DataFrame(
                    {"campaignId": some["campaignId"], "clicks": some["clicks"], "lostClicks": some["clicks"] * found[:, -1] / found[column, column]}
                )

    campaigns = spark.createDataFrame(rows, "campaignId string, number long, clicks long")
    return campaigns.repartition(len(rows) // at_once + 1, "number").mapInPandas(expected, "campaignId string, clicks long, lostClicks double")


class Visits:
    """Visits that go from state to state by the shares of the steps, sorted by `start`; every state can reach an end.

    Visits among the first `head` states are worked out directly, by inverting
    their matrix. Those that leave these states and return are added up.
    """

    def __init__(self, n: int, start: np.ndarray, end: np.ndarray, share: np.ndarray, head: int):
        self.head = min(n, head)
        inner = (start < self.head) & (end < self.head)
        matrix = np.eye(self.head)
        matrix[start[inner], end[inner]] -= share[inner]
        self.within = np.linalg.inv(matrix)
        self.leaving, self.later = ((start[some], end[some], share[some]) for some in ((start < self.head) & ~inner, start >= self.head))

    def until_end(self, value: np.ndarray) -> np.ndarray:
        """Expected sum of `value` (a column each) over all states visited from every state on."""
        part = self._through_head(value)
        total = part.copy()
        while len(self.later[0]):
            # What visits add that go on from a later state, by one step and then within the first ones.
            part = self._through_head(_onward(*self.later, part))
            total += part
            if part.max(initial=0) <= 1e-13 * total.max(initial=0):
                break
        return total

    def _through_head(self, value: np.ndarray) -> np.ndarray:
        found = value + _onward(*self.leaving, value)
        found[: self.head] = self.within @ found[: self.head]
        return found


def _onward(start: np.ndarray, end: np.ndarray, share: np.ndarray, value: np.ndarray, at_once: int = 1 << 17) -> np.ndarray:
    """The value expected one step on from every state; no more than `at_once` steps are held together."""
    onward = np.zeros_like(value)
    for at in range(0, len(start), at_once):
        some = slice(at, at + at_once)
        begins = np.flatnonzero(np.diff(start[some], prepend=-1))
        onward[start[some][begins]] += np.add.reduceat(share[some, None] * value[end[some]], begins, axis=0)
    return onward
