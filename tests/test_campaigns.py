"""Reach over dates, shifts, overlaps and paths of campaigns, against plain computations."""

import math
import random
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from adlake.operators import campaigns, reach
from adlake.plans import audience_views

START = datetime(2026, 4, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def clicks():
    """Made-up clicks (user, campaign, time): ties, a crawler, unknown users and the empty campaign."""
    rng = random.Random(1)
    names = ["", "a", "b", "B ", "é", "z"]
    rows = []
    for _ in range(900):
        user = rng.choice(["crawler"] * 3 + [f"u{rng.randrange(40)}"] * 5 + [None, ""])
        rows.append((user, rng.choice(names), START + timedelta(minutes=10 * rng.randrange(0, 6000 if user != "crawler" else 600))))
    return rows + rows[:50]


@pytest.fixture(scope="module")
def silver(spark, clicks):
    return spark.createDataFrame(clicks, "userId string, campaignId string, clickTS timestamp").repartition(4)


def test_reach_over_days(silver, clicks):
    users = defaultdict(set)
    for user, campaign, at in clicks:
        users[campaign, at.date()] |= {user} - {None, ""}
    summaries = reach.daily_users(silver)
    got = {(row.campaignId, row.day): (row.users7, row.users30) for row in reach.users_over_last_days(summaries, 7, 30).collect()}
    assert got.keys() == users.keys()

    def exact(campaign, first, last):
        return len(set().union(*(users.get((campaign, first + timedelta(days=i)), set()) for i in range((last - first).days + 1))))

    for (campaign, day), found in got.items():
        for span, n in zip((7, 30), found, strict=True):
            assert n == exact(campaign, day - timedelta(days=span - 1), day)
    between = {row.campaignId: row.users for row in reach.users_between(summaries, "2026-04-03", "2026-04-20").collect()}
    assert between == {name: exact(name, START.date() + timedelta(days=2), START.date() + timedelta(days=19)) for name in between}


def test_sketches_of_many_users_stay_within_the_error(spark):
    silver = spark.range(400_000).selectExpr(
        "concat('u', id % 250000) userId", "concat('c', id % 3) campaignId", "timestamp'2026-04-01' + make_interval(0, 0, 0, int(id % 5)) clickTS"
    )
    exact = {row.campaignId: row["count"] for row in silver.select("campaignId", "userId").distinct().groupBy("campaignId").count().collect()}
    got = reach.users_between(reach.daily_users(silver), "2026-04-01", "2026-04-05").collect()
    assert all(abs(row.users - exact[row.campaignId]) < 0.05 * exact[row.campaignId] for row in got) and len(got) == 3


def _best_split(gold, campaign):
    times = sorted({at for _, at in gold})
    total, own = sum(gold.values()), sum(n for (name, _), n in gold.items() if name == campaign)
    best = (-1.0,)
    for split in times[1:]:
        n = sum(c for (_, at), c in gold.items() if at < split)
        k = sum(c for (name, at), c in gold.items() if name == campaign and at < split)
        score = sum(x * math.log(x * total / (own * m)) for x, m in ((k, n), (own - k, total - n)) if x)
        if score > best[0] + 1e-9:
            best = (score, split, k / n, (own - k) / (total - n))
    return best


def test_shifts_against_all_splits(spark):
    # Made-up gold: "up" grows fourfold half-way, the others keep their share while traffic doubles.
    rng = random.Random(2)
    gold = {}
    for i in range(120):
        for name, rate in (("up", 4 if i >= 60 else 1), ("even", 5), ("rare", 0.1), ("", 1)):
            n = sum(rng.random() < 0.5 for _ in range(round(rate * 4 * (1 + (i > 80))))) if rate >= 1 else int(rng.random() < rate)
            if n:
                gold[name, START + timedelta(minutes=5 * i)] = n
    rows = [(name, at, n) for (name, at), n in gold.items()]
    frame = spark.createDataFrame(rows, "campaignId string, windowStart timestamp, clickCount long")
    got = {row.campaignId: row for row in campaigns.click_rate_shifts(frame).collect()}
    for name in ("up", "even", "rare", ""):
        score, since, before, after = _best_split(gold, name)
        row = got[name]
        assert row.since.astimezone(timezone.utc) == since and math.isclose(row.score, score, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row.shareBefore, before) and math.isclose(row.shareSince, after)
        assert row.shifted == (score >= 15)
    assert got["up"].shifted and not got["rare"].shifted
    steady = frame.where("windowStart < timestamp'2026-04-01 05:00:00'")
    assert not [row for row in campaigns.click_rate_shifts(steady).collect() if row.shifted]
    alone = campaigns.click_rate_shifts(frame.where("windowStart = timestamp'2026-04-01 00:00:00'")).collect()
    assert alone and all((row.since, row.score, row.shifted) == (None, 0.0, False) for row in alone)


def test_overlaps_against_sets_of_users(silver, clicks):
    users = defaultdict(set)
    for user, campaign, _ in clicks:
        if user:
            users[campaign].add(user)
    expected = set()
    for name, own in users.items():
        shared = sorted((-len(own & theirs), other.encode(), other) for other, theirs in users.items() if other != name and own & theirs)
        expected |= {(name, i + 1, other, len(own), -n) for i, (n, _, other) in enumerate(shared[:3])}
    assert {tuple(row) for row in campaigns.audience_overlap(silver, 3).collect()} == expected


def test_lost_clicks_against_a_matrix_solved_directly(silver, clicks):
    by_user, paths = defaultdict(list), []
    for user, campaign, at in clicks:
        if user:
            by_user[user].append((at, campaign.encode(), campaign))
    for rows in by_user.values():
        last = None
        for at, _, campaign in sorted(rows):
            if last is None or at - last > timedelta(minutes=30):
                paths.append([])
            paths[-1].append(campaign)
            last = at
    names = sorted({name for path in paths for name in path})
    steps, starts, clicked = np.zeros((len(names),) * 2), np.zeros(len(names)), Counter(name for path in paths for name in path)
    for path in paths:
        at = [names.index(name) for name in path]
        starts[at[0]] += 1
        for a, b in zip(at, at[1:], strict=False):
            steps[a, b] += 1
    steps /= np.array([[clicked[name]] for name in names])
    expected = {}
    for i, name in enumerate(names):
        kept = [j for j in range(len(names)) if j != i]
        visits = np.linalg.solve(np.eye(len(kept)) - steps[np.ix_(kept, kept)].T, starts[kept])
        expected[name] = (clicked[name], clicked.total() - visits.sum())
    for head in (campaigns.HEAD, 3, 0):
        got = {row.campaignId: (row.clicks, row.lostClicks) for row in campaigns.campaign_paths(silver, at_once=2, head=head).collect()}
        assert got.keys() == expected.keys()
        for name, (n, lost) in got.items():
            assert n == expected[name][0] and math.isclose(lost, expected[name][1], rel_tol=1e-6)


def test_long_visits_take_no_longer_to_work_out():
    # Made-up steps: visits move on among 300 campaigns and end after 100,000 clicks on average; 20 more lead back there.
    n, rest = 300, 20
    start = np.concatenate((np.repeat(np.arange(n), n), np.arange(n, n + rest)))
    end = np.concatenate((np.tile(np.arange(n), n), np.arange(rest)))
    share = np.concatenate((np.full(n * n, (1 - 1e-5) / n), np.full(rest, 0.5)))
    began = time.process_time()
    found = campaigns.Visits(n + rest, start, end, share, n).until_end(np.ones((n + rest, 1)))[:, 0]
    assert time.process_time() - began < 20
    assert np.allclose(found[:n], 1e5, rtol=1e-6) and np.allclose(found[n:], 1 + 0.5e5, rtol=1e-6)


@pytest.mark.parametrize("name", ["reach_over_dates", "audience_overlap", "campaign_paths", "click_rate_shifts"])
def test_reports_run_over_the_click_log(spark, small, name):
    frame = getattr(audience_views, name)(spark, small)
    assert frame.count() > 0
