"""Host levels and posterior bounds against plain loops. All hosts are made up for the test."""

import random
from collections import defaultdict
from math import sqrt

import pytest

from fleetlake.llm import host_reputation as H


def test_levels_follow_the_suffix_list(spark):
    rules = spark.createDataFrame([("co.uk", "x"), ("uk", None), ("*.ck", None), ("!www.ck", None), (None, None)], "rule string, note string")
    want = {"a.b.co.uk": ("b.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"), "a.b.c.ck": ("b.c.ck", "c.ck"), "x.www.ck": ("www.ck", "ck"),
            "me@shop.com:80": ("shop.com", "com"), "10.0.0.1:8080": ("10.0.0.1", ""), "[::1]:80": ("[::1]", ""), "": ("", ""), "local": ("local", "local")}
    hosts = spark.createDataFrame([(h,) for h in want], "host string")
    assert {r.host: (r.domain, r.suffix) for r in H.with_levels(hosts, rules).collect()} == want
    assert {r.domain for r in H.with_levels(hosts.where("host = 'a.b.co.uk'")).collect()} == {"b.co.uk"}


def strength(groups):
    groups = [(n, good) for n, good in groups if n]
    n, good = (sum(g[i] for g in groups) for i in (0, 1))
    p = good / n
    between = sum(k * (g / k - p) ** 2 for k, g in groups)
    within = (len(groups) - 1) * p * (1 - p)
    room = (n - sum(k * k for k, _ in groups) / n - (len(groups) - 1)) * p * (1 - p)
    share = (between - within) / room
    return min(1000, max(1, 1 / share - 1)) if share > 0 else 1000


def test_bounds_equal_a_plain_loop(spark):
    draw = random.Random(5)
    hosts = [f"h{i}.d{i % 9}.{'com' if i % 3 else 'co.uk'}" for i in range(60)]
    outcomes = [(h, int(draw.random() < (0.9 if i % 9 < 4 else 0.3))) for i, h in enumerate(hosts) for _ in range(i % 7)]
    counts = {h: [0, 0] for h in hosts}
    for h, good in outcomes:
        counts[h][0] += 1
        counts[h][1] += good
    levels = {h: (h.split(".", 1)[1], h.split(".", 2)[2]) for h in hosts}
    domains, suffixes = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    for h, c in counts.items():
        for i in (0, 1):
            domains[levels[h][0]][i] += c[i]
            suffixes[levels[h][1]][i] += c[i]
    total = [sum(c[i] for c in counts.values()) for i in (0, 1)]
    weights = [strength(map(tuple, level.values())) for level in (suffixes, domains, counts)]
    want = {}
    for h in hosts[:50]:
        share = (total[1] + 1) / (total[0] + 2)
        for (n, good), weight in zip((suffixes[levels[h][1]], domains[levels[h][0]], counts[h]), weights):
            share = (good + weight * share) / (n + weight)
        want[h] = pytest.approx(share - 1.645 * sqrt(share * (1 - share) / (counts[h][0] + weights[2] + 1)))
    # Hosts that aren't asked for still tell about their domains; nulls and repeats change nothing.
    got = H.host_scores(spark.createDataFrame([*outcomes, (None, 1), (hosts[0], None)], "host string, good int"),
                        spark.createDataFrame([(h,) for h in [*hosts[:50], hosts[0], None]], "host string"))
    assert {r.host: r.lower_bound for r in got.collect()} == want
