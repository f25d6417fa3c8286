"""Crowding, changes, open journeys, expected demand and unusual hours against plain Python and NumPy."""

from __future__ import annotations

import heapq
import math
import random
import unicodedata
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from fixtures import raw_frame
from helpers import assert_same_rows, duck, table_dir

from farelens.operators import network, regression
from farelens.plans import network as jobs
from farelens.plans.common import rail, station_register


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_occupancy(spark, name):
    source = table_dir(name)
    found = jobs.network_occupancy(spark, source)
    rel = duck(source).sql(jobs.NETWORK_OCCUPANCY_SQL)
    assert found.columns == rel.columns
    assert_same_rows(map(tuple, found.collect()), rel.fetchall())
    inside = Counter()
    for r in rail(spark, source).where(network.TIMED).collect():
        inside.update((r.daytype, minute) for minute in range(r.EntTime, r.ExTime))
    assert all(r.inside == inside[r.daytype, r.minute] for r in found.collect())


def expected_transfers(counts: dict, minutes: dict, codes: dict) -> tuple[Counter, int]:
    """Each journey's route by Dijkstra's algorithm."""

    def direct(a, b):
        return bool((set(codes[a]) & set(codes[b])) - {None})

    rides = defaultdict(list)
    for (a, b), time in minutes.items():
        if a in codes and b in codes and a != b and direct(a, b):
            rides[a].append((b, time))
    load, lost = Counter(), 0
    for (a, b), n in counts.items():
        if a not in codes or b not in codes or a == b or direct(a, b):
            continue
        heap, done = [(0, 0.0, (a,))], set()
        while heap:
            steps, length, path = heapq.heappop(heap)
            if path[-1] == b:
                load.update({s: n for s in path[1:-1]})
                break
            if path[-1] not in done:
                done.add(path[-1])
                for to, time in rides[path[-1]]:
                    heapq.heappush(heap, (steps + 1, length + time, (*path, to)))
        else:
            lost += n
    return load, lost


def test_transfers_equal_single_searches(spark):
    rng = random.Random(6)
    names = [f"{a}{b}" for a in "AÉz" for b in "1234567"] + ["alone"]
    codes = {s: rng.sample(["U", "N", "D", "T", None], rng.randint(1, 2)) for s in names} | {"alone": [], "A1": [None]}
    pairs = [(a, b) for a in [*names, "unregistered"] for b in names]
    counts = {p: rng.randint(1, 9) for p in pairs}
    minutes = {p: rng.choice([5.0, 7.5, 10.0]) for p in rng.sample(pairs, 180)}
    register = spark.createDataFrame(list(codes.items()), "station string, codes array<string>")
    frames = [spark.createDataFrame([(*p, v) for p, v in t.items()], f"StartStn string, EndStation string, {c}") for t, c in ((counts, "count bigint"), (minutes, "minutes double"))]
    load, unrouted = network.transfer_load(*frames, register)
    expected, lost = expected_transfers(counts, minutes, codes)
    assert max(expected.values()) > 9 and lost
    assert {r.station: r.transfers for r in load.collect()} == {s: expected[s] for s in codes}
    assert sum(r["count"] for r in unrouted.collect()) == lost


def test_transfers_of_a_week(spark):
    source = table_dir("sf0.001")
    counts, times = Counter(), defaultdict(list)
    for r in rail(spark, source).where("StartStn is not null and EndStation is not null").collect():
        counts[r.StartStn, r.EndStation] += 1
        if (r.EntTime or 0) > 0 and (r.ExTime or 0) > r.EntTime:
            times[r.StartStn, r.EndStation].append(r.ExTime - r.EntTime)
    codes = {r.station: r.codes for r in station_register(spark, source).collect()}
    load, _ = expected_transfers(counts, {p: median(t) for p, t in times.items()}, codes)
    assert {r.station: r.transfers for r in jobs.station_transfer_load(spark, source).collect()} == {s: load[s] for s in codes}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_open_journeys_are_spread_by_the_estimates(spark, name):
    source = table_dir(name)
    rows = jobs.missing_end_estimates(spark, source).collect()
    starts, ends = Counter(), Counter()
    for r in duck(source).sql("SELECT StartStn, EndStation FROM journeys WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL").fetchall():
        if r[1] in ("Unfinished", "Not Applicable") and r[0] not in ("Bus", "Unstarted"):
            starts[r[0]] += 1
        if r[0] == "Unstarted" and r[1] not in ("Unfinished", "Not Applicable"):
            ends[r[1]] += 1
    by_start, by_end = defaultdict(float), defaultdict(float)
    for r in rows:
        by_start[r.StartStn] += r.estimated
        by_end[r.EndStation] += r.estimated
    for r in rows:
        spread = starts[r.StartStn] / by_start[r.StartStn] + ends[r.EndStation] / by_end[r.EndStation]
        assert r.estimated == pytest.approx(r["count"] + spread * r.estimated, rel=1e-8)
    placed = sum(n for s, n in starts.items() if s in by_start) + sum(n for s, n in ends.items() if s in by_end)
    assert sum(by_start.values()) == pytest.approx(sum(r["count"] for r in rows) + placed)


def test_poisson_fit_is_the_likeliest(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    x[:, 2] = x[:, 0] - x[:, 1]  # as good as two columns
    y = 1 + rng.poisson(np.exp(1 + 0.7 * x[:, 0] - 0.4 * x[:, 1]))
    frame = spark.createDataFrame([(*map(float, a), int(b)) for a, b in zip(x, y)], "a double, b double, c double, y bigint")
    a, *slopes = regression.fit_poisson(frame, ["a", "b", "c"], "y")
    expected = np.exp(a + x @ slopes)
    assert np.abs(np.append(x, np.ones((400, 1)), 1).T @ (y - expected)).max() < 1e-6  # the gradient of the likelihood
    assert regression.fit_poisson(frame.limit(0), ["a"], "y") == [0.0, 0.0]


def test_expected_demand_adds_up(spark):
    rows = jobs.demand_gravity_model(spark, table_dir("sf0.001")).collect()
    assert sum(r.expected for r in rows) == pytest.approx(sum(r["count"] for r in rows), rel=1e-9)
    assert sum(r.expected * math.log(r.minutes) for r in rows) == pytest.approx(sum(r["count"] * math.log(r.minutes) for r in rows), rel=1e-9)
    assert all(r.StartStn != r.EndStation and r.ratio == pytest.approx(r["count"] / r.expected) for r in rows)


def test_median_polish_equals_plain_python(spark):
    rng = random.Random(3)
    values = {(s, d, h): rng.random() * 9 for s in range(4) for d in range(5) for h in range(6)}
    values[2, 3, 4] += 100  # a planted outlier
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "s int, d int, h int, v double")
    groups = [("s", "h"), ("s", "d"), ("d", "h")]
    found = {(r.s, r.d, r.h): r.v for r in network.median_polish(rows, "v", groups, 3).collect()}
    for _ in range(3):
        for keys in ((0, 2), (0, 1), (1, 2)):
            own = defaultdict(list)
            for k, v in values.items():
                own[k[keys[0]], k[keys[1]]].append(v)
            values = {k: v - median(own[k[keys[0]], k[keys[1]]]) for k, v in values.items()}
    assert found == pytest.approx(values)
    assert max(found, key=found.get) == (2, 3, 4)


def test_unusual_hours_cover_each_station_and_hour(spark):
    source = table_dir("sf0.01")
    rows = jobs.unusual_station_hours(spark, source).collect()
    demand = Counter()
    for r in rail(spark, source).collect():
        demand.update((s, r.daytype, r.journey_hour) for s in (r.StartStn, r.EndStation) if s is not None)
    total = Counter()
    for (s, _, _), n in demand.items():
        total[s] += n
    active = {s for s, n in total.items() if n >= jobs.ACTIVE}
    assert active and len(rows) == 7 * 24 * len(active) and {r.station for r in rows} == active
    assert all(r.demand == demand[r.station, r.daytype, r.journey_hour] for r in rows)
    assert all(r.expected == pytest.approx(max(0, math.sqrt(r.demand) - r.residual) ** 2) for r in rows)


def test_names_are_conformed_once(spark, scratch):
    names = ["A Park", "a park ", "A  Park", "Café", unicodedata.normalize("NFD", "CAFÉ"), "Twin", "twin", "TWIN", None]
    journeys = [("Mon", "LUL", a, b, 480, 500) for a in names for b in names]
    raw_frame(spark, journeys, 3).write.parquet(f"{scratch}/journeys.parquet")
    register = [(s, 1, ["LUL"]) for s in ("A Park", "Café", "Twin", "twin")]
    spark.createDataFrame(register, "station string, zone int, codes array<string>").write.parquet(f"{scratch}/stations.parquet")
    found = jobs.conform_station_names(spark, scratch, f"{scratch}/out")
    new = dict(zip(names, ["A Park", "A Park", "A  Park", "Café", "Café", "Twin", "twin", "TWIN", None]))
    assert Counter((r.StartStn, r.EndStation) for r in found.collect()) == Counter((new[a], new[b]) for a in names for b in names)
    assert found.columns == rail(spark, scratch).columns
    uses = {r.name: r.uses for r in spark.read.parquet(f"{scratch}/out/unmatched_names").collect()}
    assert uses == {"A  Park": 18, "TWIN": 18}
