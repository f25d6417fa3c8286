"""Named single-step operators checked against plain Python over hand-built rows.

Each check rebuilds the operator's figure row by row from the same input, so
the Spark plan (conditional sums, ``inline`` ends, unordered-pair groups) is
compared with the obvious definition.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from fixtures import raw_frame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators import cleaning as c
from farelens.operators import flows as fl
from farelens.operators import regression as rg
from farelens.operators import stations as s
from farelens.schema import RAIL_MODES, count_column, share_column

# (daytype, SubSystem, StartStn, EndStation, EntTime, ExTime); made-up journeys
# with a null origin, a null destination, a self-pair and an exit past midnight.
ROWS = (
    [("Mon", "LUL", "A", "B", 480, 500)] * 5
    + [("Mon", "NR", "A", "B", 1000, 1030)] * 2
    + [("Tue", "LUL", "B", "A", 1020, 1080)] * 3
    + [("Tue", "DLR", "C", "A", 600, 640)]
    + [("Wed", "LUL", "C", "C", 100, 1500)]
    + [("Wed", "LUL", None, "B", 400, 430)]
    + [("Thu", "LUL", "D", None, 400, 430)]
)


def _rail(spark):
    return c.rail_journeys(raw_frame(spark, ROWS, 3))


def _python_ends(rail_rows):
    """Per station: departures per mode, arrivals, and AM/PM peak counts by exit period."""
    dep = defaultdict(Counter)
    arr = Counter()
    peaks = defaultdict(Counter)
    for r in rail_rows:
        if r.StartStn is not None:
            dep[r.StartStn][r.mode] += 1
            peaks[r.StartStn][("dep", r.period)] += 1
        if r.EndStation is not None:
            arr[r.EndStation] += 1
            peaks[r.EndStation][("arr", r.period)] += 1
    return dep, arr, peaks


def test_journey_hour_and_period_steps(spark):
    raw = raw_frame(spark, [("Mon", "LUL", "A", "B", 400, 1500), ("Mon", "LBSL", "Bus", None, 1450, None)])
    labelled = c.label_period(c.journey_hour(c.classify_mode(raw)))
    got = {r.mode: (r.journey_hour, r.period) for r in labelled.collect()}
    # Rail counts at exit, wrapped past midnight; bus counts at boarding, unwrapped.
    assert got == {"Underground": (1, "Night"), "Bus": (24, "Night")}
    assert labelled.columns == c.label_time(c.classify_mode(raw)).columns


def test_group_modes_keeps_only_listed(spark):
    clean = c.clean_journeys(raw_frame(spark, ROWS))
    got = {(r.mode, r.mode_chart) for r in c.group_modes(clean, keep=("Underground",)).collect()}
    assert all(chart == ("Underground" if mode == "Underground" else "Other rail") for mode, chart in got)


def test_station_operators_match_python(spark):
    rail = _rail(spark)
    dep, arr, peaks = _python_ends(rail.collect())
    names = set(dep) | set(arr)

    totals = {r.station: tuple(r)[1:] for r in s.station_totals(rail).collect()}
    assert totals == {
        n: (sum(dep[n].values()), arr[n], sum(dep[n].values()) + arr[n]) for n in names
    }

    pk = {r.station: tuple(r)[1:] for r in s.station_peak_counts(rail).collect()}
    assert pk == {
        n: (
            peaks[n][("dep", "AM peak")],
            peaks[n][("arr", "AM peak")],
            peaks[n][("dep", "PM peak")],
            peaks[n][("arr", "PM peak")],
        )
        for n in names
    }

    counts = {r.station: r.asDict() for r in s.station_mode_counts(rail).collect()}
    for n in names:
        assert [counts[n][count_column(m)] for m in RAIL_MODES] == [dep[n][m] for m in RAIL_MODES]

    shares = {r.station: r.asDict() for r in s.station_mode_shares(rail, ("Underground", "DLR")).collect()}
    for n in names:
        d = sum(dep[n].values())
        for m in ("Underground", "DLR"):
            assert shares[n][share_column(m)] == (dep[n][m] / d if d else 0.0)

    div = {r.station: r.mode_diversity for r in s.station_mode_diversity(rail).collect()}
    assert div == {n: len([m for m in dep[n] if dep[n][m] > 0]) for n in names}

    first = min(r.mode for r in rail.collect())
    dom = {r.station: r.dominant_mode for r in s.station_dominant_mode(rail).collect()}
    for n in names:
        if dep[n]:
            best = min(dep[n].items(), key=lambda mc: (-mc[1], mc[0]))[0]
            assert dom[n] == best
        else:
            assert dom[n] == first


def test_ratio_steps_on_totals(spark):
    rail = _rail(spark)
    st = s.station_totals(rail).join(s.station_peak_counts(rail), "station")
    out = s.station_imbalance_ratio(s.station_peak_ratio(st))
    feats = {r.station: (r.peak_ratio, r.imbalance_ratio) for r in s.station_features(rail).collect()}
    assert {r.station: (r.peak_ratio, r.imbalance_ratio) for r in out.collect()} == feats


def test_rescale_demand_adds_column(spark):
    schema = T.StructType([T.StructField("station", T.StringType()), T.StructField("total_demand", T.LongType())])
    df = spark.createDataFrame([("X", 300), ("Y", 300)], schema)
    assert [r.scaled_demand for r in s.rescale_demand(df).collect()] == [None, None]
    df = spark.createDataFrame([("X", 0), ("Y", 50), ("Z", 100)], schema)
    got = {r.station: r.scaled_demand for r in s.rescale_demand(df, lo=0.0, hi=1.0).collect()}
    assert got == {"X": 0.0, "Y": 0.5, "Z": 1.0}


def test_reverse_flows_and_imbalance_match_python(spark):
    pairs = fl.od_pair_totals(fl.od_matrix(_rail(spark)))
    directed = {(r.StartStn, r.EndStation): r["count"] for r in pairs.collect()}
    rev = {(r.StartStn, r.EndStation): r.reverse_count for r in fl.reverse_flows(pairs).collect()}
    assert rev == {(a, b): directed.get((b, a), 0) for a, b in directed}
    for r in fl.pair_imbalance(fl.reverse_flows(pairs)).collect():
        lo, hi = sorted((r["count"], r.reverse_count))
        assert r.total == r["count"] + r.reverse_count
        assert r.imbalance == (hi / lo if lo else None)


def test_mean_baseline_uses_training_mean(spark):
    schema = T.StructType([T.StructField("station", T.StringType()), T.StructField("total_demand", T.LongType())])
    train = spark.createDataFrame([("A", 10), ("B", 30)], schema)
    test = spark.createDataFrame([("C", 5), ("D", None)], schema)
    got = {r.station: (r.actual, r.predicted) for r in rg.mean_baseline(train, test).collect()}
    assert got == {"C": (5, 20.0), "D": (None, 20.0)}
    empty = rg.mean_baseline(train.filter(F.lit(False)), test)
    assert {r.predicted for r in empty.collect()} == {None}
