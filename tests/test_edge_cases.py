"""Edge cases: nulls, zero exits, corridor orientation, thresholds, ties, scaling, histogram, metrics, CSV."""

from __future__ import annotations

import os

import numpy as np
import pytest
from fixtures import raw_frame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators import cleaning as c
from farelens.operators import flows as fl
from farelens.operators import quality as q
from farelens.operators import regression as rg
from farelens.operators import stations as s
from farelens.schema import RAW_NAMES
from farelens.sources.journeys import read_journeys_csv


def test_null_destination_counts_as_departure(spark):
    raw = raw_frame(spark, [("Mon", "LUL", "A", None, 400, 420), ("Mon", "LUL", "A", "B", 400, 420)])
    rail = c.rail_journeys(raw)
    assert rail.count() == 2
    assert fl.od_matrix(rail).agg(F.sum("count")).first()[0] == 1
    a = s.station_features(rail).filter(F.col("station") == "A").first()
    assert a.total_departures == 2


def test_null_subsystem_and_exit(spark):
    raw = raw_frame(spark, [("Mon", None, "A", "B", 400, None)])
    r = c.clean_journeys(raw).first()
    assert (r.mode, r.journey_hour, r.period) == ("Other", None, "Off-peak")


def test_completed_rail_row_with_zero_exit(spark):
    raw = raw_frame(spark, [("Mon", "LUL", "A", "B", 400, 0)])
    r = c.clean_journeys(raw).first()
    assert (r.journey_hour, r.period) == (0, "Night")
    assert q.raw_hourly_profile(raw).count() == 0


def test_corridor_oriented_to_larger_direction(spark):
    rows = [("Mon", "LUL", "A", "B", 400, 420)] * 20 + [("Mon", "LUL", "B", "A", 400, 420)] * 80
    cor = fl.corridors(fl.od_matrix(c.rail_journeys(raw_frame(spark, rows, 4))))
    r = cor.first()
    assert (r.StartStn, r.EndStation, r["count"], r.reverse_count, r.total, r.imbalance) == ("B", "A", 80, 20, 100, 4.0)
    assert fl.top_imbalanced_corridors(cor, min_total=100).count() == 1
    fewer = rows[:-1]
    cor2 = fl.corridors(fl.od_matrix(c.rail_journeys(raw_frame(spark, fewer, 4))))
    assert fl.top_imbalanced_corridors(cor2, min_total=100).count() == 0


def test_reverse_flows_self_pair(spark):
    rows = [("Mon", "LUL", "A", "A", 400, 420)] * 3 + [("Mon", "LUL", "A", "B", 400, 420)]
    flows = {(r.StartStn, r.EndStation): r for r in fl.pair_reverse_flows(fl.od_matrix(c.rail_journeys(raw_frame(spark, rows)))).collect()}
    assert (flows[("A", "A")].reverse_count, flows[("A", "A")].total, flows[("A", "A")].imbalance) == (3, 6, 1.0)
    assert flows[("A", "B")].reverse_count == 0 and flows[("A", "B")].imbalance is None


def _stations(spark, demands):
    schema = T.StructType(
        [T.StructField("station", T.StringType()), T.StructField("total_demand", T.LongType()),
         T.StructField("am_peak_departures", T.LongType()), T.StructField("pm_peak_arrivals", T.LongType())]
    )
    return spark.createDataFrame([(f"S{i}", d, 0, 0) for i, d in enumerate(demands)], schema)


def test_active_threshold_and_rescale(spark):
    out = {r.station: r.scaled_demand for r in s.active_station_demand(_stations(spark, [199, 200])).collect()}
    assert out == {"S1": None}
    out = {r.station: r.scaled_demand for r in s.active_station_demand(_stations(spark, [200, 300, 400])).collect()}
    assert out == {"S0": 20.0, "S1": 310.0, "S2": 600.0}


def test_missing_mode_share_present(spark):
    st = s.station_features(c.rail_journeys(raw_frame(spark, [("Mon", "LUL", "A", "B", 400, 420)])))
    assert "mode_share_dlr" in st.columns and st.first().mode_share_dlr == 0.0


def test_top_flows_truncated_sides(spark):
    rows = [("Mon", "LUL", "A", "B", 400, 420)] * 3 + [("Mon", "LUL", "C", "A", 400, 420)] * 2 + [
        ("Mon", "LUL", "D", "B", 400, 420)
    ] * 2
    st = s.station_features(c.rail_journeys(raw_frame(spark, rows)))
    cut = {r.station: (r.departures, r.arrivals) for r in s.top_station_flows(st, n=1).collect()}
    assert cut == {"A": (3, 0), "B": (0, 5)}
    full = {r.station: (r.departures, r.arrivals) for r in s.top_station_flows(st, n=1, truncate=False).collect()}
    assert full == {"A": (3, 2), "B": (0, 5)}


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ties_break_on_key(spark, partitions):
    rows = [("Mon", "LUL", n, "Z", 400, 420) for n in ("C", "B", "A", "D") for _ in range(2)]
    top = fl.top_od_pairs(fl.od_matrix(c.rail_journeys(raw_frame(spark, rows, partitions))), n=2)
    assert [r.StartStn for r in top.orderBy("rank").collect()] == ["A", "B"]


@pytest.mark.parametrize("partitions", [1, 4, 7])
def test_split_sizes(spark, partitions):
    frame = spark.range(444).select(F.concat(F.lit("st"), F.col("id").cast("string")).alias("station")).repartition(partitions)
    split = rg.holdout_split(frame)
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 89, "train": 355}
    members = sorted(r.station for r in split.filter("split = 'test'").collect())
    again = sorted(r.station for r in rg.holdout_split(frame.repartition(2)).filter("split = 'test'").collect())
    assert members == again


def test_population_zscores(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, k double")
    stats = rg.collect_stats(rg.scaling_stats(df, ["x", "k"]))
    z = rg.standardize(df, stats, ["x", "k"]).orderBy("x").collect()
    assert [round(r.z_x, 4) for r in z] == [-1.2247, 0.0, 1.2247]
    assert [r.z_k for r in z] == [0.0, 0.0, 0.0]


def test_min_norm_on_collinear_design(spark):
    rng = np.random.default_rng(3)
    shares = rng.dirichlet(np.ones(4), size=60)
    other = rng.normal(size=(60, 2))
    x = np.hstack([shares, other])
    y = x @ np.array([3.0, -1.0, 2.0, 0.5, 4.0, -2.0]) + rng.normal(scale=0.1, size=60)
    cols = [f"x{i}" for i in range(6)]
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)], cols + ["y"])
    sums = rg.normal_equation_sums(df, cols, "y").first().asDict()
    intercept, beta = rg.solve_min_norm(sums, 6)
    xc = x - x.mean(axis=0)
    expected = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(beta, expected, atol=1e-6)
    assert intercept == pytest.approx(y.mean() - x.mean(axis=0) @ expected, abs=1e-6)


def test_histogram_edges_and_median(spark):
    st = spark.createDataFrame([(0.0,), (1.0,)], "peak_ratio double")
    h = {r.bin: r for r in s.peak_ratio_histogram(st).collect()}
    assert len(h) == 40 and h[1]["count"] == 1 and h[40]["count"] == 1 and h[1].median == 0.5
    const = spark.createDataFrame([(0.3,), (0.3,)], "peak_ratio double")
    hc = s.peak_ratio_histogram(const).collect()
    assert len(hc) == 40 and sum(r["count"] for r in hc) == 2


def test_constant_target_r2(spark):
    exact = spark.createDataFrame([("m", 5.0, 5.0), ("m", 5.0, 5.0)], "g string, actual double, predicted double")
    assert rg.regression_metrics(exact, "g").first().r2 == 1.0
    off = spark.createDataFrame([("m", 5.0, 4.0), ("m", 5.0, 5.0)], "g string, actual double, predicted double")
    assert rg.regression_metrics(off, "g").first().r2 == 0.0


def test_csv_header_and_missing_tokens(spark, scratch):
    header = ",".join(RAW_NAMES)
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as fh:
        fh.write(header + "\n")
        fh.write("2,Mon,LUL,A,NA,400,06:40,420,07:00,Z0102,TKT,N,240,240,XX,PAYG\n")
    df = read_journeys_csv(spark, good)
    r = df.first()
    assert r.EndStation is None and r.EntTime == 400
    swapped = os.path.join(scratch, "swapped.csv")
    names = list(RAW_NAMES)
    names[3], names[4] = names[4], names[3]
    with open(swapped, "w") as fh:
        fh.write(",".join(names) + "\n")
        fh.write("2,Mon,LUL,A,B,400,06:40,420,07:00,Z0102,TKT,N,240,240,XX,PAYG\n")
    with pytest.raises(Exception):
        read_journeys_csv(spark, swapped).collect()


def test_empty_input(spark):
    raw = raw_frame(spark, [])
    assert s.station_features(c.rail_journeys(raw)).count() == 0
    issues = q.quality_issues(raw).collect()
    assert len(issues) == 4 and all(r.share is None for r in issues)
    assert q.raw_summary(raw).first().issue_share is None
