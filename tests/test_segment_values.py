"""Clusters' profiles, names, typical and boundary stations, contributions and flags against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict
from statistics import fmean, pstdev

import numpy as np
import pytest
from helpers import table_dir
from pyspark.ml.linalg import Vectors

from farelens.operators import explain as ex
from farelens.operators import quality
from farelens.operators import segmentation as sg
from farelens.plans import models, segments
from farelens.plans.common import raw_journeys, stations
from farelens.schema import MODEL_FEATURES

NAMES = [f"S{k:02}" for k in range(14)]


def close(found: dict, expected: dict) -> None:
    assert found.keys() == expected.keys() and found
    for key, values in expected.items():
        assert tuple(found[key]) == pytest.approx(tuple(values), abs=1e-9), key


def z_scores(values: list[float]) -> list[float]:
    mean, sd = fmean(values), pstdev(values)
    return [(v - mean) / sd if sd else 0.0 for v in values]


@pytest.fixture(scope="module")
def made(spark):
    """Made-up features of fourteen stations in three clusters, one feature being constant."""
    rng = random.Random(4)
    features = {f: [float(rng.randint(0, 50)) for _ in NAMES] for f in sg.PROFILE_FEATURES} | {"mode_diversity": [2.0] * len(NAMES)}
    cluster = [k % 3 for k in range(len(NAMES))]
    rows = [(s, c, *(features[f][k] for f in sg.PROFILE_FEATURES)) for k, (s, c) in enumerate(zip(NAMES, cluster))]
    frame = spark.createDataFrame(rows, "station string, cluster int, " + ", ".join(f"{f} double" for f in sg.PROFILE_FEATURES))
    return features, cluster, frame


def test_cluster_profiles(made):
    features, cluster, frame = made
    found = {(r.cluster, r.feature): (r.size, r.mean_value, r.mean_z, r.distinct_rank) for r in sg.cluster_profiles(frame.drop("cluster"), frame).collect()}
    expected = {}
    for c in range(3):
        own = [k for k, x in enumerate(cluster) if x == c]
        means = {f: (fmean(v[k] for k in own), fmean(z_scores(v)[k] for k in own)) for f, v in features.items()}
        ranked = sorted(means, key=lambda f: (-abs(round(means[f][1], 12)), f))
        expected |= {(c, f): (len(own), *means[f], ranked.index(f) + 1) for f in means}
    close(found, expected)


def test_archetypes_have_the_highest_score(spark):
    signs = {
        "Commuter origin": {"am_peak_departures": 1, "imbalance_ratio": 1, "pm_peak_arrivals": -1},
        "Destination hub": {"pm_peak_arrivals": 1, "imbalance_ratio": -1},
        "Interchange": {"mode_diversity": 1, "total_demand": 1},
        "Local stop": {"total_demand": -1, "peak_ratio": -1, "mode_diversity": -1},
    }
    rng = random.Random(9)
    means = {c: {f: rng.uniform(-2, 2) for f in sg.PROFILE_FEATURES} for c in range(40)} | {40: dict.fromkeys(sg.PROFILE_FEATURES, 0.0)}
    rows = [(c, f, z) for c, own in means.items() for f, z in own.items()]
    found = {r.cluster: (r.archetype, r.score) for r in sg.label_archetypes(spark.createDataFrame(rows, "cluster int, feature string, mean_z double")).collect()}
    for c, own in means.items():
        scores = {name: fmean(sign * own[f] for f, sign in terms.items()) for name, terms in signs.items()}
        best = min(scores, key=lambda name: (-scores[name], name))
        assert found[c] == (best, pytest.approx(scores[best], abs=1e-12))
    assert found[40][0] == "Commuter origin" and len({name for name, _ in found.values()}) == 4


def test_representative_stations_and_ties(spark):
    rows = [(0, "b", 1.0), (0, "a", 1.0), (0, "c", 0.5), (0, "d", 3.0), (1, "e", 2.0)]
    found = sg.representative_stations(spark.createDataFrame(rows, "cluster int, station string, distance double")).collect()
    assert sorted(map(tuple, found)) == [(0, 1, "c", 0.5), (0, 2, "a", 1.0), (0, 3, "b", 1.0), (1, 1, "e", 2.0)]


def test_boundary_stations(spark):
    rng = random.Random(2)
    points = {s: (k % 3, rng.gauss(k % 3, 1), rng.gauss(0, 1)) for k, s in enumerate(NAMES)} | {"twin": (1, 0.3, 0.2), "also": (1, 0.3, 0.2)}
    frame = spark.createDataFrame([(s, *p) for s, p in points.items()], "station string, cluster int, x double, y double")
    centers = {c: np.mean([p[1:] for p in points.values() if p[0] == c], axis=0) for c in range(3)}
    expected = []
    for s, p in points.items():
        (near, a), (far, b) = sorted((math.dist(p[1:], center), c) for c, center in centers.items())[:2]
        expected.append((round(far - near, 9), s, a, b))
    found = sg.boundary_stations(frame, 9, ["x", "y"]).orderBy("rank").collect()
    assert [(round(r.gap, 9), r.station, r.nearest_cluster, r.second_cluster) for r in found] == sorted(expected)[:9]
    assert [r["rank"] for r in found] == list(range(1, 10))


def test_hierarchical_clusters_recover_planted_groups(spark):
    rng = random.Random(1)
    centers = [(0, 0), (0, 40), (40, 0), (41, 42)]
    rows = [(f"{g}-{k}", 1000 - 100 * g + k, x + rng.random(), y + rng.random()) for g, (x, y) in enumerate(centers) for k in range(6)]
    frame = spark.createDataFrame(rows, "station string, total_demand bigint, x double, y double")
    found = sg.bisecting_stations(frame, 4, cols=["x", "y"]).collect()
    assert {(r.station[0], r.cluster) for r in found} == {("0", 3), ("1", 2), ("2", 1), ("3", 0)}  # numbered by rising demand
    own = defaultdict(list)
    for _, _, x, y in [r for r in rows if r[0][0] == "2"]:
        own["x"].append(x), own["y"].append(y)
    for r in (r for r in found if r.station[0] == "2"):
        assert r.distance == pytest.approx(math.dist((r.x, r.y), (fmean(own["x"]), fmean(own["y"]))))


def test_contributions_equal_their_definition(spark, made):
    _, cluster, frame = made
    names = ["peak_ratio", "imbalance_ratio", "total_demand"]
    model = ex.fit_forest(frame.withColumn("aim", frame.total_demand * 3 - frame.peak_ratio), names, "aim", num_trees=5, max_depth=3)
    rows = {r.station: [r[f] for f in names] for r in frame.collect()}
    background = [rows[s] for s in NAMES[:4]]
    shap = ex.station_shap(model, frame, frame.where("station < 'S04'"), names).persist()
    found = {(r.station, r.feature): r.phi for r in shap.collect()}

    def mean(own: list[float], taken: set[int]) -> float:
        return fmean(model.predict(Vectors.dense([own[i] if i in taken else b[i] for i in range(3)])) for b in background)

    expected = defaultdict(float)
    for s, own in rows.items():
        for order in itertools.permutations(range(3)):  # a feature's average gain over all orders in which features become known
            for k, i in enumerate(order):
                expected[s, names[i]] += (mean(own, set(order[: k + 1])) - mean(own, set(order[:k]))) / 6
    assert found == pytest.approx(dict(expected), abs=1e-9) and any(abs(v) > 1 for v in found.values())

    by_cluster = {(r.cluster, r.feature): (r.members, r.mean_phi, r.mean_abs_phi) for r in ex.cluster_shap(shap, frame).collect()}
    own = {c: [s for s, x in zip(NAMES, cluster) if x == c] for c in range(3)}
    close(by_cluster, {(c, f): (len(m), fmean(expected[s, f] for s in m), fmean(abs(expected[s, f]) for s in m)) for c, m in own.items() for f in names})

    drivers = {}
    for i, f in enumerate(names):
        covariance = np.cov([rows[s][i] for s in NAMES], [expected[s, f] for s in NAMES], bias=True)[0, 1]
        drivers[f] = (fmean(abs(expected[s, f]) for s in NAMES), "positive" if covariance > 0 else "negative")
    order = sorted(drivers, key=lambda f: -drivers[f][0])
    assert [(r.feature, r.direction) for r in ex.demand_drivers(shap).orderBy("rank").collect()] == [(f, drivers[f][1]) for f in order]


def test_comparison_of_models(spark):
    inputs = models.model_inputs(spark, table_dir("sf0.001"))
    forest = models.forest_frame(inputs, models.forest_fit(inputs)).where("split = 'test'")
    found = {r.model: (r.rmse, r.r2) for r in models.model_comparison(spark, table_dir("sf0.001")).collect()}
    predictions = {models.MEAN_BASELINE: models.mean_predictions(inputs), models.OLS_BASELINE: models.fit_ols(inputs).predictions.where("split = 'test'"), models.FOREST_MODEL: forest}
    expected = {}
    for name, rows in predictions.items():
        y, guess = np.array([(r.actual, r.predicted) for r in rows.collect()], float).T
        expected[name] = (math.sqrt(((y - guess) ** 2).mean()), 1 - ((y - guess) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    close(found, expected)


def test_archetype_map_joins_each_station_with_its_features(spark):
    seg = segments.segment(spark, table_dir("sf0.001"))
    names = {r.cluster: r.archetype for r in sg.label_archetypes(segments.profiles_of(seg)).collect()}
    own = {r.station: r for r in stations(spark, table_dir("sf0.001")).collect()}
    rows = segments.archetype_map(seg).collect()
    assert {r.station: r.cluster for r in rows} == {r.station: r.cluster for r in seg.clusters.collect()} and len(rows) > 100
    for r in rows:
        s = own[r.station]
        assert r.archetype == names[r.cluster]
        assert r[3:] == (s.total_demand, s.peak_ratio, s.imbalance_ratio, s.mode_diversity, s.dominant_mode)


def test_planning_notes(spark):
    kinds = ["Destination hub", "Commuter origin", "Interchange", "Local stop"]
    rows = [(f"S{k}", kinds[k % 4], 10 * k) for k in range(1, 14)]  # the upper quartile begins at 100
    found = segments.planning_notes_of(spark.createDataFrame(rows, "station string, archetype string, total_demand bigint")).collect()
    assert sorted(map(tuple, found)) == [
        ("S10", "Interchange", 100, "interchange investment"),
        ("S12", "Destination hub", 120, "capacity"),
        ("S13", "Commuter origin", 130, "frequency"),
    ]


def test_preview_rows_occur_in_the_table(spark):
    raw = raw_journeys(spark, table_dir("sf0.001"))
    shown = quality.preview_rows(raw)
    assert shown.columns == raw.columns and shown.count() == 3
    assert shown.exceptAll(raw).isEmpty()


def test_model_features_are_profiled():
    assert set(MODEL_FEATURES) < set(sg.PROFILE_FEATURES)


def test_the_bend_of_the_elbow_curve_is_chosen(spark, scratch):
    assert sg.choose_k([(2, 100.0), (3, 40.0), (4, 15.0), (5, 12.0), (6, 10.0)]) == 4
    assert sg.choose_k([(2, 0.0), (3, 0.0)]) == 2
    names = segments.archetype_segmentation_run(spark, table_dir("sf0.001"), scratch).collect()
    chosen = spark.read.parquet(f"{scratch}/elbow_curve").where("chosen").collect()
    assert len(chosen) == 1 and len(names) == chosen[0].k
