"""Model invariants on real tables: split, scaling, OLS, forest, clusters, silhouette, Shapley, planning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from helpers import table_dir
from pyspark.sql import functions as F

from farelens.operators import explain as ex
from farelens.operators import segmentation as sg
from farelens.plans import approx, models, segments
from farelens.plans.common import od, rail, stations
from farelens.schema import MODEL_FEATURES

SOURCE = "sf0.01"


@pytest.fixture(scope="module")
def inputs(spark):
    return models.model_inputs(spark, table_dir(SOURCE))


@pytest.fixture(scope="module")
def seg(spark):
    return segments.segment(spark, table_dir(SOURCE))


def test_split_and_scaling(inputs):
    n = inputs.frame.count()
    assert inputs.test.count() == math.ceil(0.2 * n - 1e-9)
    z = models.standardized(inputs).filter("split = 'train'").toPandas()
    for f in MODEL_FEATURES:
        col = z["z_" + f]
        assert abs(col.mean()) < 1e-9
        assert col.std(ddof=0) == pytest.approx(1.0, abs=1e-9) or (col == 0).all()


def test_ols_matches_numpy(inputs):
    fit = models.fit_ols(inputs)
    z = models.standardized(inputs).toPandas().sort_values("station")
    train = z[z.split == "train"]
    x = train[["z_" + f for f in MODEL_FEATURES]].to_numpy()
    y = train["total_demand"].to_numpy(dtype=float)
    xc = x - x.mean(axis=0)
    beta = np.linalg.lstsq(xc, y - y.mean(), rcond=None)[0]
    assert np.allclose(fit.beta, beta, rtol=1e-6, atol=1e-6)
    preds = fit.predictions.toPandas().set_index("station")
    resid = (preds.loc[train.station, "actual"] - preds.loc[train.station, "predicted"]).to_numpy()
    assert abs(resid.mean()) < 1e-6
    assert np.allclose(x.T @ resid, 0.0, atol=1e-4 * len(resid))


def test_baseline_metrics_laws(inputs):
    rows = {r.baseline: r for r in models.baseline_metrics(inputs).collect()}
    assert rows["Mean predictor"].r2 <= 1e-12
    assert all(r.rmse >= 0 for r in rows.values())


def test_forest_bounds_and_repeatable(inputs):
    a = models.forest_frame(inputs, models.forest_fit(inputs)).toPandas().set_index("station")
    b = models.forest_frame(inputs, models.forest_fit(inputs)).toPandas().set_index("station")
    assert np.allclose(a.predicted, b.loc[a.index].predicted)
    train = inputs.train.toPandas()
    assert a.predicted.min() >= train.total_demand.min() - 1e-9
    assert a.predicted.max() <= train.total_demand.max() + 1e-9


def test_kmeans_fixed_point(seg):
    pts = seg.clusters.toPandas()
    zc = ["z_" + f for f in MODEL_FEATURES]
    x = pts[zc].to_numpy()
    labels = pts["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3]
    cents = np.array([x[labels == k].mean(axis=0) for k in range(4)])
    d = np.linalg.norm(x[:, None, :] - cents[None, :, :], axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert np.allclose(own, pts["distance"].to_numpy(), atol=1e-9)
    demand = [pts[labels == k].total_demand.mean() for k in range(4)]
    assert demand == sorted(demand)


def test_silhouette_matches_brute_force(seg):
    got = sg.silhouette(seg.clusters).toPandas().set_index("station").sort_index()
    pts = seg.clusters.toPandas().set_index("station").sort_index()
    x = pts[["z_" + f for f in MODEL_FEATURES]].to_numpy()
    lab = pts["cluster"].to_numpy()
    d = np.linalg.norm(x[:, None, :] - x[None, :, :], axis=2)
    expected = []
    for i in range(len(x)):
        same = lab == lab[i]
        if same.sum() == 1:
            expected.append(0.0)
            continue
        a = d[i, same].sum() / (same.sum() - 1)
        b = min(d[i, lab == k].mean() for k in set(lab) if k != lab[i])
        expected.append((b - a) / max(a, b))
    assert np.allclose(got.loc[pts.index, "silhouette"].to_numpy(), expected, atol=1e-9)


def test_shapley_values_add_up(inputs):
    model = ex.fit_forest(inputs.train)
    bg = ex.background_rows(inputs.train)
    shap = ex.station_shap(model, inputs.frame, bg).groupBy("station").agg(F.sum("phi").alias("total"))
    preds = ex.predict(model, inputs.frame).select("station", "predicted")
    base = ex.predict(model, bg).agg(F.avg("predicted")).first()[0]
    joined = shap.join(preds, "station").toPandas()
    assert np.allclose(joined.total, joined.predicted - base, atol=1e-6)


def test_labels_and_planning(spark, seg):
    labels = segments.sg.label_archetypes(segments.profiles_of(seg)).toPandas()
    assert set(labels.archetype) <= {"Commuter origin", "Destination hub", "Interchange", "Local stop"}
    amap = segments.archetype_map(seg)
    notes = segments.planning_notes_of(amap).toPandas()
    q = np.percentile(amap.toPandas().total_demand.to_numpy(dtype=float), 75)
    assert (notes.total_demand >= q).all()
    assert set(notes.action) <= {"capacity", "frequency", "interchange investment"}


def test_elbow_inertia_valid(seg):
    rows = dict(sg.elbow_curve(seg.points, ks=[2, 3]))
    assert rows[2] >= rows[3] * 0.5 and rows[2] > 0


def test_approximate_summaries(spark):
    source = table_dir(SOURCE)
    est = {r.mode: r.distinct_pairs for r in approx.approx_distinct_od_pairs(spark, source).collect()}
    r = rail(spark, source).filter(F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull())
    exact = {x["mode"]: x["n"] for x in r.groupBy("mode").agg(F.count_distinct("StartStn", "EndStation").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    vals = sorted(x.peak_ratio for x in stations(spark, source).collect() if x.peak_ratio is not None)
    n = len(vals)
    for row in approx.approx_peak_ratio_quantiles(spark, source).collect():
        ranks = [i + 1 for i, v in enumerate(vals) if v == row.value]
        assert any(abs(rk - row.q * n) <= 0.01 * n + 1 for rk in ranks)
    pairs = od(spark, source).groupBy("StartStn", "EndStation").agg(F.sum("count").alias("c")).toPandas()
    total = pairs.c.sum()
    heavy = {(x.StartStn, x.EndStation) for x in approx.approx_top_od_pairs(spark, source).collect()}
    must = {(a, b) for a, b, c in pairs.itertuples(index=False) if c >= 0.002 * total}
    assert must <= heavy
