"""Segmentation, explanation and planning jobs built on the model frame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators import explain as ex
from farelens.operators import flows as fl
from farelens.operators import regression as rg
from farelens.operators import segmentation as sg
from farelens.plans.common import od
from farelens.plans.models import (
    FOREST_MODEL,
    MEAN_BASELINE,
    OLS_BASELINE,
    ModelInputs,
    fit_ols,
    forest_frame,
    mean_predictions,
    model_inputs,
    holdout_metrics,
)
from farelens.session import new_run_dir
from farelens.sources.journeys import write_stage


@dataclass
class Segmentation:
    inputs: ModelInputs
    points: DataFrame
    clusters: DataFrame


def segment(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 42) -> Segmentation:
    """K-means clusters of the model stations, materialised once."""
    inputs = model_inputs(spark, source_dir)
    points = rg.materialise(sg.zscore_points(inputs.frame))
    clusters = rg.materialise(sg.kmeans_stations(points, k, seed))
    return Segmentation(inputs, points, clusters)


def profiles_of(seg: Segmentation) -> DataFrame:
    frame = seg.inputs.frame.join(
        seg.inputs.st.select("station", "am_peak_departures", "pm_peak_arrivals"), "station"
    )
    return sg.cluster_profiles(frame, seg.clusters)


def archetype_map(seg: Segmentation) -> DataFrame:
    labels = sg.label_archetypes(profiles_of(seg))
    st = seg.inputs.st
    return (
        seg.clusters.select("station", "cluster")
        .join(labels.select("cluster", "archetype"), "cluster")
        .join(st.select("station", "total_demand", "peak_ratio", "imbalance_ratio", "mode_diversity", "dominant_mode"), "station")
        .select(
            "station",
            F.col("cluster").cast("int"),
            "archetype",
            "total_demand",
            "peak_ratio",
            "imbalance_ratio",
            "mode_diversity",
            "dominant_mode",
        )
    )


# Study actions per archetype for high-demand stations.
PLANNING_ACTIONS: tuple[tuple[str, str], ...] = (
    ("Destination hub", "capacity"),
    ("Commuter origin", "frequency"),
    ("Interchange", "interchange investment"),
)


def planning_notes_of(amap: DataFrame, quantile: float = 0.75) -> DataFrame:
    """Stations at or above the demand quantile whose archetype calls for study."""
    q = amap.select(F.percentile(F.col("total_demand").cast("double"), quantile)).scalar()
    action = None
    for arch, act in PLANNING_ACTIONS:
        cond = F.col("archetype") == arch
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return (
        amap.filter(F.col("total_demand") >= q)
        .select("station", "archetype", "total_demand", action.alias("action"))
        .filter(F.col("action").isNotNull())
    )


def shap_of(seg: Segmentation, background: int = 16) -> tuple[DataFrame, object]:
    model = ex.fit_forest(seg.inputs.train)
    bg = ex.background_rows(seg.inputs.train, background)
    return ex.station_shap(model, seg.inputs.frame, bg), model


# ---- registered jobs -------------------------------------------------------


def kmeans_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four k-means clusters of the stations, numbered by demand."""
    return segment(spark, source_dir).clusters.select("station", F.col("cluster").cast("int"), "distance")


def hierarchical_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four bisecting (divisive hierarchical) clusters of the stations."""
    inputs = model_inputs(spark, source_dir)
    points = rg.materialise(sg.zscore_points(inputs.frame))
    return sg.bisecting_stations(points).select("station", F.col("cluster").cast("int"), "distance")


def cluster_silhouette(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silhouette of every station under the k-means clusters."""
    return sg.silhouette(segment(spark, source_dir).clusters)


def elbow_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inertia of k-means for k = 2 … 8."""
    inputs = model_inputs(spark, source_dir)
    points = rg.materialise(sg.zscore_points(inputs.frame))
    rows = sg.elbow_curve(points)
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("inertia", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def cluster_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, means and distinctive features of each cluster."""
    return profiles_of(segment(spark, source_dir))


def label_archetypes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archetype name of each cluster."""
    return sg.label_archetypes(profiles_of(segment(spark, source_dir)))


def representative_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three stations nearest each centroid."""
    return sg.representative_stations(segment(spark, source_dir).clusters)


def boundary_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 stations nearest the boundary between two clusters."""
    return sg.boundary_stations(segment(spark, source_dir).clusters)


def similar_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each station, the five stations structurally most like it."""
    return sg.similar_stations(rg.materialise(sg.zscore_points(model_inputs(spark, source_dir).frame)))


def station_archetype_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each station with its cluster, archetype and key features."""
    return archetype_map(segment(spark, source_dir))


def planning_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-demand stations flagged for capacity, frequency or interchange study."""
    return planning_notes_of(archetype_map(segment(spark, source_dir)))


def station_shap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapley contributions of each feature to each station's forest prediction."""
    inputs = model_inputs(spark, source_dir)
    model = ex.fit_forest(inputs.train)
    return ex.station_shap(model, inputs.frame, ex.background_rows(inputs.train))


def cluster_shap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean contributions per cluster and feature."""
    seg = segment(spark, source_dir)
    shap, _ = shap_of(seg)
    return ex.cluster_shap(shap, seg.clusters)


def demand_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature importance and direction from the Shapley values."""
    inputs = model_inputs(spark, source_dir)
    model = ex.fit_forest(inputs.train)
    return ex.demand_drivers(ex.station_shap(model, inputs.frame, ex.background_rows(inputs.train)))


def archetype_segmentation_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster, choose k, profile and name: writes each table, returns the named clusters with sizes.

    The number of clusters is the bend of the elbow curve, which is written
    with the choice marked.
    """
    out = out_dir or new_run_dir(spark, "segmentation")
    inputs = model_inputs(spark, source_dir)
    points = rg.materialise(sg.zscore_points(inputs.frame))
    curve = sg.elbow_curve(points)
    k = sg.choose_k(curve)
    rows = [(n, inertia, n == k) for n, inertia in curve]
    write_stage(spark.createDataFrame(rows, "k int, inertia double, chosen boolean").coalesce(1), f"{out}/elbow_curve")
    seg = Segmentation(inputs, points, rg.materialise(sg.kmeans_stations(points, k)))
    write_stage(seg.clusters.select("station", "cluster", "distance"), f"{out}/kmeans_stations")
    profiles = profiles_of(seg)
    write_stage(profiles.coalesce(1), f"{out}/cluster_profiles")
    labels = sg.label_archetypes(spark.read.parquet(f"{out}/cluster_profiles"))
    write_stage(labels.coalesce(1), f"{out}/label_archetypes")
    sizes = seg.clusters.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return spark.read.parquet(f"{out}/label_archetypes").join(sizes, "cluster")


def demand_explanation_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest, comparison with baselines, per-station and per-cluster contributions; returns the comparison."""
    out = out_dir or new_run_dir(spark, "explanation")
    seg = segment(spark, source_dir)
    shap, model = shap_of(seg)
    write_stage(shap, f"{out}/station_shap")
    shap_w = spark.read.parquet(f"{out}/station_shap")
    write_stage(ex.cluster_shap(shap_w, seg.clusters).coalesce(1), f"{out}/cluster_shap")
    write_stage(ex.demand_drivers(shap_w).coalesce(1), f"{out}/demand_drivers")
    inputs = seg.inputs
    comparison = holdout_metrics(
        {
            MEAN_BASELINE: mean_predictions(inputs),
            OLS_BASELINE: fit_ols(inputs).predictions.filter(F.col("split") == "test"),
            FOREST_MODEL: forest_frame(inputs, model).filter(F.col("split") == "test"),
        },
        "model",
    )
    write_stage(comparison.coalesce(1), f"{out}/model_comparison")
    return spark.read.parquet(f"{out}/model_comparison")


def planning_insights_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archetype map, corridor summary and flagged stations, written together; returns the flags."""
    out = out_dir or new_run_dir(spark, "planning")
    seg = segment(spark, source_dir)
    write_stage(archetype_map(seg), f"{out}/station_archetype_map")
    amap = spark.read.parquet(f"{out}/station_archetype_map")
    write_stage(fl.corridor_summary(fl.corridors(od(spark, source_dir))).coalesce(1), f"{out}/corridor_summary")
    write_stage(planning_notes_of(amap).coalesce(1), f"{out}/planning_notes")
    return spark.read.parquet(f"{out}/planning_notes")
