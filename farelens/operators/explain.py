"""Random forest of station demand and exact Shapley contributions of its features.

Shapley values are computed as a Spark job: every station is expanded into
all 2^p feature subsets × a fixed background sample, the forest scores the
composite rows, and the subset values are combined with the Shapley weights
by a grouped sum. With p = 7 that is 128 × B predictions per station; the
cost doubles with each feature, so p is checked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.schema import MODEL_FEATURES, TARGET

MAX_SHAP_FEATURES = 12


def assemble(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    target: str = TARGET,
    num_trees: int = 50,
    max_depth: int = 6,
    seed: int = 42,
) -> RandomForestRegressionModel | None:
    """Average of ``num_trees`` regression trees on bootstrap samples of ``train``; none without rows."""
    if train.isEmpty():
        return None
    data = assemble(train, features).select("features", F.col(target).cast("double").alias("label"))
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
    )
    return rf.fit(data)


def predict(model: RandomForestRegressionModel, df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``df`` with a ``predicted`` column, null without a model."""
    if model is None:
        return df.withColumn("predicted", F.lit(None).cast("double"))
    scored = model.transform(assemble(df, features))
    return scored.drop("features").withColumnRenamed("prediction", "predicted")


def shapley_weight(size: int, p: int) -> float:
    """|S|! (p − |S| − 1)! / p! for a subset of ``size`` features without i."""
    return math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)


def station_shap(
    model: RandomForestRegressionModel,
    points: DataFrame,
    background: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    partitions: int = 8,
) -> DataFrame:
    """``station, feature, value, phi``: exact Shapley values over all 2^p subsets.

    v(S) is the mean prediction over the background rows with the features in
    S taken from the station. φᵢ = Σ_S w(S, i) v(S), where w is the Shapley
    weight when i ∈ S and minus the weight of S without i when i ∉ S, so the
    subset values are combined by a single grouped sum and no join. The
    background (a bounded sample of training rows) is packed into one array by
    a scalar subquery and exploded against every station and subset.
    """
    if model is None:
        return points.select("station", F.lit("").alias("feature"), F.lit(0.0).alias("value"), F.lit(0.0).alias("phi")).limit(0)
    p = len(features)
    if p > MAX_SHAP_FEATURES:
        raise ValueError(f"{p} features make {2 ** p} subsets; at most {MAX_SHAP_FEATURES} are supported")
    bg = background.select(F.struct(*[F.col(f).cast("double").alias(f) for f in features]).alias("b"))
    bg_list = bg.select(F.collect_list("b")).scalar()
    pts = points.select("station", *[F.col(f).cast("double").alias(f) for f in features]).repartition(
        partitions, "station"
    )
    expanded = pts.select(
        "station",
        *features,
        F.explode(F.sequence(F.lit(0), F.lit(2**p - 1))).alias("subset"),
    ).select("*", F.explode(bg_list).alias("bg"))
    composite = expanded.select(
        "station",
        "subset",
        *[
            F.when(F.col("subset").bitwiseAND(F.lit(1 << i)) != 0, F.col(f)).otherwise(F.col(f"bg.{f}")).alias(f)
            for i, f in enumerate(features)
        ],
    )
    scored = model.transform(assemble(composite, features))
    values = scored.groupBy("station", "subset").agg(F.avg("prediction").alias("v"))
    size = F.bit_count(F.col("subset"))
    weights = []
    for i in range(p):
        has_i = F.col("subset").bitwiseAND(F.lit(1 << i)) != 0
        w_in = F.lit(0.0)
        w_out = F.lit(0.0)
        for s in range(p):
            w_in = F.when(size == s + 1, F.lit(shapley_weight(s, p))).otherwise(w_in)
            w_out = F.when(size == s, F.lit(shapley_weight(s, p))).otherwise(w_out)
        weights.append(F.struct(F.lit(features[i]).alias("feature"), F.when(has_i, w_in).otherwise(-w_out).alias("w")))
    terms = values.select("station", "v", F.inline(F.array(*weights)))
    phi = terms.groupBy("station", "feature").agg(F.sum(F.col("w") * F.col("v")).alias("phi"))
    vals = points.select(
        "station",
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    )
    return vals.join(phi, ["station", "feature"]).select("station", "feature", "value", "phi")


def background_rows(train: DataFrame, size: int = 16, seed: int = 7) -> DataFrame:
    """A fixed background sample: the ``size`` training rows of smallest seeded hash."""
    return train.orderBy(F.xxhash64(F.lit(seed), F.col("station")), "station").limit(size)


def cluster_shap(shap: DataFrame, clusters: DataFrame) -> DataFrame:
    """Mean and mean absolute contribution per cluster and feature."""
    return (
        shap.join(clusters.select("station", "cluster"), "station")
        .groupBy("cluster", "feature")
        .agg(
            F.count(F.lit(1)).cast("long").alias("members"),
            F.avg("phi").alias("mean_phi"),
            F.avg(F.abs("phi")).alias("mean_abs_phi"),
        )
    )


def demand_drivers(shap: DataFrame) -> DataFrame:
    """Feature importance (mean |φ|) and direction (sign of cov(value, φ))."""
    agg = shap.groupBy("feature").agg(
        F.avg(F.abs("phi")).alias("importance"), F.covar_pop("value", "phi").alias("cov")
    )
    direction = (
        F.when(F.col("cov") > 0, F.lit("positive")).when(F.col("cov") < 0, F.lit("negative")).otherwise(F.lit("none"))
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return agg.select(
        F.row_number().over(order).cast("int").alias("rank"), "feature", "importance", direction.alias("direction")
    )
