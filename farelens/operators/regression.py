"""Baseline demand models: model frame, seeded split, standardisation, OLS, metrics.

The model works on one row per station, so its inputs are tiny next to the
journeys they summarise. Everything that touches rows runs on Spark: the
split, the scaling statistics, the normal-equation sums and the scoring. Only
the 7 × 7 solve of the normal equations happens on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.schema import MODEL_FEATURES, TARGET

# Relative eigenvalue cut-off below which a direction of the feature
# covariance is treated as exactly collinear.
RANK_TOLERANCE = 1e-9


def model_frame(st: DataFrame, features: Sequence[str] = MODEL_FEATURES, target: str = TARGET) -> DataFrame:
    """Stations with the target and every feature non-null, values unchanged."""
    return st.select("station", *features, target).dropna(subset=[*features, target])


def materialise(frame: DataFrame, partitions: int = 8) -> DataFrame:
    """Pin a station-level frame: fixed hash partitioning, sorted, checkpointed.

    Seeded MLlib fits depend on partitioning and row order, so the frame is
    laid out the same way on every run and its lineage is cut in the shared
    checkpoint folder; later steps read it many times without rescanning
    journeys.
    """
    from farelens.session import checkpoint_root

    checkpoint_root(frame.sparkSession)
    laid_out = frame.repartition(partitions, "station").sortWithinPartitions("station")
    return laid_out.checkpoint(eager=True)


def split_key(seed: int = 42) -> Column:
    """Seeded hash of the station name that orders the stations for the split."""
    return F.xxhash64(F.lit(seed), F.col("station"))


def holdout_split(frame: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """``station, split``: exactly ``ceil(test_size × n)`` stations are ``test``.

    Membership depends only on the seed and the station names (a seeded hash
    order), never on partitioning. The numbering window sees one row per
    station of the model frame.
    """
    order = Window.orderBy(split_key(seed), F.col("station"))
    everyone = Window.partitionBy(F.lit(0))
    n_test = F.ceil(F.count(F.lit(1)).over(everyone) * F.lit(test_size) - F.lit(1e-9))
    return frame.select(
        "station",
        F.when(F.row_number().over(order) <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def scaling_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: mean and population sd of each feature (sd 0 replaced by 1)."""
    aggs = []
    for f in features:
        aggs.append(F.avg(f).alias(f"mean_{f}"))
        sd = F.stddev_pop(f)
        aggs.append(F.when(sd > 0, sd).otherwise(F.lit(1.0)).alias(f"sd_{f}"))
    return df.agg(*aggs)


def standardize(df: DataFrame, stats_row: dict, features: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature>`` columns from collected scaling statistics."""
    cols = [
        ((F.col(f) - F.lit(float(stats_row[f"mean_{f}"]))) / F.lit(float(stats_row[f"sd_{f}"]))).alias(prefix + f)
        for f in features
    ]
    return df.select("*", *cols)


def collect_stats(stats: DataFrame) -> dict:
    """The single row of :func:`scaling_stats` as a dict; without stations, means are 0."""
    return {name: 0.0 if value is None else value for name, value in stats.first().asDict().items()}


def normal_equation_sums(df: DataFrame, columns: Sequence[str], target: str, weight: Column | int = 1) -> DataFrame:
    """One row of the sums needed for least squares, each row weighted: n, Σx, Σy, Σy², Σxxᵀ, Σxy."""
    aggs = [F.sum(F.lit(weight)).alias("n"), F.sum(F.col(target).cast("double") * weight).alias("sy"),
            F.sum(F.col(target).cast("double") ** 2 * weight).alias("syy")]
    for i, a in enumerate(columns):
        aggs.append(F.sum(F.col(a) * weight).alias(f"s{i}"))
        aggs.append(F.sum(F.col(a) * F.col(target) * weight).alias(f"sxy{i}"))
        for j in range(i, len(columns)):
            aggs.append(F.sum(F.col(a) * F.col(columns[j]) * weight).alias(f"sxx{i}_{j}"))
    return df.agg(*aggs)


def solve_min_norm(sums: dict, p: int) -> tuple[float, np.ndarray]:
    """Intercept and slopes minimising squared error; minimum-norm slopes if collinear.

    Works on the centred covariance: its pseudo-inverse, with eigenvalues
    below ``RANK_TOLERANCE`` × the largest treated as zero, gives the
    minimum-norm solution when the features are linearly dependent.
    """
    n = float(sums["n"] or 0)
    if n == 0:
        return 0.0, np.zeros(p)
    mx = np.array([sums[f"s{i}"] for i in range(p)], dtype=float) / n
    my = float(sums["sy"]) / n
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = sums[f"sxx{i}_{j}"]
    cov = xx / n - np.outer(mx, mx)
    xy = np.array([sums[f"sxy{i}"] for i in range(p)], dtype=float) / n - mx * my
    vals, vecs = np.linalg.eigh(cov)
    cut = RANK_TOLERANCE * max(float(vals.max()), 0.0)
    inv = np.array([1.0 / v if v > cut and v > 0 else 0.0 for v in vals])
    beta = vecs @ (inv * (vecs.T @ xy))
    intercept = my - float(mx @ beta)
    return intercept, beta


def linear_prediction(intercept: float, beta: Sequence[float], columns: Sequence[str]) -> Column:
    expr = F.lit(float(intercept))
    for b, c in zip(beta, columns):
        expr = expr + F.lit(float(b)) * F.col(c)
    return expr


def fit_poisson(df: DataFrame, columns: Sequence[str], target: str, rounds: int = 50) -> list[float]:
    """Constant and slopes of the logarithm of ``target`` (positive counts) that make the counts likeliest.

    Each round is one aggregate: least squares on the rows, weighted by what
    the round before expected, until the coefficients stay as they are.
    """
    found, log_mean = None, F.ln(target)
    for _ in range(rounds):
        mean = F.exp(log_mean)
        rows = df.withColumn("_weight", mean).withColumn("_aim", log_mean + F.col(target) / mean - 1)
        intercept, beta = solve_min_norm(normal_equation_sums(rows, columns, "_aim", F.col("_weight")).first().asDict(), len(columns))
        new = [float(intercept), *map(float, beta)]
        if found and np.allclose(new, found, rtol=1e-11, atol=1e-11):
            break
        found, log_mean = new, linear_prediction(new[0], new[1:], columns)
    return new


def mean_baseline(train: DataFrame, test: DataFrame, target: str = TARGET, key: str = "station") -> DataFrame:
    """Every test row predicted the training mean of ``target`` (``key, actual, predicted``).

    The mean is a scalar subquery of one global aggregate over the training rows.
    """
    train_mean = train.select(F.avg(F.col(target).cast("double"))).scalar()
    return test.select(key, F.col(target).cast("long").alias("actual"), train_mean.cast("double").alias("predicted"))


def regression_metrics(predictions: DataFrame, group: str, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Per ``group``: RMSE and R² with SST about that group's own mean.

    For a constant actual (SST = 0), R² is 1 when every prediction is exact,
    else 0.
    """
    y, yhat = F.col(actual).cast("double"), F.col(predicted).cast("double")
    agg = predictions.groupBy(group).agg(
        F.avg((y - yhat) ** 2).alias("mse"),
        F.sum((y - yhat) ** 2).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
    return agg.select(group, F.sqrt("mse").alias("rmse"), r2.alias("r2"))
