"""Model jobs: model frame, split, standardised features, baselines, forest and comparison.

Each job computes the station features once, pins them (and the model frame
with its split) with a reliable checkpoint in the shared folder, and runs
every model step from those small materialised tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators import explain as ex
from farelens.operators import regression as rg
from farelens.plans.common import stations, with_journeys
from farelens.schema import MODEL_FEATURES, TARGET
from farelens.session import new_run_dir
from farelens.sources.journeys import write_stage

Z_FEATURES = tuple("z_" + f for f in MODEL_FEATURES)
MEAN_BASELINE = "Mean predictor"
OLS_BASELINE = "OLS regression"
FOREST_MODEL = "Random forest"


@dataclass
class ModelInputs:
    """Materialised station features and model frame (with ``split``) of one table folder."""

    st: DataFrame
    frame: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.frame.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.frame.filter(F.col("split") == "test")


def model_inputs(spark: SparkSession, source_dir: str, seed: int = 42) -> ModelInputs:
    """Station features and the split model frame, each checkpointed once."""
    st = rg.materialise(stations(spark, source_dir))
    frame = rg.model_frame(st)
    framed = rg.materialise(frame.join(rg.holdout_split(frame, seed=seed), "station"))
    return ModelInputs(st=st, frame=framed)


def standardized(inputs: ModelInputs) -> DataFrame:
    """The model frame with ``z_`` features scaled by training-set statistics."""
    stats = rg.collect_stats(rg.scaling_stats(inputs.train, MODEL_FEATURES))
    return rg.standardize(inputs.frame, stats, MODEL_FEATURES)


@dataclass
class OlsFit:
    intercept: float
    beta: list[float]
    predictions: DataFrame


def fit_ols(inputs: ModelInputs) -> OlsFit:
    """Least squares on the standardised training rows; predictions for every station."""
    z = standardized(inputs)
    sums = rg.normal_equation_sums(z.filter(F.col("split") == "train"), Z_FEATURES, TARGET).first().asDict()
    intercept, beta = rg.solve_min_norm(sums, len(Z_FEATURES))
    preds = z.select(
        "station",
        "split",
        F.col(TARGET).cast("long").alias("actual"),
        rg.linear_prediction(intercept, beta, Z_FEATURES).cast("double").alias("predicted"),
    )
    return OlsFit(intercept, [float(b) for b in beta], preds)


def mean_predictions(inputs: ModelInputs) -> DataFrame:
    """Every test station predicted the training mean demand."""
    return rg.mean_baseline(inputs.train, inputs.test)


def coefficients_frame(spark: SparkSession, beta: list[float]) -> DataFrame:
    """``rank, feature, coef, direction``: slopes in journeys per standard deviation, ascending."""
    rows = sorted(zip(MODEL_FEATURES, beta), key=lambda fc: (fc[1], fc[0]))
    data = [
        (i + 1, f, float(c), "increases demand" if c > 0 else "decreases demand") for i, (f, c) in enumerate(rows)
    ]
    schema = T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("coef", T.DoubleType()),
            T.StructField("direction", T.StringType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def forest_fit(inputs: ModelInputs):
    return ex.fit_forest(inputs.train)


def forest_frame(inputs: ModelInputs, model) -> DataFrame:
    scored = ex.predict(model, inputs.frame)
    return scored.select(
        "station", "split", F.col(TARGET).cast("long").alias("actual"), F.col("predicted").cast("double")
    )


def holdout_metrics(named: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [df.select(F.lit(name).alias(label), "actual", "predicted") for name, df in named.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return rg.regression_metrics(union, label)


# ---- registered jobs -------------------------------------------------------


def model_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations with complete features and target."""
    return rg.model_frame(stations(spark, source_dir))


def holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded 80/20 split of the model stations."""
    return model_inputs(spark, source_dir).frame.select("station", "split")


def standardized_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model features as training-set z-scores."""
    return standardized(model_inputs(spark, source_dir)).select("station", "split", *Z_FEATURES)


def mean_baseline_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test stations with the training mean as prediction."""
    return mean_predictions(model_inputs(spark, source_dir))


def ols_coefficients(spark: SparkSession, source_dir: str) -> DataFrame:
    """OLS slopes on the standardised features."""
    return coefficients_frame(spark, fit_ols(model_inputs(spark, source_dir)).beta)


def ols_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """OLS predictions of every model station."""
    return fit_ols(model_inputs(spark, source_dir)).predictions


def baseline_metrics(inputs: ModelInputs, out_dir: str | None = None) -> DataFrame:
    """RMSE and R² of the mean predictor and OLS on the test stations; optionally written."""
    fit = fit_ols(inputs)
    metrics = holdout_metrics(
        {MEAN_BASELINE: mean_predictions(inputs), OLS_BASELINE: fit.predictions.filter(F.col("split") == "test")},
        "baseline",
    )
    if out_dir is not None:
        spark = inputs.frame.sparkSession
        write_stage(metrics.coalesce(1), f"{out_dir}/baseline_metrics")
        write_stage(coefficients_frame(spark, fit.beta).coalesce(1), f"{out_dir}/ols_coefficients")
        return spark.read.parquet(f"{out_dir}/baseline_metrics")
    return metrics


def baseline_model_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold-out error of the mean and OLS baselines; writes metrics and coefficients."""
    out = out_dir or new_run_dir(spark, "baseline")
    return baseline_metrics(model_inputs(spark, source_dir), out)


def forest_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest predictions of every model station."""
    inputs = model_inputs(spark, source_dir)
    return forest_frame(inputs, forest_fit(inputs))


def model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE and R² of forest, OLS and mean predictor on one split."""
    inputs = model_inputs(spark, source_dir)
    fit = fit_ols(inputs)
    forest = forest_frame(inputs, forest_fit(inputs))
    return holdout_metrics(
        {
            MEAN_BASELINE: mean_predictions(inputs),
            OLS_BASELINE: fit.predictions.filter(F.col("split") == "test"),
            FOREST_MODEL: forest.filter(F.col("split") == "test"),
        },
        "model",
    )


MODEL_FRAME_SQL = with_journeys(
    """SELECT station, peak_ratio, imbalance_ratio, mode_diversity, mode_share_underground, mode_share_national_rail,
       mode_share_overground, mode_share_dlr, total_demand
FROM st WHERE peak_ratio IS NOT NULL AND imbalance_ratio IS NOT NULL AND mode_diversity IS NOT NULL
  AND total_demand IS NOT NULL"""
)
