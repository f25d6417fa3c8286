"""The weekly job: clean, origin-destination analysis, station features, baseline models.

Each stage reads what the previous stage wrote, under one run folder in the
shared checkpoint folder. The raw profile is a separate job
(:func:`farelens.plans.profile.raw_profile_report`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import regression as rg
from farelens.operators.flows import od_matrix
from farelens.operators.stations import station_features
from farelens.plans.cleaning import clean_and_split_journeys, read_clean
from farelens.plans.models import ModelInputs, baseline_metrics
from farelens.plans.od import build_od_report
from farelens.plans.station_reports import build_station_report
from farelens.session import new_run_dir


def full_week_run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the weekly stages in order and return the baseline metrics."""
    out = out_dir or new_run_dir(spark, "week")
    clean_and_split_journeys(spark, source_dir, f"{out}/clean_stage")
    rail = read_clean(spark, f"{out}/clean_stage/clean", network="rail")
    build_od_report(od_matrix(rail), f"{out}/od")
    st_path = build_station_report(station_features(rail), f"{out}/stations")
    st = rg.materialise(spark.read.parquet(st_path))
    frame = rg.model_frame(st)
    framed = rg.materialise(frame.join(rg.holdout_split(frame), "station"))
    metrics = baseline_metrics(ModelInputs(st=st, frame=framed), f"{out}/models")
    return metrics.select("baseline", F.col("rmse").cast("double"), F.col("r2").cast("double"))
