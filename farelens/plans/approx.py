"""Approximate summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import approx as ap
from farelens.operators import flows as fl
from farelens.plans.common import od, rail, stations
from farelens.session import checkpointed


def approx_distinct_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct directed pairs per rail mode."""
    return ap.approx_distinct_od_pairs(rail(spark, source_dir))


def approx_peak_ratio_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of station peak ratio."""
    return ap.approx_peak_ratio_quantiles(stations(spark, source_dir))


def approx_top_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directed pairs carrying at least 0.2% of rail journeys."""
    return ap.approx_top_od_pairs(checkpointed(fl.od_pair_totals(od(spark, source_dir))))
