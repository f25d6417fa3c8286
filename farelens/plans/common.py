"""Inputs shared by the jobs: raw, clean and rail journeys, the matrix and station features.

Every job takes the folder holding the tables (``source_dir``) and builds its
plan from the raw journeys, so Catalyst sees the whole lineage and pushes
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators.cleaning import CLEAN_WITH_PERIOD_SQL, clean_journeys
from farelens.operators.flows import OD_MATRIX_SQL, od_matrix
from farelens.operators.stations import STATION_FEATURES_SQL, station_features
from farelens.sources.journeys import read_journeys, read_stations, table_path


def raw_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw journey table of ``source_dir``."""
    return read_journeys(spark, table_path(source_dir, "journeys"))


def station_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """The station register of ``source_dir``."""
    return read_stations(spark, table_path(source_dir, "stations"))


def clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean bus and rail journeys."""
    return clean_journeys(raw_journeys(spark, source_dir))


def rail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rail journeys."""
    return clean(spark, source_dir).filter(F.col("network") == "rail")


def od(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rail origin-destination matrix."""
    return od_matrix(rail(spark, source_dir))


def stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station features of the rail journeys."""
    return station_features(rail(spark, source_dir))


# DuckDB common table expressions over a view ``journeys``: clean journeys,
# clean rail journeys, the matrix and the station features.
JOURNEY_CTES = (
    f"clean AS ({CLEAN_WITH_PERIOD_SQL}),\n"
    "rail AS (SELECT * FROM clean WHERE network = 'rail'),\n"
    f"od AS ({OD_MATRIX_SQL}),\n"
    f"st AS ({STATION_FEATURES_SQL})"
)


def with_journeys(body: str) -> str:
    """A DuckDB query over ``journeys`` with the shared CTEs in scope."""
    return f"WITH {JOURNEY_CTES}\n{body}"
