"""Running demand aggregates over a stream of raw journeys.

Each stream cleans rows exactly as the batch job does and keeps running
counts in Spark's state store under a checkpoint in the shared folder, so a
stopped query resumes where it left off without losing or repeating rows.
The complete result of every micro-batch is written as a snapshot; the final
snapshot equals the batch aggregate over the same rows, whatever the batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.modes import chart_group
from farelens.operators.cleaning import clean_journeys
from farelens.operators.temporal import densify
from farelens.schema import RAW_SCHEMA
from farelens.session import new_run_dir
from farelens.streaming.common import latest_snapshot, one_file_glob, read_stream, run_snapshots

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("journey_hour", T.IntegerType()),
        T.StructField("mode_chart", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
OD_SCHEMA = T.StructType(
    [
        T.StructField("StartStn", T.StringType()),
        T.StructField("EndStation", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("total_departures", T.LongType()),
        T.StructField("total_arrivals", T.LongType()),
        T.StructField("total_demand", T.LongType()),
    ]
)


def hourly_counts(clean: DataFrame) -> DataFrame:
    """Running clean journeys per hour and chart group (observed cells only)."""
    return clean.groupBy("journey_hour", chart_group().alias("mode_chart")).agg(F.count(F.lit(1)).alias("count"))


def od_counts(clean: DataFrame) -> DataFrame:
    """Running rail journeys per origin, destination, mode and period."""
    rail = clean.filter(
        (F.col("network") == "rail") & F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull()
    )
    return rail.groupBy("StartStn", "EndStation", "mode", "period").agg(F.count(F.lit(1)).alias("count"))


def station_totals(clean: DataFrame) -> DataFrame:
    """Running departures, arrivals and demand per rail station."""
    rail = clean.filter(F.col("network") == "rail")
    ends = rail.select(
        F.inline(
            F.array(
                F.struct(F.col("StartStn").alias("station"), F.lit(1).alias("d"), F.lit(0).alias("a")),
                F.struct(F.col("EndStation").alias("station"), F.lit(0).alias("d"), F.lit(1).alias("a")),
            )
        )
    ).filter(F.col("station").isNotNull())
    return ends.groupBy("station").agg(
        F.sum("d").cast("long").alias("total_departures"),
        F.sum("a").cast("long").alias("total_arrivals"),
        F.count(F.lit(1)).cast("long").alias("total_demand"),
    )


def run_journey_aggregate(
    spark: SparkSession,
    source: str,
    state_dir: str,
    aggregate,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run a running aggregate of clean journeys over everything available in ``source``.

    Progress (offsets) and running counts live under ``state_dir``; running
    again with the same folder continues from the last finished batch.
    """
    raw = read_stream(spark, source, RAW_SCHEMA, max_files_per_trigger)
    run_snapshots(aggregate(clean_journeys(raw)), state_dir)


def hourly_result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The 72-row hourly grid from the latest snapshot, zero-filled."""
    snap = latest_snapshot(spark, f"{state_dir}/result", HOURLY_SCHEMA)
    out = densify(snap, "journey_hour", list(range(24)))
    return out.select(F.col("journey_hour").cast("int"), "mode_chart", "count")


def od_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_snapshot(spark, f"{state_dir}/result", OD_SCHEMA)


def totals_result(spark: SparkSession, state_dir: str) -> DataFrame:
    return latest_snapshot(spark, f"{state_dir}/result", TOTALS_SCHEMA)


def stream_hourly_demand(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the journeys table into running hourly demand; return the final grid."""
    state = state_dir or new_run_dir(spark, "stream_hourly")
    run_journey_aggregate(spark, one_file_glob(source_dir, "journeys"), state, hourly_counts)
    return hourly_result(spark, state)


def stream_od_counts(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the journeys table into a running OD matrix; return the final matrix."""
    state = state_dir or new_run_dir(spark, "stream_od")
    run_journey_aggregate(spark, one_file_glob(source_dir, "journeys"), state, od_counts)
    return od_result(spark, state)


def stream_station_totals(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the journeys table into running station totals; return the final totals."""
    state = state_dir or new_run_dir(spark, "stream_stations")
    run_journey_aggregate(spark, one_file_glob(source_dir, "journeys"), state, station_totals)
    return totals_result(spark, state)
