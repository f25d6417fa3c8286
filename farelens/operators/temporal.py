"""Demand of clean journeys by hour, weekday, mode and period.

Grids over a fixed domain (24 hours or 7 days × 3 chart groups) are filled
without a join: the observed counts, at most one per domain cell, are packed
into a map by a global aggregate and looked up while the domain is generated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.modes import chart_group
from farelens.functions.time import weekday_order
from farelens.schema import CHART_GROUPS, OTHER_RAIL, WEEKDAYS


def densify(counts: DataFrame, key: str, values: Sequence, group_values: Sequence[str] = CHART_GROUPS) -> DataFrame:
    """Counts per (``key``, ``mode_chart``) over the full domain, 0 where absent.

    ``counts`` has columns ``key``, ``mode_chart`` and ``count``; keys outside
    the domain are dropped. The domain is the given value lists, so the packed
    map has a proven bound of ``len(values) × len(group_values)`` entries.
    """
    packed = counts.filter(F.col(key).isin(*values) & F.col("mode_chart").isin(*group_values)).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct(F.col(key).alias("k"), F.col("mode_chart").alias("g")), F.col("count")))
        ).alias("m")
    )
    domain = F.array(
        *[F.struct(F.lit(v).alias("k"), F.lit(g).alias("g")) for v in values for g in group_values]
    )
    cells = packed.select("m", F.explode(domain).alias("cell"))
    return cells.select(
        F.col("cell.k").alias(key),
        F.col("cell.g").alias("mode_chart"),
        F.coalesce(F.element_at(F.col("m"), F.col("cell")), F.lit(0)).cast("long").alias("count"),
    )


def demand_base(clean: DataFrame) -> DataFrame:
    """Clean journeys per hour, weekday, chart group and network.

    Every demand-over-time view rolls up from this one aggregate, whose size
    is bounded by hours × weekdays × 3 chart groups × 2 networks however many
    journeys there are, so a report built on it scans the journeys once.
    """
    return clean.groupBy("journey_hour", "daytype", chart_group().alias("mode_chart"), "network").agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )


def _rolled(base: DataFrame, *keys: str) -> DataFrame:
    return base.groupBy(*keys).agg(F.sum("count").alias("count"))


def hourly_demand_from(base: DataFrame) -> DataFrame:
    """Journeys per hour 0-23 and chart group from ``demand_base``, zero-filled (72 rows)."""
    out = densify(_rolled(base, "journey_hour", "mode_chart"), "journey_hour", list(range(24)))
    return out.select(F.col("journey_hour").cast("int"), "mode_chart", "count")


def hourly_demand(clean: DataFrame) -> DataFrame:
    """Clean journeys per hour 0-23 and chart group, zero-filled (72 rows).

    Bus journeys after midnight (hour 24 or more) and null hours fall outside
    the domain and are not counted.
    """
    return hourly_demand_from(demand_base(clean))


def weekday_demand_from(base: DataFrame) -> DataFrame:
    """Journeys per weekday and chart group from ``demand_base``, zero-filled (21 rows)."""
    out = densify(_rolled(base, "daytype", "mode_chart"), "daytype", list(WEEKDAYS))
    return out.select(weekday_order().alias("day_order"), "daytype", "mode_chart", "count")


def weekday_demand(clean: DataFrame) -> DataFrame:
    """Clean journeys per weekday and chart group, zero-filled (21 rows)."""
    return weekday_demand_from(demand_base(clean))


def stacked_demand(hourly: DataFrame, weekday: DataFrame, groups: Sequence[str] = CHART_GROUPS) -> DataFrame:
    """Running totals across the chart groups within each hour and each weekday.

    The last group's running total is the network total; ``is_peak`` marks
    that row for the hour with the largest network total (earliest on ties).
    Works on the 93 grid rows only.
    """
    rows = hourly.select(
        F.lit("hour").alias("bucket_kind"), F.col("journey_hour").cast("string").alias("bucket"), "mode_chart", "count"
    ).unionByName(
        weekday.select(F.lit("day").alias("bucket_kind"), F.col("daytype").alias("bucket"), "mode_chart", "count")
    )
    order = F.array_position(F.array(*[F.lit(g) for g in groups]), F.col("mode_chart"))
    w = Window.partitionBy("bucket_kind", "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    stacked = rows.withColumn("cumulative", F.sum("count").over(w).cast("long"))
    last = groups[-1]
    totals = hourly.groupBy("journey_hour").agg(F.sum("count").alias("total"))
    peak_hour = totals.select(F.min(F.struct((-F.col("total")).alias("k"), F.col("journey_hour").alias("h")))["h"]).scalar()
    is_peak = (
        (F.col("bucket_kind") == "hour") & (F.col("mode_chart") == last) & (F.col("bucket") == peak_hour.cast("string"))
    )
    return stacked.select(
        "bucket_kind", "bucket", "mode_chart", F.col("count").cast("long"), "cumulative", F.coalesce(is_peak, F.lit(False)).alias("is_peak")
    )


def mode_period_share(clean: DataFrame) -> DataFrame:
    """Clean journeys per mode and period, with each mode's share of its period."""
    counts = clean.groupBy("mode", "period").agg(F.count(F.lit(1)).alias("count"))
    per_period = Window.partitionBy("period")
    return counts.select(
        "mode",
        "period",
        F.col("count").cast("long"),
        (F.col("count") / F.sum("count").over(per_period)).cast("double").alias("share"),
    )


def network_sizes_from(base: DataFrame) -> DataFrame:
    """Clean bus and clean rail row counts from ``demand_base``."""
    return base.agg(
        F.coalesce(F.sum(F.when(F.col("network") == "bus", F.col("count"))), F.lit(0)).cast("long").alias("bus"),
        F.coalesce(F.sum(F.when(F.col("network") == "rail", F.col("count"))), F.lit(0)).cast("long").alias("rail"),
    )


def network_sizes(clean: DataFrame) -> DataFrame:
    """Clean bus and clean rail row counts."""
    return clean.agg(
        F.count_if(F.col("network") == "bus").cast("long").alias("bus"),
        F.count_if(F.col("network") == "rail").cast("long").alias("rail"),
    )


__all__ = [
    "OTHER_RAIL",
    "demand_base",
    "densify",
    "hourly_demand",
    "hourly_demand_from",
    "mode_period_share",
    "network_sizes",
    "network_sizes_from",
    "stacked_demand",
    "weekday_demand",
    "weekday_demand_from",
]
