"""Demand-over-time jobs on clean journeys: hourly, weekday, stacked and per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import temporal as t
from farelens.plans.common import clean, with_journeys
from farelens.session import checkpointed, new_run_dir
from farelens.sources.journeys import write_stage


def weekday_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean journeys per weekday and chart group, zero-filled."""
    return t.weekday_demand(clean(spark, source_dir))


def stacked_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals per hour and per weekday across the chart groups, with the peak hour.

    Both grids roll up from one checkpointed demand aggregate, so the clean
    rows are scanned once.
    """
    base = checkpointed(t.demand_base(clean(spark, source_dir)))
    return t.stacked_demand(t.hourly_demand_from(base), t.weekday_demand_from(base))


def mode_period_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean journeys per mode and period, with share of the period."""
    return t.mode_period_share(clean(spark, source_dir))


def clean_demand_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly demand per chart group; writes the weekday, stacked and network-size views.

    The clean rows are scanned once, into the demand aggregate (bounded by
    hours × weekdays × chart groups × networks), which is checkpointed; every
    view is rolled up from it.
    """
    base = checkpointed(t.demand_base(clean(spark, source_dir)))
    hourly = t.hourly_demand_from(base)
    weekday = t.weekday_demand_from(base)
    out = out_dir or new_run_dir(spark, "clean_demand")
    write_stage(weekday.coalesce(1), f"{out}/weekday_demand")
    write_stage(hourly.coalesce(1), f"{out}/hourly_demand")
    hourly = spark.read.parquet(f"{out}/hourly_demand")
    write_stage(t.stacked_demand(hourly, weekday).coalesce(1), f"{out}/stacked_demand")
    write_stage(t.network_sizes_from(base).coalesce(1), f"{out}/network_sizes")
    return hourly


_GRID = """, g AS (SELECT CASE WHEN mode IN ('Bus', 'Underground') THEN mode ELSE 'Other rail' END AS mode_chart, *
           FROM clean),
groups(mode_chart, gorder) AS (VALUES ('Bus', 1), ('Underground', 2), ('Other rail', 3)),
days(day_order, daytype) AS (VALUES (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'), (6, 'Sat'), (7, 'Sun')),
hourly AS (
  SELECT CAST(h.hour AS INTEGER) AS journey_hour, groups.mode_chart, groups.gorder,
         CAST(count(g.mode_chart) AS BIGINT) AS count
  FROM range(24) h(hour) CROSS JOIN groups
  LEFT JOIN g ON g.journey_hour = h.hour AND g.mode_chart = groups.mode_chart
  GROUP BY ALL
),
weekly AS (
  SELECT CAST(days.day_order AS INTEGER) AS day_order, days.daytype, groups.mode_chart, groups.gorder,
         CAST(count(g.mode_chart) AS BIGINT) AS count
  FROM days CROSS JOIN groups
  LEFT JOIN g ON g.daytype = days.daytype AND g.mode_chart = groups.mode_chart
  GROUP BY ALL
)
"""

CLEAN_DEMAND_REPORT_SQL = with_journeys(_GRID + "SELECT journey_hour, mode_chart, count FROM hourly")

WEEKDAY_DEMAND_SQL = with_journeys(_GRID + "SELECT day_order, daytype, mode_chart, count FROM weekly")

STACKED_DEMAND_SQL = with_journeys(
    _GRID
    + """, rows AS (
  SELECT 'hour' AS bucket_kind, CAST(journey_hour AS VARCHAR) AS bucket, mode_chart, gorder, count FROM hourly
  UNION ALL SELECT 'day', daytype, mode_chart, gorder, count FROM weekly
),
peak AS (SELECT journey_hour FROM hourly GROUP BY 1 ORDER BY sum(count) DESC, journey_hour LIMIT 1)
SELECT bucket_kind, bucket, mode_chart, count,
       CAST(sum(count) OVER (PARTITION BY bucket_kind, bucket ORDER BY gorder) AS BIGINT) AS cumulative,
       coalesce(bucket_kind = 'hour' AND mode_chart = 'Other rail'
                AND bucket = (SELECT CAST(journey_hour AS VARCHAR) FROM peak), false) AS is_peak
FROM rows"""
)

MODE_PERIOD_SHARE_SQL = with_journeys(
    """, c AS (SELECT mode, period, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY 1, 2)
SELECT mode, period, count, count / sum(count) OVER (PARTITION BY period) AS share FROM c"""
)
