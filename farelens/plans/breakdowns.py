"""Clean journeys broken down by fare product, bus route, fare zone, weekday, travel time and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.operators import flows
from farelens.plans.common import clean, od, rail, station_register, stations, with_journeys

PAIR = ("StartStn", "EndStation")


def fare_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journeys and fares per fare product and mode, with the product's share of the mode."""
    fares = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(n) for c, n in (("FFare", "full_fare"), ("DFare", "discounted_fare"))]
    mix = clean(spark, source_dir).groupBy("FinalProduct", "mode").agg(F.count("*").alias("journeys"), *fares)
    share = F.col("journeys") / F.sum("journeys").over(Window.partitionBy("mode"))
    return mix.select("FinalProduct", "mode", "journeys", share.alias("share"), "full_fare", "discounted_fare")


def bus_route_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bus boardings per route, weekday and boarding hour; hours from 24 on are after midnight."""
    bus = clean(spark, source_dir).filter(F.col("network") == "bus")
    return bus.groupBy("RouteID", "daytype", "journey_hour").agg(F.count("*").alias("boardings"))


def demand_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station pairs ranked by journeys, with their share and the running share.

    The ranking sees one row per pair of stations, however many journeys there are.
    """
    order = Window.orderBy(F.desc("count"), *PAIR)
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    running = F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return flows.od_pair_totals(od(spark, source_dir)).select(
        F.row_number().over(order).cast("long").alias("rank"), *PAIR, "count",
        (F.col("count") / total).alias("share"), (running / total).alias("cumulative_share"),
    )


def corridor_day_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both directions of each corridor on each weekday, oriented by the whole week."""
    ends = F.least(*PAIR).alias("lo"), F.greatest(*PAIR).alias("hi")
    forward = F.col("StartStn") == F.least(*PAIR)
    sides = [F.coalesce(F.sum(F.when(c, F.col("count"))), F.lit(0)).alias(n) for c, n in ((forward, "fwd"), (~forward, "bwd"))]
    days = flows.od_pair_day_counts(rail(spark, source_dir)).groupBy(*ends, "daytype").agg(*sides)
    week = Window.partitionBy("lo", "hi")
    days = days.withColumn("keep", F.sum("fwd").over(week) >= F.sum("bwd").over(week))
    one, other = F.when(F.col("keep"), F.col("fwd")).otherwise(F.col("bwd")), F.when(F.col("keep"), F.col("bwd")).otherwise(F.col("fwd"))
    named = days.select(
        F.when(F.col("keep"), F.col("lo")).otherwise(F.col("hi")).alias("StartStn"),
        F.when(F.col("keep"), F.col("hi")).otherwise(F.col("lo")).alias("EndStation"),
        "daytype", one.alias("count"), F.when(F.col("lo") == F.col("hi"), one).otherwise(other).alias("reverse_count"),
    )
    least = F.least("count", "reverse_count")
    imbalance = F.when(least > 0, F.greatest("count", "reverse_count") / least)
    return named.select("*", (F.col("count") + F.col("reverse_count")).alias("total"), imbalance.alias("imbalance"))


def od_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of the travel minutes per station pair and period."""
    minutes = F.when((F.col("EntTime") > 0) & (F.col("ExTime") > F.col("EntTime")), F.col("ExTime") - F.col("EntTime"))
    trips = rail(spark, source_dir).filter("StartStn is not null and EndStation is not null").withColumn("minutes", minutes)
    return trips.groupBy(*PAIR, "period").agg(
        F.count("*").alias("journeys"), F.count("minutes").alias("timed_journeys"),
        F.percentile("minutes", 0.5).alias("median_minutes"), F.percentile("minutes", 0.9).alias("p90_minutes"),
    )


def station_zone_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail demand, peak ratio and imbalance per fare zone; stations without a known zone share a null zone."""
    zones = station_register(spark, source_dir).select("station", "zone")
    sums = [F.sum(c).alias(c) for c in ("total_departures", "total_arrivals", "total_demand", "am_peak_departures", "pm_peak_arrivals")]
    table = stations(spark, source_dir).join(zones, "station", "left").groupBy("zone").agg(F.count("*").alias("stations"), *sums)
    demand = F.when(F.col("total_demand") > 0, F.col("total_demand"))
    return table.select(
        "zone", "stations", "total_departures", "total_arrivals", "total_demand",
        ((F.col("am_peak_departures") + F.col("pm_peak_arrivals")) / demand).alias("peak_ratio"),
        ((F.col("total_departures") - F.col("total_arrivals")) / demand).alias("imbalance_ratio"),
    )


FARE_PRODUCT_MIX_SQL = with_journeys("""
SELECT FinalProduct, mode, count(*) AS journeys, count(*) / sum(count(*)) OVER (PARTITION BY mode) AS share,
       CAST(coalesce(sum(FFare), 0) AS BIGINT) AS full_fare, CAST(coalesce(sum(DFare), 0) AS BIGINT) AS discounted_fare
FROM clean GROUP BY FinalProduct, mode""")

BUS_ROUTE_DEMAND_SQL = with_journeys("""
SELECT RouteID, daytype, journey_hour, count(*) AS boardings FROM clean WHERE network = 'bus' GROUP BY ALL""")

DEMAND_CONCENTRATION_SQL = with_journeys("""
, p AS (SELECT StartStn, EndStation, CAST(count(*) AS BIGINT) AS count FROM rail
        WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER o AS rank, StartStn, EndStation, count, count / sum(count) OVER () AS share,
       sum(count) OVER (o ROWS UNBOUNDED PRECEDING) / sum(count) OVER () AS cumulative_share
FROM p WINDOW o AS (ORDER BY count DESC, StartStn, EndStation)""")

CORRIDOR_DAY_IMBALANCE_SQL = with_journeys("""
, p AS (SELECT StartStn AS a, EndStation AS b, daytype AS d FROM rail WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL),
w AS (SELECT least(a, b) AS lo, greatest(a, b) AS hi, count(*) FILTER (a <= b) >= count(*) FILTER (a > b) AS k FROM p GROUP BY ALL),
o AS (SELECT CASE WHEN k THEN lo ELSE hi END AS s, CASE WHEN k THEN hi ELSE lo END AS e FROM w),
c AS (SELECT s, e, d, count(*) FILTER (a = s AND b = e) AS n, count(*) FILTER (a = e AND b = s) AS r
      FROM o JOIN p ON (a = s AND b = e) OR (a = e AND b = s) GROUP BY ALL)
SELECT s AS StartStn, e AS EndStation, d AS daytype, n AS count, r AS reverse_count, n + r AS total,
       CASE WHEN least(n, r) > 0 THEN greatest(n, r) / least(n, r) END AS imbalance FROM c""")

OD_TRAVEL_TIMES_SQL = with_journeys("""
, t AS (SELECT *, CASE WHEN EntTime > 0 AND ExTime > EntTime THEN ExTime - EntTime END AS m FROM rail
        WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL)
SELECT StartStn, EndStation, period, count(*) AS journeys, count(m) AS timed_journeys,
       quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes FROM t GROUP BY ALL""")

STATION_ZONE_DEMAND_SQL = with_journeys("""
SELECT zone, count(*) AS stations, CAST(sum(total_departures) AS BIGINT) AS total_departures,
       CAST(sum(total_arrivals) AS BIGINT) AS total_arrivals, CAST(sum(total_demand) AS BIGINT) AS total_demand,
       (sum(am_peak_departures) + sum(pm_peak_arrivals)) / sum(total_demand) AS peak_ratio,
       (sum(total_departures) - sum(total_arrivals)) / sum(total_demand) AS imbalance_ratio
FROM st LEFT JOIN stations USING (station) GROUP BY zone""")
