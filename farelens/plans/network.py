"""Jobs about the rail network in use: crowding, changes, open journeys, expected demand and unusual hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import influence
from farelens.operators import network as n
from farelens.operators import regression as rg
from farelens.operators.flows import od_pair_totals
from farelens.operators.stations import conform_names, station_register_check, unmatched_names
from farelens.plans.common import od, rail, raw_journeys, station_register, stations, with_journeys
from farelens.schema import WEEKDAYS
from farelens.session import checkpointed, new_run_dir
from farelens.sources.journeys import write_stage

PAIR = list(n.PAIR)
#: Demand from which on a station's hours are judged.
ACTIVE = 200


def network_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Travellers inside the rail network at each minute of each weekday at which someone enters or leaves."""
    return n.network_occupancy(rail(spark, source_dir))


def station_transfer_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Journeys that change at each registered station; the number of journeys without a route is written beside them."""
    out = out_dir or new_run_dir(spark, "transfers")
    journeys = rail(spark, source_dir)
    load, unrouted = n.transfer_load(od_pair_totals(od(spark, source_dir)), n.pair_minutes(journeys), station_register(spark, source_dir))
    write_stage(load, f"{out}/station_transfer_load")
    write_stage(unrouted.agg(F.count("*").alias("pairs"), F.coalesce(F.sum("count"), F.lit(0)).alias("journeys")), f"{out}/without_route")
    return spark.read.parquet(f"{out}/station_transfer_load")


def missing_end_estimates(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The matrix with journeys of one known end spread over it; how many couldn't be placed is written beside it."""
    out = out_dir or new_run_dir(spark, "open_journeys")
    pairs = checkpointed(od_pair_totals(od(spark, source_dir)))
    open_ends, open_starts = map(checkpointed, n.one_known_end(raw_journeys(spark, source_dir)))
    write_stage(n.spread_open_journeys(pairs, open_ends, open_starts), f"{out}/estimates")
    lost = [
        side.join(pairs.select(key), key, "left_anti").agg(F.lit(key).alias("known_end"), F.coalesce(F.sum(value), F.lit(0)).alias("journeys"))
        for side, key, value in ((open_ends, "StartStn", "open_ends"), (open_starts, "EndStation", "open_starts"))
    ]
    write_stage(lost[0].union(lost[1]), f"{out}/not_placed")
    return spark.read.parquet(f"{out}/estimates")


def demand_gravity_model(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Journeys of each station pair against those expected from the size of both ends and the travel time.

    The four coefficients of the Poisson model are written as a table.
    """
    out = out_dir or new_run_dir(spark, "gravity")
    sizes = checkpointed(stations(spark, source_dir).select("station", "total_departures", "total_arrivals"))
    pairs = od_pair_totals(od(spark, source_dir)).where("StartStn <> EndStation").join(n.pair_minutes(rail(spark, source_dir)), PAIR)
    ends = (("StartStn", "total_departures", "departures"), ("EndStation", "total_arrivals", "arrivals"))
    for key, size, name in ends:
        pairs = pairs.join(sizes.select(F.col("station").alias(key), F.ln(size).alias(name)), key)
    pairs = checkpointed(pairs.withColumn("time", F.ln("minutes")))
    names = ["departures", "arrivals", "time"]
    coefficients = rg.fit_poisson(pairs, names, "count")
    table = spark.createDataFrame(list(zip(["constant", *names], coefficients)), "term string, coefficient double")
    write_stage(table.coalesce(1), f"{out}/coefficients")
    expected = F.exp(rg.linear_prediction(coefficients[0], coefficients[1:], names))
    return pairs.select(*PAIR, "count", "minutes", expected.alias("expected"), (F.col("count") / expected).alias("ratio"))


def unusual_station_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand of active stations per weekday and hour, against that expected from their own habits and the network's."""
    active = stations(spark, source_dir).where(F.col("total_demand") >= ACTIVE).select("station")
    days, hours = F.array(*map(F.lit, WEEKDAYS)), F.sequence(F.lit(0), F.lit(23))
    grid = active.withColumn("daytype", F.explode(days)).withColumn("journey_hour", F.explode(hours))
    keys = ["daytype", "journey_hour"]
    counts = rail(spark, source_dir).groupBy(*PAIR, *keys).agg(F.count("*").alias("demand"))
    ends = counts.select(F.explode(F.array(*PAIR)).alias("station"), *keys, "demand").groupBy("station", *keys).agg(F.sum("demand").alias("demand"))
    table = grid.join(ends, ["station", *keys], "left").na.fill(0, ["demand"]).withColumn("residual", F.sqrt("demand"))
    groups = [("station", "journey_hour"), ("station", "daytype"), ("daytype", "journey_hour")]
    table = n.median_polish(checkpointed(table), "residual", groups)
    expected = F.pow(F.greatest(F.sqrt("demand") - F.col("residual"), F.lit(0.0)), 2)
    return table.select("station", *keys, "demand", expected.alias("expected"), "residual")


def station_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the network's onward travel leads to each station."""
    return influence.station_influence(checkpointed(od_pair_totals(od(spark, source_dir))))


def conform_station_names(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean rail journeys with misspelt station names repaired; names without a match are written with their uses."""
    out = out_dir or new_run_dir(spark, "conformed")
    journeys = rail(spark, source_dir)
    check = checkpointed(station_register_check(journeys, station_register(spark, source_dir)))
    write_stage(conform_names(journeys, check), f"{out}/journeys")
    write_stage(unmatched_names(check).coalesce(1), f"{out}/unmatched_names")
    return spark.read.parquet(f"{out}/journeys")


NETWORK_OCCUPANCY_SQL = with_journeys("""
, t AS (SELECT daytype, EntTime, ExTime FROM rail WHERE EntTime > 0 AND ExTime > EntTime),
e AS (SELECT daytype, EntTime AS minute, 1 AS entered FROM t UNION ALL SELECT daytype, ExTime, 0 FROM t)
SELECT daytype, minute, CAST(sum(entered) AS BIGINT) AS entries, CAST(sum(1 - entered) AS BIGINT) AS exits,
       CAST(sum(sum(2 * entered - 1)) OVER (PARTITION BY daytype ORDER BY minute) AS BIGINT) AS inside
FROM e GROUP BY daytype, minute""")
