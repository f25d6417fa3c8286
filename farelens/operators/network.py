"""The rail network in use: travellers inside it, changes between operators, and estimates of the whole matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.schema import NOT_APPLICABLE, BUS, UNFINISHED, UNSTARTED
from farelens.session import checkpointed

PAIR = ("StartStn", "EndStation")
#: A journey with both minutes, the later one last.
TIMED = "EntTime > 0 and ExTime > EntTime"


def network_occupancy(rail: DataFrame) -> DataFrame:
    """Travellers inside the network per weekday and minute: ``entries``, ``exits`` and ``inside`` from then on.

    Minutes count on after midnight. The journeys shrink to one row per
    weekday and minute before the running sum, so that it handles few rows.
    """
    ends = F.array(
        F.struct(F.col("EntTime").alias("minute"), F.lit(1).alias("entered")),
        F.struct(F.col("ExTime").alias("minute"), F.lit(0).alias("entered")),
    )
    events = rail.where(TIMED).select("daytype", F.inline(ends))
    moments = events.groupBy("daytype", "minute").agg(F.sum("entered").alias("entries"), F.sum(1 - F.col("entered")).alias("exits"))
    so_far = Window.partitionBy("daytype").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return moments.select("*", F.sum(F.col("entries") - F.col("exits")).over(so_far).alias("inside"))


def pair_minutes(rail: DataFrame) -> DataFrame:
    """Median travel minutes of each station pair with a timed journey, over all periods."""
    return rail.where(TIMED).groupBy(*PAIR).agg(F.percentile(F.col("ExTime") - F.col("EntTime"), 0.5).alias("minutes"))


def share_operator(pairs: DataFrame, register: DataFrame) -> DataFrame:
    """Pairs of two different registered stations, with ``direct``: whether one operator serves both."""
    codes = register.select("station", F.array_compact("codes").alias("codes"))
    for column, side in zip(PAIR, ("from_codes", "to_codes")):
        pairs = pairs.join(codes.select(F.col("station").alias(column), F.col("codes").alias(side)), column)
    pairs = pairs.where("StartStn <> EndStation")
    return pairs.withColumn("direct", F.arrays_overlap("from_codes", "to_codes")).drop("from_codes", "to_codes")


def best_routes(rides: DataFrame, wanted: DataFrame) -> DataFrame:
    """The best route for each wanted pair that has one: ``path``, all its stations in order.

    ``rides`` has the direct connections with their ``minutes``. The route with
    the fewest rides is best, then the shortest, then the one whose names come
    first. Each step extends all routes by one ride and keeps the best one to
    each station not reached before; it ends when nothing new is reached.
    """
    start = wanted.select(F.col("StartStn").alias("origin")).distinct()
    routes = start.select("origin", F.col("origin").alias("at"), F.lit(0.0).alias("length"), F.array("origin").alias("path"))
    reached, left, found = checkpointed(routes), wanted.select(*PAIR), None
    routes = reached
    while True:
        on = routes.join(rides.select(F.col("StartStn").alias("at"), F.col("EndStation").alias("next"), "minutes"), "at")
        on = on.select("origin", F.col("next").alias("at"), F.struct(F.col("length") + F.col("minutes"), F.concat("path", F.array("next"))).alias("way"))
        best = on.groupBy("origin", "at").agg(F.min("way").alias("way"))
        best = best.select("origin", "at", F.col("way.col1").alias("length"), F.col("way.col2").alias("path"))
        routes = checkpointed(best.join(reached.select("origin", "at"), ["origin", "at"], "left_anti"))
        ends = routes.select(F.col("origin").alias("StartStn"), F.col("at").alias("EndStation"), "path")
        hits = left.join(ends, list(PAIR))
        found = hits if found is None else found.unionByName(hits)
        left = checkpointed(left.join(ends, list(PAIR), "left_anti"))
        if routes.isEmpty() or left.isEmpty():
            return found
        reached = reached.unionByName(routes)


def transfer_load(pairs: DataFrame, minutes: DataFrame, register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Journeys that change trains at each registered station (``transfers``), and the pairs for which no route is known.

    ``pairs`` has the journeys (``count``) of station pairs, ``minutes`` their
    travel times. Journeys between stations of one operator need no change;
    all others take their best route of rides, each within one operator.
    """
    rides = checkpointed(share_operator(minutes, register).where("direct").drop("direct"))
    changing = checkpointed(share_operator(pairs, register).where("not coalesce(direct, false)").drop("direct"))
    routes = checkpointed(best_routes(rides, changing))
    passed = changing.join(routes, list(PAIR)).select("count", F.explode(F.slice("path", F.lit(2), F.size("path") - 2)).alias("station"))
    load = passed.groupBy("station").agg(F.sum("count").alias("transfers"))
    load = register.select("station").join(load, "station", "left").select("station", F.coalesce("transfers", F.lit(0)).alias("transfers"))
    return load, changing.join(routes.select(*PAIR), list(PAIR), "left_anti")


def one_known_end(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Journeys per origin without a known destination (``open_ends``), and per destination without a known origin (``open_starts``)."""
    unknown = F.col("EndStation").isin(UNFINISHED, NOT_APPLICABLE)
    started = raw.where(unknown & ~F.col("StartStn").isin(BUS, UNSTARTED)).groupBy("StartStn").agg(F.count("*").alias("open_ends"))
    ended = raw.where((F.col("StartStn") == UNSTARTED) & ~unknown).groupBy("EndStation").agg(F.count("*").alias("open_starts"))
    return started, ended


def spread_open_journeys(pairs: DataFrame, open_ends: DataFrame, open_starts: DataFrame, steps: int = 5, change: float = 1e-11) -> DataFrame:
    """Add ``estimated`` to the journeys (``count``) of station pairs: those with one known end are spread over the pairs.

    Journeys from an origin are spread over its destinations in proportion to
    the estimated matrix itself, and so are those to a destination. From the
    counts on, each step spreads them by the estimates of the step before,
    until none changes by more than ``change`` of its value.
    """
    rows = pairs.join(open_ends, "StartStn", "left").join(open_starts, "EndStation", "left").na.fill(0, ["open_ends", "open_starts"])
    rows = checkpointed(rows.withColumn("estimated", F.col("count").cast("double")))
    share = [F.col("estimated") / F.sum("estimated").over(Window.partitionBy(c)) for c in PAIR]
    while True:
        for _ in range(steps):
            rows = rows.withColumn("before", F.col("estimated"))
            rows = rows.withColumn("estimated", F.col("count") + F.col("open_ends") * share[0] + F.col("open_starts") * share[1])
        rows = checkpointed(rows)
        if (rows.agg(F.max(F.abs(F.col("estimated") / F.col("before") - 1))).first()[0] or 0) <= change:
            return rows.select(*PAIR, "count", "estimated")


def median_polish(values: DataFrame, column: str, groups: list[tuple[str, ...]], rounds: int = 10) -> DataFrame:
    """Subtract, in each round and for each of ``groups`` in turn, the group's median from ``column``."""
    for _ in range(rounds):
        for keys in groups:
            values = values.withColumn(column, F.col(column) - F.percentile(column, 0.5).over(Window.partitionBy(*keys)))
        values = checkpointed(values)
    return values
