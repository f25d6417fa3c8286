"""Where the network's onward travel leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import checkpointed


def station_influence(pairs: DataFrame, follow: float = 0.85, change: float = 1e-13, steps: int = 4) -> DataFrame:
    """The share of visits to each station by a traveller who follows the flows: ``station``, ``influence``.

    With probability ``follow`` the traveller goes on like the journeys from
    that station, and otherwise, or where none begin, starts anywhere. The
    shares are carried along the flows until they stay the same.
    """
    share = F.col("count") / F.sum("count").over(Window.partitionBy("StartStn"))
    flows = checkpointed(pairs.select("StartStn", F.col("EndStation").alias("station"), share.alias("share")))
    names = checkpointed(pairs.select(F.explode(F.array("StartStn", "EndStation")).alias("station")).distinct())
    n = names.count() or 1
    everywhere = Window.partitionBy(F.lit(0))  # one row for each station

    def onward(now: DataFrame) -> DataFrame:
        come = flows.join(now.select(F.col("station").alias("StartStn"), "influence"), "StartStn")
        come = come.groupBy("station").agg(F.sum(F.col("influence") * F.col("share")).alias("come"))
        rows = now.select("station", F.col("influence").alias("before")).join(come, "station", "left").na.fill(0.0, ["come"])
        lost: Column = 1 - F.sum("come").over(everywhere)
        return rows.select("station", "before", ((1 - follow) / n + follow * (F.col("come") + lost / n)).alias("influence"))

    now = names.withColumn("influence", F.lit(1 / n))
    while True:
        for _ in range(steps):
            now = onward(now)
        now = checkpointed(now)
        if (now.agg(F.sum(F.abs(F.col("influence") - F.col("before")))).first()[0] or 0) <= change:
            return now.select("station", "influence")
