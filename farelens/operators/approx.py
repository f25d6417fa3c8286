"""Approximate network summaries: distinct pairs, peak-ratio quantiles, heavy-hitter pairs.

Distinct pairs use HyperLogLog++ and quantiles the Greenwald-Khanna sketch,
both merged map-side, so a single task never holds more than a sketch.
Heavy hitters need no sketch at all: the exact pair counts are a partially
aggregated group-by whose size is bounded by stations², so the threshold is
applied to exact counts and every estimate is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_od_pairs(rail: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per mode, an estimate of the distinct directed pairs (HyperLogLog++, relative sd ``rsd``)."""
    complete = rail.filter(F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull())
    return complete.groupBy("mode").agg(
        F.approx_count_distinct(F.struct("StartStn", "EndStation"), rsd=rsd).cast("double").alias("distinct_pairs")
    )


QUANTILES: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_peak_ratio_quantiles(st: DataFrame, qs: Sequence[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-null peak ratios (rank error about n / accuracy)."""
    vals = st.filter(F.col("peak_ratio").isNotNull())
    agg = vals.agg(F.percentile_approx("peak_ratio", list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    rows = agg.filter(F.col("n") > 0).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value")))
    )
    return rows.select(F.col("q").cast("double"), F.col("value").cast("double"))


def approx_top_od_pairs(pairs: DataFrame, share: float = 0.002) -> DataFrame:
    """Pairs carrying at least ``share`` of all rail journeys, with their counts."""
    total = pairs.select(F.sum("count")).scalar()
    return pairs.filter(F.col("count") >= total * F.lit(share)).select(
        "StartStn", "EndStation", F.col("count").cast("long").alias("estimate")
    )
