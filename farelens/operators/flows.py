"""Origin-destination matrix, pair rankings, corridors and the top grid.

The matrix (``od_matrix``) is an aggregate whose size is bounded by
stations² × modes × periods; every other figure here is derived from it.
Corridor figures pair each direction with its reverse without a self-join:
counts are grouped by the unordered key ``(least, greatest)`` with one
conditional sum per direction, which is a single shuffle however skewed the
pairs are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.labels import corridor_label, pair_label
from farelens.operators.stations import ranked
from farelens.schema import AM_PEAK, PM_PEAK

PAIR = ("StartStn", "EndStation")


def _pair_order() -> list[Column]:
    return [F.asc("StartStn"), F.asc("EndStation")]


def od_matrix(rail: DataFrame) -> DataFrame:
    """Rail journeys per observed origin, destination, mode and period.

    Journeys with an unknown end are left out; a station to itself is kept.
    """
    return (
        rail.filter(F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull())
        .groupBy("StartStn", "EndStation", "mode", "period")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def journey_pairs(rail: DataFrame) -> DataFrame:
    """Complete rail journeys in matrix shape, one row each with ``count`` 1.

    Corridor figures built from this skip the intermediate matrix shuffle:
    rows go straight into the unordered-pair aggregate, whose partial
    aggregation combines them map-side.
    """
    return rail.filter(F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull()).select(
        "StartStn", "EndStation", "mode", "period", F.lit(1).cast("long").alias("count")
    )


def od_pair_totals(od: DataFrame) -> DataFrame:
    """The matrix rolled up to directed pairs."""
    return od.groupBy(*PAIR).agg(F.sum("count").cast("long").alias("count"))


def od_summary(od: DataFrame) -> DataFrame:
    """Matrix size, distinct ends, the busiest pair and the peak journeys.

    Rolled up per pair first, then one global aggregate, so no join is needed.
    """
    per_pair = od.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("count").alias("total"),
        F.sum(F.when(F.col("period") == AM_PEAK, F.col("count")).otherwise(0)).alias("am"),
        F.sum(F.when(F.col("period") == PM_PEAK, F.col("count")).otherwise(0)).alias("pm"),
    )
    top = F.min(F.struct((-F.col("total")).alias("k"), F.col("StartStn"), F.col("EndStation"), F.col("total")))
    agg = per_pair.agg(
        F.sum("rows").cast("long").alias("matrix_rows"),
        F.count_distinct("StartStn").cast("long").alias("origins"),
        F.count_distinct("EndStation").cast("long").alias("destinations"),
        top.alias("top"),
        F.sum("am").cast("long").alias("am_peak_journeys"),
        F.sum("pm").cast("long").alias("pm_peak_journeys"),
    )
    return agg.select(
        F.coalesce(F.col("matrix_rows"), F.lit(0)).cast("long").alias("matrix_rows"),
        "origins",
        "destinations",
        pair_label("top.StartStn", "top.EndStation").alias("top_pair"),
        F.col("top.total").cast("long").alias("top_pair_count"),
        F.coalesce(F.col("am_peak_journeys"), F.lit(0)).cast("long").alias("am_peak_journeys"),
        F.coalesce(F.col("pm_peak_journeys"), F.lit(0)).cast("long").alias("pm_peak_journeys"),
    )


def top_od_pairs(od: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest directed pairs over all modes and periods."""
    top = ranked(od_pair_totals(od), n, [F.desc("count"), *_pair_order()])
    return top.select("rank", *PAIR, pair_label().alias("od_pair"), "count")


def _top_pairs_within(od: DataFrame, group: str, n: int) -> DataFrame:
    per = od.groupBy(group, *PAIR).agg(F.sum("count").cast("long").alias("count"))
    top = ranked(per, n, [F.desc("count"), *_pair_order()], partition=[group])
    return top.select(group, "rank", *PAIR, pair_label().alias("od_pair"), "count")


def top_pairs_by_period(od: DataFrame, periods: Sequence[str] = (AM_PEAK, PM_PEAK), n: int = 15) -> DataFrame:
    """The ``n`` busiest directed pairs within each of ``periods``."""
    return _top_pairs_within(od.filter(F.col("period").isin(*periods)), "period", n)


def top_pairs_by_mode(od: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` busiest directed pairs within each rail mode."""
    return _top_pairs_within(od, "mode", n)


def _directions(counts: DataFrame, *group: str) -> DataFrame:
    """Counts per unordered pair ``(lo, hi)``: ``fwd`` is lo→hi, ``bwd`` is hi→lo.

    A self-pair has ``lo = hi`` and all its count in ``fwd``.
    """
    lo = F.least("StartStn", "EndStation")
    hi = F.greatest("StartStn", "EndStation")
    forward = F.col("StartStn") == lo
    return counts.groupBy(*group, lo.alias("lo"), hi.alias("hi")).agg(
        F.sum(F.when(forward, F.col("count")).otherwise(0)).cast("long").alias("fwd"),
        F.sum(F.when(~forward, F.col("count")).otherwise(0)).cast("long").alias("bwd"),
    )


def _flow_row(origin: Column, dest: Column, count: Column, reverse: Column) -> Column:
    return F.struct(
        origin.alias("StartStn"),
        dest.alias("EndStation"),
        count.alias("count"),
        reverse.alias("reverse_count"),
    )


def pair_imbalance(flows: DataFrame) -> DataFrame:
    """Add ``total`` (both directions) and ``imbalance`` (larger over smaller, null if one is 0)."""
    bigger = F.greatest("count", "reverse_count")
    smaller = F.least("count", "reverse_count")
    return flows.withColumn("total", (F.col("count") + F.col("reverse_count")).cast("long")).withColumn(
        "imbalance", F.try_divide(bigger, smaller).cast("double")
    )


def reverse_flows(pairs: DataFrame, *group: str) -> DataFrame:
    """Each directed pair with the count of its reverse direction as ``reverse_count`` (0 if absent).

    Built without a self-join: one group-by on the unordered pair, then each
    observed direction is emitted again with the other direction's sum. A
    self-pair is its own reverse.
    """
    d = _directions(pairs, *group)
    self_pair = F.col("lo") == F.col("hi")
    rows = F.filter(
        F.array(
            F.when(
                F.col("fwd") > 0,
                _flow_row(F.col("lo"), F.col("hi"), F.col("fwd"), F.when(self_pair, F.col("fwd")).otherwise(F.col("bwd"))),
            ),
            F.when(~self_pair & (F.col("bwd") > 0), _flow_row(F.col("hi"), F.col("lo"), F.col("bwd"), F.col("fwd"))),
        ),
        lambda r: r.isNotNull(),
    )
    return d.select(*group, F.inline(rows))


def pair_reverse_flows(od: DataFrame, *group: str) -> DataFrame:
    """Each directed pair with its reverse count, two-way total and imbalance.

    ``imbalance`` is the larger direction over the smaller, null for a one-way
    pair; a self-pair is its own reverse (imbalance 1, total twice its count).
    """
    out = pair_imbalance(reverse_flows(od, *group))
    return out.select(*group, *PAIR, "count", "reverse_count", "total", "imbalance")


def corridors(od: DataFrame, *group: str) -> DataFrame:
    """One row per unordered station pair, oriented in its dominant direction.

    The larger direction wins; on equal counts the smaller origin name. A
    one-way corridor keeps reverse_count 0 and a null imbalance.
    """
    d = _directions(od, *group)
    keep_fwd = F.col("fwd") >= F.col("bwd")
    self_pair = F.col("lo") == F.col("hi")
    out = d.select(
        *group,
        F.when(keep_fwd, F.col("lo")).otherwise(F.col("hi")).alias("StartStn"),
        F.when(keep_fwd, F.col("hi")).otherwise(F.col("lo")).alias("EndStation"),
        F.greatest("fwd", "bwd").alias("count"),
        F.when(self_pair, F.col("fwd")).otherwise(F.least("fwd", "bwd")).alias("reverse_count"),
    )
    return pair_imbalance(out).select(*group, *PAIR, "count", "reverse_count", "total", "imbalance")


def _imbalanced(cor: DataFrame, min_total: int) -> DataFrame:
    return cor.filter(F.col("imbalance").isNotNull() & (F.col("total") >= min_total))


def top_imbalanced_corridors(cor: DataFrame, min_total: int = 100, n: int = 20) -> DataFrame:
    """The ``n`` most lopsided corridors with at least ``min_total`` journeys."""
    top = ranked(_imbalanced(cor, min_total), n, [F.desc("imbalance"), *_pair_order()])
    return top.select(
        "rank", *PAIR, corridor_label().alias("label"), "count", "reverse_count", "total", "imbalance"
    )


def corridor_period_imbalance(
    od: DataFrame, periods: Sequence[str] = (AM_PEAK, PM_PEAK), min_total: int = 100, n: int = 20
) -> DataFrame:
    """The most imbalanced corridors within each peak period separately."""
    per = od.filter(F.col("period").isin(*periods))
    cor = corridors(per, "period")
    top = ranked(_imbalanced(cor, min_total), n, [F.desc("imbalance"), *_pair_order()], partition=["period"])
    return top.select("period", "rank", *PAIR, "count", "reverse_count", "total", "imbalance")


def corridor_summary(cor: DataFrame, n: int = 20, min_total: int = 100) -> DataFrame:
    """Highest-demand and most imbalanced corridors (self-pairs excluded), one table.

    Both lists are at most ``n`` rows; they are combined by a union and a
    group-by on the pair rather than a join.
    """
    c = cor.filter(F.col("StartStn") != F.col("EndStation"))
    demand = ranked(c, n, [F.desc("total"), *_pair_order()]).select(
        *PAIR, "total", "imbalance", F.col("rank").alias("demand_rank"), F.lit(None).cast("int").alias("imbalance_rank")
    )
    lopsided = ranked(_imbalanced(c, min_total), n, [F.desc("imbalance"), *_pair_order()]).select(
        *PAIR, "total", "imbalance", F.lit(None).cast("int").alias("demand_rank"), F.col("rank").alias("imbalance_rank")
    )
    both = demand.unionByName(lopsided)
    return both.groupBy(*PAIR).agg(
        F.max("total").cast("long").alias("total"),
        F.max("imbalance").cast("double").alias("imbalance"),
        F.max("demand_rank").cast("int").alias("demand_rank"),
        F.max("imbalance_rank").cast("int").alias("imbalance_rank"),
    )


def _top_side(od: DataFrame, column: str, n: int) -> DataFrame:
    per = od.groupBy(F.col(column).alias("station")).agg(F.sum("count").cast("long").alias("count"))
    return ranked(per, n, [F.desc("count"), F.asc("station")])


def top_od_endpoints(od: DataFrame, n: int = 20) -> DataFrame:
    """Busiest origins and busiest destinations, ranked separately."""
    origins = _top_side(od, "StartStn", n).select(F.lit("origin").alias("side"), "rank", "station", "count")
    dests = _top_side(od, "EndStation", n).select(F.lit("destination").alias("side"), "rank", "station", "count")
    return origins.unionByName(dests)


def od_top_grid(od: DataFrame, n: int = 20) -> DataFrame:
    """Dense grid of the top-n origins × top-n destinations, zero-filled.

    The destination list (at most ``n`` rows) is packed into one array through
    a scalar subquery and exploded against each top origin, so the grid is
    built by a generator rather than a cartesian join. Its at most n² cells
    are then left-joined to the pair totals.
    """
    origins = _top_side(od, "StartStn", n).select(
        F.col("rank").alias("origin_rank"), F.col("station").alias("StartStn")
    )
    dests = _top_side(od, "EndStation", n)
    dest_list = dests.select(
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("r"), F.col("station").alias("s"))))
    ).scalar()
    grid = origins.select(
        "origin_rank", "StartStn", F.explode(F.coalesce(dest_list, F.array())).alias("d")
    ).select(
        "origin_rank",
        F.col("d.r").alias("destination_rank"),
        "StartStn",
        F.col("d.s").alias("EndStation"),
    )
    cells = od.join(grid.select(*PAIR), list(PAIR), "left_semi")
    totals = od_pair_totals(cells)
    return grid.join(totals, list(PAIR), "left").select(
        F.col("origin_rank").cast("int").alias("origin_rank"),
        F.col("destination_rank").cast("int").alias("destination_rank"),
        *PAIR,
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def od_pair_day_counts(rail: DataFrame) -> DataFrame:
    """Rail journeys per directed pair and weekday."""
    return (
        rail.filter(
            F.col("StartStn").isNotNull() & F.col("EndStation").isNotNull() & F.col("daytype").isNotNull()
        )
        .groupBy(*PAIR, "daytype")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )


# DuckDB oracles over a view ``od`` of the matrix rows.
OD_MATRIX_SQL = """
SELECT StartStn, EndStation, mode, period, CAST(count(*) AS BIGINT) AS count
FROM rail WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL
GROUP BY ALL
"""

OD_PAIR_TOTALS_SQL = """
SELECT StartStn, EndStation, CAST(sum(count) AS BIGINT) AS count FROM od GROUP BY ALL
"""

PAIR_REVERSE_FLOWS_SQL = """
WITH p AS (SELECT StartStn, EndStation, CAST(sum(count) AS BIGINT) AS count FROM od GROUP BY ALL),
f AS (
  SELECT a.StartStn, a.EndStation, a.count, coalesce(b.count, 0) AS reverse_count
  FROM p a LEFT JOIN p b ON a.StartStn = b.EndStation AND a.EndStation = b.StartStn
)
SELECT *, count + reverse_count AS total,
       greatest(count, reverse_count) / NULLIF(least(count, reverse_count), 0) AS imbalance
FROM f
"""

CORRIDORS_SQL = f"""
WITH f AS ({PAIR_REVERSE_FLOWS_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY least(StartStn, EndStation), greatest(StartStn, EndStation)
                               ORDER BY count DESC, StartStn) AS rn
  FROM f
)
SELECT StartStn, EndStation, count, reverse_count, total, imbalance FROM r WHERE rn = 1
"""
