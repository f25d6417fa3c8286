"""Station features and the station reports built on them.

All station figures come from one aggregate of rail journeys by origin,
destination, mode and period (``rail_od_base``). Its size is bounded by
stations² × modes × periods, whatever the number of journeys, and partial
aggregation absorbs the skew of hub stations before the shuffle. Each base
row is then expanded into a departure end and an arrival end with ``inline``
and summed per station, so the station table costs one scan of journeys and
two small exchanges.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.schema import AM_PEAK, PM_PEAK, RAIL_MODES, count_column, share_column
from farelens.session import checkpointed

STATION_FEATURE_COLUMNS: tuple[str, ...] = (
    "station",
    "total_departures",
    "total_arrivals",
    "total_demand",
    "am_peak_departures",
    "am_peak_arrivals",
    "pm_peak_departures",
    "pm_peak_arrivals",
    "peak_ratio",
    "imbalance_ratio",
    *[share_column(m) for m in RAIL_MODES],
    "mode_diversity",
    "dominant_mode",
)


def rail_od_base(rail: DataFrame) -> DataFrame:
    """Rail journeys counted per origin, destination, mode and period.

    Null origins and destinations are kept as keys, so a journey with one
    unknown end still counts at its other end.
    """
    return rail.groupBy("StartStn", "EndStation", "mode", "period").agg(
        F.count(F.lit(1)).alias("count")
    )


def station_ends(base: DataFrame, *extra: str) -> DataFrame:
    """Each counted row as two station ends: its origin (``is_dep``) and its destination."""
    keep = ("mode", "period", "count", *extra)

    def end(station: str, is_dep: bool) -> Column:
        return F.struct(
            F.col(station).alias("station"),
            F.lit(is_dep).alias("is_dep"),
            *[F.col(c) for c in keep],
        )

    return base.select(F.inline(F.array(end("StartStn", True), end("EndStation", False))))


def _sum_if(cond: Column, value: str = "count") -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0))).cast("long")


def station_counts(base: DataFrame) -> DataFrame:
    """Per station: totals, peak counts, departures per rail mode and first departing mode.

    The null station is kept as a group of its own, so the minimum of
    ``first_mode`` over all groups is the first mode of every journey.
    """
    ends = station_ends(base)
    dep, arr = F.col("is_dep"), ~F.col("is_dep")
    am, pm = F.col("period") == AM_PEAK, F.col("period") == PM_PEAK
    aggs = [
        _sum_if(dep).alias("total_departures"),
        _sum_if(arr).alias("total_arrivals"),
        _sum_if(dep & am).alias("am_peak_departures"),
        _sum_if(arr & am).alias("am_peak_arrivals"),
        _sum_if(dep & pm).alias("pm_peak_departures"),
        _sum_if(arr & pm).alias("pm_peak_arrivals"),
    ]
    aggs += [_sum_if(dep & (F.col("mode") == m)).alias(count_column(m)) for m in RAIL_MODES]
    aggs.append(F.min(F.when(dep, F.col("mode"))).alias("first_mode"))
    return ends.groupBy("station").agg(*aggs)


def _known(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("station").isNotNull())


def _mode_counts() -> dict[str, Column]:
    return {m: F.col(count_column(m)) for m in RAIL_MODES}


def demand_expr() -> Column:
    """Departures plus arrivals of a station."""
    return (F.col("total_departures") + F.col("total_arrivals")).cast("long")


def peak_ratio_expr(demand: Column | None = None) -> Column:
    """Share of demand that is AM-peak departures or PM-peak arrivals; null at zero demand."""
    demand = demand_expr() if demand is None else demand
    return F.try_divide(F.col("am_peak_departures") + F.col("pm_peak_arrivals"), demand).cast("double")


def imbalance_ratio_expr(demand: Column | None = None) -> Column:
    """(departures - arrivals) / demand, in [-1, 1]; positive is a net origin, null at zero demand."""
    demand = demand_expr() if demand is None else demand
    return F.try_divide(F.col("total_departures") - F.col("total_arrivals"), demand).cast("double")


def mode_share_exprs(modes: Sequence[str] = RAIL_MODES) -> list[Column]:
    """``mode_share_<mode>``: the mode's fraction of a station's departures, 0 without departures."""
    n = _mode_counts()
    dep = F.col("total_departures")
    return [F.coalesce(F.try_divide(n[m], dep).cast("double"), F.lit(0.0)).alias(share_column(m)) for m in modes]


def mode_diversity_expr() -> Column:
    """Number of rail modes with at least one departure."""
    return sum((c > 0).cast("int") for c in _mode_counts().values()).cast("int")


def dominant_mode_expr(no_departures: Column) -> Column:
    """Mode with most departures, ties to the alphabetically first; ``no_departures`` without any."""
    n = _mode_counts()
    best = F.array_min(F.array(*[F.struct((-n[m]).alias("neg"), F.lit(m).alias("mode")) for m in RAIL_MODES]))
    return F.when(F.col("total_departures") > 0, best["mode"]).otherwise(no_departures)


def _first_mode(counts: DataFrame) -> Column:
    """Alphabetically first mode among all journeys, read from the per-station counts.

    The counts keep the null station as a group, so every journey is seen.
    The counts are one row per station, checkpointed by the caller, so this
    scalar subquery reads the checkpoint instead of the journeys.
    """
    return counts.select(F.min("first_mode")).scalar()


def station_totals(rail: DataFrame) -> DataFrame:
    """Departures, arrivals and their sum per station, each side zero when the station has none."""
    counts = _known(station_counts(rail_od_base(rail)))
    return counts.select("station", "total_departures", "total_arrivals", demand_expr().alias("total_demand"))


def station_peak_counts(rail: DataFrame) -> DataFrame:
    """AM and PM peak departures and arrivals per station (period from the exit time), zero-filled."""
    counts = _known(station_counts(rail_od_base(rail)))
    return counts.select(
        "station", "am_peak_departures", "am_peak_arrivals", "pm_peak_departures", "pm_peak_arrivals"
    )


def station_mode_counts(rail: DataFrame) -> DataFrame:
    """Departures per station and rail mode, wide; all zero for an arrival-only station."""
    counts = _known(station_counts(rail_od_base(rail)))
    return counts.select("station", *[count_column(m) for m in RAIL_MODES])


def station_mode_shares(rail: DataFrame, modes: Sequence[str] = RAIL_MODES) -> DataFrame:
    """Share of each station's departures per mode of ``modes`` (a subset of the rail modes)."""
    counts = _known(station_counts(rail_od_base(rail)))
    return counts.select("station", *mode_share_exprs(modes))


def station_mode_diversity(rail: DataFrame) -> DataFrame:
    """Number of rail modes departing from each station."""
    counts = _known(station_counts(rail_od_base(rail)))
    return counts.select("station", mode_diversity_expr().alias("mode_diversity"))


def station_dominant_mode(rail: DataFrame, no_departures: Column | None = None) -> DataFrame:
    """Dominant departing mode per station; see ``station_features`` for the fallback."""
    counts = checkpointed(station_counts(rail_od_base(rail)))
    fallback = _first_mode(counts) if no_departures is None else no_departures
    return _known(counts).select("station", dominant_mode_expr(fallback).alias("dominant_mode"))


def station_peak_ratio(st: DataFrame) -> DataFrame:
    """Add ``peak_ratio`` to a table of station totals and peak counts."""
    return st.withColumn("peak_ratio", peak_ratio_expr(F.col("total_demand")))


def station_imbalance_ratio(st: DataFrame) -> DataFrame:
    """Add ``imbalance_ratio`` to a table of station totals."""
    return st.withColumn("imbalance_ratio", imbalance_ratio_expr(F.col("total_demand")))


def station_features(rail: DataFrame, no_departures: Column | None = None) -> DataFrame:
    """One row of structural demand features per rail station.

    ``dominant_mode`` is the mode with most departures, ties to the
    alphabetically first; a station without departures gets
    ``no_departures``, by default the alphabetically first mode among all rail
    journeys. That fallback needs one figure over the whole table, so the
    per-station counts (one row per station) are checkpointed first and the
    figure is a scalar subquery over the checkpoint: the journeys are
    scanned once.
    """
    return features_of_base(rail_od_base(rail), no_departures)


def features_of_base(base: DataFrame, no_departures: Column | None = None) -> DataFrame:
    """Station features from the counts of :func:`rail_od_base`; counts of several tables may simply follow each other."""
    counts = checkpointed(station_counts(base))
    fallback = _first_mode(counts) if no_departures is None else no_departures
    return _known(counts).select(
        "station",
        "total_departures",
        "total_arrivals",
        demand_expr().alias("total_demand"),
        "am_peak_departures",
        "am_peak_arrivals",
        "pm_peak_departures",
        "pm_peak_arrivals",
        peak_ratio_expr().alias("peak_ratio"),
        imbalance_ratio_expr().alias("imbalance_ratio"),
        *mode_share_exprs(),
        mode_diversity_expr().alias("mode_diversity"),
        dominant_mode_expr(fallback).alias("dominant_mode"),
    )


def station_coverage(st: DataFrame) -> DataFrame:
    """Stations with departures, with arrivals, and in all."""
    return st.agg(
        F.count_if(F.col("total_departures") > 0).cast("long").alias("with_departures"),
        F.count_if(F.col("total_arrivals") > 0).cast("long").alias("with_arrivals"),
        F.count(F.lit(1)).cast("long").alias("stations"),
    )


def peak_ratio_histogram(st: DataFrame, bins: int = 40, column: str = "peak_ratio") -> DataFrame:
    """Equal-width bins of the non-null peak ratios, with their median.

    A value goes to bin ``min(bins, floor((x - lo) / w) + 1)``, so the maximum
    lands in the last bin; a constant column is widened by 0.5 each side.
    Always ``bins`` rows (empty bins count 0) unless there is no value.
    """
    vals = st.select(F.col(column).alias("x")).filter(F.col("x").isNotNull())
    stats = vals.agg(
        F.min("x").alias("mn"), F.max("x").alias("mx"), F.median("x").alias("median")
    )
    lo_c = F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn"))
    hi_c = F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx"))
    edges = stats.where("mn is not null").select(lo_c.alias("lo"), hi_c.alias("hi"), "median")
    lo, hi = edges.select("lo").scalar(), edges.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    bin_of = F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)).cast("int")
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = edges.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi", "median"
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return frame.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("median").cast("double").alias("median"),
    )


def _arg_best(value: str, largest: bool) -> Column:
    """Struct key whose minimum picks the extreme ``value``, ties to the smallest station."""
    v = F.col(value)
    return F.struct((-v if largest else v).alias("k"), F.col("station").alias("station"), v.alias("v"))


def station_summary(st: DataFrame, min_demand: int = 200) -> DataFrame:
    """Headline figures: counts, active stations, median peak ratio and extremes."""
    busiest = F.min(_arg_best("total_demand", True))
    origin = F.min(F.when(F.col("imbalance_ratio").isNotNull(), _arg_best("imbalance_ratio", True)))
    dest = F.min(F.when(F.col("imbalance_ratio").isNotNull(), _arg_best("imbalance_ratio", False)))
    agg = st.agg(
        F.count(F.lit(1)).cast("long").alias("stations"),
        F.count_if(F.col("total_demand") >= min_demand).cast("long").alias("active_stations"),
        F.median("peak_ratio").cast("double").alias("median_peak_ratio"),
        busiest.alias("b"),
        origin.alias("o"),
        dest.alias("d"),
    )
    return agg.select(
        "stations",
        "active_stations",
        "median_peak_ratio",
        F.col("b.station").alias("busiest_station"),
        F.col("b.v").cast("long").alias("busiest_demand"),
        F.col("o.station").alias("top_origin_station"),
        F.col("o.v").cast("double").alias("top_origin_imbalance"),
        F.col("d.station").alias("top_destination_station"),
        F.col("d.v").cast("double").alias("top_destination_imbalance"),
    )


def active_stations(st: DataFrame, min_demand: int = 200) -> DataFrame:
    """Stations whose total demand is at least ``min_demand``."""
    return st.filter(F.col("total_demand") >= min_demand)


def active_station_demand(st: DataFrame, min_demand: int = 200, lo: float = 20.0, hi: float = 600.0) -> DataFrame:
    """Active stations with demand min-max rescaled to ``[lo, hi]`` for display.

    ``scaled_demand`` is null when every active station has the same demand.
    """
    active = rescale_demand(active_stations(st, min_demand), lo, hi)
    return active.select("station", "total_demand", "am_peak_departures", "pm_peak_arrivals", "scaled_demand")


def rescale_demand(active: DataFrame, lo: float = 20.0, hi: float = 600.0) -> DataFrame:
    """Add ``scaled_demand``: demand min-max scaled to ``[lo, hi]``, null when all demands are equal.

    The minimum and maximum are scalar subqueries of one global aggregate.
    """
    bounds = active.agg(F.min("total_demand").alias("least"), F.max("total_demand").alias("most"))
    m, mx = bounds.select("least").scalar(), bounds.select("most").scalar()
    scaled = F.lit(lo) + F.try_divide(F.col("total_demand") - m, (mx - m).cast("double")) * F.lit(hi - lo)
    return active.withColumn("scaled_demand", scaled.cast("double"))


def ranked(df: DataFrame, n: int, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """Top ``n`` rows by ``order`` (per ``partition``), with a 1-based ``rank``.

    Without a partition the rows are cut by ``limit`` first (a top-k merge,
    never a full sort), so the numbering window only sees ``n`` rows. With a
    partition Spark applies the limit per group before the window.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def busiest_stations(st: DataFrame, n: int = 20, min_demand: int = 200) -> DataFrame:
    """The ``n`` busiest active stations by total demand."""
    active = active_stations(st, min_demand).select(
        "station", "total_demand", "am_peak_departures", "pm_peak_arrivals"
    )
    top = ranked(active, n, [F.desc("total_demand"), F.asc("station")])
    return top.select("rank", "station", "total_demand", "am_peak_departures", "pm_peak_arrivals")


def top_station_flows(st: DataFrame, n: int = 20, truncate: bool = True) -> DataFrame:
    """Departures and arrivals of the stations in the top-n origin or destination list.

    With ``truncate`` (the reporting default) each side is read from its own
    list, so a top origin outside the top destinations shows 0 arrivals.
    ``truncate=False`` reports both true counts.
    """
    origins = st.orderBy(F.desc("total_departures"), F.asc("station")).limit(n)
    dests = st.orderBy(F.desc("total_arrivals"), F.asc("station")).limit(n)
    if truncate:
        sides = origins.select(
            "station", F.col("total_departures").alias("d"), F.lit(0).cast("long").alias("a")
        ).unionByName(
            dests.select("station", F.lit(0).cast("long").alias("d"), F.col("total_arrivals").alias("a"))
        )
        return sides.groupBy("station").agg(
            F.sum("d").cast("long").alias("departures"), F.sum("a").cast("long").alias("arrivals")
        )
    names = origins.select("station").union(dests.select("station")).distinct()
    return names.join(st, "station").select(
        "station",
        F.col("total_departures").alias("departures"),
        F.col("total_arrivals").alias("arrivals"),
    )


def top_station_balance(flows: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` rows of ``top_station_flows`` with the largest departures + arrivals."""
    with_total = flows.withColumn("total", (F.col("departures") + F.col("arrivals")).cast("long"))
    top = ranked(with_total, n, [F.desc("total"), F.asc("station")])
    return top.select("rank", "station", "departures", "arrivals", "total")


def station_hourly_profile(rail: DataFrame) -> DataFrame:
    """Departures and arrivals per station and journey hour (exit-based)."""
    base = rail.groupBy("StartStn", "EndStation", "journey_hour").agg(F.count(F.lit(1)).alias("count"))
    return _station_by(base, "journey_hour")


def station_day_demand(rail: DataFrame) -> DataFrame:
    """Departures, arrivals and their total per station and weekday."""
    base = rail.groupBy("StartStn", "EndStation", "daytype").agg(F.count(F.lit(1)).alias("count"))
    out = _station_by(base, "daytype")
    return out.withColumn("total", (F.col("departures") + F.col("arrivals")).cast("long"))


def _station_by(base: DataFrame, key: str) -> DataFrame:
    def end(station: str, is_dep: bool) -> Column:
        return F.struct(
            F.col(station).alias("station"), F.lit(is_dep).alias("is_dep"), F.col(key), F.col("count")
        )

    ends = base.select(F.inline(F.array(end("StartStn", True), end("EndStation", False))))
    ends = ends.filter(F.col("station").isNotNull() & F.col(key).isNotNull())
    return ends.groupBy("station", key).agg(
        _sum_if(F.col("is_dep")).alias("departures"), _sum_if(~F.col("is_dep")).alias("arrivals")
    )


def station_mode_departures(rail: DataFrame) -> DataFrame:
    """Departures per station and mode, long form; arrival-only stations have no rows."""
    return (
        rail.filter(F.col("StartStn").isNotNull())
        .groupBy(F.col("StartStn").alias("station"), "mode")
        .agg(F.count(F.lit(1)).cast("long").alias("departures"))
    )


def fold_name(s: pd.Series) -> pd.Series:
    """Comparable form of a station name: trimmed, NFC-composed, case-folded."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).casefold())


fold_name_udf = F.pandas_udf(fold_name, T.StringType())


def station_register_check(rail: DataFrame, register: DataFrame) -> DataFrame:
    """Station names used by rail journeys but missing from the register.

    ``registered_as`` is the single register name that matches after trimming,
    Unicode composition and case folding on both sides; null if none or more
    than one does. The journeys are first reduced to distinct names with their
    counts, so the folding helper only sees one row per spelling.
    """
    base = rail.groupBy("StartStn", "EndStation").agg(F.count(F.lit(1)).alias("count"))
    names = _station_by(base.withColumn("_k", F.lit(1)), "_k").drop("_k")
    unknown = names.join(register.select("station"), "station", "left_anti")
    unknown = unknown.withColumn("key", fold_name_udf(F.col("station")))
    reg = (
        register.select("station")
        .withColumn("key", fold_name_udf(F.col("station")))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("station").alias("registered_as"))
    )
    return unknown.join(reg, "key", "left").select(
        F.col("station").alias("name"),
        "departures",
        "arrivals",
        F.when(F.col("n") == 1, F.col("registered_as")).alias("registered_as"),
    )


def conform_names(rail: DataFrame, check: DataFrame) -> DataFrame:
    """Replace both ends by the registered name that :func:`station_register_check` found for them; other names stay.

    The repaired spellings are few, whatever the number of journeys, so they are sent to every task and no journey is shuffled.
    """
    columns = rail.columns
    for column in ("StartStn", "EndStation"):
        found = check.where("registered_as is not null").select(F.col("name").alias(column), F.col("registered_as").alias("_found"))
        rail = rail.join(F.broadcast(found), column, "left").withColumn(column, F.coalesce("_found", column)).drop("_found")
    return rail.select(*columns)


def unmatched_names(check: DataFrame) -> DataFrame:
    """Unregistered names without a single match, and how often journeys use them."""
    return check.where("registered_as is null").select("name", (F.col("departures") + F.col("arrivals")).alias("uses"))


# DuckDB oracle of the station features, over a view ``rail`` of clean rail rows.
STATION_FEATURES_SQL = """
WITH ends AS (
  SELECT StartStn AS station, true AS is_dep, mode, period FROM rail WHERE StartStn IS NOT NULL
  UNION ALL
  SELECT EndStation, false, mode, period FROM rail WHERE EndStation IS NOT NULL
), c AS (
  SELECT station,
    CAST(count(*) FILTER (WHERE is_dep) AS BIGINT) AS dep,
    CAST(count(*) FILTER (WHERE NOT is_dep) AS BIGINT) AS arr,
    CAST(count(*) FILTER (WHERE is_dep AND period = 'AM peak') AS BIGINT) AS amd,
    CAST(count(*) FILTER (WHERE NOT is_dep AND period = 'AM peak') AS BIGINT) AS ama,
    CAST(count(*) FILTER (WHERE is_dep AND period = 'PM peak') AS BIGINT) AS pmd,
    CAST(count(*) FILTER (WHERE NOT is_dep AND period = 'PM peak') AS BIGINT) AS pma,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'Underground') AS BIGINT) AS n_u,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'National Rail') AS BIGINT) AS n_nr,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'Overground') AS BIGINT) AS n_o,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'DLR') AS BIGINT) AS n_d,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'Heathrow Express') AS BIGINT) AS n_h,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'Tram') AS BIGINT) AS n_t,
    CAST(count(*) FILTER (WHERE is_dep AND mode = 'Other') AS BIGINT) AS n_x
  FROM ends GROUP BY station
), dm AS (
  SELECT station, mode FROM (
    SELECT StartStn AS station, mode,
           row_number() OVER (PARTITION BY StartStn ORDER BY count(*) DESC, mode) AS rn
    FROM rail WHERE StartStn IS NOT NULL GROUP BY StartStn, mode) WHERE rn = 1
)
SELECT c.station, dep AS total_departures, arr AS total_arrivals, dep + arr AS total_demand,
  amd AS am_peak_departures, ama AS am_peak_arrivals, pmd AS pm_peak_departures, pma AS pm_peak_arrivals,
  (amd + pma) / NULLIF(dep + arr, 0) AS peak_ratio,
  (dep - arr) / NULLIF(dep + arr, 0) AS imbalance_ratio,
  coalesce(n_u / NULLIF(dep, 0), 0.0) AS mode_share_underground,
  coalesce(n_nr / NULLIF(dep, 0), 0.0) AS mode_share_national_rail,
  coalesce(n_o / NULLIF(dep, 0), 0.0) AS mode_share_overground,
  coalesce(n_d / NULLIF(dep, 0), 0.0) AS mode_share_dlr,
  coalesce(n_h / NULLIF(dep, 0), 0.0) AS mode_share_heathrow_express,
  coalesce(n_t / NULLIF(dep, 0), 0.0) AS mode_share_tram,
  coalesce(n_x / NULLIF(dep, 0), 0.0) AS mode_share_other,
  CAST((n_u > 0)::INT + (n_nr > 0)::INT + (n_o > 0)::INT + (n_d > 0)::INT + (n_h > 0)::INT
       + (n_t > 0)::INT + (n_x > 0)::INT AS INTEGER) AS mode_diversity,
  coalesce(dm.mode, (SELECT min(mode) FROM rail)) AS dominant_mode
FROM c LEFT JOIN dm ON c.station = dm.station
"""
