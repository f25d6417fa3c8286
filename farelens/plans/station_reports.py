"""Station feature jobs and the reports built on the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import stations as s
from farelens.plans.common import rail, station_register, stations, with_journeys
from farelens.schema import RAIL_MODES, count_column, share_column
from farelens.session import new_run_dir
from farelens.sources.journeys import write_stage


def station_features_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station feature table and its reports; return the table as written.

    The features are written once; coverage, histogram, busiest stations,
    top flows and the summary all read the written table.
    """
    out = out_dir or new_run_dir(spark, "stations")
    path = build_station_report(stations(spark, source_dir), out)
    return spark.read.parquet(path)


def build_station_report(st: DataFrame, out_dir: str) -> str:
    """Write features and reports under ``out_dir``; returns the feature table path."""
    path = f"{out_dir}/station_features"
    write_stage(st, path)
    written = st.sparkSession.read.parquet(path)
    parts = {
        "station_coverage": s.station_coverage(written),
        "peak_ratio_histogram": s.peak_ratio_histogram(written),
        "busiest_stations": s.busiest_stations(written),
        "top_station_balance": s.top_station_balance(s.top_station_flows(written)),
        "station_summary": s.station_summary(written),
    }
    for name, df in parts.items():
        write_stage(df.coalesce(1), f"{out_dir}/{name}")
    return path


def station_features_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station features, computed without writing."""
    return stations(spark, source_dir)


def station_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations with departures, with arrivals, and in all."""
    return s.station_coverage(stations(spark, source_dir))


def peak_ratio_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty bins of station peak ratio, with the median."""
    return s.peak_ratio_histogram(stations(spark, source_dir))


def station_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline station figures."""
    return s.station_summary(stations(spark, source_dir))


def active_station_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active stations with display-scaled demand."""
    return s.active_station_demand(stations(spark, source_dir))


def busiest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest active stations."""
    return s.busiest_stations(stations(spark, source_dir))


def top_station_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and arrivals of the top-20 origins and destinations, each side from its own list."""
    return s.top_station_flows(stations(spark, source_dir))


def top_station_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The top stations of the top flows by departures plus arrivals."""
    return s.top_station_balance(s.top_station_flows(stations(spark, source_dir)))


def station_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and demand per rail station."""
    return s.station_totals(rail(spark, source_dir))


def station_peak_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """AM and PM peak departures and arrivals per rail station."""
    return s.station_peak_counts(rail(spark, source_dir))


def station_mode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures per rail station and mode, one column per mode."""
    return s.station_mode_counts(rail(spark, source_dir))


def station_mode_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each station's departures per rail mode."""
    return s.station_mode_shares(rail(spark, source_dir))


def station_mode_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of rail modes departing from each station."""
    return s.station_mode_diversity(rail(spark, source_dir))


def station_dominant_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dominant departing mode per rail station."""
    return s.station_dominant_mode(rail(spark, source_dir))


def station_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour."""
    return s.station_hourly_profile(rail(spark, source_dir))


def station_day_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and demand per station and weekday."""
    return s.station_day_demand(rail(spark, source_dir))


def station_mode_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures per station and mode."""
    return s.station_mode_departures(rail(spark, source_dir))


def station_register_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey station names missing from the register, with a likely match."""
    return s.station_register_check(rail(spark, source_dir), station_register(spark, source_dir))


STATION_FEATURES_REPORT_SQL = with_journeys("SELECT * FROM st")

STATION_COVERAGE_SQL = with_journeys(
    """SELECT CAST(count(*) FILTER (WHERE total_departures > 0) AS BIGINT) AS with_departures,
       CAST(count(*) FILTER (WHERE total_arrivals > 0) AS BIGINT) AS with_arrivals,
       CAST(count(*) AS BIGINT) AS stations FROM st"""
)

PEAK_RATIO_HISTOGRAM_SQL = with_journeys(
    """, v AS (SELECT peak_ratio AS x FROM st WHERE peak_ratio IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
             median(x) AS median, count(*) AS n FROM v),
b AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 40)) + 1, 40) AS INTEGER) AS bin FROM v, e)
SELECT CAST(k.bin AS INTEGER) AS bin, lo + (k.bin - 1) * ((hi - lo) / 40) AS bin_lo, lo + k.bin * ((hi - lo) / 40) AS bin_hi,
       CAST((SELECT count(*) FROM b WHERE b.bin = k.bin) AS BIGINT) AS count, CAST(median AS DOUBLE) AS median
FROM e, range(1, 41) k(bin) WHERE e.n > 0"""
)

STATION_SUMMARY_SQL = with_journeys(
    """SELECT CAST(count(*) AS BIGINT) AS stations,
       CAST(count(*) FILTER (WHERE total_demand >= 200) AS BIGINT) AS active_stations,
       CAST(median(peak_ratio) AS DOUBLE) AS median_peak_ratio,
       (SELECT station FROM st ORDER BY total_demand DESC, station LIMIT 1) AS busiest_station,
       max(total_demand) AS busiest_demand,
       (SELECT station FROM st WHERE imbalance_ratio IS NOT NULL ORDER BY imbalance_ratio DESC, station LIMIT 1) AS top_origin_station,
       max(imbalance_ratio) AS top_origin_imbalance,
       (SELECT station FROM st WHERE imbalance_ratio IS NOT NULL ORDER BY imbalance_ratio, station LIMIT 1) AS top_destination_station,
       min(imbalance_ratio) AS top_destination_imbalance
FROM st"""
)

ACTIVE_STATION_DEMAND_SQL = with_journeys(
    """, a AS (SELECT * FROM st WHERE total_demand >= 200),
b AS (SELECT min(total_demand) AS m, max(total_demand) AS mx FROM a)
SELECT station, total_demand, am_peak_departures, pm_peak_arrivals,
       20 + (total_demand - m) / NULLIF(mx - m, 0) * 580 AS scaled_demand
FROM a, b"""
)

BUSIEST_STATIONS_SQL = with_journeys(
    """, r AS (SELECT CAST(row_number() OVER (ORDER BY total_demand DESC, station) AS INTEGER) AS rank, *
           FROM st WHERE total_demand >= 200)
SELECT rank, station, total_demand, am_peak_departures, pm_peak_arrivals FROM r WHERE rank <= 20"""
)

_FLOWS = """, o AS (SELECT station, total_departures FROM st ORDER BY total_departures DESC, station LIMIT 20),
a AS (SELECT station, total_arrivals FROM st ORDER BY total_arrivals DESC, station LIMIT 20),
fl AS (SELECT coalesce(o.station, a.station) AS station,
              CAST(coalesce(o.total_departures, 0) AS BIGINT) AS departures,
              CAST(coalesce(a.total_arrivals, 0) AS BIGINT) AS arrivals
       FROM o FULL OUTER JOIN a ON o.station = a.station)
"""

TOP_STATION_FLOWS_SQL = with_journeys(_FLOWS + "SELECT * FROM fl")

TOP_STATION_BALANCE_SQL = with_journeys(
    _FLOWS
    + """, r AS (SELECT CAST(row_number() OVER (ORDER BY departures + arrivals DESC, station) AS INTEGER) AS rank,
                station, departures, arrivals, departures + arrivals AS total FROM fl)
SELECT * FROM r WHERE rank <= 20"""
)

_BY = """, e AS (SELECT StartStn AS station, true AS d, {k} FROM rail WHERE StartStn IS NOT NULL AND {k} IS NOT NULL
          UNION ALL SELECT EndStation, false, {k} FROM rail WHERE EndStation IS NOT NULL AND {k} IS NOT NULL)
SELECT station, {k}, CAST(count(*) FILTER (WHERE d) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE NOT d) AS BIGINT) AS arrivals {extra}
FROM e GROUP BY ALL"""

STATION_HOURLY_PROFILE_SQL = with_journeys(_BY.format(k="journey_hour", extra=""))
STATION_DAY_DEMAND_SQL = with_journeys(_BY.format(k="daytype", extra=", CAST(count(*) AS BIGINT) AS total"))

STATION_MODE_DEPARTURES_SQL = with_journeys(
    """SELECT StartStn AS station, mode, CAST(count(*) AS BIGINT) AS departures
FROM rail WHERE StartStn IS NOT NULL GROUP BY ALL"""
)

STREAM_STATION_TOTALS_SQL = with_journeys("SELECT station, total_departures, total_arrivals, total_demand FROM st")

STATION_TOTALS_SQL = with_journeys("SELECT station, total_departures, total_arrivals, total_demand FROM st")

STATION_PEAK_COUNTS_SQL = with_journeys(
    "SELECT station, am_peak_departures, am_peak_arrivals, pm_peak_departures, pm_peak_arrivals FROM st"
)

STATION_MODE_COUNTS_SQL = with_journeys(
    """, e AS (SELECT StartStn AS station, mode FROM rail WHERE StartStn IS NOT NULL
           UNION ALL SELECT EndStation, NULL FROM rail WHERE EndStation IS NOT NULL)
SELECT station, """
    + ", ".join(f"CAST(count(*) FILTER (WHERE mode = '{m}') AS BIGINT) AS {count_column(m)}" for m in RAIL_MODES)
    + " FROM e GROUP BY station"
)

STATION_MODE_SHARES_SQL = with_journeys("SELECT station, " + ", ".join(share_column(m) for m in RAIL_MODES) + " FROM st")

STATION_MODE_DIVERSITY_SQL = with_journeys("SELECT station, mode_diversity FROM st")

STATION_DOMINANT_MODE_SQL = with_journeys("SELECT station, dominant_mode FROM st")
