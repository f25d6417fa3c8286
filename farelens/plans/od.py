"""Origin-destination jobs on clean rail journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import flows as f
from farelens.plans.common import od, rail, with_journeys
from farelens.session import checkpointed, new_run_dir
from farelens.sources.journeys import write_stage


def od_pair_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail journeys per directed station pair."""
    return f.od_pair_totals(od(spark, source_dir))


def od_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the matrix."""
    return f.od_summary(od(spark, source_dir))


def top_od_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest directed pairs of the week."""
    return f.top_od_pairs(od(spark, source_dir))


def top_pairs_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 busiest directed pairs in each peak."""
    return f.top_pairs_by_period(od(spark, source_dir))


def top_pairs_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 busiest directed pairs of each rail mode."""
    return f.top_pairs_by_mode(od(spark, source_dir))


def pair_reverse_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each directed pair with its reverse count, total and imbalance."""
    return f.pair_reverse_flows(f.journey_pairs(rail(spark, source_dir)))


def corridors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per corridor, in its dominant direction."""
    return f.corridors(f.journey_pairs(rail(spark, source_dir)))


def top_imbalanced_corridors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most lopsided corridors with at least 100 journeys."""
    return f.top_imbalanced_corridors(f.corridors(f.journey_pairs(rail(spark, source_dir))))


def od_top_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-20 origins × top-20 destinations, zero-filled (from the checkpointed matrix)."""
    return f.od_top_grid(checkpointed(od(spark, source_dir)))


def top_od_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 busiest origins and the 20 busiest destinations."""
    return f.top_od_endpoints(od(spark, source_dir))


def od_pair_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rail journeys per directed pair and weekday."""
    return f.od_pair_day_counts(rail(spark, source_dir))


def corridor_period_imbalance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most imbalanced corridors within each peak."""
    return f.corridor_period_imbalance(f.journey_pairs(rail(spark, source_dir)))


def corridor_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest-demand and most imbalanced corridors, one table."""
    return f.corridor_summary(f.corridors(f.journey_pairs(rail(spark, source_dir))))


def build_od_report(od_df: DataFrame, out_dir: str) -> str:
    """Write the matrix and its rankings, corridors, grid and summary under ``out_dir``.

    The matrix is written first and every derived table reads it back, so the
    journeys are aggregated once. Returns the matrix path.
    """
    path = f"{out_dir}/od_matrix"
    write_stage(od_df, path)
    spark = od_df.sparkSession
    m = spark.read.parquet(path)
    cor = f.corridors(m)
    parts = {
        "top_od_pairs": f.top_od_pairs(m),
        "top_pairs_by_period": f.top_pairs_by_period(m),
        "corridors": cor,
        "top_imbalanced_corridors": f.top_imbalanced_corridors(cor),
        "od_top_grid": f.od_top_grid(m),
        "od_summary": f.od_summary(m),
    }
    for name, df in parts.items():
        write_stage(df, f"{out_dir}/{name}")
    return path


def od_analysis_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the matrix with its reports; return the matrix as written."""
    out = out_dir or new_run_dir(spark, "od")
    path = build_od_report(od(spark, source_dir), out)
    return spark.read.parquet(path)


_RANK = "CAST(row_number() OVER ({}) AS INTEGER)"

OD_ANALYSIS_REPORT_SQL = with_journeys("SELECT * FROM od")

OD_PAIR_TOTALS_SQL = with_journeys(f", p AS ({f.OD_PAIR_TOTALS_SQL}) SELECT * FROM p")

OD_SUMMARY_SQL = with_journeys(
    f""", p AS ({f.OD_PAIR_TOTALS_SQL}),
top AS (SELECT StartStn, EndStation, count FROM p ORDER BY count DESC, StartStn, EndStation LIMIT 1)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM od) AS matrix_rows,
       (SELECT CAST(count(DISTINCT StartStn) AS BIGINT) FROM od) AS origins,
       (SELECT CAST(count(DISTINCT EndStation) AS BIGINT) FROM od) AS destinations,
       (SELECT StartStn || ' → ' || EndStation FROM top) AS top_pair,
       (SELECT count FROM top) AS top_pair_count,
       (SELECT CAST(coalesce(sum(count) FILTER (WHERE period = 'AM peak'), 0) AS BIGINT) FROM od) AS am_peak_journeys,
       (SELECT CAST(coalesce(sum(count) FILTER (WHERE period = 'PM peak'), 0) AS BIGINT) FROM od) AS pm_peak_journeys"""
)

TOP_OD_PAIRS_SQL = with_journeys(
    f""", p AS ({f.OD_PAIR_TOTALS_SQL}),
r AS (SELECT {_RANK.format("ORDER BY count DESC, StartStn, EndStation")} AS rank, * FROM p)
SELECT rank, StartStn, EndStation, StartStn || ' → ' || EndStation AS od_pair, count FROM r WHERE rank <= 20"""
)


def _top_within(group: str, n: int, where: str = "") -> str:
    return with_journeys(
        f""", p AS (SELECT {group}, StartStn, EndStation, CAST(sum(count) AS BIGINT) AS count FROM od {where} GROUP BY ALL),
r AS (SELECT {_RANK.format(f"PARTITION BY {group} ORDER BY count DESC, StartStn, EndStation")} AS rank, * FROM p)
SELECT {group}, rank, StartStn, EndStation, StartStn || ' → ' || EndStation AS od_pair, count FROM r WHERE rank <= {n}"""
    )


TOP_PAIRS_BY_PERIOD_SQL = _top_within("period", 15, "WHERE period IN ('AM peak', 'PM peak')")
TOP_PAIRS_BY_MODE_SQL = _top_within("mode", 15)

PAIR_REVERSE_FLOWS_SQL = with_journeys(f", x AS ({f.PAIR_REVERSE_FLOWS_SQL}) SELECT * FROM x")
CORRIDORS_SQL = with_journeys(f", x AS ({f.CORRIDORS_SQL}) SELECT * FROM x")

TOP_IMBALANCED_CORRIDORS_SQL = with_journeys(
    f""", cor AS ({f.CORRIDORS_SQL}),
r AS (SELECT {_RANK.format("ORDER BY imbalance DESC, StartStn, EndStation")} AS rank, *
      FROM cor WHERE imbalance IS NOT NULL AND total >= 100)
SELECT rank, StartStn, EndStation, StartStn || ' ↔ ' || EndStation AS label, count, reverse_count, total, imbalance
FROM r WHERE rank <= 20"""
)

CORRIDOR_PERIOD_IMBALANCE_SQL = with_journeys(
    """, pp AS (SELECT period, StartStn, EndStation, CAST(sum(count) AS BIGINT) AS count FROM od
           WHERE period IN ('AM peak', 'PM peak') GROUP BY ALL),
fl AS (
  SELECT a.period, a.StartStn, a.EndStation, a.count, coalesce(b.count, 0) AS reverse_count
  FROM pp a LEFT JOIN pp b ON a.period = b.period AND a.StartStn = b.EndStation AND a.EndStation = b.StartStn
),
fb AS (SELECT *, count + reverse_count AS total,
              greatest(count, reverse_count) / NULLIF(least(count, reverse_count), 0) AS imbalance FROM fl),
c1 AS (SELECT *, row_number() OVER (PARTITION BY period, least(StartStn, EndStation), greatest(StartStn, EndStation)
                                    ORDER BY count DESC, StartStn) AS rn FROM fb),
r AS (SELECT CAST(row_number() OVER (PARTITION BY period ORDER BY imbalance DESC, StartStn, EndStation) AS INTEGER) AS rank, *
      FROM c1 WHERE rn = 1 AND imbalance IS NOT NULL AND total >= 100)
SELECT period, rank, StartStn, EndStation, count, reverse_count, total, imbalance FROM r WHERE rank <= 20"""
)

CORRIDOR_SUMMARY_SQL = with_journeys(
    f""", cor AS (SELECT * FROM ({f.CORRIDORS_SQL}) WHERE StartStn <> EndStation),
d AS (SELECT StartStn, EndStation, {_RANK.format("ORDER BY total DESC, StartStn, EndStation")} AS demand_rank FROM cor),
i AS (SELECT StartStn, EndStation, {_RANK.format("ORDER BY imbalance DESC, StartStn, EndStation")} AS imbalance_rank
      FROM cor WHERE imbalance IS NOT NULL AND total >= 100)
SELECT cor.StartStn, cor.EndStation, cor.total, cor.imbalance,
       CASE WHEN d.demand_rank <= 20 THEN d.demand_rank END AS demand_rank,
       CASE WHEN i.imbalance_rank <= 20 THEN i.imbalance_rank END AS imbalance_rank
FROM cor JOIN d USING (StartStn, EndStation) LEFT JOIN i USING (StartStn, EndStation)
WHERE d.demand_rank <= 20 OR i.imbalance_rank <= 20"""
)

_ENDS = """, o AS (SELECT StartStn AS station, CAST(sum(count) AS BIGINT) AS count FROM od GROUP BY 1),
de AS (SELECT EndStation AS station, CAST(sum(count) AS BIGINT) AS count FROM od GROUP BY 1),
ro AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, station) AS INTEGER) AS rank, * FROM o),
rd AS (SELECT CAST(row_number() OVER (ORDER BY count DESC, station) AS INTEGER) AS rank, * FROM de)
"""

TOP_OD_ENDPOINTS_SQL = with_journeys(
    _ENDS
    + """SELECT 'origin' AS side, rank, station, count FROM ro WHERE rank <= 20
UNION ALL SELECT 'destination', rank, station, count FROM rd WHERE rank <= 20"""
)

OD_TOP_GRID_SQL = with_journeys(
    _ENDS
    + f""", p AS ({f.OD_PAIR_TOTALS_SQL})
SELECT ro.rank AS origin_rank, rd.rank AS destination_rank, ro.station AS StartStn, rd.station AS EndStation,
       CAST(coalesce(p.count, 0) AS BIGINT) AS count
FROM ro CROSS JOIN rd LEFT JOIN p ON p.StartStn = ro.station AND p.EndStation = rd.station
WHERE ro.rank <= 20 AND rd.rank <= 20"""
)

OD_PAIR_DAY_COUNTS_SQL = with_journeys(
    """SELECT StartStn, EndStation, daytype, CAST(count(*) AS BIGINT) AS count FROM rail
WHERE StartStn IS NOT NULL AND EndStation IS NOT NULL AND daytype IS NOT NULL GROUP BY ALL"""
)
