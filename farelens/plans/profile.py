"""Raw profile jobs: shape, modes, zero times, weekdays, hours, endpoints and issues.

The raw profile runs on its own, outside the weekly sequence, over the
uncleaned export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import quality as q
from farelens.plans.common import raw_journeys
from farelens.session import checkpointed, new_run_dir
from farelens.sources.journeys import table_path, write_stage


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column that the raw table really has: position, name, type and null count, with the row count."""
    return q.profile_columns(spark.read.parquet(table_path(source_dir, "journeys")))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three raw journeys as they are, for a first look at the export."""
    return q.preview_rows(raw_journeys(spark, source_dir))


def mode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw journeys per mode with share and rank."""
    return q.mode_counts(raw_journeys(spark, source_dir))


def zero_time_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with zero entry or exit minute."""
    return q.zero_time_audit(raw_journeys(spark, source_dir))


def quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per known data-quality issue."""
    return q.quality_issues(raw_journeys(spark, source_dir))


def weekday_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw journeys per weekday, Monday first."""
    return q.weekday_counts(raw_journeys(spark, source_dir))


def raw_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw journeys by hour: bus at boarding, other modes at exit."""
    return q.raw_hourly_profile(raw_journeys(spark, source_dir))


def top_raw_endpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent raw origin and destination values."""
    pairs = checkpointed(q.endpoint_pairs(raw_journeys(spark, source_dir)))
    return q.top_raw_endpoints(pairs, rows=F.col("rows"))


def raw_profile_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the raw export: writes every profile table, returns the summary row.

    The detail tables (columns, modes, zero times, weekdays, hours, endpoints,
    issues) are small aggregates written under ``out_dir`` (a fresh folder
    under the shared checkpoint folder by default). The journeys are scanned
    three times: for the columns, and for two small tables of counts from which
    all other figures come.
    """
    raw = raw_journeys(spark, source_dir)
    out = out_dir or new_run_dir(spark, "raw_profile")
    table, pairs, rows = checkpointed(q.condensed(raw)), checkpointed(q.endpoint_pairs(raw)), F.col("rows")
    parts = {
        "profile_columns": profile_columns(spark, source_dir),
        "mode_counts": q.mode_counts(table, rows),
        "zero_time_audit": q.zero_time_audit(table, rows),
        "weekday_counts": q.weekday_counts(table, rows),
        "raw_hourly_profile": q.raw_hourly_profile(table, rows),
        "top_raw_endpoints": q.top_raw_endpoints(pairs, rows=rows),
        "quality_issues": q.quality_issues(table, rows),
    }
    for name, df in parts.items():
        write_stage(df.coalesce(1), f"{out}/{name}")
    return q.raw_summary(table, rows)


_MODE = """CASE WHEN StartStn = 'Bus' THEN 'Bus'
  WHEN contains(SubSystem, 'LUL') THEN 'Underground' WHEN contains(SubSystem, 'DLR') THEN 'DLR'
  WHEN contains(SubSystem, 'NR') THEN 'National Rail' WHEN contains(SubSystem, 'LRC') THEN 'Overground'
  WHEN contains(SubSystem, 'HEX') THEN 'Heathrow Express' WHEN contains(SubSystem, 'TRAM') THEN 'Tram'
  ELSE 'Other' END"""

MODE_COUNTS_SQL = f"""
WITH c AS (SELECT {_MODE} AS mode, CAST(count(*) AS BIGINT) AS count FROM journeys GROUP BY 1)
SELECT mode, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, mode) AS INTEGER) AS rank
FROM c
"""

ZERO_TIME_AUDIT_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE EntTime = 0) AS BIGINT) AS ent_zero,
       CAST(count(*) FILTER (WHERE ExTime = 0) AS BIGINT) AS ex_zero,
       CAST(count(*) FILTER (WHERE ExTime = 0 AND {_MODE} = 'Bus') AS BIGINT) AS ex_zero_bus,
       CAST(count(*) FILTER (WHERE ExTime = 0 AND {_MODE} <> 'Bus') AS BIGINT) AS ex_zero_non_bus
FROM journeys
"""

QUALITY_ISSUES_SQL = """
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE StartStn = 'Bus') AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE StartStn = 'Unstarted') AS BIGINT) AS b,
         CAST(count(*) FILTER (WHERE EndStation = 'Unfinished') AS BIGINT) AS c,
         CAST(count(*) FILTER (WHERE EndStation = 'Not Applicable') AS BIGINT) AS d
  FROM journeys
)
SELECT issue, cnt AS count, cnt / NULLIF(n, 0) AS share
FROM c, LATERAL (VALUES ('Bus', a), ('Unstarted', b), ('Unfinished', c), ('Not Applicable', d)) v(issue, cnt)
"""

RAW_PROFILE_REPORT_SQL = f"""
WITH c AS (
  SELECT CAST(count(*) AS BIGINT) AS rows,
         CAST(count(DISTINCT {_MODE}) AS BIGINT) AS modes,
         CAST(count(DISTINCT daytype) AS BIGINT) AS days,
         CAST(count(*) FILTER (WHERE StartStn = 'Bus') + count(*) FILTER (WHERE StartStn = 'Unstarted')
              + count(*) FILTER (WHERE EndStation = 'Unfinished')
              + count(*) FILTER (WHERE EndStation = 'Not Applicable') AS BIGINT) AS issue_hits
  FROM journeys
)
SELECT rows, modes, days, issue_hits, issue_hits / NULLIF(rows, 0) AS issue_share FROM c
"""

WEEKDAY_COUNTS_SQL = """
WITH d(day_order, daytype) AS (VALUES (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'), (6, 'Sat'), (7, 'Sun')),
c AS (SELECT daytype, CAST(count(*) AS BIGINT) AS count FROM journeys GROUP BY 1)
SELECT CAST(d.day_order AS INTEGER) AS day_order, d.daytype, c.count, d.daytype IN ('Sat', 'Sun') AS is_weekend
FROM d LEFT JOIN c ON c.daytype = d.daytype
"""

RAW_HOURLY_PROFILE_SQL = f"""
WITH m AS (SELECT *, {_MODE} AS mode FROM journeys)
SELECT 'bus' AS network, CAST(floor(EntTime / 60) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
FROM m WHERE mode = 'Bus' AND EntTime IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT 'rail', CAST(floor((((ExTime % 1440) + 1440) % 1440) / 60) AS INTEGER), CAST(count(*) AS BIGINT)
FROM m WHERE mode <> 'Bus' AND ExTime > 0 GROUP BY 1, 2
"""

TOP_RAW_ENDPOINTS_SQL = """
WITH o AS (SELECT StartStn AS value, CAST(count(*) AS BIGINT) AS count FROM journeys WHERE StartStn IS NOT NULL GROUP BY 1),
d AS (SELECT EndStation AS value, CAST(count(*) AS BIGINT) AS count FROM journeys WHERE EndStation IS NOT NULL GROUP BY 1),
r AS (
  SELECT 'origin' AS side, CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value, count,
         value IN ('Bus', 'Unstarted') AS flagged FROM o
  UNION ALL
  SELECT 'destination', CAST(row_number() OVER (ORDER BY count DESC, value) AS INTEGER), value, count,
         value IN ('Unfinished') FROM d
)
SELECT * FROM r WHERE rank <= 20
"""

PROFILE_COLUMNS_SQL = """
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS rows FROM journeys),
u AS (
  SELECT * FROM (
    SELECT count(*) FILTER (WHERE downo IS NULL) AS c1, count(*) FILTER (WHERE daytype IS NULL) AS c2,
           count(*) FILTER (WHERE SubSystem IS NULL) AS c3, count(*) FILTER (WHERE StartStn IS NULL) AS c4,
           count(*) FILTER (WHERE EndStation IS NULL) AS c5, count(*) FILTER (WHERE EntTime IS NULL) AS c6,
           count(*) FILTER (WHERE EntTimeHHMM IS NULL) AS c7, count(*) FILTER (WHERE ExTime IS NULL) AS c8,
           count(*) FILTER (WHERE EXTimeHHMM IS NULL) AS c9, count(*) FILTER (WHERE ZVPPT IS NULL) AS c10,
           count(*) FILTER (WHERE JNYTYP IS NULL) AS c11, count(*) FILTER (WHERE DailyCapping IS NULL) AS c12,
           count(*) FILTER (WHERE FFare IS NULL) AS c13, count(*) FILTER (WHERE DFare IS NULL) AS c14,
           count(*) FILTER (WHERE RouteID IS NULL) AS c15, count(*) FILTER (WHERE FinalProduct IS NULL) AS c16
    FROM journeys)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, CAST(null_count AS BIGINT) AS null_count, n.rows
FROM u, n, LATERAL (VALUES
  (1, 'downo', 'int', c1), (2, 'daytype', 'string', c2), (3, 'SubSystem', 'string', c3),
  (4, 'StartStn', 'string', c4), (5, 'EndStation', 'string', c5), (6, 'EntTime', 'int', c6),
  (7, 'EntTimeHHMM', 'string', c7), (8, 'ExTime', 'int', c8), (9, 'EXTimeHHMM', 'string', c9),
  (10, 'ZVPPT', 'string', c10), (11, 'JNYTYP', 'string', c11), (12, 'DailyCapping', 'string', c12),
  (13, 'FFare', 'int', c13), (14, 'DFare', 'int', c14), (15, 'RouteID', 'string', c15),
  (16, 'FinalProduct', 'string', c16)) v(position, column_name, data_type, null_count)
"""
