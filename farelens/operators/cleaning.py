"""Classify, clean and label raw journeys.

The cleaning is a single projection and filter: no shuffle, so it streams
through every partition of the raw scan and can be fused into whatever
aggregate follows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.modes import chart_group, classify_mode_expr
from farelens.functions.time import journey_hour_expr, period_expr
from farelens.schema import BUS, CHART_KEEP, CLEANING_RULES, RAW_NAMES

RULE_NAMES: tuple[str, ...] = tuple(name for name, _, _ in CLEANING_RULES)


def classify_mode(raw: DataFrame) -> DataFrame:
    """Add ``mode`` (never null) to raw journeys."""
    return raw.withColumn("mode", classify_mode_expr())


def rule_expr(name: str) -> Column:
    """True where a named cleaning rule matches; null cells match nothing."""
    for rule, column, value in CLEANING_RULES:
        if rule == name:
            return F.col(column).eqNullSafe(F.lit(value))
    raise ValueError(f"unknown cleaning rule {name!r}; known: {RULE_NAMES}")


def incomplete_expr(rules: Sequence[str] = RULE_NAMES) -> Column:
    """True where any of the named rules matches."""
    expr = F.lit(False)
    for name in rules:
        expr = expr | rule_expr(name)
    return expr


def drop_incomplete(raw: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """Drop journeys without a tap-in or tap-out, keeping rows with null ends."""
    return raw.filter(~incomplete_expr(rules))


def journey_hour(df: DataFrame, wrap_bus: bool = False) -> DataFrame:
    """Add ``journey_hour``: boarding hour for bus, exit hour (mod 24) for rail."""
    return df.withColumn("journey_hour", journey_hour_expr(wrap_bus=wrap_bus))


def label_period(df: DataFrame) -> DataFrame:
    """Add ``period`` (AM peak, PM peak, Night or Off-peak) from ``journey_hour``."""
    return df.withColumn("period", period_expr())


def label_time(df: DataFrame, wrap_bus: bool = False) -> DataFrame:
    """Add ``journey_hour`` and ``period`` to classified journeys."""
    return label_period(journey_hour(df, wrap_bus=wrap_bus))


def clean_journeys(raw: DataFrame, rules: Sequence[str] = RULE_NAMES, wrap_bus: bool = False) -> DataFrame:
    """Clean journeys: the 16 raw columns, then mode, journey_hour, period and network.

    Repeated rows are separate journeys and are all kept.
    """
    mode = classify_mode_expr()
    kept = raw.select(*RAW_NAMES).filter(~incomplete_expr(rules))
    out = kept.withColumn("mode", mode)
    out = label_time(out, wrap_bus=wrap_bus)
    return out.withColumn(
        "network", F.when(F.col("mode") == F.lit(BUS), F.lit("bus")).otherwise(F.lit("rail"))
    )


def rail_journeys(raw: DataFrame) -> DataFrame:
    """Clean rail journeys of a raw table."""
    return clean_journeys(raw).filter(F.col("network") == "rail")


def group_modes(clean: DataFrame, keep: Sequence[str] = CHART_KEEP) -> DataFrame:
    """Add ``mode_chart``: a mode of ``keep`` stays, every other mode is ``Other rail``."""
    return clean.withColumn("mode_chart", chart_group(keep=keep))


def audit_items(rules: Sequence[str] = RULE_NAMES) -> list[str]:
    """Items of the cleaning audit, in report order."""
    return list(rules) + ["removed", "remaining", "bus", "rail"]


def audit_aggregates(rules: Sequence[str] = RULE_NAMES) -> list[Column]:
    """The audit's counts over raw rows, one named aggregate per item plus ``_rows``.

    Usable both as a global aggregate and as observed metrics of a write, so
    the audit can be taken in the same pass that writes the clean rows.
    """
    removed = incomplete_expr(rules)
    is_bus = classify_mode_expr() == F.lit(BUS)
    aggs = [F.count_if(rule_expr(name)).alias(name) for name in rules]
    aggs += [
        F.count_if(removed).alias("removed"),
        F.count_if(~removed).alias("remaining"),
        F.count_if(~removed & is_bus).alias("bus"),
        F.count_if(~removed & ~is_bus).alias("rail"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    return aggs


def audit_rows(wide: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """One wide row of audit counts as ``item, count, share`` rows."""
    long = wide.select(
        F.col("_rows"),
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("item"), F.col(f"`{i}`").alias("count")) for i in audit_items(rules)])
        ),
    )
    return long.select(
        "item",
        F.col("count").cast("long").alias("count"),
        F.try_divide(F.col("count"), F.col("_rows")).cast("double").alias("share"),
    )


def cleaning_audit(raw: DataFrame, rules: Sequence[str] = RULE_NAMES) -> DataFrame:
    """Rows hit by each rule, removed, remaining, and the bus and rail sizes.

    One pass over the raw rows: every count is a ``count_if`` in a single
    global aggregate, so the job is one scan and one tiny exchange.
    """
    return audit_rows(raw.agg(*audit_aggregates(rules)), rules)


# DuckDB text of the clean journeys, over a view named ``journeys``.
CLEAN_JOURNEYS_SQL = """
SELECT j.*, m.mode,
       CAST(CASE WHEN m.mode = 'Bus' THEN floor(j.EntTime / 60)
                 ELSE floor((((j.ExTime % 1440) + 1440) % 1440) / 60) END AS INTEGER) AS journey_hour
FROM journeys j,
     LATERAL (SELECT CASE WHEN j.StartStn = 'Bus' THEN 'Bus'
                          WHEN contains(j.SubSystem, 'LUL') THEN 'Underground'
                          WHEN contains(j.SubSystem, 'DLR') THEN 'DLR'
                          WHEN contains(j.SubSystem, 'NR') THEN 'National Rail'
                          WHEN contains(j.SubSystem, 'LRC') THEN 'Overground'
                          WHEN contains(j.SubSystem, 'HEX') THEN 'Heathrow Express'
                          WHEN contains(j.SubSystem, 'TRAM') THEN 'Tram'
                          ELSE 'Other' END AS mode) m
WHERE NOT (coalesce(j.StartStn = 'Unstarted', false)
           OR coalesce(j.EndStation = 'Unfinished', false)
           OR coalesce(j.EndStation = 'Not Applicable', false))
"""

CLEAN_WITH_PERIOD_SQL = f"""
SELECT c.*,
       CASE WHEN journey_hour BETWEEN 7 AND 9 THEN 'AM peak'
            WHEN journey_hour BETWEEN 17 AND 19 THEN 'PM peak'
            WHEN journey_hour >= 23 OR journey_hour < 5 THEN 'Night'
            ELSE 'Off-peak' END AS period,
       CASE WHEN mode = 'Bus' THEN 'bus' ELSE 'rail' END AS network
FROM ({CLEAN_JOURNEYS_SQL}) c
"""

# Oracle of the cleaning audit.
CLEANING_AUDIT_SQL = """
WITH m AS (
  SELECT coalesce(StartStn = 'Unstarted', false) AS u,
         coalesce(EndStation = 'Unfinished', false) AS f,
         coalesce(EndStation = 'Not Applicable', false) AS n,
         coalesce(StartStn = 'Bus', false) AS b
  FROM journeys
), c AS (
  SELECT CAST(count(*) FILTER (WHERE u) AS BIGINT) AS unstarted,
         CAST(count(*) FILTER (WHERE f) AS BIGINT) AS unfinished,
         CAST(count(*) FILTER (WHERE n) AS BIGINT) AS not_applicable,
         CAST(count(*) FILTER (WHERE u OR f OR n) AS BIGINT) AS removed,
         CAST(count(*) FILTER (WHERE NOT (u OR f OR n)) AS BIGINT) AS remaining,
         CAST(count(*) FILTER (WHERE NOT (u OR f OR n) AND b) AS BIGINT) AS bus,
         CAST(count(*) FILTER (WHERE NOT (u OR f OR n) AND NOT b) AS BIGINT) AS rail,
         CAST(count(*) AS BIGINT) AS total
  FROM m
)
SELECT item, cnt AS count, cnt / NULLIF(total, 0) AS share
FROM c, LATERAL (VALUES ('unstarted', unstarted), ('unfinished', unfinished),
                        ('not_applicable', not_applicable), ('removed', removed),
                        ('remaining', remaining), ('bus', bus), ('rail', rail)) v(item, cnt)
"""
