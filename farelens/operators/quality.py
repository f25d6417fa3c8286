"""Profile and data-quality audit of raw journeys.

Every figure is an exact aggregate. The wide ones (column nulls, issue counts,
weekday counts) are a single global aggregate of ``count_if`` terms that is
then unpivoted with ``inline``: one scan, and only one row per partition
crosses the shuffle.

A row may stand for several journeys, whose number is then given as ``rows``.
So a whole profile can start from two small tables, :func:`condensed` and
:func:`endpoint_pairs`, instead of scanning the journeys for each figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.modes import classify_mode_expr
from farelens.functions.time import journey_hour_expr
from farelens.operators.stations import ranked
from farelens.schema import BUS, NOT_APPLICABLE, UNFINISHED, UNSTARTED, WEEKDAYS, WEEKEND


def _total(rows: Column | int, where: Column | None = None) -> Column:
    """Number of journeys, or of those for which ``where`` holds."""
    rows = F.lit(rows)
    return F.coalesce(F.sum(rows if where is None else F.when(where, rows)), F.lit(0)).cast("long")


def condensed(raw: DataFrame) -> DataFrame:
    """Journeys counted (``rows``) by all that the figures by mode, day, hour and issue can tell apart.

    Station names other than the special values become null, and minutes other
    than 0 the first full minute of their hour, so the table stays small.
    """

    def hour(column: str) -> Column:
        return F.when(F.col(column) == 0, 0).otherwise(F.floor(F.col(column) / 60) * 60 + 1).cast("int").alias(column)

    def special(column: str) -> Column:
        return F.when(F.col(column).isin(*[v for _, c, v in ISSUES if c == column]), F.col(column)).alias(column)

    keys = [special("StartStn"), special("EndStation"), "SubSystem", "daytype", hour("EntTime"), hour("ExTime")]
    return raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def endpoint_pairs(raw: DataFrame) -> DataFrame:
    """Journeys counted (``rows``) by raw origin and destination value."""
    return raw.groupBy("StartStn", "EndStation").agg(F.count(F.lit(1)).alias("rows"))


def _unpivot(wide: DataFrame, rows: list[Column], *keep: str) -> DataFrame:
    return wide.select(*keep, F.inline(F.array(*rows)))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, declared type and null count, with the row count."""
    fields = df.schema.fields
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("long").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    out = _unpivot(wide, rows, "_rows")
    return out.select(
        F.col("position").cast("int"), "column_name", "data_type", "null_count", F.col("_rows").cast("long").alias("rows")
    )


def _counts_with_share(counts: DataFrame, key: str) -> DataFrame:
    """Counts per key with share of their sum and a rank (count desc, key asc).

    The window runs over the aggregated rows only, at most one per mode.
    """
    all_rows = Window.partitionBy(F.lit(0))
    order = Window.orderBy(F.desc("count"), F.asc(key))
    return counts.select(
        key,
        F.col("count").cast("long").alias("count"),
        (F.col("count") / F.sum("count").over(all_rows)).cast("double").alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def mode_counts(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Raw journeys per mode, with share of all rows and rank."""
    counts = raw.groupBy(classify_mode_expr().alias("mode")).agg(_total(rows).alias("count"))
    return _counts_with_share(counts, "mode")


def clean_mode_counts(rail: DataFrame) -> DataFrame:
    """Clean rail journeys per mode, with share of clean rail rows and rank."""
    counts = rail.groupBy("mode").agg(F.count(F.lit(1)).alias("count"))
    return _counts_with_share(counts, "mode")


def zero_time_audit(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Rows with a zero entry or exit minute; zero exits split into bus and non-bus."""
    is_bus = classify_mode_expr() == F.lit(BUS)
    ex0 = F.col("ExTime") == 0
    agg = raw.agg(
        _total(rows, F.col("EntTime") == 0).alias("ent_zero"),
        _total(rows, ex0).alias("ex_zero"),
        _total(rows, ex0 & is_bus).alias("ex_zero_bus"),
    )
    return agg.select(
        "ent_zero", "ex_zero", "ex_zero_bus", (F.col("ex_zero") - F.col("ex_zero_bus")).alias("ex_zero_non_bus")
    )


# Known issues: label -> (column, sentinel value); matching is exact.
ISSUES: tuple[tuple[str, str, str], ...] = (
    ("Bus", "StartStn", BUS),
    ("Unstarted", "StartStn", UNSTARTED),
    ("Unfinished", "EndStation", UNFINISHED),
    ("Not Applicable", "EndStation", NOT_APPLICABLE),
)


def _issue_hits(raw: DataFrame, rows: Column | int) -> DataFrame:
    return raw.agg(
        _total(rows).alias("_rows"),
        *[_total(rows, F.col(c) == F.lit(v)).alias(f"_i{i}") for i, (_, c, v) in enumerate(ISSUES)],
    )


def quality_issues(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Rows per known issue (a row may count twice), with share of all rows."""
    issues = [
        F.struct(F.lit(label).alias("issue"), F.col(f"_i{i}").cast("long").alias("count"))
        for i, (label, _, _) in enumerate(ISSUES)
    ]
    out = _unpivot(_issue_hits(raw, rows), issues, "_rows")
    return out.select("issue", "count", F.try_divide(F.col("count"), F.col("_rows")).cast("double").alias("share"))


def raw_summary(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Rows, distinct modes and days, and the summed issue hits with their share.

    ``issue_hits`` adds overlapping issue counts and includes kept bus rows, so
    it is a count of hits, not of rows.
    """
    hits = sum(_total(rows, F.col(c) == F.lit(v)) for _, c, v in ISSUES)
    agg = raw.agg(
        _total(rows).alias("rows"),
        F.count_distinct(classify_mode_expr()).cast("long").alias("modes"),
        F.count_distinct("daytype").cast("long").alias("days"),
        hits.cast("long").alias("issue_hits"),
    )
    return agg.select(
        "rows", "modes", "days", "issue_hits", F.try_divide(F.col("issue_hits"), F.col("rows")).cast("double").alias("issue_share")
    )


def weekday_counts(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Raw journeys per weekday, Monday to Sunday; an absent day is null, not 0."""
    wide = raw.agg(*[_total(rows, F.col("daytype") == F.lit(d)).alias(d) for d in WEEKDAYS])
    days = [
        F.struct(
            F.lit(i + 1).alias("day_order"),
            F.lit(d).alias("daytype"),
            F.when(F.col(d) > 0, F.col(d)).cast("long").alias("count"),
            F.lit(d in WEEKEND).alias("is_weekend"),
        )
        for i, d in enumerate(WEEKDAYS)
    ]
    out = _unpivot(wide, days)
    return out.select(F.col("day_order").cast("int"), "daytype", "count", "is_weekend")


def raw_hourly_profile(raw: DataFrame, rows: Column | int = 1) -> DataFrame:
    """Raw journeys by hour: bus by boarding hour, other modes by exit hour.

    Non-bus rows without an exit minute (0 or null) are left out, as are bus
    rows without an entry minute.
    """
    m = raw.withColumn("mode", classify_mode_expr())
    is_bus = F.col("mode") == F.lit(BUS)
    kept = m.filter((is_bus & F.col("EntTime").isNotNull()) | (~is_bus & (F.col("ExTime") > 0)))
    return kept.groupBy(
        F.when(is_bus, F.lit("bus")).otherwise(F.lit("rail")).alias("network"),
        journey_hour_expr().alias("hour"),
    ).agg(_total(rows).alias("count"))


# Raw endpoint values flagged as non-stations, per side.
ORIGIN_FLAGS: tuple[str, ...] = (BUS, UNSTARTED)
DESTINATION_FLAGS: tuple[str, ...] = (UNFINISHED,)


def top_raw_endpoints(raw: DataFrame, n: int = 20, rows: Column | int = 1) -> DataFrame:
    """Most frequent raw origin and destination values, flagging non-station ones."""

    def side(column: str, label: str, flags: tuple[str, ...]) -> DataFrame:
        per = (
            raw.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(_total(rows).alias("count"))
        )
        top = ranked(per, n, [F.desc("count"), F.asc("value")])
        return top.select(
            F.lit(label).alias("side"), "rank", "value", "count", F.col("value").isin(*flags).alias("flagged")
        )

    return side("StartStn", "origin", ORIGIN_FLAGS).unionByName(side("EndStation", "destination", DESTINATION_FLAGS))


def preview_rows(df: DataFrame, n: int = 3, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a stated order when one is given."""
    return (df.orderBy(*order) if order else df).limit(n)
