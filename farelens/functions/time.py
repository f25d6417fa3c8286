"""Journey hour, time period and weekday expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schema import (
    BUS,
    MINUTES_PER_DAY,
    NIGHT,
    NIGHT_FROM,
    NIGHT_UNTIL,
    OFF_PEAK,
    PEAK_BANDS,
    WEEKDAYS,
)


def journey_hour_expr(
    mode: str = "mode",
    entry: str = "EntTime",
    exit_: str = "ExTime",
    wrap_bus: bool = False,
) -> Column:
    """Hour a journey is counted in.

    Bus journeys have no tap-out, so they count at boarding:
    ``floor(EntTime / 60)``, not wrapped past midnight (24 or more occurs)
    unless ``wrap_bus``. Rail journeys count at exit:
    ``floor((ExTime mod 1440) / 60)``. A null time gives a null hour.
    ``pmod`` keeps the hour in 0-23 for negative minutes too.
    """
    bus_minutes = F.col(entry)
    if wrap_bus:
        bus_minutes = F.pmod(bus_minutes, F.lit(MINUTES_PER_DAY))
    rail_minutes = F.pmod(F.col(exit_), F.lit(MINUTES_PER_DAY))
    return (
        F.when(F.col(mode) == F.lit(BUS), F.floor(bus_minutes / 60))
        .otherwise(F.floor(rail_minutes / 60))
        .cast("int")
    )


def period_expr(hour: str = "journey_hour", bands: Sequence[tuple[str, int, int]] = PEAK_BANDS) -> Column:
    """Time period of an hour: the peak bands, then night, else off-peak.

    A null hour is ``Off-peak``, so the period is never null.
    """
    h = F.col(hour)
    expr = None
    for label, lo, hi in bands:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    night = (h >= NIGHT_FROM) | (h < NIGHT_UNTIL)
    expr = F.when(night, F.lit(NIGHT)) if expr is None else expr.when(night, F.lit(NIGHT))
    return expr.otherwise(F.lit(OFF_PEAK))


def weekday_order(day: str = "daytype", days: Sequence[str] = WEEKDAYS) -> Column:
    """1-based position of a weekday label (Mon = 1 ... Sun = 7); 0 if unknown."""
    return F.array_position(F.array(*[F.lit(d) for d in days]), F.col(day)).cast("int")
