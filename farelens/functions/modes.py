"""Mode classification expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schema import BUS, CHART_KEEP, MODE_CODES, OTHER, OTHER_RAIL


def classify_mode_expr(
    start: str = "StartStn",
    subsystem: str = "SubSystem",
    codes: Sequence[tuple[str, str]] = MODE_CODES,
) -> Column:
    """Mode of a journey.

    ``Bus`` when the origin is exactly ``Bus``; otherwise the mode of the first
    operator code (in ``codes`` order) that occurs in ``SubSystem`` as a
    case-sensitive substring; otherwise ``Other``, which also covers a null
    ``SubSystem``. The result is never null.
    """
    expr = F.when(F.col(start).eqNullSafe(F.lit(BUS)), F.lit(BUS))
    sub = F.col(subsystem)
    for code, mode in codes:
        expr = expr.when(F.coalesce(sub.contains(code), F.lit(False)), F.lit(mode))
    return expr.otherwise(F.lit(OTHER))


def chart_group(mode: str = "mode", keep: Sequence[str] = CHART_KEEP) -> Column:
    """Chart group of a mode: a kept mode stays, every other is ``Other rail``."""
    return F.when(F.col(mode).isin(*keep), F.col(mode)).otherwise(F.lit(OTHER_RAIL))
