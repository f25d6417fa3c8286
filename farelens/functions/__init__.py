"""Column expressions shared by the operators; all run JVM-side."""

from farelens.functions.labels import corridor_label, pair_label
from farelens.functions.modes import chart_group, classify_mode_expr
from farelens.functions.time import journey_hour_expr, period_expr, weekday_order

__all__ = [
    "chart_group",
    "classify_mode_expr",
    "corridor_label",
    "journey_hour_expr",
    "pair_label",
    "period_expr",
    "weekday_order",
]
