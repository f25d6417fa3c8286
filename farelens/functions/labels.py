"""Display labels of station pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.schema import BOTH_ARROW, RIGHT_ARROW


def pair_label(origin: str = "StartStn", destination: str = "EndStation") -> Column:
    """``"A → B"`` for a directed pair (``concat`` keeps a null part null)."""
    return F.concat(F.col(origin), F.lit(RIGHT_ARROW), F.col(destination))


def corridor_label(origin: str = "StartStn", destination: str = "EndStation") -> Column:
    """``"A ↔ B"`` for a corridor."""
    return F.concat(F.col(origin), F.lit(BOTH_ARROW), F.col(destination))
