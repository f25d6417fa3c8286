"""Declared schemas and the fixed vocabularies of the journey data.

Every reader binds these schemas explicitly instead of inferring them, so a
missing mode or a reordered export cannot silently change a result column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a raw journey export, in export order.
RAW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("downo", T.IntegerType()),
    ("daytype", T.StringType()),
    ("SubSystem", T.StringType()),
    ("StartStn", T.StringType()),
    ("EndStation", T.StringType()),
    ("EntTime", T.IntegerType()),
    ("EntTimeHHMM", T.StringType()),
    ("ExTime", T.IntegerType()),
    ("EXTimeHHMM", T.StringType()),
    ("ZVPPT", T.StringType()),
    ("JNYTYP", T.StringType()),
    ("DailyCapping", T.StringType()),
    ("FFare", T.IntegerType()),
    ("DFare", T.IntegerType()),
    ("RouteID", T.StringType()),
    ("FinalProduct", T.StringType()),
)

RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES: tuple[str, ...] = tuple(n for n, _ in RAW_COLUMNS)
INTEGER_COLUMNS: tuple[str, ...] = tuple(
    n for n, t in RAW_COLUMNS if isinstance(t, T.IntegerType)
)

# Columns added by cleaning.
CLEAN_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("mode", T.StringType(), False),
        T.StructField("journey_hour", T.IntegerType(), True),
        T.StructField("period", T.StringType(), False),
        T.StructField("network", T.StringType(), False),
    ]
)

# Operator codes and the mode each one denotes, in priority order: the first
# code found in SubSystem decides the mode. Matching is a case-sensitive
# substring test, so compound codes such as "LUL/NR" resolve to Underground.
MODE_CODES: tuple[tuple[str, str], ...] = (
    ("LUL", "Underground"),
    ("DLR", "DLR"),
    ("NR", "National Rail"),
    ("LRC", "Overground"),
    ("HEX", "Heathrow Express"),
    ("TRAM", "Tram"),
)
BUS = "Bus"
OTHER = "Other"
# The seven rail modes, in the order their share columns appear.
RAIL_MODES: tuple[str, ...] = (
    "Underground",
    "National Rail",
    "Overground",
    "DLR",
    "Heathrow Express",
    "Tram",
    "Other",
)
ALL_MODES: tuple[str, ...] = (BUS,) + RAIL_MODES

# Sentinel station values of the export.
UNSTARTED = "Unstarted"
UNFINISHED = "Unfinished"
NOT_APPLICABLE = "Not Applicable"

# Cleaning rules: name -> (column, sentinel value). A row is removed when any
# rule matches; a null cell matches no rule.
CLEANING_RULES: tuple[tuple[str, str, str], ...] = (
    ("unstarted", "StartStn", UNSTARTED),
    ("unfinished", "EndStation", UNFINISHED),
    ("not_applicable", "EndStation", NOT_APPLICABLE),
)

# Time bands by journey hour: (label, first hour, last hour), inclusive.
AM_PEAK = "AM peak"
PM_PEAK = "PM peak"
NIGHT = "Night"
OFF_PEAK = "Off-peak"
PEAK_BANDS: tuple[tuple[str, int, int], ...] = ((AM_PEAK, 7, 9), (PM_PEAK, 17, 19))
NIGHT_FROM = 23  # hours at or after this are night
NIGHT_UNTIL = 5  # hours before this are night
PERIODS: tuple[str, ...] = (AM_PEAK, PM_PEAK, NIGHT, OFF_PEAK)

# Weekday labels in reporting order, Monday first, and the weekend days.
WEEKDAYS: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
WEEKEND: tuple[str, ...] = ("Sat", "Sun")

# Chart groups: the kept modes, everything else is "Other rail".
CHART_KEEP: tuple[str, ...] = ("Bus", "Underground")
OTHER_RAIL = "Other rail"
CHART_GROUPS: tuple[str, ...] = ("Bus", "Underground", OTHER_RAIL)

MINUTES_PER_DAY = 1440
RIGHT_ARROW = " → "  # "A → B", a directed pair
BOTH_ARROW = " ↔ "  # "A ↔ B", a corridor

# The seven structural model features and the target.
MODEL_FEATURES: tuple[str, ...] = (
    "peak_ratio",
    "imbalance_ratio",
    "mode_diversity",
    "mode_share_underground",
    "mode_share_national_rail",
    "mode_share_overground",
    "mode_share_dlr",
)
TARGET = "total_demand"


def share_column(mode: str) -> str:
    """Column name of a mode's departure share, e.g. ``mode_share_national_rail``."""
    return "mode_share_" + mode.lower().replace(" ", "_")


def count_column(mode: str) -> str:
    """Column name of a mode's departure count, e.g. ``dep_national_rail``."""
    return "dep_" + mode.lower().replace(" ", "_")
