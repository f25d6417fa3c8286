"""Readers and writers: raw journeys, the station register, export files and stage tables."""

from farelens.sources.journeys import (
    MISSING_TOKENS,
    read_journeys,
    read_journeys_csv,
    read_stage,
    read_stations,
    table_path,
    write_stage,
)

__all__ = [
    "MISSING_TOKENS",
    "read_journeys",
    "read_journeys_csv",
    "read_stage",
    "read_stations",
    "table_path",
    "write_stage",
]
