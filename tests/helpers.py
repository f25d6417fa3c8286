"""Shared test helpers: DuckDB views over the table folders and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("journeys", "stations", "export_lines")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with views named after the tables of ``source_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    """Rows equal as multisets, floats compared after rounding to ``digits`` places."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(e.values())} expected; missing {missing}; unexpected {extra}"
        )
