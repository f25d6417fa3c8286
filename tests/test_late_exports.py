"""Late export files join the week once, whatever the order, reruns and stops."""

from __future__ import annotations

from datetime import datetime

import pytest
from fixtures import FOURTEEN, raw_frame
from helpers import assert_same_rows, table_dir

from farelens.operators.cleaning import rail_journeys
from farelens.operators.stations import station_features
from farelens.plans import late_exports
from farelens.plans.common import raw_journeys
from farelens.plans.ingest import read_export_lines
from farelens.schema import RAW_NAMES
from farelens.session import new_run_dir
from farelens.sources.export_files import EXPORT_LINES_SCHEMA, HEADER_TEXT, ingest_export_lines


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_features_cover_the_week_and_all_accepted_lines(spark, name):
    source, store = table_dir(name), new_run_dir(spark, "test_store")
    accepted, rejected = ingest_export_lines(read_export_lines(spark, source))
    together = raw_journeys(spark, source).unionByName(accepted.select(*RAW_NAMES))
    expected = rows(station_features(rail_journeys(together)))
    assert_same_rows(rows(late_exports.absorb_late_exports(spark, source, store)), expected)
    assert_same_rows(rows(late_exports.absorb_late_exports(spark, source, store)), expected)
    assert late_exports.week_journeys(spark, source, store).count() == together.count()
    assert spark.read.parquet(f"{store}/quarantine/*").count() == rejected.count()


def folder(spark, root: str, files: dict[str, list[str]], times: int = 0) -> str:
    """A folder with the fourteen journeys and some export files, all made up for the tests."""
    path = f"{root}/{times}-{'-'.join(files)}"
    lines = [(f, k, text) for f, texts in files.items() for k, text in enumerate([HEADER_TEXT, *texts], 1)]
    made = [(i, f, k, datetime(2009, 11, 9), text) for i, (f, k, text) in enumerate(lines)]
    spark.createDataFrame(made, EXPORT_LINES_SCHEMA).write.parquet(f"{path}/export_lines.parquet")
    raw_frame(spark, FOURTEEN).write.parquet(f"{path}/journeys.parquet")
    return path


LINE = "2,Mon,LUL,{},{},480,08:00,500,08:20,Z0101,TKT,N,0,0,XX,PAYG"
FILES = {
    "one": [LINE.format("A", "New"), LINE.format("A", "New"), "broken"],
    "two": [LINE.format("New", "A")],
    "three": [],
    "four": [LINE.format("B", "C"), LINE.format("Bus", "Bus")],
}


def test_order_and_number_of_runs_change_nothing(spark, scratch):
    everything = folder(spark, scratch, FILES)
    expected = rows(late_exports.absorb_late_exports(spark, everything))
    assert {r[0] for r in expected} == {"A", "B", "C", "D", "New"}
    for order in (["one", "two", "three", "four"], ["four", "three", "two", "one"]):
        store = new_run_dir(spark, "test_store")
        for k in range(1, 5):
            some = folder(spark, f"{scratch}/{order[0]}", {f: FILES[f] for f in order[:k]}, k)
            found = rows(late_exports.absorb_late_exports(spark, some, store))
        assert_same_rows(found, expected)


def test_a_stop_before_the_record_leaves_nothing_behind(spark, scratch, monkeypatch):
    source, store = folder(spark, scratch, FILES), new_run_dir(spark, "test_store")
    record, calls = late_exports.record_files, []

    def stop(files, run, to):
        calls.append(run)
        if len(calls) in (1, 3):  # once for the week's own journeys, once for the files
            raise KeyboardInterrupt
        record(files, run, to)

    monkeypatch.setattr(late_exports, "record_files", stop)
    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            late_exports.absorb_late_exports(spark, source, store)
    found = rows(late_exports.absorb_late_exports(spark, source, store))
    assert_same_rows(found, rows(late_exports.absorb_late_exports(spark, source)))
    assert late_exports.week_journeys(spark, source, store).count() == len(FOURTEEN) + 5


def test_without_accepted_lines_the_week_stays_as_it_is(spark, scratch):
    source = folder(spark, scratch, {"three": ["broken"]})
    expected = station_features(rail_journeys(raw_journeys(spark, source)))
    assert_same_rows(rows(late_exports.absorb_late_exports(spark, source)), rows(expected))
