"""Hard inputs: few distinct points, odd CSV lines, missing columns, unreadable stream state, and no journeys at all."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from farelens.operators.segmentation import Z, elbow_curve, kmeans_fit
from farelens.plans import breakdowns, demand, models, od, segments, station_reports
from farelens.schema import RAW_SCHEMA
from farelens.sources.export_files import HEADER_TEXT, ingest_export_lines
from farelens.sources.journeys import read_journeys, write_stage
from farelens.streaming.common import read_or_empty


@pytest.fixture(scope="module")
def spread_out(spark):
    """Points at 0 (40 times), 1, 1000 and 1000000 on one axis."""
    values = [0.0] * 40 + [1.0, 1e3, 1e6]
    rows = [(f"s{i:02}", v, *[0.0] * (len(Z) - 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ["station", *Z])


def test_four_distinct_points_give_four_clusters(spread_out):
    assigned, centers = kmeans_fit(spread_out, 4)
    assert len(centers) == 4
    assert assigned.select("cluster").distinct().count() == 4
    assert assigned.agg(F.max("distance")).first()[0] == 0


def test_elbow_of_four_distinct_points(spread_out):
    inertia = dict(elbow_curve(spread_out))
    assert inertia[4] == inertia[5] == 0 < inertia[3] <= inertia[2]


def test_export_lines_split_like_the_csv_module(spark):
    fields = ["1", "Sun", "LUL", "A", "B", "600", "10:00", "660", "11:00", "Z1", "TKT", "N", "200", "100", "XX", "P"]

    def line(**changed: str) -> str:
        return ",".join(changed.get(f"f{i}", v) for i, v in enumerate(fields))

    texts = [
        HEADER_TEXT + "\r",
        line(f3='"' + 'x""y,' * 25_000 + '"'),  # a quoted field of over 100 KB
        line(f3='King"s Cross'),
        line(f15="P\r\r"),
        line(f3='"a, b"'),
        line(f0="9O"),
        line() + ",",
        "",
    ]
    rows = [(i, "f", i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")
    accepted, quarantine = ingest_export_lines(lines)
    got = {r.line_no: r for r in accepted.collect()}
    assert sorted(got) == [2, 3, 4, 5]
    for n in (2, 3, 5):
        assert got[n].StartStn == next(csv.reader([texts[n - 1]]))[3]
    assert got[4].FinalProduct == "P\r"
    assert {(r.line_no, r.reason) for r in quarantine.collect()} == {(6, "bad_integer"), (7, "field_count")}


def test_a_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([], RAW_SCHEMA).drop("SubSystem").write.parquet(f"{scratch}/journeys")
    with pytest.raises(ValueError, match="SubSystem"):
        read_journeys(spark, f"{scratch}/journeys")


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_journeys_come_back_exactly(spark, scratch, fmt):
    names = ["Kings Cross ", " x", 'a "b", c', "back\\slash", "two\nlines", "É", None]
    rows = [(1, "Sun", "LUL", n, n, 600, "10:00", None, None, "Z", "TKT", "N", 0, -5, "XX", n) for n in names]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    write_stage(df, f"{scratch}/t", fmt)
    assert sorted(map(str, read_journeys(spark, f"{scratch}/t", fmt).collect())) == sorted(map(str, df.collect()))


def test_unreadable_state_is_not_taken_for_empty(spark, scratch):
    schema = RAW_SCHEMA
    assert read_or_empty(spark, f"{scratch}/none", schema).count() == 0
    with open(f"{scratch}/broken.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_or_empty(spark, f"{scratch}/broken.parquet", schema).count()


def test_no_journeys(spark, scratch):
    spark.createDataFrame([], RAW_SCHEMA).write.parquet(f"{scratch}/journeys.parquet")
    empty = [
        station_reports.peak_ratio_histogram, models.standardized_features, models.ols_predictions, models.forest_predictions,
        segments.kmeans_stations, segments.station_shap, od.corridors, demand.mode_period_share, breakdowns.demand_concentration,
    ]
    for job in empty:
        assert job(spark, scratch).count() == 0, job.__name__
    assert [r.inertia for r in segments.elbow_curve(spark, scratch).collect()] == [0] * 7
