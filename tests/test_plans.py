"""Physical plan checks and the station register check against a Python brute force."""

from __future__ import annotations

import glob
import unicodedata
from collections import Counter

import pandas as pd
from fixtures import FOURTEEN, raw_frame
from helpers import table_dir

from farelens.operators.cleaning import clean_journeys
from farelens.operators.stations import conform_names
from farelens.plans import cleaning, common, od, profile, station_reports
from farelens.plans.common import raw_journeys
from farelens.sources import journeys as journeys_source
from farelens.sources.journeys import read_journeys_csv


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(df) -> int:
    """How many times the plan reads a table's files."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_station_features_scan_once_without_python(spark):
    plan = _plan(common.stations(spark, table_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Scan parquet") <= 1


def test_scan_is_pruned_and_filtered(spark):
    rail = common.rail(spark, table_dir("sf0.001"))
    scan = rail.select("StartStn")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "FinalProduct" not in scan


def test_corridors_single_shuffle(spark):
    plan = _plan(od.corridors(spark, table_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_register_check_matches_brute_force(spark):
    source = table_dir("odd")
    got = {r.name: (r.departures, r.arrivals, r.registered_as) for r in station_reports.station_register_check(spark, source).collect()}
    rail = common.rail(spark, source).select("StartStn", "EndStation").toPandas()
    register = pd.read_parquet(f"{source}/stations.parquet").station.tolist()
    known = set(register)

    def fold(v):
        return unicodedata.normalize("NFC", v.strip()).casefold()

    by_key = Counter(fold(n) for n in register)
    first = {}
    for n in register:
        first.setdefault(fold(n), n)
    dep = Counter(v for v in rail.StartStn if v is not None)
    arr = Counter(v for v in rail.EndStation if v is not None)
    expected = {}
    for name in set(dep) | set(arr):
        if name in known:
            continue
        key = fold(name)
        expected[name] = (dep.get(name, 0), arr.get(name, 0), first[key] if by_key.get(key) == 1 else None)
    assert got == expected


def test_the_raw_profile_scans_the_journeys_three_times(spark, scratch, monkeypatch):
    scans, real = [], profile.checkpointed

    def counted(df):
        scans.append(df)
        return real(df)

    monkeypatch.setattr(profile, "checkpointed", counted)
    last = profile.raw_profile_report(spark, table_dir("sf0.001"), scratch)
    assert len(scans) == 2 and all(scans_of(df) == 1 for df in scans)  # the third is that of the columns
    assert scans_of(last) == scans_of(profile.top_raw_endpoints(spark, table_dir("sf0.001"))) == 0


def test_large_csv_exports_are_split_among_tasks(spark, scratch):
    raw_journeys(spark, table_dir("sf0.001")).coalesce(1).write.csv(f"{scratch}/csv", header=True, quoteAll=True)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        whole, split = (read_journeys_csv(spark, f"{scratch}/csv", line_breaks) for line_breaks in (True, False))
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.exceptAll(whole).isEmpty() and split.count() == whole.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_journeys_are_not_shuffled_to_repair_their_names(spark):
    journeys = raw_frame(spark, [("Mon", "LUL", "a", "B", 400, 420)])
    check = spark.createDataFrame([("a", "A")], "name string, registered_as string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the names were estimated to be many
    try:
        found = conform_names(journeys, check)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.select("StartStn", "EndStation").collect() == [("A", "B")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_csv_files_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(journeys_source, "CSV_ROWS", 5, raising=False)
    journeys_source.write_stage(raw_frame(spark, FOURTEEN), f"{scratch}/csv", "csv")
    files = glob.glob(f"{scratch}/csv/*.csv")
    assert sorted(len(open(f).readlines()) for f in files) == [5, 6, 6]  # with the header


def test_clean_journeys_are_written_without_a_sort(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(cleaning, "write_stage", lambda df, path, **options: written.append((path, df.count(), options)))
    cleaning.write_clean_split(clean_journeys(raw_frame(spark, FOURTEEN)), scratch)
    assert written == [(f"{scratch}/clean/network=bus", 2, {}), (f"{scratch}/clean/network=rail", 8, {})]
