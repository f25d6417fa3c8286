"""Keep a week's journeys and station features up to date as export files arrive late.

A store folder holds what was added so far. Each run writes its journeys,
rejected lines and counts into folders named after the run, and at last the
names of its files into the record ``added``, as one file. That last write
decides: a run that stopped before it left nothing that a reader would use, and
its files are added by the next run. The station features come from the counts,
whose size depends on the number of stations, so old journeys aren't read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators.cleaning import rail_journeys
from farelens.operators.stations import features_of_base, rail_od_base
from farelens.plans.common import raw_journeys
from farelens.plans.ingest import read_export_lines
from farelens.schema import RAW_NAMES, RAW_SCHEMA
from farelens.session import new_run_dir
from farelens.sources.export_files import ingest_export_lines
from farelens.sources.journeys import write_stage
from farelens.streaming.common import read_or_empty

#: Files added so far and the run that added each; the week's own journeys have no file name.
ADDED_SCHEMA = "file_name string, run string"
COUNTS_SCHEMA = "StartStn string, EndStation string, mode string, period string, count bigint"


def added_files(spark: SparkSession, store: str) -> DataFrame:
    """The record of added files."""
    return read_or_empty(spark, f"{store}/added", T._parse_datatype_string(ADDED_SCHEMA))


def finished_runs(spark: SparkSession, store: str) -> list[str]:
    """The runs whose files count as added."""
    return sorted(r.run for r in added_files(spark, store).select("run").distinct().collect())


def record_files(files: DataFrame, run: str, store: str) -> None:
    """Note the files of a run as added; one file, so all of them are noted or none."""
    files.select("file_name", F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{store}/added")


def add_week(spark: SparkSession, source_dir: str, store: str) -> None:
    """Start a store with the counts of the week's own journeys; they stay where they are."""
    run = f"week-{uuid.uuid4().hex}"
    write_stage(rail_od_base(rail_journeys(raw_journeys(spark, source_dir))), f"{store}/counts/{run}")
    record_files(spark.createDataFrame([(None,)], "file_name string"), run, store)


def add_files(lines: DataFrame, store: str) -> None:
    """Add the export files among ``lines`` that aren't in the store yet."""
    spark, run = lines.sparkSession, f"files-{uuid.uuid4().hex}"
    known = added_files(spark, store).where("file_name is not null").select("file_name")
    new = lines.join(known, "file_name", "left_anti")
    if new.isEmpty():
        return
    accepted, rejected = ingest_export_lines(new)
    write_stage(accepted.select(*RAW_NAMES), f"{store}/journeys/{run}")
    write_stage(rejected, f"{store}/quarantine/{run}")
    journeys = spark.read.schema(RAW_SCHEMA).parquet(f"{store}/journeys/{run}")
    write_stage(rail_od_base(rail_journeys(journeys)), f"{store}/counts/{run}")
    record_files(new.select("file_name").distinct(), run, store)


def week_journeys(spark: SparkSession, source_dir: str, store: str) -> DataFrame:
    """The week's journeys with all that were added to the store."""
    late = [f"{store}/journeys/{run}" for run in finished_runs(spark, store) if run.startswith("files-")]
    week = raw_journeys(spark, source_dir)
    return week.unionByName(spark.read.schema(RAW_SCHEMA).parquet(*late)) if late else week


def absorb_late_exports(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Add the journeys of newly delivered export files to the week, and return its station features.

    ``store`` is the folder of earlier runs, by default a new one. A file,
    known by its name, is added once, so a rerun changes nothing, and the order
    in which files arrive doesn't matter. One run at a time may write to a store.
    """
    store = store or new_run_dir(spark, "late_exports")
    if not finished_runs(spark, store):
        add_week(spark, source_dir, store)
    add_files(read_export_lines(spark, source_dir), store)
    counts = [f"{store}/counts/{run}" for run in finished_runs(spark, store)]
    features = features_of_base(spark.read.schema(COUNTS_SCHEMA).parquet(*counts))
    path = f"{store}/station_features/{uuid.uuid4().hex}"
    write_stage(features, path)
    return spark.read.parquet(path)
