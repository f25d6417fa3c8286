"""Cleaning jobs: classify, clean, split and write the bus and rail journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.operators import cleaning as c
from farelens.operators import quality as q
from farelens.plans.common import clean, raw_journeys, rail, with_journeys
from farelens.schema import BUS, CLEAN_SCHEMA
from farelens.session import new_run_dir
from farelens.sources.journeys import read_stage, read_typed_csv, write_stage


def write_clean_split(clean_df: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean journeys as one table partitioned by ``network``.

    The two networks land in separate folders (``network=bus`` and
    ``network=rail``); readers that filter on ``network`` prune to their
    folder. Each has a pass of its own, since a single one would sort all
    journeys by network, on disk where memory is short. Returns the paths of
    both outputs.
    """
    path = f"{out_dir}/clean"
    for network in ("bus", "rail"):
        write_stage(clean_df.filter(F.col("network") == network).drop("network"), f"{path}/network={network}")
    return {"bus": f"{path}/network=bus", "rail": f"{path}/network=rail", "all": path}


def read_clean(spark: SparkSession, path: str, network: str | None = None) -> DataFrame:
    """Read clean journeys written by :func:`write_clean_split`, with the declared schema."""
    df = read_stage(spark, path, schema=CLEAN_SCHEMA)
    if network is not None:
        df = df.filter(F.col("network") == network)
    return df.select(*CLEAN_SCHEMA.fieldNames())


def clean_and_split_journeys(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw journeys, write bus and rail separately, and return the clean rows.

    The cleaning audit is taken as observed metrics of the same write, without
    a scan of its own; it is written beside the journeys. The
    written tables are checked to read back with the declared schema and the
    row counts the audit saw. The returned frame reads the written tables, so
    later steps start from them.
    """
    out = out_dir or new_run_dir(spark, "clean")
    raw = raw_journeys(spark, source_dir)
    seen = Observation("cleaning_audit")
    cleaned = c.clean_journeys(raw.observe(seen, *c.audit_aggregates()))
    paths = write_clean_split(cleaned, out)
    counts = seen.get
    fields = [T.StructField(i, T.LongType(), False) for i in [*c.audit_items(), "_rows"]]
    wide = spark.createDataFrame([tuple(int(counts[f.name]) for f in fields)], T.StructType(fields))
    write_stage(c.audit_rows(wide).coalesce(1), f"{out}/cleaning_audit")
    back = read_clean(spark, paths["all"])
    got = {r["network"]: r["n"] for r in back.groupBy("network").agg(F.count(F.lit(1)).alias("n")).collect()}
    for network in ("bus", "rail"):
        if got.get(network, 0) != counts[network]:
            raise RuntimeError(f"{network} journeys read back {got.get(network, 0)} rows, wrote {counts[network]}")
    return back


def all_journeys(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean bus and rail journeys as CSV that other tools can read, and read both back as one table."""
    out = out_dir or new_run_dir(spark, "exchange")
    journeys = clean(spark, source_dir).drop("network")
    parts = {"bus": journeys.filter(F.col("mode") == BUS), "rail": journeys.filter(F.col("mode") != BUS)}
    for name, rows in parts.items():
        write_stage(rows, f"{out}/{name}", "csv")
    bus, rail_rows = (read_typed_csv(spark, f"{out}/{name}", journeys.schema) for name in parts)
    return bus.unionByName(rail_rows)


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows hit by each cleaning rule, removed and remaining, and network sizes."""
    return c.cleaning_audit(raw_journeys(spark, source_dir))


def clean_mode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean rail journeys per mode."""
    return q.clean_mode_counts(rail(spark, source_dir))


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean journeys, computed without writing."""
    return clean(spark, source_dir)


CLEAN_AND_SPLIT_JOURNEYS_SQL = with_journeys(
    "SELECT downo, daytype, SubSystem, StartStn, EndStation, EntTime, EntTimeHHMM, ExTime, EXTimeHHMM, ZVPPT, "
    "JNYTYP, DailyCapping, FFare, DFare, RouteID, FinalProduct, mode, journey_hour, period, network FROM clean"
)

ALL_JOURNEYS_SQL = f"SELECT * EXCLUDE network FROM ({CLEAN_AND_SPLIT_JOURNEYS_SQL})"

CLEANING_AUDIT_SQL = c.CLEANING_AUDIT_SQL

CLEAN_MODE_COUNTS_SQL = with_journeys(
    """, m AS (SELECT mode, CAST(count(*) AS BIGINT) AS count FROM rail GROUP BY 1)
SELECT mode, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, mode) AS INTEGER) AS rank FROM m"""
)
