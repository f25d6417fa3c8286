"""Export-file ingest job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import new_run_dir
from farelens.sources.export_files import EXPORT_LINES_SCHEMA, ingest_export_lines, line_text
from farelens.sources.journeys import table_path, write_stage


def read_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export-lines table of ``source_dir``."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(source_dir, "export_lines"))


def ingest_export_files(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the export files; write accepted rows and the quarantine; return the accepted rows.

    Checks that every non-empty data line landed in one of the two outputs
    before returning. The parser gives each line at most one output row (the
    header table has one row per file, and accepted and quarantined rows are
    disjoint filters), so equal counts prove that none is missing; counting
    needs no shuffle of the line keys, unlike an anti-join.
    """
    out = out_dir or new_run_dir(spark, "ingest")
    lines = read_export_lines(spark, source_dir)
    accepted, quarantined = ingest_export_lines(lines)
    write_stage(accepted, f"{out}/accepted")
    write_stage(quarantined, f"{out}/quarantine")
    acc = spark.read.parquet(f"{out}/accepted")
    quar = spark.read.parquet(f"{out}/quarantine")
    data_line = (F.col("line_no") > 1) & (line_text() != "")
    expected = lines.filter(data_line).count()
    placed = acc.count() + quar.filter(data_line).count()
    if placed != expected:
        raise RuntimeError(
            f"{expected} non-empty data lines but {placed} accepted or quarantined; a line was lost or repeated"
        )
    return acc
