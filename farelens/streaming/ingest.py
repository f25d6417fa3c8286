"""Continuous ingest of export-file lines with the batch validation rules.

Lines may arrive in any order across micro-batches, and a file's data lines
may come before its header. Each batch therefore keeps three durable tables
under the job's folder:

* ``headers``: one verdict per file header seen so far (batch-tagged);
* ``pending/<n>``: lines still waiting for their file's header after batch n;
* ``accepted`` and ``quarantine``: parsed output, partitioned by batch.

Batch n parses the lines of batch n plus the pending lines of batch n − 1
whose header is now known, and carries the rest forward; late files are
never dropped. A replayed batch overwrites only its own partitions, and the
streaming checkpoint keeps the source offsets, so a stop and restart neither
loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.session import new_run_dir
from farelens.sources.export_files import (
    ACCEPTED_SCHEMA,
    EXPORT_LINES_SCHEMA,
    QUARANTINE_SCHEMA,
    file_headers,
    parse_lines,
)
from farelens.streaming.common import last_commit, one_file_glob, read_or_empty, read_stream, record_commit, run_available

HEADERS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("header_ok", T.BooleanType(), False),
        T.StructField("batch_id", T.LongType(), False),
    ]
)


def ingest_sink(root: str):
    """foreachBatch function of the ingest stream, writing under ``root``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.select(*EXPORT_LINES_SCHEMA.fieldNames())
        file_headers(lines).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{root}/headers/batch_id={batch_id}"
        )
        headers = (
            read_or_empty(spark, f"{root}/headers", HEADERS_SCHEMA)
            .filter(F.col("batch_id") <= batch_id)
            .groupBy("file_name")
            .agg(F.bool_and("header_ok").alias("header_ok"))
        )
        previous = (
            spark.read.schema(EXPORT_LINES_SCHEMA).parquet(f"{root}/pending/{batch_id - 1}")
            if batch_id > 0
            else spark.createDataFrame([], EXPORT_LINES_SCHEMA)
        )
        candidates = previous.unionByName(lines)
        ready = candidates.join(headers.select("file_name"), "file_name", "left_semi")
        held = candidates.join(headers.select("file_name"), "file_name", "left_anti")
        accepted, quarantined = parse_lines(ready, headers)
        accepted.write.mode("overwrite").parquet(f"{root}/accepted/batch_id={batch_id}")
        quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")
        held.write.mode("overwrite").parquet(f"{root}/pending/{batch_id}")
        record_commit(spark, root, batch_id)

    return sink


def run_ingest(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Ingest everything available in ``source``; rerunning with ``state_dir`` resumes."""
    lines = read_stream(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger)
    run_available(
        lambda: lines.writeStream.foreachBatch(ingest_sink(f"{state_dir}/tables"))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def _committed(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    n = last_commit(spark, root)
    with_batch = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if n is None:
        return spark.createDataFrame([], schema)
    df = read_or_empty(spark, f"{root}/{name}", with_batch)
    return df.filter(F.col("batch_id") <= n).select(*schema.fieldNames())


def accepted_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Typed rows accepted by all finished batches."""
    return _committed(spark, f"{state_dir}/tables", "accepted", ACCEPTED_SCHEMA)


def quarantined_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Rejected lines of all finished batches, with their reasons."""
    return _committed(spark, f"{state_dir}/tables", "quarantine", QUARANTINE_SCHEMA)


def held_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines still waiting for their file's header."""
    root = f"{state_dir}/tables"
    n = last_commit(spark, root)
    if n is None:
        return spark.createDataFrame([], EXPORT_LINES_SCHEMA)
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(f"{root}/pending/{n}")


def stream_export_ingest(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the export-lines table through the ingest; return the accepted rows."""
    state = state_dir or new_run_dir(spark, "stream_ingest")
    run_ingest(spark, one_file_glob(source_dir, "export_lines"), state)
    return accepted_rows(spark, state)
