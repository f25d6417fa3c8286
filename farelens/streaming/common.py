"""Shared pieces of the streaming jobs: sources, durable snapshots and the run loop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def one_file_glob(source_dir: str, name: str) -> str:
    """A glob matching exactly ``<source_dir>/<name>.parquet``.

    A file stream source watches a folder or a glob, never a bare file; this
    lets a single table file act as the stream's only input. To stream a
    growing export, pass the folder new files land in instead.
    """
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet; any other fault is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


COMMITS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType(), False)])


def record_commit(spark: SparkSession, root: str, batch_id: int) -> None:
    """Note that ``batch_id`` finished writing its outputs under ``root``."""
    spark.createDataFrame([(int(batch_id),)], COMMITS_SCHEMA).write.mode("append").parquet(f"{root}/commits")


def last_commit(spark: SparkSession, root: str) -> int | None:
    """The latest finished batch under ``root``, or None before the first one."""
    return read_or_empty(spark, f"{root}/commits", COMMITS_SCHEMA).agg(F.max("batch_id")).first()[0]


def run_available(query_builder: Callable[[], object]) -> None:
    """Start a query that processes everything available now, and wait for it."""
    q = query_builder()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc


def snapshot_sink(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each complete-mode result as its own snapshot.

    Batch ``n`` writes ``<root>/snapshots/<n>`` (a replayed batch overwrites
    only its own snapshot) and then records the commit, so readers always
    find the newest finished snapshot.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{root}/snapshots/{batch_id}")
        record_commit(df.sparkSession, root, batch_id)

    return sink


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest finished snapshot, or an empty frame before the first batch."""
    n = last_commit(spark, root)
    if n is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/snapshots/{n}")


def run_snapshots(aggregate: DataFrame, state_dir: str) -> None:
    """Bring a running aggregate up to date with everything available, and write its complete result as a snapshot.

    Progress (offsets) and running results live under ``state_dir``; running
    again with the same folder continues from the last finished batch.
    """
    run_available(
        lambda: aggregate.writeStream.outputMode("complete")
        .foreachBatch(snapshot_sink(f"{state_dir}/result"))
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
