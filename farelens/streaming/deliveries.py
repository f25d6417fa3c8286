"""Follow export deliveries as they arrive: which files came together, and when.

The stream keeps the number of lines of each file and moment of receipt, so its
state grows with the files, not with the lines. Deliveries are formed from the
newest snapshot of these counts, so a late line can still join two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.session import new_run_dir
from farelens.sources.export_files import EXPORT_LINES_SCHEMA
from farelens.streaming.common import latest_snapshot, one_file_glob, read_stream, run_snapshots

RECEIPTS_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("file_name", T.StringType()), T.StructField("lines", T.LongType())]
)
#: Seconds without a line after which a new delivery begins.
GAP = 3600


def follow_receipts(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Count the lines available in ``source`` by file and moment of receipt; a further run goes on from there."""
    lines = read_stream(spark, source, EXPORT_LINES_SCHEMA, max_files_per_trigger)
    run_snapshots(lines.groupBy("received_at", "file_name").agg(F.count("*").alias("lines")), state_dir)


def deliveries(receipts: DataFrame, gap: int = GAP) -> DataFrame:
    """Receipts less than ``gap`` seconds apart as one delivery: ``started_at``, ``ended_at``, ``files``, ``lines``."""
    in_order = Window.orderBy("received_at")  # one row for each moment at which a file came
    moments = receipts.select("received_at").distinct()
    waited = F.unix_micros("received_at") - F.unix_micros(F.lag("received_at").over(in_order))
    begins = F.coalesce(waited >= gap * 1_000_000, F.lit(True)).cast("int")
    numbered = moments.withColumn("begins", begins).withColumn("delivery", F.sum("begins").over(in_order))
    return (
        receipts.join(numbered, "received_at").groupBy("delivery")
        .agg(
            F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"),
            F.count_distinct("file_name").alias("files"), F.sum("lines").alias("lines"),
        )
        .drop("delivery")
    )


def export_delivery_sessions(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the export lines of a folder and return its deliveries."""
    state = state_dir or new_run_dir(spark, "deliveries")
    follow_receipts(spark, one_file_glob(source_dir, "export_lines"), state)
    return deliveries(latest_snapshot(spark, f"{state}/result", RECEIPTS_SCHEMA))


EXPORT_DELIVERY_SESSIONS_SQL = """
WITH m AS (SELECT DISTINCT received_at FROM export_lines),
g AS (SELECT received_at, coalesce(received_at - lag(received_at) OVER (ORDER BY received_at) >= INTERVAL 1 HOUR, true) AS begins FROM m),
d AS (SELECT received_at, sum(begins::INT) OVER (ORDER BY received_at) AS delivery FROM g)
SELECT min(received_at) AT TIME ZONE 'UTC' AS started_at, max(received_at) AT TIME ZONE 'UTC' AS ended_at,
    count(DISTINCT file_name) AS files, count(*) AS lines
FROM export_lines JOIN d USING (received_at) GROUP BY delivery
"""
