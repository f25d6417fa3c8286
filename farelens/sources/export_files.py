"""Parse delivered CSV export files, held as one row per line, into typed raw journeys.

Each file's first line must be the exact 16-column header; a file with any
other header is rejected whole. Data lines are split as CSV, each once and in
Arrow batches, missing-value tokens become null, and integer columns must be an optional minus and digits. Every
line that is not accepted goes to the quarantine with its reason.

The header check is a join of every line with a one-row-per-file header
table on ``file_name``; adaptive execution broadcasts that table when it is
small and splits a hot file's partition when one file dominates.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.schema import RAW_SCHEMA
from farelens.session import checkpointed
from farelens.sources.journeys import MISSING_TOKENS

HEADER_TEXT = ",".join(RAW_SCHEMA.fieldNames())
INTEGER_TEXT = r"\A-?[0-9]+\z"

BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"

EXPORT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

ACCEPTED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False), T.StructField("line_no", T.IntegerType(), False)]
    + list(RAW_SCHEMA.fields)
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("text", T.StringType(), False),
        T.StructField("reason", T.StringType(), False),
    ]
)


def line_text() -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("text"), r"\r\z", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """``file_name, header_ok`` for every file whose line 1 is present (one row per file)."""
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(F.bool_and(line_text() == F.lit(HEADER_TEXT)).alias("header_ok"))
    )


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_fields(lines):
    """The CSV fields of each line; line breaks inside a line are ordinary text."""
    csv.field_size_limit(1 << 30)

    def fields(line: str) -> list[str]:
        if "\r" not in line and "\n" not in line:
            return next(csv.reader([line]))
        unused = [c for c in map(chr, range(0xE000, 0xF8FF)) if c not in line][:2]
        held = line.replace("\r", unused[0]).replace("\n", unused[1])
        return [f.replace(unused[0], "\r").replace(unused[1], "\n") for f in next(csv.reader([held]))]

    return lines.map(fields)


def check_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line that counts, typed, with the ``reason`` to reject it, or null.

    A line whose file isn't in ``headers`` is rejected like one with a bad header.
    """
    known = lines.join(headers, "file_name", "left").withColumn("_ok", F.coalesce("header_ok", F.lit(False)))
    data = known.withColumn("_t", line_text()).filter(~F.col("_ok") | (F.col("line_no") > 1) & (F.col("_t") != ""))
    split = data.withColumn("f", split_fields(F.when(F.col("_ok"), F.col("_t")).otherwise(F.lit("-"))))
    clean = F.transform("f", lambda f: F.when(~f.isin(*MISSING_TOKENS), f))
    split = split.select("file_name", "line_no", "text", "_ok", clean.alias("f"))
    typed, int_ok = [], F.lit(True)
    for i, field in enumerate(RAW_SCHEMA.fields):
        v = F.get("f", F.lit(i))
        if isinstance(field.dataType, T.IntegerType):
            cast = v.try_cast("int")
            int_ok = int_ok & (v.isNull() | (v.rlike(INTEGER_TEXT) & cast.isNotNull()))
            v = cast
        typed.append(v.alias(field.name))
    reason = F.when(~F.col("_ok"), BAD_HEADER).when(F.size("f") != len(RAW_SCHEMA.fields), FIELD_COUNT).when(~int_ok, BAD_INTEGER)
    return split.select("file_name", "line_no", "text", reason.alias("reason"), *typed)


def parse_lines(lines: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines as (accepted typed rows, quarantine); each is parsed once, whichever output is used."""
    checked = checkpointed(check_lines(lines, headers))
    accepted = checked.filter(F.col("reason").isNull()).select(*ACCEPTED_SCHEMA.fieldNames())
    return accepted, checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())


def ingest_export_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch ingest: (accepted typed rows, quarantine). A file without line 1 is rejected whole."""
    return parse_lines(lines, file_headers(lines))
