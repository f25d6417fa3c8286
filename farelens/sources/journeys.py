"""Readers of raw journeys, the station register and stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.schema import RAW_NAMES, RAW_SCHEMA

# Cell texts that the exports use for a missing value.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "NULL",
    "NaN",
    "nan",
    "n/a",
    "null",
    "None",
    "#N/A",
    "#NA",
    "<NA>",
    "-NaN",
    "-nan",
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType(), False),
        T.StructField("zone", T.IntegerType(), True),
        T.StructField("codes", T.ArrayType(T.StringType()), False),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_journeys(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw journeys with the declared 16-column schema.

    A table without one of the declared columns is an error. CSV goes through
    :func:`read_journeys_csv`.
    """
    if fmt == "csv":
        return read_journeys_csv(spark, path)
    found = spark.read.format(fmt).load(path)
    if missing := [name for name in RAW_NAMES if name not in found.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return found.select(*(F.col(f.name).cast(f.dataType) if found.schema[f.name].dataType != f.dataType else f.name for f in RAW_SCHEMA))


def read_journeys_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Raw journeys from CSV files with a header row.

    The header is checked against the declared columns (a reordered file is an
    error, because Spark binds a schema by position), and the usual missing
    value tokens such as ``NA`` become null. A malformed integer is an error.
    A field may hold line breaks, so one task reads each whole file. Where none
    does, ``line_breaks=False`` lets large files be split among tasks.
    """
    return read_typed_csv(spark, path, RAW_SCHEMA, line_breaks)


#: Quotes as other tools write and read them: doubled inside quotes, and no other escape.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """CSV files with the header and the text or integer columns of ``schema``; missing-value tokens become null."""
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in schema.fieldNames()])
    reader = spark.read.options(**CSV_OPTIONS, multiLine=line_breaks, enforceSchema="false", mode="FAILFAST", maxCharsPerColumn="-1")
    raw = reader.schema(text_schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        c = F.when(c.isin(*MISSING_TOKENS), F.lit(None)).otherwise(c)
        if not isinstance(field.dataType, T.StringType):
            bad = F.raise_error(F.concat(F.lit(f"not an integer in {field.name}: "), c)).cast(field.dataType)
            c = F.when(c.isNull() | c.rlike(r"\A-?[0-9]+\z"), c.try_cast(field.dataType)).otherwise(bad)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station register: one row per registered station name."""
    return spark.read.schema(STATIONS_SCHEMA).parquet(path).select("station", "zone", "codes")


#: Rows of a written CSV file at most. A field may hold line breaks, so one task reads each whole file.
CSV_ROWS = 200_000


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read back a stage table written by :func:`write_stage`."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine="true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_stage(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Write a stage table, replacing an earlier version at ``path``."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
