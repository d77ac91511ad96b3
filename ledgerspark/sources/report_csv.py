"""Read report files. Each is loaded whole, since its size is bounded by the chart of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions import text
from ledgerspark.sources.files import FileSystem


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the file as a single row in the inbox format, with ``file_id`` and ``content``."""
    if not FileSystem(spark, path).is_file(path):
        raise FileNotFoundError(f"no report file at {path}")
    file_df = spark.read.format("binaryFile").load(path)
    if not file_df.inputFiles():
        raise ValueError(f"Spark passes over {path}, as its name marks it as hidden")
    return file_df.selectExpr("0L AS file_id", "content")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the file's CSV records into a ``line`` column, with a 1-based ``line_no``."""
    records_expr = text.csv_records(text.decode_utf8("content"))
    lines_df = read_file(spark, path).selectExpr(
        f"posexplode({records_expr}) AS (offset, line)"
    )
    return lines_df.selectExpr("offset + 1L AS line_no", "line")
