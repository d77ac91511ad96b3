"""Replay a stored table through a streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ledgerspark.runtime import scratch_path

MAX_FILE_ROWS = 250_000

_MIN_FILES_PER_BATCH = 4


def replay_as_stream(rows: DataFrame, num_batches: int = 3) -> DataFrame:
    """Return a file stream that replays ``rows`` in roughly ``num_batches`` micro-batches.

    No shuffle is needed: each task splits its rows into files, and each batch reads a subset.
    File size is capped, so larger inputs produce more files and a batch can use all cores.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "replay")
    rows_per_file = math.ceil(rows.count() / (num_batches * _MIN_FILES_PER_BATCH))
    rows.write.option("maxRecordsPerFile", min(rows_per_file, MAX_FILE_ROWS)).parquet(
        path
    )
    file_count = len(spark.read.schema(rows.schema).parquet(path).inputFiles())
    reader = spark.readStream.schema(rows.schema)
    return reader.option(
        "maxFilesPerTrigger", math.ceil(file_count / num_batches)
    ).parquet(path)
