"""The received comment feed: raw lines as landed by the receivers.

Batch jobs read the landed table; streaming jobs read the same files as a
stream (replayable, so a restart resumes from the checkpoint), or read a
landing folder of JSON-lines files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.collection import table_path

FEED_SCHEMA = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("feed_file", T.StringType()),
    T.StructField("line", T.StringType()),
])


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, "comment_feed")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed table as a batch DataFrame."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def comment_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, feed_path(tables_dir))


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of Parquet files with the declared schema.

    ``path`` may be a folder of landed files or a single file; a single file
    is read through its folder with a file-name filter, since a file stream
    watches folders.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


# Arrival times in landing files keep microseconds.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of JSON-lines files, each row one received line with its metadata."""
    return (spark.readStream.schema(FEED_SCHEMA)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("timestampFormat", LANDING_TIMESTAMP_FORMAT)
            .json(folder))


def read_line_stream(spark: SparkSession, path: str | None = None, fmt: str = "text",
                     options: dict | None = None) -> DataFrame:
    """Raw newline-delimited lines as a stream, shaped like the feed.

    ``fmt="text"`` watches a folder (parallel and replayable); ``fmt="socket"``
    with ``host`` and ``port`` options reads one connection from a feeder
    (not replayable). Lines carry no receive metadata, so
    ``received_at`` is the time the micro-batch read them, ``feed_file`` the
    source file (empty for a socket), and ``recv_seq`` is null.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    lines = reader.load(path) if path is not None else reader.load()
    return lines.select(
        F.lit(None).cast("long").alias("recv_seq"),
        F.current_timestamp().alias("received_at"),
        F.input_file_name().alias("feed_file"),
        F.col("value").alias("line"))
