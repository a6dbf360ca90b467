"""Incremental replay of stored data into a streaming job, to backfill in stages or stop at a chosen point."""

import math
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from furrow.sources.message_log import FolderLog
from furrow.workspace import new_folder


def split_at_midpoint(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored log in two at the midpoint of its offset range. The first part includes the midpoint."""
    min_offset, max_offset = messages.agg(
        F.min("log_offset"), F.max("log_offset")
    ).first()
    in_first_half = col("log_offset") <= (
        0 if min_offset is None else (min_offset + max_offset) // 2
    )
    return messages.filter(in_first_half), messages.filter(~in_first_half)


def replay_messages(messages: DataFrame, log_path: str) -> None:
    """Append stored messages to a folder log, preserving their offsets and timestamps."""
    messages.write.mode("append").parquet(log_path)


def replay_in_two_steps(spark: SparkSession, log_path: str) -> Iterator[str]:
    """Yield two source paths for the same query: first one with part of a stored log, then one with all of it.

    The partial source is the log's first file. Only a single-file log has to be copied in order to split it.
    """
    messages = FolderLog(spark, log_path).stored()
    if len(files := messages.inputFiles()) > 1:
        yield from (unquote(min(files)), log_path)
        return
    replay_path = new_folder(spark, "log")
    for half_df in split_at_midpoint(messages):
        replay_messages(half_df, replay_path)
        yield replay_path


def prepare_batched_source(
    spark: SparkSession, path: str, schema: str, num_batches: int
) -> tuple[str, int]:
    """Return the source path and files per trigger needed to stream a table in about `num_batches` micro-batches.

    Micro-batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = spark.read.schema(schema).parquet(path)
    if len(df.inputFiles()) < num_batches:
        path = new_folder(spark, "instalments")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return path, math.ceil(len(df.inputFiles()) / num_batches)
