"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from furrow.session import temporary_setting
from furrow.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_intermediate_tables: ContextVar[list[Location]] = ContextVar("interim_tables")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_folder(spark)}/furrow-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the shared folder as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and, unlike caching, lets downstream steps prune columns and plan joins using the
    actual data size. The table is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_folder(spark, prefix)
    with releasing_shuffles(spark):
        df.write.parquet(path)
    table = Location(spark, path)
    table.remove_at_exit()
    _intermediate_tables.get([]).append(table)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(build_df: Callable[[], DataFrame], prefix: str) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate tables it materialized."""
    intermediates: list[Location] = []
    token = _intermediate_tables.set(intermediates)
    try:
        df = build_df()
    finally:
        _intermediate_tables.reset(token)
    result_df = materialize(df, prefix)
    for table in intermediates:
        table.remove()
    return result_df


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each write, so disk usage does not accumulate across steps."""
    return temporary_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return _get_local_folder()


@functools.cache
def _get_local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="furrow-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file:{Path(folder).as_posix()}"
