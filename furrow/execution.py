"""Helpers to parallelize parsing, the most expensive step of most jobs, and to avoid repeating it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

MIN_REPARTITION_BYTES = 256 << 10

_COMPUTED = "_computed"


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Predicate pushdown inlines projected expressions into the filter, which re-parses a payload for every
    reference. A generator acts as an optimization barrier, even if it yields only one row.
    """
    computed_df = df.withColumn(
        _COMPUTED, struct(*(column.alias(name) for name, column in columns.items()))
    )
    return computed_df.select("*", inline(array(_COMPUTED))).drop(_COMPUTED)


def needs_repartition(scan_df: DataFrame, max_files: int | None = None) -> bool:
    """Return whether a scan, or a batch of `max_files` files, underuses the cores and is large enough to repartition.

    Spark sizes input splits by compressed bytes and cannot split a row group, so a few files of highly
    compressible text can concentrate a lot of work in very few tasks.
    """
    n_cores = _get_default_parallelism(scan_df)
    if not max_files and scan_df.rdd.getNumPartitions() > 2 * n_cores:
        return False
    n_files = len(scan_df.inputFiles())
    files_per_batch = min(n_files, max_files or n_files)
    size_bytes = int(
        scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        0 < files_per_batch < n_cores
        and size_bytes * files_per_batch / n_files >= MIN_REPARTITION_BYTES
    )


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows evenly across all cores. This triggers a shuffle, so use it only on narrow rows."""
    return df.repartition(_get_default_parallelism(df), *unique_key)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
