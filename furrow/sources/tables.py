"""Batch and streaming I/O for Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from furrow.functions.names import quoted
from furrow.sources.files import Location, ensure_replaceable
from furrow.sources.versioned import VersionedTable

PREVIEW_ROWS = 10
BATCH_BYTES_PER_CORE = 64 << 20


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` from a Parquet file or folder, or from a versioned table's current snapshot.

    Raises `ValueError` if a column is missing, so that a wrong path is not silently read as a table of nulls.
    """
    expected_schema = StructType.fromDDL(schema)
    df = _read_parquet(spark, path, expected_schema)
    if missing_columns := [
        name for name in expected_schema.names if name not in df.columns
    ]:
        raise ValueError(f"The table at {path} lacks the columns {missing_columns}.")
    return df.to(expected_schema)


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder. If `path` is a file, stream only that file.

    Without `files_per_batch`, a backlog is read in micro-batches of whole files, sized to the cluster's parallelism.
    """
    if Location(spark, path).is_file():
        # The file source only accepts folders and globs, so use a glob that matches just this file.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a staging folder, then replace the table at `path` with it and return the written table."""
    ensure_replaceable(
        df.sparkSession, path, "part-", *(f"{name}=" for name in df.columns)
    )
    table = Location(df.sparkSession, path)
    with table.draft() as staging:
        _write(df, staging, partition_by)
        table.replace_with(staging)
    return _read_back(df, path)


def write_partitions(
    df: DataFrame, path: str, column: str, should_replace: Callable[[int], bool]
) -> DataFrame:
    """Overwrite selected partitions of a table partitioned by an integer column, and return the full table.

    Partitions present in `df` are overwritten. Any other partition that matches `should_replace` is dropped.
    """
    prefix = f"{column}="
    table = Location(df.sparkSession, path)
    ensure_replaceable(df.sparkSession, path, prefix)
    existing_partitions = [name for name in table.names() if name.startswith(prefix)]
    if not existing_partitions:
        return write_table(df, path, [column])
    with table.draft() as staging:
        _write(df, staging, [column])
        stale_partitions = {
            name
            for name in existing_partitions
            if should_replace(int(name.removeprefix(prefix)))
        }
        for name in stale_partitions.union(
            name for name in staging.names() if name.startswith(prefix)
        ):
            (table / name).replace_with(staging / name)
    return _read_back(df, path)


def preview(df: DataFrame) -> None:
    """Print the first `PREVIEW_ROWS` rows to the console."""
    df.show(PREVIEW_ROWS, truncate=False)


def _read_parquet(
    spark: SparkSession, path: str, schema_if_empty: StructType
) -> DataFrame:
    versioned_table = VersionedTable(spark, path)
    if not Location(spark, path).is_file() and versioned_table.version():
        return versioned_table.read()
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(schema_if_empty).parquet(path)


def _write(df: DataFrame, folder: Location, partition_by: Sequence[str]) -> None:
    # Rebalancing avoids small files while still splitting a skewed partition across multiple tasks.
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    rebalanced_df.write.partitionBy(*partition_by).parquet(folder.qualified())


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
