"""Helpers for collecting and broadcasting small tables, with size checks."""

import itertools
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrow.workspace import materialize

MAX_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20


def enforce_row_limit(
    rows: Iterable[Row], description: str, max_rows: int = MAX_ROWS
) -> list[Row]:
    """Return all rows, raising above `max_rows` instead of truncating, as models and headers need every row."""
    collected_rows = list(itertools.islice(rows, max_rows + 1))
    if len(collected_rows) > max_rows:
        raise ValueError(
            f"Found more than {max_rows:,} {description}; check the input for garbled values."
        )
    return collected_rows


def collect_bounded(
    df: DataFrame, description: str, max_rows: int = MAX_ROWS
) -> list[Row]:
    """Collect a DataFrame to the driver, raising ValueError if it exceeds `max_rows`."""
    return enforce_row_limit(df.limit(max_rows + 1).collect(), description, max_rows)


def collect_header_names(df: DataFrame, column: str) -> list[str]:
    """Return a non-null column's distinct values in code-point order, for use as wide-table column names."""
    return sorted(
        row[0]
        for row in collect_bounded(df.select(column).distinct(), "names for one header")
    )


def get_cutoff_year(df: DataFrame, num_years: int) -> int:
    """Return the earliest of the `num_years` most recent distinct years, or 0 if there are none."""
    latest_years = (
        df.select("year").dropna().distinct().orderBy(desc("year")).take(num_years)
    )
    return latest_years[-1]["year"] if latest_years else 0


def is_broadcastable(df: DataFrame, max_rows: int = MAX_ROWS) -> bool:
    """Check whether a stored or cached DataFrame fits the broadcast row and byte limits, without collecting it."""
    row_bytes = octet_length(to_json(struct("*")))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it fits the row and byte limits.

    The DataFrame is computed once, and its size is checked before it is collected. A larger one is written to
    the shared directory instead and uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    try:
        if not is_broadcastable(df.persist(), max_rows):
            return materialize(df, "join-side")
        return broadcast(df.sparkSession.createDataFrame(df.toArrow(), df.schema))
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so Spark can use it without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
