"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    inline,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from furrow.small_tables import MAX_ROWS, is_broadcastable
from furrow.workspace import materialize

_ROWS_PER_BUCKET = 250_000
_MIN_BUCKET_BITS = 8


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `temp_columns` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unnest_columns(nested_df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_columns`, replacing any existing columns of the same name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return nested_df.select(row.alias("row")).select("row.*")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small configuration DataFrame whose rows are embedded in the query plan as a literal."""
    names = StructType.fromDDL(schema).names
    records = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records), f"array<struct<{schema}>>"))
    )


def prepare_join_side(
    df: DataFrame, purpose: str, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Materialize one side of a join to release its upstream shuffles, and broadcast it if it is small enough.

    Counting reads no columns, so a side that exceeds `max_rows` is not scanned until the join itself.
    """
    stored = materialize(df, purpose)
    return (
        broadcast(stored)
        if stored.count() <= max_rows and is_broadcastable(stored, max_rows)
        else stored
    )


def with_prefix_sum(df: DataFrame, group_col: str, n_rows: int) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` within each group, ordered by `draw`.

    `draw` is a 64-bit hash, so its leading bits split each group into evenly sized buckets, whose number scales
    with `n_rows`. Per-bucket sums are offset by the totals of earlier buckets, so no task sorts a whole group.
    """
    bucket_bits = max(_MIN_BUCKET_BITS, (n_rows // _ROWS_PER_BUCKET).bit_length())
    bucketed = df.withColumn("bucket", shiftright("draw", 64 - bucket_bits))

    def sum_preceding(order_col: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    bucket_totals = bucketed.groupBy(group_col, "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_offsets = bucket_totals.select(
        group_col, "bucket", sum_preceding("bucket", group_col).alias("carried")
    )
    return (
        bucketed.join(bucket_offsets, [group_col, "bucket"])
        .withColumn(
            "before", col("carried") + sum_preceding("draw", group_col, "bucket")
        )
        .drop("bucket", "carried")
    )
