"""Split the pairwise comparisons within each bucket into tiles of bounded size, even when buckets are skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from furrow.workspace import materialize

BLOCK_ROWS = 512


def build_tiles(
    members: DataFrame, payloads: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per tile: `bucket`, and the payloads of two blocks of its members as `left` and `right`.

    `members` has the columns `bucket`, `id` (the join key for `payloads`), `weight` (how many rows the member counts
    as) and `settled`. Each pair of members in a bucket is compared in exactly one tile, except that pairs where both
    are `settled` are skipped. If `right` is empty, the members of `left` should be compared with each other.
    """
    settled = col("settled")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight")).otherwise(0)) / block_rows
        ).cast("int")

    layout = (
        members.groupBy("bucket")
        .agg(
            count("*").alias("size"),
            count_blocks(~settled).alias("n_open"),
            count_blocks(settled).alias("n_settled"),
        )
        .filter("size > 1 AND n_open > 0")
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    id_hash = xxhash64("id")
    assignments = members.join(materialize(layout, "bucket-layout"), "bucket").select(
        "bucket",
        "id",
        when(settled, n_open + pmod(id_hash, n_settled))
        .otherwise(pmod(id_hash, n_open))
        .alias("block"),
        explode(
            sequence(lit(0), n_open + when(settled, 0).otherwise(n_settled) - 1)
        ).alias("partner"),
    )
    with_payloads = assignments.join(
        payloads.select("id", struct("*").alias("payload")), "id"
    ).withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    is_left = col("block") == col("low")
    tile_keys = ("bucket", "low", "high")
    return (
        with_payloads.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list(when(is_left, col("payload"))).alias("left"),
            collect_list(when(~is_left, col("payload"))).alias("right"),
        )
        .filter(
            (size("left") > 0) & ((col("low") == col("high")) | (size("right") > 0))
        )
        .select("bucket", "left", "right")
    )
