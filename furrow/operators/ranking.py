"""Exact ranks, quantiles and running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    shiftright,
    signum,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from furrow.functions.numbers import all_of, ceil_div
from furrow.small_tables import broadcast_if_small

RankFunction = Callable[[Column], Column]

# Maximum number of rows from one group to sort in a single task.
MAX_SORTED_ROWS = 50_000

_KEY_BUCKETS = 16_384
_BANDS_PER_DOUBLING = 64
_BINS_PER_PASS = 4096
# A 64-bit position uses 16 bits for the row in its block, 24 for the block in its region and the rest for the region.
_BLOCK_BITS = 16
_REGION_BITS = 24


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group with their 1-based `rank`.

    Spark applies the limit within every task before the shuffle, so a skewed group shuffles only a few rows.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def max_row_per_key(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the greatest row for each key, comparing the `by` columns in order."""
    return top_n_per_group(df, keys, [desc(name) for name in by], 1).drop("rank")


def may_be_skewed(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching every group too large for one task, with a few false positives.

    Rows are counted in a fixed number of hash buckets, because counting by key would shuffle one row per group.
    A bucket is skewed if its size exceeds both `MAX_SORTED_ROWS` and twice the mean bucket size.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(MAX_SORTED_ROWS, 2 * sum(bucket_sizes.values()) / _KEY_BUCKETS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def quantile_rank(numerator: int, denominator: int) -> RankFunction:
    """Return a function giving a quantile's rank among n sorted values: ceil(n * numerator / denominator)."""
    return lambda size: ceil_div(size * numerator, denominator)


def with_order_statistics(
    df: DataFrame, keys: list[str], value: str, places: Mapping[str, RankFunction]
) -> DataFrame:
    """Add `group_size` and, for each entry in `places`, a column with the group's value at that rank.

    Groups are counted first. Small ones are sorted, and large ones are searched by histogram. The input is
    scanned several times, so it should be materialized.
    """
    size = col("group_size")
    ordered_window = Window.partitionBy(keys).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_by_sorting(small_groups: DataFrame) -> DataFrame:
        ranked = small_groups.withColumns(
            {
                "group_size": count("*").over(full_window),
                "place": row_number().over(ordered_window),
            }
        )
        exprs = {
            name: when(col("place") == rank_fn(size), col(value))
            for name, rank_fn in places.items()
        }
        return ranked.withColumns(
            {name: F.max(expr).over(full_window) for name, expr in exprs.items()}
        ).drop("place")

    group_sizes = df.groupBy(keys).agg(count("*").alias("group_size"))
    large_keys = broadcast_if_small(
        group_sizes.filter(size > MAX_SORTED_ROWS).select(keys)
    )
    if large_keys.isEmpty():
        return compute_by_sorting(df)
    large_groups = df.join(large_keys, keys, "left_semi")
    large_with_stats = df.join(
        broadcast_if_small(compute_order_statistics(large_groups, keys, value, places)),
        keys,
    )
    return compute_by_sorting(df.join(large_keys, keys, "left_anti")).unionByName(
        large_with_stats
    )


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value: str, places: Mapping[str, RankFunction]
) -> DataFrame:
    """Return one row per group with `group_size` and, for each entry in `places`, the exact value at that rank."""
    rank_values = find_values_at_ranks(df, keys, [value], places)
    agg_exprs = [
        F.max(when(col("target") == name, col(value))).alias(name) for name in places
    ]
    return rank_values.groupBy(*keys, "group_size").agg(*agg_exprs)


def find_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    places: Mapping[str, RankFunction],
) -> DataFrame:
    """Find the values at the given ranks in each group, ordered by the numeric `order_by` columns.

    `places` maps a name to a function from the group's size to a 1-based rank. The result has the keys,
    `group_size`, that name as `target`, and the `order_by` columns. Keys and values must not be null.

    A coarse histogram locates the bin containing each rank. While a bin has too many rows to sort, a finer
    histogram narrows it. Only counts are shuffled, and a few scans suffice for any group size.
    """
    binned = df.select(*keys, *order_by, _log_bin(col(order_by[0])).alias("band"))
    histogram = _build_histogram(binned, keys, "band", order_by)
    size = col("group_size")
    targets = [
        struct(lit(name).alias("target"), rank_fn(size).alias("place"))
        for name, rank_fn in places.items()
    ]
    histogram = histogram.withColumn(
        "group_size", F.sum("bin_size").over(Window.partitionBy(*keys))
    )
    ranges = broadcast_if_small(
        _select_bins_at_rank(histogram.select("*", inline(array(*targets))))
    )

    def narrow_ranges(ranges: DataFrame, bin_expr: Column) -> DataFrame:
        in_range = all_of(
            col(name).between(col(f"low_{name}"), col(f"high_{name}"))
            for name in order_by
        )
        candidates = (
            binned.join(ranges, [*keys, "band"])
            .filter(in_range)
            .withColumn("bin", bin_expr)
        )
        search_keys = [*keys, "band", "group_size", "target", "place"]
        return _select_bins_at_rank(
            _build_histogram(candidates, search_keys, "bin", order_by)
        )

    while not ranges.filter(
        (col("bin_size") > MAX_SORTED_ROWS) & ~_is_constant_bin(order_by)
    ).isEmpty():
        ranges = broadcast_if_small(narrow_ranges(ranges, _refine_bin(order_by)))
    final_bins = narrow_ranges(ranges, struct(*order_by))
    return final_bins.select(
        *keys,
        "group_size",
        "target",
        *(col(f"low_{name}").alias(name) for name in order_by),
    )


def with_running_max(df: DataFrame, position: str, value: str, name: str) -> DataFrame:
    """Add the running maximum of `value`, including the current row, ordered by a unique integer `position`.

    The maximum is computed within blocks of positions, then combined with the maxima of preceding blocks and
    regions. Positions are unique, so a window holds at most 2^16 rows, or 2^24 block or region maxima.
    """
    with_block = df.withColumn(
        "block", shiftright(col(position).cast("bigint"), _BLOCK_BITS)
    )
    blocks = with_block.groupBy("block").agg(F.max(value).alias(value))
    blocks = blocks.withColumn("region", shiftright("block", _REGION_BITS))
    regions = blocks.groupBy("region").agg(F.max(value).alias(value))

    region_window = Window.orderBy("region").rowsBetween(Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("region")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy("block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_region_max = regions.select(
        "region", F.max(value).over(region_window).alias("from_regions")
    )
    prior_block_max = blocks.select(
        "region", "block", F.max(value).over(block_window).alias("from_blocks")
    )
    running_max = greatest(F.max(value).over(row_window), "from_blocks", "from_regions")
    return with_block.join(
        prior_block_max.join(prior_region_max, "region"), "block"
    ).select(*df.columns, running_max.alias(name))


def _log_bin(value: Column) -> Column:
    """Return a logarithmic bin number that is non-decreasing in `value`. No double has an exponent below -1075."""
    magnitude = rint((log2(F.abs(value)) + 1075) * _BANDS_PER_DOUBLING)
    return coalesce(signum(value) * magnitude, lit(0.0))


def _build_histogram(
    df: DataFrame, keys: Sequence[str], bin_column: str, order_by: Sequence[str]
) -> DataFrame:
    bins = df.groupBy(*keys, bin_column).agg(
        count("*").alias("bin_size"),
        *(F.min(name).alias(f"low_{name}") for name in order_by),
        *(F.max(name).alias(f"high_{name}") for name in order_by),
    )
    cumulative_count = F.sum("bin_size").over(
        Window.partitionBy(*keys).orderBy(bin_column)
    )
    return bins.withColumn("rows_before", cumulative_count - col("bin_size"))


def _select_bins_at_rank(bins: DataFrame) -> DataFrame:
    """Keep the bin containing each target rank, and make the rank relative to the start of that bin."""
    with_relative_rank = bins.withColumn(
        "place", col("place") - col("rows_before")
    ).drop("rows_before", "bin")
    return with_relative_rank.filter(col("place").between(1, col("bin_size")))


def _is_constant_bin(order_by: Sequence[str]) -> Column:
    return all_of(col(f"low_{name}") == col(f"high_{name}") for name in order_by)


def _refine_bin(order_by: Sequence[str]) -> Column:
    """Assign equal-width bins over the first `order_by` column that is not constant within the range."""
    return coalesce(
        *(
            width_bucket(name, f"low_{name}", f"high_{name}", _BINS_PER_PASS)
            for name in order_by
        )
    )
