"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    try_subtract,
    xxhash64,
)

from furrow.functions.names import state_key

PERCENTILES = (10, 50, 90, 99)


def estimate_yield_quantiles(records_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of finite, positive yields per crop and decade, within a rank error of 1/`accuracy`."""
    crop_yield, year = col("yield"), col("year")
    decade = try_subtract(year, pmod(year, lit(10))).alias("decade")
    approx_quantiles = percentile_approx(
        crop_yield, [percentile / 100 for percentile in PERCENTILES], accuracy
    )
    quantiles_df = (
        records_df.filter((crop_yield > 0) & (crop_yield < math.inf))
        .groupBy("crop", decade)
        .agg(count("*").alias("row_count"), approx_quantiles.alias("quantiles"))
    )
    quantile_cols = [
        col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(PERCENTILES)
    ]
    return quantiles_df.select("crop", "decade", "row_count", *quantile_cols)


def estimate_district_counts(
    records_df: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct districts with sown area using HyperLogLog: per crop and year, per crop, and overall.

    The standard error is about 1% at the default precision. Subtotals are unions of the yearly sketches.
    """
    sown_df = records_df.filter(col("area") > 0).select(
        "crop", "year", xxhash64(state_key("state"), "district").alias("district")
    )
    yearly_df = sown_df.groupBy("crop", "year").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("district", precision_bits).alias("sketch"),
    )
    return yearly_df.rollup("crop", "year").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("district_count"),
    )
