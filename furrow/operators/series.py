"""Time series analysis of yields. A series is one crop in one district.

All functions take harvests, which are unique per series and year. A window partition therefore holds at
most one row per year, regardless of duplicates in the source records.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_add,
    when,
)

from furrow.functions.numbers import snap_to_zero
from furrow.functions.statistics import correlation, slope
from furrow.schemas import CROP_KEY, SERIES_KEY

# Spark sorts on a prefix of the first column, so the most selective key column goes first.
_SORTED_KEY = ["district", "state", "crop"]
_YEARS_PER_ARRAY = 10_000


def compute_year_over_year(harvests_df: DataFrame, prior_years: int = 5) -> DataFrame:
    """Return each harvest with the previous year's yield and the trailing mean over `prior_years` calendar years."""
    trailing_window = _series_window().rangeBetween(-prior_years, -1)
    is_consecutive = lag(_year_as_long()).over(_series_window()) == _year_as_long() - 1
    previous_yield = when(is_consecutive, lag("yield").over(_series_window()))
    return harvests_df.select(
        *CROP_KEY,
        "yield",
        previous_yield.alias("previous_yield"),
        (col("yield") / previous_yield).alias("yield_ratio"),
        count("*").over(trailing_window).cast("int").alias("prior_count"),
        avg("yield").over(trailing_window).alias("prior_mean"),
    )


def decompose_production_growth(harvests_df: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in production into area and yield effects per state, crop and year.

    Only districts harvested in both years are included, so missing data is not mistaken for growth. Each change
    is weighted by the other factor's two-year mean, so the two effects sum exactly to the total.
    """
    factors = {"area": col("area"), "rate": col("production") / col("area")}
    deltas = {
        name: value - lag(value).over(_series_window())
        for name, value in factors.items()
    }
    means = {name: value - deltas[name] / 2 for name, value in factors.items()}
    effects_df = harvests_df.select(
        *CROP_KEY,
        (lag(_year_as_long()).over(_series_window()) == _year_as_long() - 1).alias(
            "follows"
        ),
        (deltas["area"] * means["rate"]).alias("area_effect"),
        (deltas["rate"] * means["area"]).alias("yield_effect"),
    )
    return (
        effects_df.filter("follows")
        .groupBy("state", "crop", "year")
        .agg(
            count("*").alias("district_count"),
            F.sum("area_effect").alias("area_effect"),
            F.sum("yield_effect").alias("yield_effect"),
        )
        .withColumn("production_change", col("area_effect") + col("yield_effect"))
        .withColumns(
            {
                name: snap_to_zero(col(name))
                for name in ("area_effect", "yield_effect", "production_change")
            }
        )
    )


def fit_yield_trends(harvests_df: DataFrame, min_harvests: int = 5) -> DataFrame:
    """Fit a least-squares regression of yield on year for each series with at least `min_harvests` harvests."""
    trends_df = harvests_df.groupBy(SERIES_KEY).agg(
        count("*").cast("int").alias("harvest_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        snap_to_zero(avg("yield")).alias("mean_yield"),
        slope("yield", "year").alias("slope"),
        snap_to_zero(correlation("yield", "year") ** 2).alias("r2"),
    )
    return trends_df.filter(col("harvest_count") >= min_harvests)


def interpolate_gaps(harvests_df: DataFrame) -> DataFrame:
    """Return one row per missing year within a series, linearly interpolating yield between adjacent harvests."""
    previous_year = col("previous_year")
    next_year = col("next_year")
    chunk_start = col("start")
    gaps_df = harvests_df.select(
        *SERIES_KEY,
        _year_as_long().alias("previous_year"),
        lead(_year_as_long()).over(_series_window()).alias("next_year"),
        "yield",
        (lead("yield").over(_series_window()) - col("yield")).alias("rise"),
    ).filter(next_year - previous_year > 1)
    # A mistyped year can create a gap too large for a single array, so generate the years in chunks.
    chunks_df = gaps_df.withColumn(
        "start",
        explode(sequence(previous_year + 1, next_year - 1, lit(_YEARS_PER_ARRAY))),
    )
    years_df = chunks_df.withColumn(
        "year",
        explode(
            sequence(chunk_start, least(chunk_start + _YEARS_PER_ARRAY, next_year) - 1)
        ),
    )
    estimate = col("yield") + col("rise") * (col("year") - previous_year) / (
        next_year - previous_year
    )
    int_year_cols = {
        name: col(name).cast("int") for name in ("year", "previous_year", "next_year")
    }
    interpolated_df = years_df.withColumn("estimated_yield", estimate).withColumns(
        int_year_cols
    )
    return interpolated_df.select(
        *CROP_KEY, "previous_year", "next_year", "estimated_yield"
    )


def find_low_yield_streaks(
    harvests_df: DataFrame, threshold_ratio: float = 0.75, min_years: int = 2
) -> DataFrame:
    """Find streaks of consecutive years with yield below `threshold_ratio` times the series median."""
    unbounded_window = _series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_median_df = harvests_df.withColumn(
        "median_yield", percentile("yield", 0.5).over(unbounded_window)
    )
    low_yield_df = with_median_df.filter(
        col("yield") < threshold_ratio * col("median_yield")
    )
    # Gaps and islands: year minus row number stays constant only while the years are consecutive.
    islands_df = low_yield_df.withColumn(
        "run", _year_as_long() - row_number().over(_series_window())
    )
    streaks_df = islands_df.groupBy(*SERIES_KEY, "run").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        count("*").cast("int").alias("year_count"),
        F.min("yield").alias("lowest_yield"),
        F.min("median_yield").alias("median_yield"),
    )
    return streaks_df.filter(col("year_count") >= min_years).drop("run")


def forecast_next_yield(
    harvests_df: DataFrame, level_gain: float = 0.4, trend_gain: float = 0.05
) -> DataFrame:
    """Forecast next year's yield per series using double exponential smoothing, adjusted for missing years."""

    def build_state(year: Column, level: Column, trend: Column) -> Column:
        return struct(year.alias("year"), level.alias("level"), trend.alias("trend"))

    def update_state(acc: Column, harvest: Column) -> Column:
        year_gap = harvest["year"].cast("bigint") - acc["year"]
        predicted = acc["level"] + year_gap * acc["trend"]
        residual = harvest["yield"] - predicted
        return build_state(
            harvest["year"],
            predicted + level_gain * residual,
            acc["trend"] + trend_gain * residual / year_gap,
        )

    history = col("history")
    series_df = harvests_df.groupBy(_SORTED_KEY).agg(
        sort_array(collect_list(struct("year", "yield"))).alias("history")
    )
    initial_state = build_state(history[0]["year"], history[0]["yield"], lit(0.0))
    smoothed_df = series_df.withColumn(
        "last",
        aggregate(F.slice(history, 2, size(history)), initial_state, update_state),
    )
    return smoothed_df.select(
        *SERIES_KEY,
        size(history).alias("harvest_count"),
        try_add("last.year", lit(1)).alias("forecast_year"),
        "last.level",
        (col("last.level") + col("last.trend")).alias("forecast"),
    )


def _year_as_long() -> Column:
    """Cast `year` to bigint so that arithmetic on any stored year cannot overflow."""
    return col("year").cast("bigint")


def _series_window() -> WindowSpec:
    return Window.partitionBy(_SORTED_KEY).orderBy("year")
