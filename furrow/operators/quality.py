"""Data quality checks for the long-format table and message arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    stddev_samp,
    try_divide,
    when,
)

from furrow.functions.clock import (
    HOUR,
    MINUTE,
    micros_between,
    utc_hour,
    micros_to_millis,
)
from furrow.functions.numbers import all_finite, is_finite, snap_to_zero
from furrow.operators.ranking import (
    quantile_rank,
    with_order_statistics,
    with_running_max,
)
from furrow.schemas import CROP_KEY, KG_PER_TON, LONG_COLUMNS, MEASURES
from furrow.workspace import materialize


def profile_measures(records: DataFrame) -> DataFrame:
    """Count values by sign and finiteness for each crop and measure, and summarise the finite positive ones."""
    value = col("value")
    finite = is_finite(value)
    positive_value = when(finite & (value > 0), value)
    aggregations = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": avg,
        "std_value": stddev_samp,
    }
    return (
        records.unpivot("crop", MEASURES, "measure", "value")
        .groupBy("crop", "measure")
        .agg(
            count("*").alias("row_count"),
            count_if(~finite).alias("infinite_count"),
            count_if(finite & (value < 0)).alias("negative_count"),
            count_if(value == 0).alias("zero_count"),
            count(positive_value).alias("positive_count"),
            *(
                snap_to_zero(agg_fn(positive_value)).alias(name)
                for name, agg_fn in aggregations.items()
            ),
        )
    )


def find_inconsistent_rows(
    records: DataFrame, abs_tol: float = 1.0, rel_tol: float = 0.05
) -> DataFrame:
    """Return rows with invalid or inconsistent measures, with the first failed check as `problem`."""
    area, production, reported_yield = map(col, MEASURES)
    implied_yield = try_divide(KG_PER_TON * production, area)
    problem = (
        when(~all_finite(MEASURES), "not_finite")
        .when(least(*MEASURES) < 0, "negative")
        .when((area == 0) & (greatest(production, reported_yield) > 0), "no_area")
        .when(
            F.abs(reported_yield - implied_yield) > abs_tol + rel_tol * implied_yield,
            "mismatch",
        )
    )
    flagged = records.select(*LONG_COLUMNS, problem.alias("problem")).dropna(
        subset="problem"
    )
    return flagged.withColumn(
        "implied_yield", when(col("problem") == "mismatch", implied_yield)
    )


def find_outliers(
    harvests: DataFrame, iqr_multiplier: float = 3.0, min_harvests: int = 8
) -> DataFrame:
    """Find yields more than `iqr_multiplier` IQRs outside the exact quartiles for their state and crop."""
    yields = materialize(harvests.select(*CROP_KEY, "yield"), "harvests")
    quartiles = {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)}
    value = col("yield")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    side = when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        with_order_statistics(yields, ["state", "crop"], "yield", quartiles)
        .filter((col("group_size") >= min_harvests) & side.isNotNull())
        .select(*CROP_KEY, value, q1, q3, side.alias("side"))
    )


def compute_hourly_lateness(messages: DataFrame) -> DataFrame:
    """Summarise message lateness by send hour, measured against the running maximum of `sent_at` in log order."""
    with_max_time = with_running_max(
        messages.select("log_offset", "sent_at"), "log_offset", "sent_at", "newest"
    )
    lateness = micros_between("sent_at", "newest")
    return with_max_time.groupBy(utc_hour("sent_at").alias("hour_start")).agg(
        count("*").alias("message_count"),
        count_if(lateness > MINUTE).alias("over_minute"),
        count_if(lateness > HOUR).alias("over_hour"),
        micros_to_millis(F.max(lateness)).alias("max_lateness_ms"),
    )
