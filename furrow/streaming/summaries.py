"""Summaries of the reading feed. The aggregations support both streaming and batch DataFrames."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
)

from furrow.functions.clock import (
    MINUTE,
    micros_between,
    periods_since_epoch,
    utc_day,
    utc_hour,
    micros_to_millis,
)
from furrow.models.linear import FeatureEncoder
from furrow.operators.readings import is_valid
from furrow.schemas import READING_NUMBERS
from furrow.small_tables import broadcast_if_small

SESSION_GAP = 10 * MINUTE


def summarise_hourly_predictions(scored_df: DataFrame) -> DataFrame:
    """Aggregate predicted yields by crop and UTC hour of `sent_at`."""
    return scored_df.groupBy(utc_hour("sent_at").alias("hour_start"), "crop").agg(
        count("*").alias("reading_count"),
        avg("prediction").alias("mean_prediction"),
        F.min("prediction").alias("min_prediction"),
        F.max("prediction").alias("max_prediction"),
        count_if(col("prediction") < 0).alias("negative_count"),
    )


def summarise_hourly_health(decoded_df: DataFrame, model: FeatureEncoder) -> DataFrame:
    """Count total, valid, rejected and unseen-crop messages per UTC hour of `sent_at`."""
    hourly_groups = model.index_crops(decoded_df).groupBy(
        utc_hour("sent_at").alias("hour_start")
    )
    return hourly_groups.agg(
        count("*").alias("message_count"),
        count_if(is_valid()).alias("reading_count"),
        count_if(~is_valid()).alias("rejected_count"),
        count_if(is_valid() & ~col("seen_crop")).alias("unseen_crop_count"),
    )


def compute_daily_drift(
    readings: DataFrame, model: FeatureEncoder, z_threshold: float = 3.0
) -> DataFrame:
    """Compute the mean `shift`, in training standard deviations, and the outlier count per UTC day and feature."""
    feature_stats = [
        struct(
            lit(name).alias("feature"),
            count("*").alias("reading_count"),
            avg(name).alias("mean_value"),
            try_divide(avg(name) - mean, lit(std)).alias("shift"),
            count_if(F.abs(col(name) - mean) > z_threshold * std).alias(
                "outside_count"
            ),
        )
        for name, mean, std in zip(model.feature_names, model.means, model.stds)
        if name in READING_NUMBERS
    ]
    daily_df = readings.groupBy(utc_day("sent_at").alias("day")).agg(
        array(*feature_stats).alias("features")
    )
    return daily_df.select("day", inline("features"))


def find_low_yield_alerts(
    scored_df: DataFrame, records: DataFrame, threshold_ratio: float = 0.5
) -> DataFrame:
    """Return readings whose predicted yield is below `threshold_ratio` times their crop's mean in `records`."""
    value = col("yield")
    means_df = (
        records.filter((value > 0) & (value < math.inf))
        .groupBy("crop")
        .agg(avg(value).alias("usual_yield"))
    )
    return (
        scored_df.join(broadcast_if_small(means_df), "crop")
        .filter(col("prediction") < threshold_ratio * col("usual_yield"))
        .select("log_offset", "sent_at", "crop", "prediction", "usual_yield")
    )


def aggregate_activity_slots(messages: DataFrame) -> DataFrame:
    """Compute the first and last `sent_at` and the message count per `slot`, a tumbling window of `SESSION_GAP`.

    A gap within a slot cannot end a session, so sessions can be derived exactly from these rows, and a late
    message updates only its own slot. A session window would instead shuffle the whole feed to a single task.
    """
    return messages.groupBy(
        periods_since_epoch("sent_at", SESSION_GAP).alias("slot")
    ).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        count("*").alias("message_count"),
    )


def sessionize(slots_df: DataFrame) -> DataFrame:
    """Merge activity slots into sessions, with the gap until the next session in `silence_ms`.

    Slots are merged within each day first, so the unpartitioned window sees one row per day or session, not per slot.
    """
    sessions_df = _merge_intervals(_merge_intervals(slots_df, utc_day("first_sent_at")))
    gap_micros = micros_between(
        "last_sent_at", lead("first_sent_at").over(Window.orderBy("first_sent_at"))
    )
    return sessions_df.withColumn("silence_ms", micros_to_millis(gap_micros))


def _merge_intervals(intervals_df: DataFrame, *partition_by: Column) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy("first_sent_at")
    is_session_start = (
        micros_between(lag("last_sent_at").over(window), "first_sent_at") > SESSION_GAP
    )
    return (
        intervals_df.withColumn("opens", is_session_start)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*partition_by, "session")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("message_count").alias("message_count"),
        )
        .select("first_sent_at", "last_sent_at", "message_count")
    )
