"""Streaming jobs that maintain monitoring tables for the reading feed.

Messages can be arbitrarily late, so no watermark is used. State holds one row per period and group, so it grows
with time rather than with message volume. Each micro-batch writes only the rows it changes.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.models.store import load_linear_model, load_model
from furrow.operators.readings import decode, get_valid_readings
from furrow.sources.message_log import open_log
from furrow.sources.versioned import VersionedTable
from furrow.streaming import summaries
from furrow.streaming.runner import StreamRun
from furrow.streaming.upserts import upsert_stream


def watch_predictions(
    spark: SparkSession, *, log: str, model: str, table: str, run: StreamRun
) -> DataFrame:
    """Maintain hourly summaries of predicted yield per crop."""
    scored_df = load_model(spark, model).score(
        get_valid_readings(open_log(spark, log).stream(run.batch_limit))
    )
    hourly_df = summaries.summarise_hourly_predictions(scored_df)
    return upsert_stream(hourly_df, ["hour_start", "crop"], table, run)


def watch_health(
    spark: SparkSession, *, log: str, model: str, table: str, run: StreamRun
) -> DataFrame:
    """Maintain hourly counts of valid readings, rejected messages and readings for crops unseen in training."""
    decoded_df = decode(open_log(spark, log).stream(run.batch_limit))
    counts_df = summaries.summarise_hourly_health(
        decoded_df, load_linear_model(spark, model)
    )
    return upsert_stream(counts_df, ["hour_start"], table, run)


def watch_drift(
    spark: SparkSession, *, log: str, model: str, table: str, run: StreamRun
) -> DataFrame:
    """Maintain daily feature drift metrics relative to the model's training data."""
    readings = get_valid_readings(open_log(spark, log).stream(run.batch_limit))
    drift_df = summaries.compute_daily_drift(readings, load_linear_model(spark, model))
    return upsert_stream(drift_df, ["day", "feature"], table, run)


def watch_sessions(
    spark: SparkSession, *, log: str, table: str, run: StreamRun
) -> DataFrame:
    """Maintain a table of the feed's sessions and the outages between them, rebuilt after every micro-batch."""
    slots_df = summaries.aggregate_activity_slots(
        open_log(spark, log).stream(run.batch_limit)
    )
    sessions_table = VersionedTable(spark, table)
    keys = ["first_sent_at"]
    sessions_table.create_if_absent(summaries.sessionize(slots_df).schema, keys)

    def rebuild_sessions(all_slots_df: DataFrame) -> None:
        sessions_table.replace(summaries.sessionize(all_slots_df), keys)

    upsert_stream(slots_df, ["slot"], f"{table}/_slots", run, rebuild_sessions)
    return sessions_table.read()
