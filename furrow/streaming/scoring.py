"""Streaming jobs that score readings, raise low-yield alerts and archive predictions."""

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from furrow.functions.clock import utc_day
from furrow.models.store import Model, load_model
from furrow.operators.readings import decode, is_valid, get_valid_readings
from furrow.schemas import LONG_TABLE_SCHEMA, PREDICTION_COLUMNS
from furrow.sources.files import validate_output_paths
from furrow.sources.message_log import open_log
from furrow.sources.predictions import (
    prediction_sink,
    read_predictions,
    stream_predictions,
)
from furrow.sources.tables import preview, read_table
from furrow.streaming.repeats import deduplicate_stream, state_on_disk
from furrow.streaming.runner import StreamRun
from furrow.streaming.summaries import find_low_yield_alerts


@validate_output_paths("output")
def score_stream(
    spark: SparkSession,
    *,
    log: str,
    model: str,
    output: str,
    run: StreamRun,
    distinct: bool = False,
    strict: bool = False,
    echo: bool = False,
) -> DataFrame:
    """Append a prediction for every reading in the log, exactly once, and quarantine the other messages.

    The model is loaded once; to deploy a new one, restart with the same checkpoint. `distinct` deduplicates
    byte-identical payloads, `strict` fails on the first message that cannot be scored, and `echo` also prints
    the first predictions of each micro-batch to the console. Returns all predictions written so far.
    """
    scorer = load_model(spark, model)
    messages = open_log(spark, log).stream(run.batch_limit)
    scored_df = _score_messages(
        deduplicate_stream(messages) if distinct else messages, scorer
    )
    if strict:
        error_expr = raise_error(
            format_string("The message at offset %d is %s.", "log_offset", "status")
        )
        scored_df = scored_df.withColumn(
            "prediction", coalesce("prediction", error_expr)
        )
    writers = {"predictions": prediction_sink(scored_df, output)}
    if echo:
        # Spark's console sink would collect the whole micro-batch just to print its first rows.
        preview_df = (
            _score_messages(messages, scorer)
            .filter(is_valid())
            .select(PREDICTION_COLUMNS)
        )
        writers["console"] = preview_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: preview(batch_df)
        )
    with state_on_disk(spark) if distinct else contextlib.nullcontext():
        run.execute(**writers)
    return read_predictions(spark, output)


@validate_output_paths("output")
def raise_alerts(
    spark: SparkSession,
    *,
    log: str,
    model: str,
    records: str,
    output: str,
    run: StreamRun,
) -> DataFrame:
    """Append an alert, exactly once, for every reading whose predicted yield is below half of its crop's mean.

    The means are computed from the long-format table at startup and are not refreshed per micro-batch.
    """
    readings = get_valid_readings(open_log(spark, log).stream(run.batch_limit))
    alerts = find_low_yield_alerts(
        load_model(spark, model).score(readings),
        read_table(spark, records, LONG_TABLE_SCHEMA),
    )
    run.execute(alerts=alerts.writeStream.format("parquet").option("path", output))
    return spark.read.schema(alerts.schema).parquet(output)


@validate_output_paths("table")
def archive_predictions(
    spark: SparkSession, *, predictions: str, table: str, run: StreamRun
) -> DataFrame:
    """Append newly committed predictions, exactly once, to an archive table partitioned by UTC day.

    Archived rows are never rewritten. Each run compacts the small files added since the previous run.
    """
    archive_df = stream_predictions(spark, predictions, run.batch_limit).select(
        utc_day("sent_at").alias("day"), "*"
    )
    run.execute(
        table=archive_df.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", table)
    )
    return (
        spark.read.schema(archive_df.schema).parquet(table).select(*archive_df.columns)
    )


def _score_messages(messages: DataFrame, scorer: Model) -> DataFrame:
    prediction = col("prediction")
    return scorer.score(decode(messages)).withColumns(
        {
            "model_name": lit(scorer.model_name),
            "status": when(is_valid() & prediction.isNull(), "refused").otherwise(
                col("status")
            ),
            "prediction": when(is_valid(), prediction),
        }
    )
