"""Sink and readers for the scoring stream's output table.

Predictions are written to the `outcome=scored` partition and quarantined messages to `outcome=rejected`. Sharing
one sink means the log is read and parsed once, and both outputs of a micro-batch are committed atomically. The
readers only see files recorded as committed in the file sink's metadata log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from furrow.schemas import MESSAGES_SCHEMA, READING_COLUMNS, READINGS_SCHEMA
from furrow.sources.tables import stream_table

_SINK_SCHEMA = f"{MESSAGES_SCHEMA}, status string, model_name string, {READINGS_SCHEMA}, prediction double, outcome string"
_PREDICTION_FIELDS = [
    "log_offset",
    "sent_at",
    "model_name",
    *READING_COLUMNS,
    "prediction",
]
_REJECT_FIELDS = ["log_offset", "sent_at", "status", "payload"]


def prediction_sink(messages: DataFrame, path: str) -> DataStreamWriter:
    """Build an exactly-once writer for decoded, scored messages. Rows without a prediction retain their payload."""
    is_rejected = col("prediction").isNull()
    output_df = messages.select(
        *_PREDICTION_FIELDS,
        "status",
        when(is_rejected, col("payload")).alias("payload"),
        when(is_rejected, "rejected").otherwise("scored").alias("outcome"),
    )
    return (
        output_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed predictions, each with its input reading and model name."""
    return _select_predictions(spark.read.schema(_SINK_SCHEMA).parquet(path))


def stream_predictions(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream predictions as their micro-batches are committed."""
    return _select_predictions(stream_table(spark, path, _SINK_SCHEMA, files_per_batch))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined messages with their raw `payload` and the rejection reason in `status`."""
    return (
        spark.read.schema(_SINK_SCHEMA)
        .parquet(path)
        .filter(col("outcome") == "rejected")
        .select(_REJECT_FIELDS)
    )


def _select_predictions(sink_df: DataFrame) -> DataFrame:
    return sink_df.filter(col("outcome") == "scored").select(_PREDICTION_FIELDS)
