"""Jobs for batch scoring with a saved model, recovering rejected readings and compacting streaming predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from furrow.functions.clock import utc_day
from furrow.models.store import load_linear_model, load_model
from furrow.operators.readings import LOST, decode, is_valid, repair_readings
from furrow.schemas import (
    LONG_COLUMNS,
    LONG_TABLE_SCHEMA,
    READING_COLUMNS,
    TRAINING_TABLE_SCHEMA,
)
from furrow.sources.files import validate_output_paths
from furrow.sources.message_log import open_log
from furrow.sources.predictions import read_predictions
from furrow.sources.tables import read_table, write_table
from furrow.workspace import materialize


@validate_output_paths("output")
def score_features(
    spark: SparkSession, *, features: str, model: str, output: str
) -> DataFrame:
    """Score every row of a training table with the saved model and write the result."""
    return write_table(
        load_model(spark, model).score(
            read_table(spark, features, TRAINING_TABLE_SCHEMA)
        ),
        output,
    )


@validate_output_paths("output", "quarantine")
def score_records(
    spark: SparkSession, *, records: str, model: str, output: str, quarantine: str
) -> DataFrame:
    """Score the long table with a base model, and quarantine the rows that the model rejects.

    Returns the union of scored and rejected rows, each with its `status`.
    """
    linear_model = load_linear_model(spark, model)
    scored_df = linear_model.score(read_table(spark, records, LONG_TABLE_SCHEMA))
    result_df = scored_df.select(
        *LONG_COLUMNS,
        coalesce(linear_model.refusal(), lit("scored")).alias("status"),
        "prediction",
    )
    is_scored = col("status") == "scored"
    return write_table(result_df.filter(is_scored), output).unionByName(
        write_table(result_df.filter(~is_scored), quarantine)
    )


@validate_output_paths("output", "quarantine")
def recover_readings(
    spark: SparkSession, *, log: str, model: str, output: str, quarantine: str
) -> DataFrame:
    """Repair and score rejected messages where possible, and quarantine the rest with their raw payload.

    `log` is the reading log, or a table of messages quarantined from it. Both outputs are overwritten, so reruns
    create no duplicates. Returns the union of recovered and unrecoverable messages, each with its `status`.
    """
    linear_model = load_linear_model(spark, model)
    rejected_df = decode(open_log(spark, log).read()).filter(~is_valid())
    replayed_df = materialize(
        repair_readings(
            rejected_df, dict(zip(linear_model.feature_names, linear_model.means))
        ),
        "replayed-readings",
    )
    is_unrecoverable = col("status") == LOST
    columns = ["log_offset", "status", "imputed_field", *READING_COLUMNS, "prediction"]
    recovered_df = write_table(
        linear_model.score(replayed_df.filter(~is_unrecoverable)).select(columns),
        output,
    )
    unrecoverable_df = write_table(
        replayed_df.filter(is_unrecoverable).select(
            "log_offset", "sent_at", "status", "payload"
        ),
        quarantine,
    )
    return recovered_df.unionByName(
        unrecoverable_df.select("log_offset", "status"), allowMissingColumns=True
    )


@validate_output_paths("output")
def compact_predictions(
    spark: SparkSession, *, predictions: str, output: str
) -> DataFrame:
    """Compact the scoring stream's committed predictions into a few large files, partitioned by UTC day of `sent_at`.

    Safe while the stream is running: its files are listed once and never modified, and the row counts must match.
    """
    committed_df = read_predictions(spark, predictions)
    compacted_df = write_table(
        committed_df.withColumn("day", utc_day("sent_at")), output, ["day"]
    )
    input_count = committed_df.count()
    output_count = compacted_df.count()
    if input_count != output_count:
        raise RuntimeError(
            f"Compaction of {predictions} read {input_count} rows but stored {output_count}."
        )
    return compacted_df
