"""Command-line interface: `python -m furrow JOB --option ...`, or `python -m furrow query NAME --data FOLDER`."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from furrow.commands import CommandLine
from furrow.plans import enrichment, ingestion, records, refresh, scoring, training
from furrow.queries import named_queries
from furrow.queries.folder import DataFolder
from furrow.sources.files import ensure_no_overlap
from furrow.sources.tables import preview, write_table
from furrow.streaming import crop_table, learning, monitoring
from furrow.streaming import scoring as live

JOBS: list[Callable[..., Any]] = [
    ingestion.publish_delivery,
    ingestion.ingest_log,
    ingestion.widen_log,
    ingestion.ingest_delivery,
    ingestion.compact_log,
    ingestion.quarantine_cells,
    ingestion.decode_log,
    ingestion.export_csv,
    enrichment.match_states,
    enrichment.enrich_records,
    enrichment.backfill_years,
    records.resolve_records,
    records.load_keyed_table,
    records.merge_log,
    records.write_history,
    training.train_base,
    training.train_enriched,
    training.train_mllib,
    training.train_preharvest,
    training.train_nonlinear,
    training.train_robust,
    training.train_per_crop,
    training.copy_model,
    training.challenge_model,
    scoring.score_features,
    scoring.score_records,
    scoring.recover_readings,
    scoring.compact_predictions,
    refresh.refresh,
    refresh.deliver_and_serve,
    live.score_stream,
    live.raise_alerts,
    live.archive_predictions,
    monitoring.watch_predictions,
    monitoring.watch_health,
    monitoring.watch_drift,
    monitoring.watch_sessions,
    crop_table.follow_crop_log,
    learning.update_model,
]

# Option help text shared by all jobs. Boolean flags are documented in each job's docstring.
_OPTION_HELP = {
    "aliases": "a Parquet table of state and suggestion, such as match-states writes",
    "batch_limit": "the most files, or Kafka messages, in one batch",
    "candidate": "where to save the retrained model",
    "checkpoint": "where the stream keeps its progress; reuse it to resume",
    "data": "the folder that holds the tables",
    "delivery": "wide CSV files, or a Parquet table of their lines",
    "disputed": "where to set aside the versions of keys that disagree",
    "features": "the training table",
    "log": "the message log: a folder, or kafka://servers/topic",
    "model": "the location of the model",
    "output": "where to store the result",
    "predictions": "the output of score-stream",
    "quarantine": "where to set aside what cannot be used",
    "rainfall": "the rainfall sheet, as CSV or Parquet",
    "readings": "the log of live readings: a folder, or kafka://servers/topic",
    "records": "the long table",
    "report": "where to list the files or states that give no rows",
    "run_seconds": "how long to keep running, or inf; without it the job stops when its source is drained",
    "serving": "the model in service",
    "source": "the model to copy",
    "table": "the versioned table that the job keeps",
    "threshold": "the error, in kg per ha, beyond which the loss grows linearly",
    "trigger_seconds": "the time between batches of a timed run",
}


def run_query(
    spark: SparkSession, name: str, *, data: str, output: str | None = None
) -> None:
    """Run a named query on a directory of tables, and preview its result or write it to `output`."""
    if output:
        ensure_no_overlap(spark, output, *DataFolder(spark, data).locations())
    result_df = named_queries()[name](spark, data)
    preview(write_table(result_df, output) if output else result_df)


def main(argv: Sequence[str] | None = None) -> None:
    cli = CommandLine(
        "furrow", "Crop-yield analytics on Apache Spark.", JOBS, _OPTION_HELP
    )
    cli.add("query", run_query).add_argument("name", choices=sorted(named_queries()))
    cli.run(argv)
