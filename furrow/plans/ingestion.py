"""Jobs that ingest CSV deliveries and message logs into typed tables, and export back to CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from furrow.operators import deliveries, messages, readings, reshape, wide
from furrow.schemas import LONG_TABLE_SCHEMA
from furrow.sources.csv_files import (
    read_delivery,
    read_export,
    read_wide_csv,
    write_export,
)
from furrow.sources.files import validate_output_paths
from furrow.sources.message_log import open_log
from furrow.sources.tables import preview, read_table, write_table

_log = logging.getLogger(__name__)


def publish_delivery(
    spark: SparkSession, *, delivery: str, log: str, multiline: bool = False
) -> None:
    """Append every record of a CSV delivery to the message log as one JSON object.

    By default a record is one line, each file has its own header, and large files are read in parallel. With
    `multiline`, quoted fields may contain line breaks, but the files must share a header and are not splittable.
    """
    if multiline:
        payloads_df = wide.wide_to_payloads(read_wide_csv(spark, delivery))
        messages_df = payloads_df.withColumn("position", monotonically_increasing_id())
    else:
        messages_df = deliveries.to_messages(read_delivery(spark, delivery))
    open_log(spark, log).append(messages_df)


@validate_output_paths("output")
def ingest_log(
    spark: SparkSession, *, log: str, output: str, drop_replays: bool = False
) -> DataFrame:
    """Rebuild the long table from the whole message log, and preview it.

    With `drop_replays`, byte-identical messages are deduplicated, so republishing a delivery is idempotent.
    """
    messages_df = open_log(spark, log).read()
    records_df = messages.with_parsed_records(
        messages.deduplicate_messages(messages_df) if drop_replays else messages_df
    )
    long_df = write_table(reshape.to_long(records_df), output)
    preview(long_df)
    return long_df


@validate_output_paths("output")
def widen_log(spark: SparkSession, *, log: str, output: str) -> DataFrame:
    """Rebuild a wide table from the whole message log, with a string column per distinct JSON key."""
    write_table(
        wide.messages_to_wide(open_log(spark, log).read(), "log_offset"), output
    )
    return spark.read.parquet(output)


@validate_output_paths("output", "report")
def ingest_delivery(
    spark: SparkSession, *, delivery: str, output: str, report: str
) -> DataFrame:
    """Rebuild the long table directly from CSV files, and report invalid files that cannot produce any rows."""
    lines_df = read_delivery(spark, delivery)
    if invalid_file_count := write_table(
        deliveries.find_invalid_files(lines_df), report
    ).count():
        _log.warning(
            "%d delivered files give no crop rows; they are listed in %s",
            invalid_file_count,
            report,
        )
    return write_table(
        reshape.to_long(deliveries.parse_csv_records(lines_df), "file_id"), output
    )


@validate_output_paths("output")
def compact_log(spark: SparkSession, *, log: str, output: str) -> DataFrame:
    """Write a deduplicated message log with the first occurrence of each payload and its occurrence count."""
    return write_table(
        messages.deduplicate_messages(open_log(spark, log).read()), output
    )


@validate_output_paths("quarantine")
def quarantine_cells(spark: SparkSession, *, log: str, quarantine: str) -> DataFrame:
    """Quarantine the crop rows and payloads that ingestion drops, with their raw content and rejection reason."""
    return write_table(
        reshape.find_dropped_cells(
            messages.with_parsed_records(open_log(spark, log).read())
        ),
        quarantine,
    )


@validate_output_paths("output", "quarantine")
def decode_log(
    spark: SparkSession, *, log: str, output: str, quarantine: str
) -> DataFrame:
    """Write the reading log as typed fields with a status, and quarantine invalid messages with their raw payload."""
    decoded_df = readings.decode(open_log(spark, log).read())
    output_df = write_table(
        decoded_df.withColumn("payload", when(~readings.is_valid(), col("payload"))),
        output,
    )
    write_table(
        output_df.filter(~readings.is_valid()).select(
            "log_offset", "sent_at", "status", "payload"
        ),
        quarantine,
    )
    return output_df


@validate_output_paths("output")
def export_csv(spark: SparkSession, *, records: str, output: str) -> DataFrame:
    """Export the long table in the publishers' wide CSV format, then read the export back and return it."""
    write_export(
        *wide.long_to_csv_lines(read_table(spark, records, LONG_TABLE_SCHEMA)), output
    )
    return read_export(spark, output)
