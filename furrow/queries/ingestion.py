"""Queries that publish, reshape, profile and export CSV deliveries and the crop log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from furrow.functions.names import DISTRICT_COLUMN, STATE_COLUMN, YEAR_COLUMN
from furrow.functions.numbers import WHITESPACE_PATTERN
from furrow.operators import messages, reshape, wide
from furrow.plans import ingestion
from furrow.queries import sql_fragments as sql
from furrow.queries.folder import DataFolder
from furrow.workspace import new_folder


def publish_crop_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV delivery to a message log and return each message with its source file and line number."""
    log_path = new_folder(spark, "crop-log")
    ingestion.publish_delivery(
        spark, delivery=DataFolder(spark, data_dir).crop_csv_lines, log=log_path
    )
    published_df = spark.read.schema(
        "file_id bigint, line_no int, payload binary"
    ).parquet(log_path)
    record = col("record")
    return messages.with_parsed_records(published_df).select(
        "file_id",
        "line_no",
        record[STATE_COLUMN].alias("state"),
        record[DISTRICT_COLUMN].alias("district"),
        record[YEAR_COLUMN].alias("year_text"),
        size(record).alias("key_count"),
        col("payload").cast("string"),
    )


def ingest_crop_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full crop log into a typed long table, including replayed messages."""
    log_path = DataFolder(spark, data_dir).crop_messages
    return ingestion.ingest_log(
        spark, log=log_path, output=new_folder(spark, "records")
    )


INGEST_CROP_MESSAGES_SQL = f"WITH {sql.MESSAGE_FIELDS_CTE}, {sql.LONG_ROWS_CTE} SELECT * EXCLUDE (record_id) FROM long_rows"


def crop_csv_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV delivery directly into a long table, bypassing the message log."""
    csv_path = DataFolder(spark, data_dir).crop_csv_lines
    folder = new_folder(spark, "delivery")
    return ingestion.ingest_delivery(
        spark,
        delivery=csv_path,
        output=f"{folder}/records",
        report=f"{folder}/unusable",
    )


CROP_CSV_TO_LONG_SQL = f"""
WITH {sql.CSV_FIELDS_CTE}, {sql.LONG_ROWS_CTE}
SELECT record_id.file_id AS file_id, * EXCLUDE (record_id) FROM long_rows"""


def crop_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover crops from the log's JSON keys and flag whether each has all three measures."""
    return messages.discover_crops(DataFolder(spark, data_dir).crop_log())


CROP_COLUMN_DISCOVERY_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}, key_counts AS (SELECT name, count(*) AS message_count FROM fields GROUP BY name)
SELECT *, has_production AND has_yield AS usable
FROM (
    SELECT name AS area_key, crop, message_count,
           crop || ' PRODUCTION (1000 tons)' IN (SELECT name FROM key_counts) AS has_production,
           crop || ' YIELD (Kg per ha)' IN (SELECT name FROM key_counts) AS has_yield
    FROM (SELECT *, split_part(name, ' AREA', 1) AS crop FROM key_counts)
    WHERE contains(name, 'AREA') AND contains(name, '1000 ha')
)"""


def message_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and offset range of each JSON key in the schemaless crop log."""
    return messages.profile_message_keys(DataFolder(spark, data_dir).crop_log())


MESSAGE_KEY_CENSUS_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}
SELECT name AS key_name, count(*) AS message_count, count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, (SELECT count(doc) FROM objects) - count(*) AS absent_count,
       min(record_id) AS first_offset, max(record_id) AS last_offset
FROM fields GROUP BY name"""


def crop_log_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schemaless crop log as a wide table and return each row's non-null cells."""
    log_path = DataFolder(spark, data_dir).crop_messages
    return wide.extract_cells_by_offset(
        ingestion.widen_log(spark, log=log_path, output=new_folder(spark, "wide"))
    )


CROP_LOG_TO_WIDE_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}
SELECT log_offset, CAST((SELECT count(DISTINCT name) FROM fields) AS INTEGER) AS column_count,
       coalesce(list(name ORDER BY name) FILTER (cell IS NOT NULL), []) AS column_names,
       coalesce(list(cell ORDER BY name) FILTER (cell IS NOT NULL), []) AS cell_values
FROM objects LEFT JOIN fields ON record_id = log_offset WHERE doc IS NOT NULL GROUP BY log_offset"""


def dedupe_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the crop log by payload and report how many times each payload was sent."""
    log_path = DataFolder(spark, data_dir).crop_messages
    return ingestion.compact_log(
        spark, log=log_path, output=new_folder(spark, "compact-log")
    ).select(
        col("log_offset").alias("first_offset"),
        "last_offset",
        "copies",
        length("payload").alias("payload_bytes"),
        col("sent_at").alias("first_sent_at"),
    )


DEDUPE_REPLAYED_MESSAGES_SQL = f"""
SELECT min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS copies,
       CAST(octet_length(payload) AS INTEGER) AS payload_bytes,
       {sql.to_utc_sql("arg_min(sent_at, log_offset)")} AS first_sent_at
FROM crop_messages WHERE payload IS NOT NULL GROUP BY payload"""


def crop_cell_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the cells rejected during ingestion and count them by crop, field and reason."""
    log_path = DataFolder(spark, data_dir).crop_messages
    rejected_df = ingestion.quarantine_cells(
        spark, log=log_path, quarantine=new_folder(spark, "cells")
    )
    return reshape.count_dropped_cells(rejected_df)


_FAULTS = ", ".join(
    f"""CASE WHEN {field} IS NULL THEN ['{field}', CASE WHEN {field}_text IS NULL THEN 'missing'
              WHEN regexp_full_match({field}_text, '{WHITESPACE_PATTERN}*') THEN 'blank' ELSE 'not_a_number' END] END"""
    for field in ("year", "area", "production", "yield")
)
CROP_CELL_REJECTS_SQL = f"""
WITH {sql.MESSAGE_FIELDS_CTE}, {sql.LONG_ROWS_CTE}
SELECT crop, fault[1] AS field, fault[2] AS reason, count(*) AS row_count, min(record_id) AS first_offset
FROM (
    SELECT *, coalesce(CASE WHEN state IS NULL THEN ['state', 'missing']
                            WHEN district IS NULL THEN ['district', 'missing'] END, {_FAULTS}) AS fault
    FROM candidates
)
WHERE fault IS NOT NULL GROUP BY ALL"""


def export_wide_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long table as wide CSV files and return each exported record's non-empty cells."""
    return wide.extract_filled_cells(_run_export(spark, data_dir))


EXPORT_WIDE_CSV_SQL = f"""
SELECT state, district, year,
       flatten(list([crop || ' AREA (1000 ha)', crop || ' PRODUCTION (1000 tons)', crop || ' YIELD (Kg per ha)']
                    ORDER BY crop)) AS column_names,
       flatten(list([area, production, yield] ORDER BY crop)) AS cell_values
FROM ({sql.deduplicate_sql("crop_records")}) GROUP BY ALL"""


def reimport_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the long table and unpivot the CSV files to show that the round trip is lossless."""
    return wide.export_to_long(_run_export(spark, data_dir))


REIMPORT_WIDE_EXPORT_SQL = sql.deduplicate_sql("crop_records")


def _run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    records_path = DataFolder(spark, data_dir).crop_records
    return ingestion.export_csv(
        spark, records=records_path, output=new_folder(spark, "export")
    )
