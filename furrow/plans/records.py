"""Jobs that maintain the long table: deduplication, upserts and revision history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from furrow.operators import records as keyed
from furrow.operators.messages import with_parsed_records
from furrow.operators.reshape import to_long
from furrow.schemas import CROP_KEY, LONG_COLUMNS, LONG_TABLE_SCHEMA
from furrow.sources.files import validate_output_paths
from furrow.sources.message_log import open_log
from furrow.sources.tables import read_table, write_table
from furrow.sources.versioned import VersionedTable
from furrow.workspace import materialize


@validate_output_paths("output", "disputed")
def resolve_records(
    spark: SparkSession, *, records: str, output: str, disputed: str
) -> DataFrame:
    """Write the long table deduplicated by key, and write all versions of conflicting keys to `disputed`."""
    records_df = read_table(spark, records, LONG_TABLE_SCHEMA)
    versions_df = materialize(keyed.count_versions(records_df), "versions")
    resolved_df = write_table(keyed.resolve(versions_df), output)
    write_table(keyed.disputed_versions(versions_df), disputed)
    return resolved_df


@validate_output_paths("table")
def load_keyed_table(spark: SparkSession, *, records: str, table: str) -> None:
    """Load the long table into a versioned table with one row per key, for use as a merge target."""
    deduplicated_df = keyed.deduplicate_by_key(
        read_table(spark, records, LONG_TABLE_SCHEMA)
    )
    initial_df = deduplicated_df.withColumns(
        {"action": lit("kept"), "merged_into": lit(0)}
    )
    VersionedTable(spark, table).replace(initial_df, CROP_KEY)


@validate_output_paths("table")
def merge_log(spark: SparkSession, *, log: str, table: str) -> DataFrame:
    """Upsert the latest measures from the message log into a keyed table, writing only keys present in the log.

    Returns the merged table with the `action` that this merge took on each row.
    """
    target = VersionedTable(spark, table)
    version = target.version()
    updates_df = materialize(
        keyed.get_latest_updates(_read_published_rows(spark, log)), "updates"
    )
    target.merge(
        keyed.with_upsert_actions(updates_df, target.read()).withColumn(
            "merged_into", lit(version)
        )
    )
    action = when(col("merged_into") == version, col("action")).otherwise("kept")
    return target.read().select(*LONG_COLUMNS, action.alias("action"))


@validate_output_paths("output")
def write_history(spark: SparkSession, *, log: str, output: str) -> DataFrame:
    """Write every published version of each crop record with the offset range in which it was current."""
    return write_table(
        keyed.build_revision_history(_read_published_rows(spark, log)), output
    )


def _read_published_rows(spark: SparkSession, log: str) -> DataFrame:
    return to_long(with_parsed_records(open_log(spark, log).read()), "log_offset")
