"""Streaming upserts of full records from the crop log into the long-format table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from furrow.functions.names import state_key
from furrow.functions.numbers import all_of
from furrow.operators.messages import with_parsed_records
from furrow.operators.ranking import max_row_per_key
from furrow.operators.records import deduplicate_by_key
from furrow.operators.reshape import record_identifiers, to_long
from furrow.schemas import LONG_TABLE_SCHEMA, RECORD_KEY
from furrow.sources.files import Location, validate_output_paths
from furrow.sources.message_log import open_log
from furrow.sources.tables import write_table
from furrow.sources.versioned import TOMBSTONE, VersionedTable
from furrow.streaming.runner import StreamRun
from furrow.workspace import releasing_shuffles


@validate_output_paths("table", "quarantine")
def follow_crop_log(
    spark: SparkSession, *, log: str, table: str, quarantine: str, run: StreamRun
) -> DataFrame:
    """Upsert the crop rows of the highest-offset message for each state, district and year.

    Crops missing from a newer message are deleted, and messages with an incomplete record key are quarantined.
    Conflicts are resolved by offset alone, so the upsert is idempotent and independent of batch order. Each
    micro-batch writes only its own rows.
    """
    target = VersionedTable(spark, table)
    schema = StructType.fromDDL(
        f"{LONG_TABLE_SCHEMA}, log_offset bigint, {TOMBSTONE} boolean"
    )
    target.create_if_absent(schema, RECORD_KEY, ["log_offset"])
    has_record_key = all_of(map(isnotnull, RECORD_KEY))
    messages = with_parsed_records(
        open_log(spark, log).stream(run.batch_limit)
    ).withColumns(record_identifiers())
    messages = messages.withColumns(
        {"state": state_key("state"), "payload": when(~has_record_key, col("payload"))}
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage to Parquet instead of caching. Parsed messages are many times larger than their source files, and a
        # cache would hold them at that size in one partition per core. Parquet is compressed, splittable and
        # supports column pruning.
        with Location(spark, f"{table}/batch").draft() as staging:
            path = (staging / "messages").qualified()
            batch_df.write.parquet(path)
            parsed_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(path)
            rejected_df = parsed_df.filter(~has_record_key).select(
                "log_offset", "sent_at", "payload"
            )
            write_table(rejected_df, f"{quarantine}/batch={batch_id}")
            with releasing_shuffles(batch_df.sparkSession):
                target.merge(
                    _get_latest_rows_with_tombstones(parsed_df.filter(has_record_key))
                )

    run.execute(table=messages.writeStream.foreachBatch(upsert_batch))
    return target.read()


def _get_latest_rows_with_tombstones(messages: DataFrame) -> DataFrame:
    """Return the crop rows of each record's latest message, plus a tombstone that supersedes earlier offsets.

    The tombstone prevents an older message from restoring a record whose latest message has no parsable crop.
    """
    latest_df = max_row_per_key(messages, RECORD_KEY, ["log_offset"])
    crops_df = deduplicate_by_key(to_long(latest_df, "log_offset"))
    updates_df = crops_df.unionByName(
        latest_df.select(*RECORD_KEY, "log_offset"), allowMissingColumns=True
    )
    return updates_df.withColumn(TOMBSTONE, col("crop").isNull())
