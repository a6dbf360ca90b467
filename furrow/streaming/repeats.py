"""Deduplicate streaming messages by payload across micro-batches and restarts."""

import contextlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, unhex

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(messages_df: DataFrame) -> DataFrame:
    """Deduplicate messages by payload, regardless of arrival time.

    Duplicates can arrive arbitrarily late, so the state store retains a SHA-256 digest of every payload seen.
    Spark shuffles all duplicates before comparing them; deduplicating each Arrow batch first limits
    partition skew when a sender repeatedly sends the same payload.
    """
    hashed_df = messages_df.withColumn("digest", unhex(sha2("payload", 256)))
    return (
        hashed_df.mapInArrow(_deduplicate_arrow_batches, hashed_df.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )


@contextlib.contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER_SETTING)


def _deduplicate_arrow_batches(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in blocks:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))
