"""Message logs backed by a Kafka topic or by a folder of Parquet files.

Both expose the columns `log_offset`, `sent_at` and `payload`, so jobs are independent of the transport.
"""

import time
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    struct,
)

from furrow.execution import needs_repartition, repartition_across_cores
from furrow.schemas import MESSAGES_SCHEMA
from furrow.sources.files import Location
from furrow.sources.tables import read_table, stream_table

MAX_TOPIC_PARTITIONS = 1 << 16
MESSAGES_PER_BATCH = 5_000_000
OFFSET_HEADER = "log_offset"

# Each append's base offset is (milliseconds since 2020) * 2**22, which reserves more offsets per millisecond
# than messages can be sent in that time.
_EPOCH_MILLISECONDS = 1_577_836_800_000
_OFFSET_BITS_PER_MILLISECOND = 22


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed message log. Offsets are unique and increase with every append, but may have gaps."""

    spark: SparkSession
    path: str

    def stored(self) -> DataFrame:
        """Read the messages without repartitioning, for operations that do not parse the payload."""
        return read_table(self.spark, self.path, MESSAGES_SCHEMA)

    def read(self) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""
        messages = self.stored()
        return (
            repartition_across_cores(messages, "log_offset")
            if needs_repartition(messages)
            else messages
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the messages, reading at most `batch_limit` files per micro-batch."""
        messages = stream_table(self.spark, self.path, MESSAGES_SCHEMA, batch_limit)
        return (
            repartition_across_cores(messages, "log_offset")
            if needs_repartition(self.stored(), batch_limit)
            else messages
        )

    def append(self, messages: DataFrame) -> None:
        """Append each `payload` in order of its unique, non-negative `position`. Other columns are preserved."""
        offset = col("position") + self._next_offset()
        log_df = messages.withColumns(
            {"log_offset": offset, "sent_at": current_timestamp()}
        )
        log_df.drop("position").write.mode("append").parquet(self.path)

    def _next_offset(self) -> int:
        if not Location(self.spark, self.path).exists():
            return 0
        return self.stored().agg(coalesce(F.max("log_offset") + 1, lit(0))).first()[0]


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log. Requires Spark's Kafka connector on the classpath and passes `options` to it."""

    spark: SparkSession
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all retained messages from the earliest to the latest offset."""
        options = {"startingOffsets": "earliest", **self._reader_options()}
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream at most `batch_limit` messages per micro-batch. A new query starts at the latest offset."""
        rate_limit = {"maxOffsetsPerTrigger": str(batch_limit or MESSAGES_PER_BATCH)}
        return from_kafka_records(
            self.spark.readStream.load(
                format="kafka", **rate_limit | self._reader_options()
            )
        )

    def append(self, messages: DataFrame) -> None:
        """Publish each `payload` as a keyless message, with an offset header derived from its `position`."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_records(messages).write.save(format="kafka", **options)

    def _reader_options(self) -> dict[str, str]:
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
        }
        return defaults | self.options


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka does not order records across partitions, so each one carries a monotonically increasing offset header.
    """
    base_offset = (
        time.time_ns() // 1_000_000 - _EPOCH_MILLISECONDS
    ) << _OFFSET_BITS_PER_MILLISECOND
    offset = (col("position") + base_offset).cast("string").cast("binary")
    header = struct(lit(OFFSET_HEADER).alias("key"), offset.alias("value"))
    return messages.select(
        col("payload").alias("value"), array(header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, taking `log_offset` from the producer's offset header.

    Records without a valid header get an offset that is unique in the topic and preserves per-partition order.
    """
    header_offset = get(
        F.filter("headers", lambda header: header["key"] == OFFSET_HEADER), 0
    )["value"]
    fallback_offset = col("offset") * MAX_TOPIC_PARTITIONS + col("partition")
    return records.select(
        coalesce(
            header_offset.cast("string").try_cast("bigint"), fallback_offset
        ).alias("log_offset"),
        col("timestamp").alias("sent_at"),
        col("value").alias("payload"),
    )


def open_log(spark: SparkSession, location: str) -> FolderLog | KafkaLog:
    """Open the log at a folder path or at `kafka://host:port[,host:port]/topic[?option=value&...]`."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderLog(spark, location)
    topic = url.path.strip("/")
    if not url.netloc or not topic:
        raise ValueError(f"A Kafka location needs servers and a topic: {location}")
    return KafkaLog(spark, url.netloc, topic, dict(parse_qsl(url.query)))
