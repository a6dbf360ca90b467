"""Parse and profile the crop message log: schemaless JSON objects, republished in full by every daily run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    min_by,
    posexplode_outer,
)

from furrow.execution import evaluate_once
from furrow.functions.json_text import (
    STRING_MAP_TYPE,
    deduplicate_keys,
    parse_json_with_sentinel,
    extract_single_value,
    decode_utf8,
)
from furrow.functions.names import extract_crop_name, is_area_column, measure_column
from furrow.workspace import materialize


def with_parsed_records(messages: DataFrame) -> DataFrame:
    """Add `record`: the payload parsed as a string map, or null if it is not a UTF-8 JSON object.

    Using a map avoids a schema inference pass and handles new crops automatically, including in streaming jobs.
    """
    parsed = messages.withColumn(
        "parsed", parse_json_with_sentinel(decode_utf8(col("payload")), STRING_MAP_TYPE)
    )
    return evaluate_once(
        parsed, {"record": deduplicate_keys(extract_single_value(col("parsed")))}
    ).drop("parsed")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first occurrence of each non-null payload, with its number of `copies` and their `last_offset`."""
    return (
        messages.filter(col("payload").isNotNull())
        .groupBy("payload")
        .agg(
            F.min("log_offset").alias("log_offset"),
            min_by("sent_at", "log_offset").alias("sent_at"),
            F.max("log_offset").alias("last_offset"),
            count("*").alias("copies"),
        )
        .select("log_offset", "sent_at", "payload", "last_offset", "copies")
    )


def profile_message_keys(messages: DataFrame) -> DataFrame:
    """Count how often each key is present, null, empty or absent, and report its first and last offsets."""
    records = with_parsed_records(messages).filter(col("record").isNotNull())
    fields = records.select(
        "log_offset", posexplode_outer("record").alias("place", "key_name", "value")
    )
    counts = fields.groupBy("key_name").agg(
        count("*").alias("message_count"),
        count_if(col("value").isNull()).alias("null_count"),
        count_if(col("value") == "").alias("empty_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        # Each record has one row at position 0, or one null row if it is empty, so these sum to the record count.
        count_if(coalesce("place", lit(0)) == 0).alias("objects_opened"),
    )
    counts = materialize(counts, "key-census")
    record_count = counts.agg(F.sum("objects_opened")).first()[0] or 0
    return counts.filter(col("key_name").isNotNull()).select(
        "key_name",
        "message_count",
        "null_count",
        "empty_count",
        (record_count - col("message_count")).alias("absent_count"),
        "first_offset",
        "last_offset",
    )


def discover_crops(messages: DataFrame) -> DataFrame:
    """Return the crop for each area key, and whether its production and yield keys occur anywhere in the log."""
    keys = with_parsed_records(messages).select(
        explode(map_keys("record")).alias("key_name")
    )
    keys = materialize(
        keys.groupBy("key_name").agg(count("*").alias("message_count")), "message-keys"
    )
    key_name = col("key_name")
    crops = keys.filter(is_area_column(key_name)).select(
        key_name.alias("area_key"),
        extract_crop_name(key_name).alias("crop"),
        "message_count",
    )
    for measure in ("production", "yield"):
        joined = crops.join(
            keys.select("key_name"),
            measure_column(col("crop"), measure) == key_name,
            "left",
        )
        crops = joined.withColumn(f"has_{measure}", key_name.isNotNull()).drop(
            "key_name"
        )
    return crops.withColumn("usable", col("has_production") & col("has_yield"))
