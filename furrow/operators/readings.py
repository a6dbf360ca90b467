"""Decode, validate and repair live field readings: JSON messages with a year, a crop and six measures."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    octet_length,
    replace,
    schema_of_variant,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    try_variant_get,
    when,
)

from furrow.execution import evaluate_once
from furrow.functions.json_text import (
    STRING_MAP_TYPE,
    is_single_value,
    parse_json_with_sentinel,
    extract_single_value,
    decode_utf8,
)
from furrow.functions.numbers import all_of, is_finite, to_number
from furrow.schemas import READING_COLUMNS, READING_MEASURES, READING_NUMBERS

VALID = "valid"
LOST = "lost"

_TYPED_SCHEMA = (
    "struct<year:int,crop:string,"
    + ",".join(f"{name}:double" for name in READING_MEASURES)
    + ">"
)
_VARIANT_SCHEMA = (
    "struct<year:variant,crop:string,"
    + ",".join(f"{name}:variant" for name in READING_MEASURES)
    + ">"
)


def decode(messages: DataFrame) -> DataFrame:
    """Add a `status` and the reading's eight fields to every message in a batch or streaming DataFrame.

    The year must be an unquoted 32-bit integer and each measure an unquoted finite number; anything else becomes
    null. The status is 'valid' if none of them is null, regardless of the crop, 'incomplete' for other JSON
    objects, 'empty' if there is no payload and 'malformed' otherwise.
    """
    fields = {name: col(f"reading.{name}") for name in READING_COLUMNS}
    fields |= {
        name: when(is_finite(fields[name]), fields[name]) for name in READING_MEASURES
    }
    status = (
        when(all_of(isnotnull(fields[name]) for name in READING_NUMBERS), VALID)
        .when(isnotnull("reading"), "incomplete")
        .when(length("payload") > 0, "malformed")
        .otherwise("empty")
    )
    return evaluate_once(
        _with_parsed_reading(messages), {"status": status, **fields}
    ).drop("reading")


def is_valid() -> Column:
    """Return a predicate matching decoded messages that can be scored."""
    return col("status") == VALID


def get_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that can be scored."""
    return decode(messages).filter(is_valid()).drop("status", "payload")


def repair_readings(rejected: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Reparse invalid decoded messages with more lenient rules and assign a new `status`.

    Numbers may be quoted, years may be fractional, and missing keys fall back to a case-insensitive match. A
    message is 'repaired' if that completes it, and 'imputed' if exactly one measure, its `imputed_field`, has to be
    filled from `means`. Any other message is 'lost', and all its fields are null.
    """
    fields = extract_single_value(
        parse_json_with_sentinel(decode_utf8(col("payload")), STRING_MAP_TYPE)
    )
    parsed = evaluate_once(
        rejected.drop(*READING_NUMBERS), {"entries": map_entries(fields)}
    )

    def extract_number(name: str) -> Column:
        def matches_ignore_case(entry: Column) -> Column:
            return (
                translate(entry["key"], string.ascii_uppercase, string.ascii_lowercase)
                == name
            )

        matches_exact_last = concat(
            F.filter("entries", matches_ignore_case),
            F.filter("entries", lambda entry: entry["key"] == name),
        )
        return try_element_at(
            transform(matches_exact_last, lambda entry: to_number(entry["value"])),
            lit(-1),
        )

    extracted = evaluate_once(
        parsed, {name: extract_number(name) for name in READING_NUMBERS}
    ).drop("entries")
    finite_measures = {
        name: when(is_finite(name), col(name)) for name in READING_MEASURES
    }
    typed = extracted.withColumns(
        {"year": col("year").try_cast("int"), **finite_measures}
    )
    missing_fields = array_compact(
        array(*(when(isnull(name), name) for name in READING_NUMBERS))
    )
    imputable_fields = [name for name in READING_MEASURES if name in means]
    can_impute = (size(missing_fields) == 1) & get(missing_fields, 0).isin(
        imputable_fields
    )
    status = (
        when(size(missing_fields) == 0, "repaired")
        .when(can_impute, "imputed")
        .otherwise(LOST)
    )
    with_status = evaluate_once(
        typed.drop("status"),
        {"status": status, "imputed_field": when(can_impute, get(missing_fields, 0))},
    )
    imputed = with_status.withColumns(
        {name: coalesce(name, lit(means[name])) for name in imputable_fields}
    )
    return imputed.withColumns(
        {name: when(col("status") != LOST, col(name)) for name in READING_COLUMNS}
    )


def _with_parsed_reading(messages: DataFrame) -> DataFrame:
    """Add `reading`, a struct of the correctly typed fields, or null if the payload is not a JSON object.

    Nearly all messages contain exactly the eight fields and need only one typed parse. The rest fall back to a
    slower variant parse that checks each value's type and keeps the last value for duplicate keys.
    """
    text = decode_utf8(col("payload"))
    typed = col("typed")
    # Every key needs a colon, so eight parsed fields and exactly eight colons rule out duplicate keys.
    colon_count = octet_length("payload") - octet_length(replace(text, lit(":")))
    use_fast_path = all_of(isnotnull(f"typed.{name}") for name in READING_COLUMNS) & (
        colon_count == len(READING_COLUMNS)
    )
    # Parsing as a struct tolerates malformed syntax inside a field's value, while parsing as a map does not.
    is_json = is_single_value(parse_json_with_sentinel(text, STRING_MAP_TYPE))
    reading = when(col("is_plain"), typed).otherwise(
        _cast_variant_fields(col("untyped"))
    )
    return (
        messages.withColumn("typed", parse_json_with_sentinel(text, _TYPED_SCHEMA))
        .withColumn("typed", extract_single_value(typed))
        .withColumn("is_plain", use_fast_path)
        .withColumn(
            "untyped",
            when(
                ~col("is_plain") & is_json,
                get(parse_json_with_sentinel(text, _VARIANT_SCHEMA), 0),
            ),
        )
        .select(*messages.columns, reading.alias("reading"))
    )


def _cast_variant_fields(fields: Column) -> Column:
    """Cast variant fields to a typed reading, keeping numeric fields only if they were written as JSON numbers."""

    def cast_number(name: str, json_types: str, data_type: str) -> Column:
        value = fields[name]
        is_number = schema_of_variant(value).rlike(f"^({json_types})")
        return when(is_number, try_variant_get(value, "$", data_type)).alias(name)

    measures = [
        cast_number(name, "BIGINT|DECIMAL|DOUBLE", "double")
        for name in READING_MEASURES
    ]
    reading = struct(
        cast_number("year", "BIGINT", "int"), fields["crop"].alias("crop"), *measures
    )
    return when(fields.isNotNull(), reading)
