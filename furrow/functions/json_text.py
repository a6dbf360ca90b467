"""Strict parsing of JSON objects from message payloads."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    to_json,
    transform,
    transform_values,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# Schema for objects whose keys are not known in advance. Spark keeps all entries for a duplicate key.
STRING_MAP_TYPE = "map<string,string>"

# The sentinel marker is randomly generated per run, so payloads cannot spoof it.
_MARKER_KEY = "crop"
_MARKER = secrets.token_hex(8)
# From the end of the previous match, capture the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d+\-NI]++)*+)([\d+\-NI][\w.+\-]*+)'
)
# Match the end of a key and the start of a numeric or nested value. False positives in strings only cost time.
_NUMBER_OR_NESTED_PATTERN = r'"\s*+:\s*+[^"ntf]'
_NESTED_PATTERN = r'"\s*+:\s*+[\[{]'


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def parse_json_with_sentinel(text: Column, data_type: str) -> Column:
    """Parse text wrapped in a JSON array with a trailing sentinel, for `extract_single_value` to unwrap.

    `from_json` ignores anything after the first value. Inside an array, trailing text causes a syntax error, adds
    an element or closes the array early, so the sentinel is no longer the second element. `data_type` must be a
    map of strings, or a struct with a string `crop` field.
    """
    json_array = concat(lit("["), text, lit(f',{{"{_MARKER_KEY}":"{_MARKER}"}}]'))
    return from_json(json_array, f"array<{data_type}>", {"allowSingleQuotes": "false"})


def is_single_value(values: Column) -> Column:
    """Return whether the text passed to `parse_json_with_sentinel` was exactly one JSON value."""
    return get(values, 1)[_MARKER_KEY] == _MARKER


def extract_single_value(values: Column) -> Column:
    """Return the value parsed by `parse_json_with_sentinel` if there was exactly one, otherwise null."""
    return when(is_single_value(values), values[0])


def last_index_by_name(names: Column) -> Column:
    """Map each distinct name in an array to the 0-based index of its last occurrence."""
    distinct_names = array_distinct(names)
    indices = transform(
        distinct_names, lambda name: size(names) - array_position(reverse(names), name)
    )
    return map_from_arrays(distinct_names, indices.cast("array<int>"))


def lookup_values_by_index(index_map: Column, values: Column) -> Column:
    """Replace each index in a map with the array element at that index, or null if it is out of bounds."""
    return transform_values(index_map, lambda _, index: get(values, index))


def deduplicate_keys(fields: Column) -> Column:
    """Deduplicate the keys of a parsed object, keeping the last value for each key."""
    keys = map_keys(fields)
    has_duplicates = size(array_distinct(keys)) < size(fields)
    return when(
        has_duplicates,
        lookup_values_by_index(last_index_by_name(keys), map_values(fields)),
    ).otherwise(fields)


def parse_raw_fields(text: Column) -> Column:
    """Parse text known to be a single JSON object into a map, preserving numeric literals verbatim.

    `from_json` converts decimals to doubles, which changes their formatting and can lose precision. Numbers are
    therefore quoted and wrapped in markers, which are stripped after parsing, including inside nested values.
    """
    marked_text = regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_MARKER}<$2>{_MARKER}"'
    )

    def strip_markers(fields: Column) -> Column:
        pattern = f'"?{_MARKER}<|>{_MARKER}"?'
        return transform_values(
            deduplicate_keys(fields),
            lambda _, value: regexp_replace(value, pattern, ""),
        )

    # Bind the parsed map to a lambda argument so the text is parsed once, not once per reference.
    return transform(array(from_json(marked_text, STRING_MAP_TYPE)), strip_markers)[0]


def extract_raw_values(text: Column, keys: Sequence[str]) -> Column:
    """Return the `parse_raw_fields` values for `keys` as a struct with fields named "0", "1" and so on.

    The parser fills a struct in one pass, whereas each map lookup is a linear scan. Strings, booleans and nulls
    are parsed verbatim, so the text is only rewritten first if it may contain other types.
    """
    # An unpaired surrogate in a key is decoded as "?", and only matches its field after being rewritten that way.
    has_surrogate = text.contains(r"\ud") | text.contains(r"\uD")
    normalized_json = (
        when(~has_surrogate & ~text.rlike(_NUMBER_OR_NESTED_PATTERN), text)
        .when(
            ~has_surrogate & ~text.rlike(_NESTED_PATTERN),
            regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'),
        )
        .otherwise(to_json(parse_raw_fields(text)))
    )
    # Override the corrupt record column, or Spark would reserve a payload field named `_corrupt_record`.
    values = from_json(
        normalized_json,
        _build_string_schema(keys),
        {"columnNameOfCorruptRecord": _MARKER},
    )
    return values.cast(_build_string_schema(map(str, range(len(keys)))))


def _build_string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
