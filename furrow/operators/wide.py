"""Conversions to and from the wide format (three columns per crop) used by publishers and spreadsheets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    repeat,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from furrow.execution import evaluate_once
from furrow.functions.csv_text import quote_cell
from furrow.functions.json_text import decode_utf8, extract_raw_values
from furrow.functions.names import (
    AREA_UNIT,
    AREA_WORD,
    IDENTIFIER_COLUMNS,
    MEASURE_SUFFIXES,
)
from furrow.functions.numbers import to_measure, to_year
from furrow.operators.messages import with_parsed_records
from furrow.operators.records import deduplicate_by_key
from furrow.operators.reshape import to_long
from furrow.schemas import LONG_COLUMNS, MEASURES, RECORD_KEY
from furrow.small_tables import collect_header_names, create_local_df

# Column metadata entry that stores the original JSON key the column was extracted from.
MESSAGE_KEY = "message_key"


class CropColumns(NamedTuple):
    """A crop and the names of its area, production and yield columns."""

    crop: str
    measures: tuple[str, str, str]


def find_crop_columns(header: list[str]) -> list[CropColumns]:
    """Return one entry for each area column whose crop also has production and yield columns."""
    names = dict.fromkeys(header)
    crop_by_area_col = {
        name: name.partition(f" {AREA_WORD}")[0]
        for name in names
        if AREA_WORD in name and AREA_UNIT in name
    }
    candidates = [
        CropColumns(
            crop,
            (
                area_col,
                crop + MEASURE_SUFFIXES["production"],
                crop + MEASURE_SUFFIXES["yield"],
            ),
        )
        for area_col, crop in crop_by_area_col.items()
    ]
    return [columns for columns in candidates if names.keys() >= set(columns.measures)]


def wide_to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table of strings into complete, typed crop rows in a single scan.

    Raises ValueError if no crop has all three measure columns, since that most likely indicates the wrong file.
    """
    missing_cols = [name for name in IDENTIFIER_COLUMNS if name not in wide_df.columns]
    if missing_cols:
        raise ValueError(f"The wide table lacks the columns {missing_cols}.")
    crops = find_crop_columns(wide_df.columns)
    if not crops:
        raise ValueError(
            "The wide table has no crop with area, production and yield columns."
        )
    renamed_df, cols_by_name = _rename_columns_by_position(wide_df)
    state, district, year = (cols_by_name[name] for name in IDENTIFIER_COLUMNS)
    crop_structs = [
        struct(
            lit(crop).alias("crop"),
            *(
                cols_by_name[name].alias(f"{measure}_text")
                for measure, name in zip(MEASURES, names)
            ),
        )
        for crop, names in crops
    ]
    keyed_df = evaluate_once(
        renamed_df, {"state": state, "district": district, "year": to_year(year)}
    )
    cells_df = keyed_df.select(*RECORD_KEY, inline(array(*crop_structs)))
    typed_df = evaluate_once(
        cells_df, {measure: to_measure(f"{measure}_text") for measure in MEASURES}
    )
    return typed_df.select(LONG_COLUMNS).dropna()


def long_to_csv_lines(records_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return a header with all crops in code-point order, and one CSV `line` per state, district and year.

    Each line concatenates the crops present and pads the rest with commas, so the plan needs no column per crop.
    """
    crops = collect_header_names(records_df, "crop")
    positions_df = create_local_df(
        records_df.sparkSession, enumerate(crops), "place int, crop string"
    )
    measures_csv = concat_ws(
        ",",
        lit(""),
        *(coalesce(col(name).cast("string"), lit("")) for name in MEASURES),
    )
    indexed_df = deduplicate_by_key(records_df.select(LONG_COLUMNS)).join(
        positions_df, "crop"
    )
    grouped_df = indexed_df.groupBy(RECORD_KEY).agg(
        sort_array(collect_list(struct("place", measures_csv.alias("figures")))).alias(
            "grown"
        )
    )

    def pad_missing_crops(index: Column, position: Column | int) -> Column:
        previous_position = coalesce(get("grown", index - 1)["place"], lit(-1))
        return repeat(lit("," * len(MEASURES)), position - previous_position - 1)

    key_cells = (
        quote_cell(coalesce(col(name).cast("string"), lit(""))) for name in RECORD_KEY
    )
    crop_cells = transform(
        "grown",
        lambda crop, index: concat(
            pad_missing_crops(index, crop["place"]), crop["figures"]
        ),
    )
    line = concat(
        concat_ws(",", *key_cells),
        array_join(crop_cells, ""),
        pad_missing_crops(size("grown"), len(crops)),
    )
    header = [
        *IDENTIFIER_COLUMNS,
        *(crop + MEASURE_SUFFIXES[name] for crop in crops for name in MEASURES),
    ]
    return header, grouped_df.select(line.alias("line"))


def extract_filled_cells(export_df: DataFrame) -> DataFrame:
    """Return each exported record with the `column_names` and `cell_values` of its non-empty measures."""
    state, district, year = (
        col("cells")[index] for index in range(len(IDENTIFIER_COLUMNS))
    )
    names, cells = (
        F.slice(array_col, len(IDENTIFIER_COLUMNS) + 1, size(array_col))
        for array_col in ("names", "cells")
    )
    return _drop_empty_measures(export_df).select(
        state.alias("state"),
        district.alias("district"),
        to_year(year).alias("year"),
        names.alias("column_names"),
        cells.try_cast("array<double>").alias("cell_values"),
    )


def export_to_long(export_df: DataFrame) -> DataFrame:
    """Parse an export back into crop rows, as a downstream consumer would."""
    return to_long(
        _drop_empty_measures(export_df).select(
            map_from_arrays("names", "cells").alias("record")
        )
    )


def wide_to_payloads(wide_df: DataFrame) -> DataFrame:
    """Serialise each row of a wide table as a UTF-8 JSON `payload`, including null fields."""
    renamed_df, cols_by_name = _rename_columns_by_position(wide_df)
    record = struct(*(column.alias(name) for name, column in cols_by_name.items()))
    return renamed_df.select(
        to_json(record, {"ignoreNullFields": "false"}).cast("binary").alias("payload")
    )


def messages_to_wide(messages_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per JSON object: the `passthrough_cols`, then a string column per distinct key, sorted.

    Non-string values are rendered as compact JSON, preserving the original number formatting. Spark column names
    are case-insensitive, so empty or colliding names are suffixed with underscores. The original key is stored
    in each column's metadata.
    """
    records_df = with_parsed_records(messages_df).filter(col("record").isNotNull())
    keys = collect_header_names(
        records_df.select(explode(map_keys("record")).alias("key")), "key"
    )
    used_names = {"", *(name.upper().casefold() for name in passthrough_cols)}
    columns = []
    for index, key in enumerate(keys):
        name = key
        while name.upper().casefold() in used_names:
            name += "_"
        used_names.add(name.upper().casefold())
        columns.append(
            col("cells")[str(index)].alias(name, metadata={MESSAGE_KEY: key})
        )
    cells = extract_raw_values(decode_utf8(col("payload")), keys)
    return evaluate_once(records_df, {"cells": cells}).select(
        *passthrough_cols, *columns
    )


def extract_cells_by_offset(wide_df: DataFrame) -> DataFrame:
    """Return the keys and values of the non-null cells per `log_offset` in a stored `messages_to_wide` table."""
    keys = {
        index: field.metadata[MESSAGE_KEY]
        for index, field in enumerate(wide_df.schema)
        if field.metadata
    }
    renamed_df = wide_df.toDF(
        *(
            f"cell_{index}" if index in keys else name
            for index, name in enumerate(wide_df.columns)
        )
    )
    values = array(*(f"cell_{index}" for index in keys)).cast("array<string>")
    values_df = renamed_df.select("log_offset", values.alias("text"))
    entries = arrays_zip(
        lit(list(keys.values())).cast("array<string>").alias("name"), "text"
    )
    non_null_df = evaluate_once(
        values_df, {"cells": F.filter(entries, lambda entry: entry["text"].isNotNull())}
    )
    return non_null_df.select(
        "log_offset",
        lit(len(keys)).alias("column_count"),
        col("cells.name").alias("column_names"),
        col("cells.text").alias("cell_values"),
    )


def _drop_empty_measures(export_df: DataFrame) -> DataFrame:
    filtered_entries = F.filter(
        arrays_zip("names", "cells"),
        lambda entry, index: (index < len(IDENTIFIER_COLUMNS)) | (entry["cells"] != ""),
    )
    return evaluate_once(export_df, {"kept": filtered_entries}).select(
        "kept.names", "kept.cells"
    )


def _rename_columns_by_position(
    wide_df: DataFrame,
) -> tuple[DataFrame, dict[str, Column]]:
    """Rename columns by position, since header names can be duplicated, differ only in case or contain dots."""
    renamed_df = wide_df.toDF(
        *(f"cell_{index}" for index in range(len(wide_df.columns)))
    )
    return renamed_df, {
        name: col(alias).cast("string")
        for name, alias in zip(wide_df.columns, renamed_df.columns)
    }
