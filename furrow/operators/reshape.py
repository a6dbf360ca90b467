"""Unpivot wide records (three columns per crop) into the long table (one row per crop).

Input rows have a `record` map from column names to raw strings, parsed from either a message or a
CSV line. Crops are inferred from each record's own keys, in a single scan and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, struct, when

from furrow.execution import evaluate_once
from furrow.functions.names import (
    DISTRICT_COLUMN,
    STATE_COLUMN,
    YEAR_COLUMN,
    extract_crop_name,
    is_area_column,
    measure_column,
)
from furrow.functions.numbers import is_blank, to_measure, to_year
from furrow.schemas import LONG_COLUMNS, MEASURES

NOT_AN_OBJECT = "not_an_object"

_NUMERIC_FIELDS = ["year", *MEASURES]
_RAW_CELLS = [f"{field}_text" for field in _NUMERIC_FIELDS]


def record_identifiers() -> dict[str, Column]:
    """Return expressions for a record's `state`, `district` and `year`, each null if missing or unparseable."""
    record = col("record")
    return {
        "state": record[STATE_COLUMN],
        "district": record[DISTRICT_COLUMN],
        "year": to_year(record[YEAR_COLUMN]),
    }


def to_long(records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot records into complete crop rows, with any `passthrough_cols` first.

    Rows with a missing, unparseable or NaN value are dropped. Zeros, negative sentinels and empty names are kept.
    """
    return (
        _explode_crop_cells(records_df, passthrough_cols)
        .select(*passthrough_cols, *LONG_COLUMNS)
        .dropna(subset=LONG_COLUMNS)
    )


def find_dropped_cells(messages_df: DataFrame) -> DataFrame:
    """Return the rows `to_long` drops from parsed messages, with raw cells, first invalid `field` and `reason`.

    A message that is not a JSON object produces one row with its raw `payload` and a null crop.
    """
    records_df = messages_df.withColumn(
        "payload", when(col("record").isNull(), col("payload"))
    )
    cells_df = _explode_crop_cells(records_df, ("log_offset", "payload"))

    def build_error(field: str | None, reason: Column) -> Column:
        return struct(lit(field).cast("string").alias("field"), reason.alias("reason"))

    first_error = when(col("crop").isNull(), build_error(None, lit(NOT_AN_OBJECT)))
    for field in ("state", "district"):
        first_error = first_error.when(
            col(field).isNull(), build_error(field, lit("missing"))
        )
    for field, cell in zip(_NUMERIC_FIELDS, map(col, _RAW_CELLS)):
        reason = (
            when(cell.isNull(), "missing")
            .when(is_blank(cell), "blank")
            .otherwise("not_a_number")
        )
        first_error = first_error.when(col(field).isNull(), build_error(field, reason))
    dropped_df = evaluate_once(cells_df, {"fault": first_error}).filter(
        col("fault").isNotNull()
    )
    return dropped_df.select(
        "log_offset", "crop", "fault.*", "state", "district", *_RAW_CELLS, "payload"
    )


def count_dropped_cells(dropped_df: DataFrame) -> DataFrame:
    """Count dropped crop rows by crop, field and reason, with the first offset of each group."""
    return (
        dropped_df.filter(col("reason") != NOT_AN_OBJECT)
        .groupBy("crop", "field", "reason")
        .agg(count("*").alias("row_count"), F.min("log_offset").alias("first_offset"))
    )


def _explode_crop_cells(
    records_df: DataFrame, passthrough_cols: tuple[str, ...]
) -> DataFrame:
    """Explode to one row per record and area column, with raw and typed cells. A null record gives a row of nulls."""
    record = col("record")
    column_name = col("area_column")
    identifiers = {**record_identifiers(), "year_text": record[YEAR_COLUMN]}
    keyed_df = evaluate_once(
        records_df.select(*passthrough_cols, "record"), identifiers
    )
    exploded_df = keyed_df.select(
        "*", explode_outer(record).alias("area_column", "area_text")
    )
    cells_df = exploded_df.filter(is_area_column(column_name) | record.isNull()).select(
        *passthrough_cols,
        *identifiers,
        extract_crop_name(column_name).alias("crop"),
        "area_text",
        record[measure_column(extract_crop_name(column_name), "production")].alias(
            "production_text"
        ),
        record[measure_column(extract_crop_name(column_name), "yield")].alias(
            "yield_text"
        ),
    )
    return evaluate_once(
        cells_df, {measure: to_measure(f"{measure}_text") for measure in MEASURES}
    )
