"""Read and write the publishers' CSV files: wide-format crop statistics and the monthly rainfall sheet."""

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    dense_rank,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from furrow.execution import evaluate_once
from furrow.functions.csv_text import split_cells, split_records
from furrow.functions.names import quoted
from furrow.schemas import CSV_LINES_SCHEMA, MONTHS, RAINFALL_SHEET_SCHEMA
from furrow.small_tables import broadcast_if_small
from furrow.sources.files import Location, ensure_replaceable
from furrow.sources.tables import read_table
from furrow.workspace import materialize

# Maps each output column to its header in the rainfall sheet.
RAINFALL_HEADER = {
    "state_name": "States/UTs",
    "year_text": "YEAR",
    **{f"{month}_mm": month.upper() for month in MONTHS},
    "annual_mm": "ANNUAL",
}

CELLS_PER_FILE = 2_000_000

_ROW_NUMBER_BITS = 33
_RFC_4180 = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_rainfall(spark: SparkSession, path: str) -> DataFrame:
    """Read the rainfall sheet from CSV or Parquet as string columns. Missing months are null."""
    if _contains_parquet(spark, path):
        return read_table(spark, path, RAINFALL_SHEET_SCHEMA)
    raw_df = spark.read.csv(path, **_RFC_4180)
    source_columns = {name.upper() for name in raw_df.columns}
    missing_columns = {
        month.upper(): lit(None).cast("string")
        for month in MONTHS
        if month.upper() not in source_columns
    }
    columns = [
        col(quoted(header)).alias(name) for name, header in RAINFALL_HEADER.items()
    ]
    return raw_df.withColumns(missing_columns).select(*columns)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery as `file_id`, `line_no` and `line_text` from CSV files or a Parquet table of lines."""
    if _contains_parquet(spark, path):
        return read_table(spark, path, CSV_LINES_SCHEMA)
    return _read_numbered_lines(spark, path)


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as string columns, with empty cells as empty strings.

    Quoted cells may span lines. Mismatched headers raise an error.
    """
    raw_df = spark.read.csv(path, multiLine=True, enforceSchema=False, **_RFC_4180)
    return (
        raw_df.toDF(*(f"cell_{index}" for index in range(len(raw_df.columns))))
        .fillna("")
        .toDF(*raw_df.columns)
    )


def write_export(header: list[str], lines: DataFrame, path: str) -> None:
    """Overwrite the export at `path` with CSV files, each with a header row and a bounded number of cells."""
    header_line = io.StringIO()
    csv.writer(header_line, lineterminator="\n").writerow(header)
    lines_per_file = max(1, CELLS_PER_FILE // len(header))
    is_first_in_file = (
        monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS) % lines_per_file == 0
    )
    output_df = lines.select(
        concat(when(is_first_in_file, header_line.getvalue()).otherwise(""), "line")
    )
    ensure_replaceable(lines.sparkSession, path, "part-")
    export_dir = Location(lines.sparkSession, path)
    with export_dir.draft() as text_staging_dir:
        output_df.write.option("maxRecordsPerFile", lines_per_file).text(
            text_staging_dir.qualified()
        )
        part_files = [
            name
            for name in text_staging_dir.names()
            if name.startswith("part-") and (text_staging_dir / name).size()
        ]
        with export_dir.draft() as csv_staging_dir:
            for name in part_files:
                (csv_staging_dir / f"{name.removesuffix('.txt')}.csv").replace_with(
                    text_staging_dir / name
                )
            if not part_files:
                (csv_staging_dir / "part-00000.csv").create_text(header_line.getvalue())
            export_dir.replace_with(csv_staging_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per record, with its file's header in `names` and its values in `cells`."""
    files_df = evaluate_once(
        spark.read.text(path, wholetext=True), {"records": split_records(col("value"))}
    )
    with_header_df = evaluate_once(
        files_df.select("records"), {"names": split_cells(get("records", 0))}
    )
    lines = with_header_df.select(
        "names", posexplode("records").alias("place", "line")
    ).filter(col("place") > 0)
    return lines.select("names", split_cells(col("line")).alias("cells"))


def _contains_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(name.endswith(".parquet") for name in spark.read.text(path).inputFiles())


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text, numbering files by path and lines by position. Large files are still read in parallel splits."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    # Input splits and generated IDs depend on the cores available at run time, so materialize them before use.
    lines = materialize(lines, "delivery-lines")
    splits = lines.groupBy("file", "split").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("split")) - 1
    splits = splits.select(
        "file",
        "split",
        dense_rank().over(Window.orderBy("file")).cast("bigint").alias("file_id"),
        (last_line_no - col("last_serial")).alias("shift"),
    )
    line_no = (col("serial") + col("shift")).cast("int")
    joined_df = lines.join(broadcast_if_small(splits), ["file", "split"])
    return joined_df.select("file_id", line_no.alias("line_no"), "line_text")
