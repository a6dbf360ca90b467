"""Parse and validate deliveries of wide CSV files, given as numbered lines. Line 0 of each file is its header."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    exists,
    floor,
    lit,
    map_filter,
    pmod,
    row_number,
    size,
    substr,
    to_json,
    when,
)

from furrow.execution import evaluate_once, needs_repartition, repartition_across_cores
from furrow.functions.csv_text import split_cells
from furrow.functions.json_text import last_index_by_name, lookup_values_by_index
from furrow.functions.names import (
    IDENTIFIER_COLUMNS,
    extract_crop_name,
    is_area_column,
    measure_column,
)
from furrow.functions.numbers import all_of
from furrow.small_tables import broadcast_if_small

# The message key for extra cells when a line is wider than its header.
SURPLUS_KEY = "null"

LINES_PER_BLOCK = 20_000
MAX_BROADCAST_LAYOUTS = 10_000


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the `file_id` and column `names` of each file that has a header."""
    headers = lines.filter((col("line_no") == 0) & (col("line_text") != ""))
    return headers.select("file_id", split_cells(col("line_text")).alias("names"))


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line: `record` maps header names to cells, and `surplus` lists extra cells.

    Missing cells are null. For duplicate header names, the last column is used.
    """
    return _parse_records(lines).drop("position")


def to_messages(lines: DataFrame) -> DataFrame:
    """Encode each record as a UTF-8 JSON `payload`, with a `position` that follows file and line order."""
    record = col("record")
    surplus = col("surplus")
    # A map cannot mix string and array values, so surplus cells are prepended to the serialised JSON object.
    named_fields = map_filter(record, lambda name, _: name != SURPLUS_KEY)
    json_with_surplus = concat(
        lit(f'{{"{SURPLUS_KEY}":'),
        to_json(surplus),
        when(size(named_fields) > 0, ",").otherwise(""),
        substr(to_json(named_fields), lit(2)),
    )
    payload = when(surplus.isNull(), to_json(record)).otherwise(json_with_surplus)
    return _parse_records(lines).select(
        "file_id", "line_no", "position", payload.cast("binary").alias("payload")
    )


def find_invalid_files(lines: DataFrame) -> DataFrame:
    """Return the `file_id`, `line_count` and `problem` of each file that cannot produce crop rows."""
    names = col("names")
    has_crop = exists(
        names,
        lambda name: is_area_column(name)
        & array_contains(names, measure_column(extract_crop_name(name), "production"))
        & array_contains(names, measure_column(extract_crop_name(name), "yield")),
    )
    has_identifiers = all_of(array_contains(names, name) for name in IDENTIFIER_COLUMNS)
    problem = (
        when(names.isNull(), "no_header")
        .when(~has_crop, "no_complete_crop")
        .when(~has_identifiers, "missing_identifier")
    )
    line_counts = lines.groupBy("file_id").agg(count("*").alias("line_count"))
    with_headers = line_counts.join(extract_file_headers(lines), "file_id", "left")
    return with_headers.select(
        "file_id", "line_count", problem.alias("problem")
    ).dropna(subset="problem")


def _parse_records(lines: DataFrame) -> DataFrame:
    """Split each line, map its cells to the file's header names and assign a `position`.

    Headers are replicated once per block of lines. If they are too large to broadcast, including the block in
    the join key still distributes a large file across many tasks.
    """
    line_no = col("line_no")
    cells = col("cells")
    width = col("width")
    with_block = lines.withColumn("block", floor(line_no / LINES_PER_BLOCK)).filter(
        col("line_text") != ""
    )
    data_lines = with_block.filter(line_no != 0)
    if needs_repartition(lines):
        data_lines = repartition_across_cores(data_lines, "file_id", "line_no")
    joined = data_lines.join(
        broadcast_if_small(_compute_block_layouts(with_block), MAX_BROADCAST_LAYOUTS),
        ["file_id", "block"],
    )
    with_cells = joined.withColumn("cells", split_cells(col("line_text")))
    surplus = when(size(cells) > width, F.slice(cells, width + 1, size(cells) - width))
    records = evaluate_once(
        with_cells,
        {"record": lookup_values_by_index(col("places"), cells), "surplus": surplus},
    )
    position = col("earlier_blocks") * LINES_PER_BLOCK + pmod(
        line_no, lit(LINES_PER_BLOCK)
    )
    return records.select(
        "file_id", "line_no", position.alias("position"), "record", "surplus"
    )


def _compute_block_layouts(lines: DataFrame) -> DataFrame:
    """Compute each block's header layout and number of preceding blocks from a single aggregation.

    The global window has about as many rows as the delivery has file splits, which Spark has to list anyway.
    """
    header = F.max(when(col("line_no") == 0, col("line_text")))
    blocks = lines.groupBy("file_id", "block").agg(header.alias("header"))
    block_number = row_number().over(Window.orderBy("file_id", "block")).cast("bigint")
    numbered = blocks.withColumn("earlier_blocks", block_number - 1)
    with_headers = numbered.withColumn(
        "header", F.max("header").over(Window.partitionBy("file_id"))
    ).dropna()
    with_names = with_headers.withColumn("names", split_cells(col("header")))
    return with_names.withColumns(
        {"places": last_index_by_name(col("names")), "width": size("names")}
    ).drop("header", "names")
