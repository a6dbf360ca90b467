"""Parse CSV records with an unknown number of columns, which `from_csv` does not support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# One RFC 4180 cell and its trailing comma: an optional quoted part, then anything up to the comma.
_CELL_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
# One record and its trailing newline. Newlines inside quotes are part of the cell.
_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")++)\n'


def quote_cell(text: Column) -> Column:
    """Format text as a CSV cell, quoting and escaping it if needed."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def split_records(content: Column) -> Column:
    """Split file content with LF-terminated lines into CSV records."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 1)


def split_cells(line: Column) -> Column:
    """Split a CSV record into an array of strings, unquoted but otherwise unchanged."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_PATTERN), 1)
    return when(line.contains('"'), transform(quoted_cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)
