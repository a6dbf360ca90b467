"""The column names of the publishers' wide layout, and the spelling of states."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, substring_index, trim

# Header names of a wide crop table. Each crop has three columns: its name followed by a measure's suffix.
STATE_COLUMN = "State Name"
DISTRICT_COLUMN = "Dist Name"
YEAR_COLUMN = "Year"
MEASURE_SUFFIXES = {
    "area": " AREA (1000 ha)",
    "production": " PRODUCTION (1000 tons)",
    "yield": " YIELD (Kg per ha)",
}
# Area columns are recognised loosely, by this word and unit, so "RICE AREA IRRIGATED (1000 ha)" is one too.
AREA_WORD = "AREA"
AREA_UNIT = "1000 ha"

IDENTIFIER_COLUMNS = [STATE_COLUMN, DISTRICT_COLUMN, YEAR_COLUMN]


def state_key(state: Column | str) -> Column:
    """The spelling on which states are matched: lower case, without surrounding plain spaces."""
    return lower(trim(state))


def is_area_column(name: Column) -> Column:
    """Whether a header name holds a crop's area."""
    return name.contains(AREA_WORD) & name.contains(AREA_UNIT)


def extract_crop_name(area_column: Column) -> Column:
    """The crop that an area column names."""
    return substring_index(area_column, f" {AREA_WORD}", 1)


def measure_column(crop: Column, measure: str) -> Column:
    """The header name of one of a crop's measures."""
    return concat(crop, lit(MEASURE_SUFFIXES[measure]))


def quoted(name: str) -> str:
    """A header name as a column name in which dots and backticks have no special meaning."""
    return "`" + name.replace("`", "``") + "`"
