"""Column groups and table schemas.

Area is in 1000 ha, production in 1000 tons, yield in kg per ha and rainfall in mm.
"""

KG_PER_TON = 1000

DISTRICT_KEY = ["state", "district"]
RECORD_KEY = ["state", "district", "year"]
SERIES_KEY = ["state", "district", "crop"]
CROP_KEY = ["state", "district", "year", "crop"]

MEASURES = ["area", "production", "yield"]
RAINFALL_TOTALS = ["annual_rainfall", "kharif_rainfall"]
SOIL_INDICES = ["soil_moisture_index", "soil_quality_index"]
READING_MEASURES = ["area", "production", *RAINFALL_TOTALS, *SOIL_INDICES]
READING_NUMBERS = ["year", *READING_MEASURES]

LONG_COLUMNS = [*CROP_KEY, *MEASURES]
TRAINING_COLUMNS = [*CROP_KEY, *READING_MEASURES, "yield"]
READING_COLUMNS = ["year", "crop", *READING_MEASURES]
PREDICTION_COLUMNS = [
    "crop",
    "area",
    "production",
    "annual_rainfall",
    "soil_moisture_index",
    "prediction",
]

MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def _ddl_fields(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_CROP_KEY_FIELDS = "state string, district string, year int, crop string"

CSV_LINES_SCHEMA = "file_id bigint, line_no int, line_text string"
MESSAGES_SCHEMA = "log_offset bigint, sent_at timestamp, payload binary"
LONG_TABLE_SCHEMA = f"{_CROP_KEY_FIELDS}, {_ddl_fields(MEASURES, 'double')}"
TRAINING_TABLE_SCHEMA = (
    f"{_CROP_KEY_FIELDS}, {_ddl_fields([*READING_MEASURES, 'yield'], 'double')}"
)
READINGS_SCHEMA = f"year int, crop string, {_ddl_fields(READING_MEASURES, 'double')}"
RAINFALL_SHEET_SCHEMA = _ddl_fields(
    ["state_name", "year_text", *(f"{month}_mm" for month in MONTHS), "annual_mm"],
    "string",
)
STATE_ALIASES_SCHEMA = "state string, suggestion string"
MODEL_TABLE_SCHEMA = (
    "model_name string, unseen_crops string, crop_labels array<string>, feature_names array<string>, "
    "means array<double>, stds array<double>, coefficients array<double>, intercept double"
)
