"""Helpers for building small test tables. All names, values and messages in the tests are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from furrow import schemas
from furrow.models.linear import BASE, ENRICHED

START = datetime(2025, 3, 3, tzinfo=UTC)
READING = {
    "year": 2020,
    "crop": "RICE",
    "area": 100.0,
    "production": 200.0,
    "annual_rainfall": 1200.0,
    "kharif_rainfall": 800.0,
    "soil_moisture_index": 0.9,
    "soil_quality_index": 0.5,
}

_MEANS = [2000.0, 1.0, 80.0, 130.0, 1250.0, 850.0, 0.95, 0.55]
_STDS = [13.0, 2.0, 85.0, 175.0, 470.0, 360.0, 0.35, 0.18]
_WEIGHTS = [110.0, 470.0, -780.0, 980.0, -17.0, 63.0, 28.0, 13.0]
MODELS = [
    (
        "base",
        "error",
        ["WHEAT", "RICE"],
        list(BASE.features),
        _MEANS[:4],
        _STDS[:4],
        _WEIGHTS[:4],
        1700.0,
    ),
    (
        "enriched",
        "keep",
        ["RICE", "WHEAT"],
        list(ENRICHED.features),
        _MEANS,
        [*_STDS[:7], 0.0],
        _WEIGHTS,
        1750.0,
    ),
    (
        "enriched_next",
        "keep",
        ["WHEAT", "", "RICE"],
        list(ENRICHED.features),
        _MEANS,
        _STDS,
        _WEIGHTS,
        1800.0,
    ),
]

_SCHEMAS = {
    "crop_csv_lines": schemas.CSV_LINES_SCHEMA,
    "crop_messages": schemas.MESSAGES_SCHEMA,
    "crop_records": schemas.LONG_TABLE_SCHEMA,
    "crop_features": schemas.TRAINING_TABLE_SCHEMA,
    "rainfall_monthly": schemas.RAINFALL_SHEET_SCHEMA,
    "reading_messages": schemas.MESSAGES_SCHEMA,
    "yield_models": schemas.MODEL_TABLE_SCHEMA,
}
_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}


def write_rows(path: Path, rows: list[tuple], schema: str) -> str:
    arrow_schema = pa.schema(
        (name, _TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row, strict=True)) for row in rows],
            arrow_schema,
        ),
        path,
    )
    return str(path)


def write_data_folder(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the given tables and the test models to a data directory, creating all other tables empty."""
    tables = {"yield_models": MODELS, **tables}
    for name, schema in _SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet files under a directory, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def to_pandas(df) -> pd.DataFrame:
    """Convert a Spark DataFrame to a pandas DataFrame."""
    return df.toArrow().to_pandas()


def collect_sorted(df) -> list[tuple]:
    """Collect a Spark DataFrame as a sorted list of tuples."""
    return in_order(map(tuple, df.collect()))


def in_order(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def encode(payload: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return text.encode() if isinstance(text, str) else text


def make_message(
    offset: int, payload: dict | str | bytes | None, minute: float = 0
) -> tuple:
    return offset, START + timedelta(minutes=minute), encode(payload)


def make_reading(**overrides) -> dict:
    return READING | overrides


def make_crop_record(
    state="Alpha", district="North", year="2000", **crops: tuple
) -> dict:
    record = {"State Name": state, "Dist Name": district, "Year": year}
    for crop, values in crops.items():
        columns = (
            f"{crop} AREA (1000 ha)",
            f"{crop} PRODUCTION (1000 tons)",
            f"{crop} YIELD (Kg per ha)",
        )
        record |= dict(zip(columns, values))
    return record


def make_rainfall_row(
    state, year, monsoon=("100", "200", "300", "150"), annual="1200"
) -> tuple:
    return state, year, *["1"] * 5, *monsoon, *["1"] * 3, annual


def make_training_frame(
    num_rows: int, seed: int = 0, crops=("RICE", "WHEAT", "OATS")
) -> pd.DataFrame:
    """Generate plausible training data whose yield is a linear function of the features plus noise."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            "state": rng.choice(["alpha", "beta"], num_rows),
            "district": rng.choice([f"District {i}" for i in range(20)], num_rows),
            "year": rng.integers(2000, 2012, num_rows),
            "crop": rng.choice(crops, num_rows),
        }
    )
    for column, upper_bound in zip(
        schemas.READING_MEASURES, (300, 500, 2000, 1200, 1.5, 1)
    ):
        df[column] = rng.uniform(upper_bound / 10, upper_bound, num_rows).round(3)
    base_yield = df["crop"].map({crop: 1500 + 700 * i for i, crop in enumerate(crops)})
    df["yield"] = (
        base_yield + 2 * df["production"] - df["area"] + rng.normal(0, 150, num_rows)
    ).round(2)
    return df


def to_tuples(df: pd.DataFrame) -> list[tuple]:
    return list(df.itertuples(index=False, name=None))
