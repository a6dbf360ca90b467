"""Simple single-machine reference implementations that compute expected results for tests."""

import csv
import json
import math
import re

import numpy as np
import pandas as pd

from furrow.models.linear import ENRICHED
from furrow.schemas import CROP_KEY, MEASURES, READING_MEASURES
from tests.building import read_pandas

FEATURES = list(ENRICHED.features)


def json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads((payload or b"").decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_reading(payload: bytes | None) -> tuple:
    """Parse a reading payload and return its status followed by its eight fields."""
    fields = json_object(payload)
    if fields is None:
        return "malformed" if payload else "empty", *[None] * 8
    year = fields.get("year")
    crop = fields.get("crop")
    year = year if type(year) is int and -(2**31) <= year < 2**31 else None
    crop = (
        crop
        if crop is None or isinstance(crop, str)
        else json.dumps(crop, separators=(",", ":"))
    )
    values = map(fields.get, READING_MEASURES)
    measures = [
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
        for value in values
    ]
    return "incomplete" if None in (year, *measures) else "valid", year, crop, *measures


def published_records(data_dir: str) -> dict[tuple[int, int], dict]:
    """Return the expected JSON object for each CSV data line, keyed by file ID and line number."""
    records = {}
    for file_id, lines_df in read_pandas(data_dir, "crop_csv_lines").groupby("file_id"):
        text_by_line = dict(zip(lines_df["line_no"], lines_df["line_text"]))
        header = text_by_line.pop(0, None)
        for line_no, text in text_by_line.items():
            if header and text:
                records[file_id, line_no] = next(
                    csv.DictReader([header, text], restkey="null")
                )
    return records


def number(cell) -> float | None:
    is_decimal = type(cell) is not bool and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(cell).strip()
    )
    return float(cell) if is_decimal else None


def whole_year(cell) -> int | None:
    return (
        int(float(cell))
        if re.fullmatch(r"[+-]?\d{1,9}(\.\d*)?", str(cell).strip())
        else None
    )


def long_rows(record: dict) -> list[tuple]:
    """Unpivot a wide record into crop rows, dropping rows with missing values."""
    record_key = (
        record.get("State Name"),
        record.get("Dist Name"),
        whole_year(record.get("Year")),
    )
    rows = []
    for column in record:
        if "AREA" in column and "1000 ha" in column:
            crop = column.partition(" AREA")[0]
            cells = map(
                record.get,
                (column, f"{crop} PRODUCTION (1000 tons)", f"{crop} YIELD (Kg per ha)"),
            )
            rows.append(
                (
                    *record_key,
                    crop,
                    *(
                        math.inf if cell == "Infinity" else number(cell)
                        for cell in cells
                    ),
                )
            )
    return [row for row in rows if None not in row]


def enriched_rows(records, data_dir: str) -> pd.DataFrame:
    """Unpivot wide records into crop rows and join them with rainfall on state and year."""
    crops_df = pd.DataFrame(
        [row for record in records for row in long_rows(record)],
        columns=[*CROP_KEY, *MEASURES],
    )
    raw_rainfall_df = read_pandas(data_dir, "rainfall_monthly")
    amounts_df = raw_rainfall_df.drop(columns=["state_name", "year_text"]).map(number)
    rainfall = {
        "state": raw_rainfall_df["state_name"].str.strip(" ").str.lower(),
        "year": raw_rainfall_df["year_text"].map(whole_year),
        "annual_rainfall": amounts_df["annual_mm"],
        "kharif_rainfall": amounts_df["jun_mm"]
        + amounts_df["jul_mm"]
        + amounts_df["aug_mm"]
        + amounts_df["sep_mm"],
    }
    return crops_df.assign(state=crops_df["state"].str.strip(" ").str.lower()).merge(
        pd.DataFrame(rainfall).dropna()
    )


def predict_with_saved_model(
    df: pd.DataFrame, data_dir: str, model_name: str = "enriched"
) -> np.ndarray:
    model = (
        read_pandas(data_dir, "yield_models").set_index("model_name").loc[model_name]
    )
    indices = {crop: i for i, crop in enumerate(model["crop_labels"])}
    features_df = df.assign(
        crop_index=[indices.get(crop, len(indices)) for crop in df["crop"]]
    )[model["feature_names"]]
    scaled = (features_df.to_numpy(float) - model["means"]) / np.where(
        model["stds"] > 0, model["stds"], np.inf
    )
    return model["intercept"] + scaled @ model["coefficients"]


def filter_finite_rows(df: pd.DataFrame) -> pd.DataFrame:
    return df[np.isfinite(df.select_dtypes("number")).all(axis=1)].reset_index(
        drop=True
    )


def labelled(data_dir: str) -> pd.DataFrame:
    df = read_pandas(data_dir, "crop_features")
    return filter_finite_rows(df[df["yield"] > 0])


def normalised_records(data_dir: str) -> pd.DataFrame:
    df = read_pandas(data_dir, "crop_records")
    return df.assign(state=df["state"].str.strip(" ").str.lower())


def harvests(data_dir: str) -> pd.DataFrame:
    df = filter_finite_rows(normalised_records(data_dir))
    return (
        df[(df[MEASURES] > 0).all(axis=1)]
        .sort_values(MEASURES)
        .drop_duplicates(CROP_KEY, keep="last")
    )


def crop_area_shares(data_dir: str) -> pd.DataFrame:
    areas_df = harvests(data_dir).pivot_table(
        "area", ["state", "district"], "crop", "sum", fill_value=0
    )
    return areas_df.div(areas_df.sum(axis=1), axis=0)


def with_crop_index(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    counts = train_df["crop"].value_counts()
    indices = {
        crop: i
        for i, crop in enumerate(
            sorted(counts.index, key=lambda crop: (-counts[crop], crop))
        )
    }
    return df.assign(
        crop_index=[indices.get(crop, len(indices)) for crop in df["crop"]]
    )


def build_design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    """Return an intercept column and the features, encoded and standardised using the training data."""
    train_values, values = (
        with_crop_index(frame, train_df)[features].to_numpy(float)
        for frame in (train_df, df)
    )
    stds = np.where(
        np.ptp(train_values, axis=0) > 0, train_values.std(axis=0, ddof=1), np.inf
    )
    return np.column_stack(
        [np.ones(len(df)), (values - train_values.mean(axis=0)) / stds]
    )


def predict(
    df: pd.DataFrame, train_df: pd.DataFrame, features: list[str] = FEATURES
) -> np.ndarray:
    return (
        build_design_matrix(df, train_df, features)
        @ np.linalg.lstsq(
            build_design_matrix(train_df, train_df, features), train_df["yield"]
        )[0]
    )


def metrics(actual: pd.Series, predicted: np.ndarray) -> list[float]:
    """Return RMSE, MAE and R2."""
    errors = actual.to_numpy() - predicted
    return [
        np.sqrt(np.mean(errors**2)),
        np.mean(np.abs(errors)),
        1 - np.mean(errors**2) / actual.var(ddof=0),
    ]


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current = [i]
        for j, target_char in enumerate(target):
            current.append(
                min(
                    previous[j] + (source_char != target_char),
                    previous[j + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def assert_valid_split(df: pd.DataFrame, keys: list[str] = CROP_KEY) -> None:
    is_test_by_key = df.groupby(keys)["is_test"]
    assert (is_test_by_key.nunique() == 1).all()
    assert abs(is_test_by_key.first().mean() - 0.2) <= 2 / math.sqrt(
        is_test_by_key.ngroups
    )
