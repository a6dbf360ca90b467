"""Tests for recovering rejected readings and finding analog harvests. The corrupt payloads are intentionally synthetic."""

import json
import math

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from furrow import schemas
from furrow.models.peers import CONDITION_FEATURES
from furrow.plans.scoring import recover_readings
from furrow.queries import scoring
from furrow.queries.folder import DataFolder
from tests import by_hand
from tests.building import (
    to_tuples,
    encode,
    to_pandas,
    make_message,
    read_pandas,
    make_reading,
    collect_sorted,
    write_data_folder,
)


def make_reading_without(field, **overrides):
    return {
        key: value for key, value in make_reading(**overrides).items() if key != field
    }


def test_rejected_readings_are_repaired_imputed_or_quarantined(spark, tmp_path):
    recoverable = [
        (
            make_reading(area=" 5e1\u00a0", year=2020.9),
            "repaired",
            None,
            make_reading(area=50),
        ),
        (
            make_reading(year="-2e3", crop=None),
            "repaired",
            None,
            make_reading(year=-2000, crop=None),
        ),
        (
            make_reading_without("area", AREA=1, Area=7, CROP="OATS"),
            "repaired",
            None,
            make_reading(area=7),
        ),
        (
            json.dumps(make_reading())[:-1] + ', "area": "9"}',
            "repaired",
            None,
            make_reading(area=9),
        ),
        (make_reading(area=None, AREA=7), "imputed", "area", make_reading(area=80)),
        (
            make_reading(production=math.inf),
            "imputed",
            "production",
            make_reading(production=130),
        ),
        (
            make_reading(production="inf"),
            "imputed",
            "production",
            make_reading(production=130),
        ),
        (
            make_reading(area="1e999", crop="UNSEEN"),
            "imputed",
            "area",
            make_reading(area=80, crop="UNSEEN"),
        ),
    ]
    unrecoverable = [
        make_reading(area=True, production=[1]),
        make_reading_without("year"),
        make_reading(year=2**31),
        "{oops",
        "{}",
        "",
        None,
    ]
    payloads = [*(case[0] for case in recoverable), *unrecoverable, make_reading()]
    input_dir = write_data_folder(
        tmp_path,
        reading_messages=[make_message(*entry) for entry in enumerate(payloads)],
    )
    data = DataFolder(spark, input_dir)
    paths = {"output": f"{tmp_path}/recovered", "quarantine": f"{tmp_path}/lost"}
    for _ in range(2):
        result_df = recover_readings(
            spark, log=data.reading_messages, model=data.model_location(), **paths
        )

    expected = [
        (status, imputed_field, *reading.values())
        for _, status, imputed_field, reading in recoverable
    ]
    expected += [("lost", *[None] * 9)] * len(unrecoverable)
    assert [row[1:-1] for row in collect_sorted(result_df)] == expected
    result_pdf = to_pandas(result_df)
    assert_allclose(
        result_pdf["prediction"],
        by_hand.predict_with_saved_model(result_pdf, input_dir),
    )
    quarantined = collect_sorted(
        spark.read.parquet(paths["quarantine"]).select("log_offset", "payload")
    )
    assert quarantined == list(enumerate(map(encode, unrecoverable), len(recoverable)))


def test_recovery_returns_one_row_per_rejected_message(spark, data_dir):
    log_pdf = read_pandas(data_dir, "reading_messages")
    rejected_pdf = log_pdf[
        [
            by_hand.decode_reading(payload)[0] != "valid"
            for payload in log_pdf["payload"]
        ]
    ]
    result_pdf = to_pandas(scoring.recover_rejected_readings(spark, data_dir))
    assert sorted(result_pdf["log_offset"]) == sorted(rejected_pdf["log_offset"])
    assert set(result_pdf["status"]) == {"repaired", "imputed", "lost"}


def test_analogs_are_the_nearest_harvests_of_the_same_crop(spark, any_dir):
    log_pdf = read_pandas(any_dir, "reading_messages")
    columns = ["status", *schemas.READING_COLUMNS]
    decoded_pdf = pd.DataFrame(
        map(by_hand.decode_reading, log_pdf["payload"]), log_pdf["log_offset"], columns
    )
    harvests_pdf = by_hand.labelled(any_dir).sort_values(
        [*schemas.MEASURES, *CONDITION_FEATURES]
    )
    harvests_pdf = harvests_pdf.drop_duplicates(schemas.CROP_KEY, keep="last")
    feature_std = harvests_pdf[CONDITION_FEATURES].std().to_numpy()
    expected = []
    for crop, readings_pdf in decoded_pdf[decoded_pdf["status"] == "valid"].groupby(
        "crop"
    ):
        candidates = harvests_pdf.loc[
            harvests_pdf["crop"] == crop, CONDITION_FEATURES
        ].to_numpy()
        differences = readings_pdf[CONDITION_FEATURES].to_numpy()[:, None] - candidates
        for offset, distances in zip(
            readings_pdf.index,
            np.sort(np.linalg.norm(differences / feature_std, axis=2)),
        ):
            expected += [
                (offset, rank, distance)
                for rank, distance in enumerate(distances[:5], 1)
            ]

    result_pdf = (
        to_pandas(scoring.analog_harvests(spark, any_dir))
        .merge(harvests_pdf)
        .sort_values(["log_offset", "rank"])
    )
    assert_allclose(
        to_tuples(result_pdf[["log_offset", "rank", "distance"]]),
        sorted(expected),
        rtol=1e-13,
        atol=1e-12,
    )
    differences = (
        result_pdf[CONDITION_FEATURES].to_numpy()
        - decoded_pdf.loc[result_pdf["log_offset"], CONDITION_FEATURES].to_numpy()
    )
    assert_allclose(
        result_pdf["distance"], np.linalg.norm(differences / feature_std, axis=1)
    )
    assert not result_pdf.duplicated(["log_offset", *schemas.CROP_KEY]).any()
