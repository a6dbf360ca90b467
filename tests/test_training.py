import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import AnalysisException

from furrow import schemas
from furrow.models import evaluation, linear
from furrow.models.linear import BASE, ENRICHED, ModelSpec, fit_encoder, fit_model
from furrow.models.per_crop import fit_per_crop, score_per_crop
from furrow.models.preharvest import PREHARVEST_FEATURES, fit_crop_intercepts
from furrow.models.store import load_model, load_notes
from furrow.plans import training
from furrow.plans.refresh import deliver_and_serve, refresh
from furrow.queries import scoring
from furrow.queries import training as queries
from furrow.queries.folder import DataFolder
from furrow.small_tables import create_local_df
from furrow.streaming.runner import StreamRun
from tests import by_hand
from tests.building import (
    MODELS,
    to_tuples,
    to_pandas,
    read_pandas,
    make_training_frame,
    collect_sorted,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql


def create_training_df(spark, rows):
    return create_local_df(spark, to_tuples(rows), schemas.TRAINING_TABLE_SCHEMA)


def test_base_model_matches_reference_fit(spark, any_dir):
    rows = to_pandas(queries.train_base_model(spark, any_dir))
    finite_rows = by_hand.filter_finite_rows(read_pandas(any_dir, "crop_records"))
    assert sorted(to_tuples(rows[schemas.LONG_COLUMNS])) == sorted(
        to_tuples(finite_rows)
    )
    by_hand.assert_valid_split(rows)
    assert_allclose(
        rows["prediction"],
        by_hand.predict(rows, rows[~rows["is_test"]], list(BASE.features)),
        atol=1e-5,
    )


def test_enriched_model_matches_reference_fit_and_reports_holdout_metrics(
    spark, any_dir, capsys
):
    rows = to_pandas(queries.train_enriched_model(spark, any_dir))
    assert sorted(to_tuples(rows[schemas.TRAINING_COLUMNS])) == sorted(
        to_tuples(by_hand.labelled(any_dir))
    )
    by_hand.assert_valid_split(rows)
    assert_allclose(
        rows["prediction"], by_hand.predict(rows, rows[~rows["is_test"]]), atol=1e-5
    )
    test = rows[rows["is_test"]]
    assert_allclose(
        rows[["rmse", "mae", "r2"]].drop_duplicates(),
        [by_hand.metrics(test["yield"], test["prediction"])],
    )
    assert "RMSE" in capsys.readouterr().out


def test_train_test_split_is_proportional_per_crop_state_and_year(spark, data_dir):
    rows = to_pandas(queries.train_test_split(spark, data_dir))
    assert len(rows) == (read_pandas(data_dir, "crop_features")["yield"] > 0).sum()
    by_hand.assert_valid_split(rows)
    for dimension in ("crop", "state", "year"):
        for _, group in rows.groupby(dimension):
            by_hand.assert_valid_split(group)


@pytest.mark.parametrize("searched_labels", [0, 128])
def test_unseen_crops_get_last_index_or_are_rejected(
    spark, monkeypatch, searched_labels
):
    monkeypatch.setattr(linear, "MAX_SEARCHED_LABELS", searched_labels)
    train_df = create_training_df(
        spark, make_training_frame(4).assign(crop=["b", "a", "z", "z"])
    )
    test_df = create_training_df(
        spark, make_training_frame(5).assign(crop=["z", "a", "b", "Z", None])
    )
    lenient, strict = (
        to_pandas(fit_model(train_df, spec).score(test_df)).set_index("crop")
        for spec in (ENRICHED, BASE)
    )
    assert lenient["crop_index"].to_dict() == {"z": 0, "a": 1, "b": 2, "Z": 3, None: 3}
    assert lenient["prediction"].notna().all()
    assert strict["prediction"].notna().to_dict() == {
        "z": True,
        "a": True,
        "b": True,
        "Z": False,
        None: False,
    }


def test_constant_feature_is_scaled_to_zero(spark):
    df = create_local_df(
        spark,
        [("RICE", value, 0.1) for value in (1.0, 2.0, 3.0)],
        "crop string, a double, b double",
    )
    assert collect_sorted(
        df.select(*fit_encoder(df, ["a", "b"]).standardized().values())
    ) == [(-1, 0), (0, 0), (1, 0)]


@pytest.mark.parametrize(
    "change",
    [
        {"year": 2016},
        {"production": lambda rows: 2 * rows["area"]},
        {"area": lambda rows: rows["area"] + 1e10},
    ],
    ids=["constant", "collinear", "far from zero"],
)
def test_predictions_match_reference_on_ill_conditioned_data(spark, change):
    train_df = create_training_df(spark, make_training_frame(200).assign(**change))
    rows = to_pandas(fit_model(train_df, ENRICHED).score(train_df))
    assert_allclose(rows["prediction"], by_hand.predict(rows, rows), atol=1e-4)


def test_feature_columns_are_configurable(spark, tmp_path):
    spec = ModelSpec("rain", ("kharif_rainfall", "year"))
    rows = to_pandas(
        training.train_linear(
            create_training_df(spark, make_training_frame(100)), spec, str(tmp_path)
        ).scored
    )
    assert_allclose(
        rows["prediction"],
        by_hand.predict(rows, rows[~rows["is_test"]], list(spec.features)),
    )


def test_saved_model_replaces_previous_and_round_trips(
    spark, tiny_dir, empty_dir, tmp_path
):
    for train_fn in (
        training.train_enriched,
        training.train_preharvest,
        training.train_nonlinear,
    ):
        result = train_fn(
            spark, features=f"{tiny_dir}/crop_features.parquet", model=str(tmp_path)
        )
        assert load_model(spark, str(tmp_path)) == result.model
        assert load_notes(spark, str(tmp_path)) == {"metrics": result.metrics}
    training.train_enriched(
        spark, features=f"{empty_dir}/crop_features.parquet", model=str(tmp_path)
    )
    assert load_model(spark, str(tmp_path)) == result.model


def test_missing_model_raises_file_not_found(spark, tiny_dir, tmp_path):
    for model_path in (
        f"{tmp_path}/nothing",
        f"{tiny_dir}/yield_models.parquet#unknown",
    ):
        with pytest.raises(FileNotFoundError, match="no model"):
            load_model(spark, model_path)


def test_saved_mllib_model_loads_and_matches_native_model(spark, tiny_dir, tmp_path):
    scored_df = training.train_mllib(
        spark, features=f"{tiny_dir}/crop_features.parquet", model=f"{tmp_path}/model"
    )
    rows = to_pandas(scored_df)
    assert_allclose(
        rows["prediction"], by_hand.predict(rows, rows[~rows["is_test"]]), atol=1e-5
    )
    mllib_model = load_model(spark, f"{tmp_path}/model")
    native_model = fit_model(scored_df.where("NOT is_test"), ENRICHED)
    for attr in ("crop_labels", "feature_names", "unseen_crops"):
        assert getattr(mllib_model, attr) == getattr(native_model, attr)
    for attr in ("means", "stds", "coefficients", "intercept"):
        assert_allclose(getattr(mllib_model, attr), getattr(native_model, attr))


def test_base_model_matches_reference_in_native_and_mllib_formats(
    spark, tiny_dir, tmp_path
):
    records_path = f"{tiny_dir}/crop_records.parquet"
    result = training.train_base(spark, records=records_path, model=f"{tmp_path}/own")
    training.train_mllib(
        spark, features=records_path, model=f"{tmp_path}/mllib", base=True
    )
    for name in ("own", "mllib"):
        loaded_model = load_model(spark, f"{tmp_path}/{name}")
        rows = to_pandas(loaded_model.score(result.scored.drop("prediction")))
        assert loaded_model.unseen_crops == "error"
        expected = by_hand.predict(rows, rows[~rows["is_test"]], list(BASE.features))
        assert_allclose(rows["prediction"], expected, atol=1e-5)


def test_empty_training_set_aborts_serving_and_keeps_existing_model(
    spark, empty_dir, tmp_path
):
    data = DataFolder(spark, empty_dir)
    output = tmp_path / "out"
    training.copy_model(spark, source=data.model_location(), model=f"{output}/model")
    inputs = {
        "delivery": data.crop_csv_lines,
        "rainfall": data.rainfall_monthly,
        "readings": data.reading_messages,
    }
    with pytest.raises(training.NoTrainingRowsError, match="no model to serve"):
        deliver_and_serve(
            spark,
            **inputs,
            log=f"{tmp_path}/log",
            output=str(output),
            run=StreamRun(f"{output}/run"),
        )
    with pytest.raises(training.NoTrainingRowsError, match="no usable training rows"):
        training.train_mllib(
            spark, features=data.crop_features, model=f"{output}/model"
        )
    assert (
        not (output / "predictions").exists()
        and load_model(spark, f"{output}/model").model_name == "enriched"
    )


def test_saved_model_metrics_match_sql_across_multiple_scans(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(evaluation, "MODELS_PER_SCAN", 2)
    expected = run_sql(scoring.SAVED_MODEL_METRICS_SQL, awkward_dir)
    assert_same_rows(
        scoring.saved_model_metrics(spark, awkward_dir).toArrow(), expected
    )


def test_daily_refresh_fits_on_training_split(spark, any_dir):
    rows = to_pandas(queries.daily_refresh(spark, any_dir))
    is_usable = (rows["yield"] > 0) & np.isfinite(
        rows[[*schemas.READING_MEASURES, "yield"]]
    ).all(axis=1)
    assert (rows["role"] != "unused").equals(is_usable) and rows[
        "prediction"
    ].notna().equals(is_usable)
    payloads = set(read_pandas(any_dir, "crop_messages")["payload"])
    expected = by_hand.enriched_rows(
        filter(None, map(by_hand.json_object, payloads)), any_dir
    )
    assert sorted(to_tuples(rows[expected.columns])) == sorted(to_tuples(expected))
    usable_rows = rows[is_usable]
    by_hand.assert_valid_split(
        usable_rows.assign(is_test=usable_rows["role"] == "test")
    )
    assert_allclose(
        usable_rows["prediction"],
        by_hand.predict(usable_rows, usable_rows[usable_rows["role"] == "train"]),
        atol=1e-5,
    )


def test_refresh_stops_on_failure_and_is_idempotent_on_replay(
    spark, tiny_dir, tmp_path
):
    data = DataFolder(spark, tiny_dir)
    output = tmp_path / "out"
    with pytest.raises(AnalysisException):
        refresh(
            spark,
            log=data.crop_messages,
            rainfall=f"{tmp_path}/absent.csv",
            output=str(output),
        )
    assert [path.name for path in output.iterdir()] == ["records"]

    log = read_pandas(tiny_dir, "crop_messages")
    pd.concat([log, log.assign(log_offset=log["log_offset"] + 10**9)]).to_parquet(
        tmp_path / "replayed.parquet"
    )
    snapshots = []
    for log_path in (data.crop_messages, f"{tmp_path}/replayed.parquet"):
        result = refresh(
            spark, log=log_path, rainfall=data.rainfall_monthly, output=str(output)
        )
        snapshots.append(
            (
                collect_sorted(result.long_table),
                collect_sorted(result.training_table),
                load_model(spark, result.model),
            )
        )
    assert snapshots[0][:2] == snapshots[1][:2]
    assert_allclose(snapshots[0][2].coefficients, snapshots[1][2].coefficients)


def test_end_to_end_pipeline_serves_newly_trained_model(spark, any_dir):
    rows = to_pandas(queries.refresh_and_serve(spark, any_dir))
    log = read_pandas(any_dir, "reading_messages")
    valid_messages = log[
        [by_hand.decode_reading(payload)[0] == "valid" for payload in log["payload"]]
    ]
    assert set(rows["role"]) == {"train", "test", "live"}
    expected = by_hand.filter_finite_rows(
        by_hand.enriched_rows(by_hand.published_records(any_dir).values(), any_dir)
    )
    expected = expected[expected["yield"] > 0].drop(columns=schemas.DISTRICT_KEY)
    assert sorted(
        to_tuples(rows.loc[rows["role"] != "live", expected.columns])
    ) == sorted(to_tuples(expected))
    assert sorted(rows.loc[rows["role"] == "live", "log_offset"]) == sorted(
        valid_messages["log_offset"]
    )
    assert_allclose(
        rows["prediction"],
        by_hand.predict(rows, rows[rows["role"] == "train"]),
        rtol=1e-9,
        atol=1e-4,
    )


def test_preharvest_model_matches_fit_with_one_hot_encoded_crops(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    is_recent = rows["year"] >= np.unique(rows["year"])[-3]
    train, test = rows[~is_recent], rows[is_recent]

    def build_design_matrix(df):
        return np.column_stack(
            [
                df[PREHARVEST_FEATURES],
                *(df["crop"] == crop for crop in set(train["crop"])),
            ]
        )

    predictions = (
        build_design_matrix(test)
        @ np.linalg.lstsq(build_design_matrix(train), train["yield"])[0]
    )
    predictions[~test["crop"].isin(train["crop"])] = np.nan
    expected = test[[*schemas.CROP_KEY, "yield"]].assign(prediction=predictions)
    actual = to_pandas(queries.preharvest_model(spark, any_dir))
    actual, expected = (
        df.sort_values(list(df), ignore_index=True) for df in (actual, expected)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-7)


def test_preharvest_fit_is_undetermined_when_feature_is_collinear_with_crop(spark):
    rows = make_training_frame(100)
    assert (
        fit_crop_intercepts(
            create_training_df(spark, rows.assign(area=rows["crop"].str.len() / 10))
        )
        is None
    )
    assert (
        fit_crop_intercepts(create_training_df(spark, rows.assign(area=0.1))).slopes[
            "area"
        ]
        == 0
    )


def test_nonlinear_model_outperforms_linear_baseline(spark, data_dir):
    rows = to_pandas(queries.nonlinear_yield_model(spark, data_dir))
    by_hand.assert_valid_split(rows)
    train = rows[~rows["is_test"]]
    test = rows[rows["is_test"]]
    baseline = by_hand.predict(test, train, ["crop_index", *PREHARVEST_FEATURES])
    assert (
        by_hand.metrics(test["yield"], test["prediction"])[1]
        < 0.5 * by_hand.metrics(test["yield"], baseline)[1]
    )


def test_nonlinear_model_ignores_production_and_stays_finite_on_extreme_inputs(
    spark, awkward_dir, tmp_path
):
    model = training.train_nonlinear(
        spark, features=f"{awkward_dir}/crop_features.parquet", model=str(tmp_path)
    ).model
    extreme_rows = make_training_frame(3).assign(
        crop="UNSEEN", area=[-1e300, 0.0, 1e300], year=[-(2**31), 0, 2**31 - 1]
    )
    predictions = to_pandas(
        model.score(create_training_df(spark, extreme_rows).drop("production", "yield"))
    )["prediction"]
    assert (np.isfinite(predictions) & (predictions > 0)).all()


def test_per_crop_models_match_reference_fits(spark, any_dir):
    models = to_pandas(queries.per_crop_models(spark, any_dir)).set_index("crop")
    rows_by_crop = {
        crop: rows
        for crop, rows in by_hand.labelled(any_dir).groupby("crop")
        if len(rows) >= 30
    }
    assert models["row_count"].to_dict() == {
        crop: len(rows) for crop, rows in rows_by_crop.items()
    }
    for crop, rows in rows_by_crop.items():
        model = models.loc[crop]
        expected = by_hand.predict(rows, rows, schemas.READING_NUMBERS)
        assert_allclose(
            model["intercept"] + rows[schemas.READING_NUMBERS] @ model["coefficients"],
            expected,
            atol=1e-5,
        )
        assert_allclose(
            [model["rmse"], model["r2"]], by_hand.metrics(rows["yield"], expected)[::2]
        )


@pytest.mark.parametrize("giant_first", [True, False])
def test_per_crop_fit_is_unaffected_by_large_values_in_another_crop(spark, giant_first):
    rice_rows = make_training_frame(60, crops=("RICE",))
    large_value_rows = make_training_frame(60, seed=1, crops=("GIANT",))
    frames = [
        large_value_rows.assign(production=large_value_rows["production"] + 1e12),
        rice_rows,
    ]
    train_df = create_training_df(
        spark, pd.concat(frames if giant_first else frames[::-1])
    ).coalesce(1)
    scored = to_pandas(
        score_per_crop(create_training_df(spark, rice_rows), fit_per_crop(train_df))
    )
    assert_allclose(
        scored["prediction"],
        by_hand.predict(scored, rice_rows, schemas.READING_NUMBERS),
        rtol=1e-10,
    )


def test_rank_deficient_crop_fit_has_metrics_but_no_predictions(spark):
    rows = make_training_frame(120, crops=("RICE", "OATS")).assign(year=2000)
    rows.loc[rows["crop"] == "OATS", "production"] = 3 * rows["area"]
    models_df = fit_per_crop(create_training_df(spark, rows))
    oats_model, rice_model = models_df.orderBy("crop").collect()
    assert (
        oats_model.coefficients is None
        and oats_model.rmse > 0
        and rice_model.coefficients[0] == 0
    )
    scored = to_pandas(
        score_per_crop(create_training_df(spark, rows), models_df)
    ).dropna()
    assert set(scored["crop"]) == {"RICE"}
    assert by_hand.metrics(scored["yield"], scored["prediction"])[0] == pytest.approx(
        rice_model.rmse
    )


def assert_minimizes_huber_loss(spark, data_dir):
    rows = by_hand.labelled(data_dir)
    design_matrix = by_hand.build_design_matrix(rows, rows)
    labels = rows["yield"].to_numpy()

    def huber_loss(coefficients):
        abs_errors = np.abs(labels - design_matrix @ coefficients)
        return np.where(
            abs_errors <= 500, abs_errors**2 / 2, 500 * (abs_errors - 250)
        ).mean()

    reference_coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(300):
        weighted_transpose = design_matrix.T / np.maximum(
            np.abs(labels - design_matrix @ reference_coefficients), 500
        )
        reference_coefficients = np.linalg.lstsq(
            weighted_transpose @ design_matrix, weighted_transpose @ labels
        )[0]
    actual = (
        to_pandas(queries.robust_yield_model(spark, data_dir))
        .set_index("term")
        .loc[["intercept", *by_hand.FEATURES]]
    )
    assert_allclose(actual["mean_loss"], huber_loss(actual["coefficient"]))
    assert huber_loss(actual["coefficient"]) <= huber_loss(reference_coefficients) * (
        1 + 1e-5
    )


def test_robust_fit_minimizes_huber_loss(spark, any_dir):
    assert_minimizes_huber_loss(spark, any_dir)


def test_robust_fit_minimizes_huber_loss_with_yield_outliers(spark, tmp_path):
    rows = make_training_frame(300).assign(year=2000)
    rows.loc[::30, "yield"] *= 1000
    assert_minimizes_huber_loss(
        spark, write_data_folder(tmp_path, crop_features=to_tuples(rows))
    )


def test_candidate_is_promoted_only_if_strictly_better(spark, tmp_path):
    rows = make_training_frame(300)
    data = DataFolder(spark, write_data_folder(tmp_path, crop_features=to_tuples(rows)))
    paths = {
        "features": data.crop_features,
        "serving": f"{tmp_path}/serving",
        "candidate": f"{tmp_path}/candidate",
    }
    training.copy_model(spark, source=data.model_location(), model=paths["serving"])

    comparison = to_pandas(training.challenge_model(spark, **paths)).set_index("model")
    train = rows[rows["year"] < 2009]
    test = rows[rows["year"] >= 2009]
    rmse, mae, _ = by_hand.metrics(test["yield"], by_hand.predict(test, train))
    assert comparison.loc["candidate"].tolist() == [
        len(test),
        pytest.approx(rmse),
        pytest.approx(mae),
        True,
    ]
    current_metrics = by_hand.metrics(
        test["yield"], by_hand.predict_with_saved_model(test, str(tmp_path))
    )[:2]
    assert comparison.loc["current"].tolist() == [
        len(test),
        *map(pytest.approx, current_metrics),
        False,
    ]
    assert load_model(spark, paths["serving"]) == load_model(spark, paths["candidate"])
    assert load_notes(spark, paths["candidate"])["metrics"]["rmse"] == pytest.approx(
        rmse
    )
    rerun_df = training.challenge_model(spark, **paths)
    assert collect_sorted(rerun_df.select("model", "serving")) == [
        ("candidate", False),
        ("current", True),
    ]


def test_rank_deficient_candidate_is_not_promoted(spark, tmp_path):
    rows = make_training_frame(300).assign(production=lambda rows: rows["area"])
    comparison = collect_sorted(
        queries.retrain_and_promote(
            spark, write_data_folder(tmp_path, crop_features=to_tuples(rows))
        )
    )
    assert comparison[0][2:] == (None, None, False) and comparison[1][-1]


def test_serving_model_is_loadable_after_partial_write(spark, empty_dir, tmp_path):
    training.copy_model(
        spark, source=f"{empty_dir}/yield_models.parquet#base", model=str(tmp_path)
    )
    (tmp_path / "0000000002.json.stopped.draft").write_text('{"kind": "lin')
    assert load_model(spark, str(tmp_path)).intercept == MODELS[0][-1]
