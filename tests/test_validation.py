import numpy as np
import pytest
from numpy.testing import assert_allclose

from furrow.queries import training as queries
from tests import by_hand
from tests.building import to_tuples, to_pandas, make_training_frame, write_data_folder
from tests.by_hand import FEATURES


def test_coefficients_and_standard_errors_match_ols(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    design_matrix = by_hand.build_design_matrix(rows, rows)
    coefficients, rss, *_ = np.linalg.lstsq(design_matrix, rows["yield"])
    std_errors = np.sqrt(
        rss
        / (len(rows) - len(coefficients))
        * np.diag(np.linalg.inv(design_matrix.T @ design_matrix))
    )
    actual = (
        to_pandas(queries.model_coefficients(spark, any_dir))
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )
    features = by_hand.with_crop_index(rows, rows)[FEATURES]
    assert_allclose(
        actual.T,
        [
            [np.nan, *features.mean()],
            [np.nan, *features.std()],
            coefficients,
            std_errors,
        ],
    )


def test_constant_feature_is_excluded_from_fit(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, crop_features=to_tuples(make_training_frame(50).assign(area=0.1))
    )
    actual = to_pandas(queries.model_coefficients(spark, folder)).set_index("term")
    assert_allclose(actual.loc["area"], [0.1, 0, 0, np.nan])
    assert actual["std_error"].drop("area").notna().all()


@pytest.mark.parametrize(
    "rows",
    [
        make_training_frame(50).assign(
            area=lambda rows: rows["production"] + rows["year"]
        ),
        make_training_frame(9),
    ],
    ids=["collinear", "no residual freedom"],
)
def test_undetermined_fit_has_null_coefficients(spark, tmp_path, rows):
    actual = to_pandas(
        queries.model_coefficients(
            spark, write_data_folder(tmp_path, crop_features=to_tuples(rows))
        )
    )
    assert (
        actual[["coefficient", "std_error"]].isna().all(axis=None)
        and actual["feature_mean"].count() == 8
    )


def test_ablation_refits_every_variant(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    variants = {"enriched": FEATURES, "base": FEATURES[:4]}
    variants |= {
        f"without_{name}": [other for other in FEATURES if other != name]
        for name in FEATURES
    }
    expected = [
        by_hand.metrics(rows["yield"], by_hand.predict(rows, rows, features))[::2]
        for features in variants.values()
    ]
    assert_allclose(
        to_pandas(queries.feature_ablation(spark, any_dir))
        .set_index("variant")
        .loc[list(variants)],
        expected,
    )


def test_ridge_folds_match_direct_fits(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    actual = to_pandas(queries.cross_validate_ridge(spark, any_dir))
    assert len(actual.drop_duplicates(["penalty", "fold"])) == len(actual) == 25
    for result in actual.itertuples():
        train = rows[rows["year"] % 5 != result.fold]
        test = rows[rows["year"] % 5 == result.fold]
        design_matrix = by_hand.build_design_matrix(train, train)
        penalty_matrix = (
            len(train) * result.penalty * np.diag([0] + [1] * len(FEATURES))
        )
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty_matrix,
            design_matrix.T @ train["yield"],
        )
        rmse = by_hand.metrics(
            test["yield"], by_hand.build_design_matrix(test, train) @ coefficients
        )[0]
        assert (result.test_rows, result.rmse) == (
            len(test),
            pytest.approx(rmse, rel=1e-9),
        )
    assert actual["is_best"].equals(
        actual["penalty"] == actual.groupby("penalty")["rmse"].mean().idxmin()
    )


def test_backtest_predicts_each_year_from_prior_years(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    expected = [
        [
            year,
            len(train),
            len(test),
            *by_hand.metrics(test["yield"], by_hand.predict(test, train)),
        ]
        for year, test in rows.groupby("year")
        if len(train := rows[rows["year"] < year]) >= 200
    ]
    assert_allclose(
        to_pandas(queries.backtest_by_year(spark, any_dir)).sort_values("year"),
        expected,
    )


def test_backtest_rmse_is_null_for_years_with_rank_deficient_fit(spark, tmp_path):
    rows = make_training_frame(600).assign(year=np.repeat([2000, 2001, 2002], 200))
    rows.loc[rows["year"] == 2000, "area"] = rows["production"]
    actual = to_pandas(
        queries.backtest_by_year(
            spark, write_data_folder(tmp_path, crop_features=to_tuples(rows))
        )
    )
    assert actual.set_index("year")["rmse"].notna().to_dict() == {
        2001: False,
        2002: True,
    }


@pytest.mark.parametrize(
    "any_dir", ["tiny_dir", "data_dir", "awkward_dir"], indirect=True
)
def test_model_families_are_evaluated_on_same_holdout_set(spark, any_dir):
    rows = to_pandas(queries.nonlinear_yield_model(spark, any_dir))
    train = rows[~rows["is_test"]]
    test = rows[rows["is_test"]]
    actual = to_pandas(queries.compare_model_families(spark, any_dir)).set_index(
        "family"
    )
    assert set(actual.index) == {
        "base",
        "enriched",
        "per_crop",
        "preharvest",
        "nonlinear",
    }
    is_rejected = test["crop"].map(train["crop"].value_counts()).fillna(0) < 30
    assert (
        actual.loc["per_crop", "refused_rows"] == is_rejected.sum()
        and (actual["scored_rows"] == (~is_rejected).sum()).all()
    )
    test = test[~is_rejected]
    for family, predictions in (
        ("enriched", by_hand.predict(test, train)),
        ("nonlinear", test["prediction"]),
    ):
        assert_allclose(
            actual.loc[family],
            [len(test), *by_hand.metrics(test["yield"], predictions), 0],
        )
