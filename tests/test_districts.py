import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from furrow.queries import yields
from furrow.schemas import DISTRICT_KEY, SERIES_KEY
from tests import by_hand
from tests.building import (
    to_tuples,
    to_pandas,
    read_pandas,
    collect_sorted,
    write_data_folder,
)


def make_harvest(district, year=2000, crop="RICE", area=1.0, crop_yield=1000.0):
    return "alpha", district, year, crop, area, 1.0, crop_yield


@pytest.fixture(scope="module")
def crowded_dir(data_dir, tmp_path_factory):
    """Write a dataset where crop mixes are near-identical for a third of districts and identical for many others."""
    areas = 1 + 1e-4 * np.random.default_rng(0).random((280, 3))
    rows = to_tuples(read_pandas(data_dir, "crop_records")) + [
        make_harvest(f"Copy {i}") for i in range(200)
    ]
    for i, district_areas in enumerate(areas):
        rows += [
            make_harvest(f"Near {i}", crop=crop, area=area)
            for crop, area in zip(("RICE", "WHEAT", "OATS"), district_areas)
        ]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), crop_records=rows)


def test_yield_index_matches_two_way_least_squares_solution(spark, tiny_dir):
    harvests_pdf = by_hand.harvests(tiny_dir)
    counts = harvests_pdf["year"].value_counts().sort_index()
    design_matrix = np.column_stack(
        [
            pd.get_dummies(harvests_pdf["year"]),
            pd.get_dummies(harvests_pdf.groupby(SERIES_KEY).ngroup()),
        ]
    )
    year_effects = np.linalg.lstsq(
        design_matrix.astype(float), np.log(harvests_pdf["yield"])
    )[0][: len(counts)]
    actual = to_pandas(yields.like_for_like_yield_index(spark, tiny_dir)).sort_values(
        "year"
    )
    assert_allclose(
        actual.T,
        [
            counts.index,
            counts,
            100 * np.exp(year_effects - year_effects[counts.argmax()]),
        ],
    )


def test_yield_index_chains_overlapping_series_and_is_null_for_disconnected_years(
    spark, tmp_path
):
    series = {
        "A": {2000: 100.0, 2001: 200.0},
        "B": {2001: 10.0, 2002: 30.0},
        "C": {2002: 4.0, 2003: 2.0},
        "D": {1990: 5.0, 1991: 6.0},
    }
    rows = [
        make_harvest(district, year, crop_yield=value)
        for district in series
        for year, value in series[district].items()
    ]
    input_dir = write_data_folder(tmp_path, crop_records=rows)
    actual = to_pandas(yields.like_for_like_yield_index(spark, input_dir)).sort_values(
        "year"
    )
    assert_allclose(actual["yield_index"], [np.nan, np.nan, 50, 100, 300, 150])


def test_yield_index_chains_across_thousands_of_years(spark, tmp_path):
    rows = [
        make_harvest(str(year), year + step, crop_yield=1.001**step)
        for year in range(2500)
        for step in (0, 1)
    ]
    actual = to_pandas(
        yields.like_for_like_yield_index(
            spark, write_data_folder(tmp_path, crop_records=rows)
        )
    )
    assert len(actual) == 2501
    assert_allclose(actual["yield_index"], 100 * 1.001 ** (actual["year"] - 1))


def test_approx_quantiles_are_observed_yields_within_rank_tolerance(spark, any_dir):
    records_pdf = read_pandas(any_dir, "crop_records")
    records_pdf = records_pdf[
        (records_pdf["yield"] > 0) & np.isfinite(records_pdf["yield"])
    ]
    groups = {
        key: np.sort(group)
        for key, group in records_pdf.groupby(["crop", records_pdf["year"] // 10 * 10])[
            "yield"
        ]
    }
    actual = collect_sorted(yields.approx_yield_quantiles(spark, any_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for crop, decade, count, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in groups[crop, decade][min_rank - 1 : max_rank]
