"""Tests for reports, using small inputs with hand-calculated expected results."""

from pytest import approx

from furrow.models.linear import ENRICHED
from furrow.queries import scoring, yields
from tests.building import (
    make_message,
    make_rainfall_row,
    make_reading,
    collect_sorted,
    write_data_folder,
)

# This model predicts 1000 + annual rainfall + 1000 * soil moisture.
RAIN_MODEL = (
    "enriched",
    "keep",
    [],
    list(ENRICHED.features),
    [0.0] * 8,
    [1.0] * 8,
    [0, 0, 0, 0, 1, 0, 1000, 0],
    1000,
)


def make_yield_rows(district, yield_by_year):
    return [
        ("alpha", district, year, "RICE", 2.0, 1.0, float(value))
        for year, value in yield_by_year.items()
    ]


def labelled(crop, crop_yield, area=1.0):
    """Return a labelled row for which RAIN_MODEL predicts 1000 + 1200 + 900."""
    return "alpha", "North", 2000, crop, area, 1.0, 1200.0, 800.0, 0.9, 0.5, crop_yield


def test_trends_require_five_harvests_and_skip_missing_years(spark, tmp_path):
    rows = make_yield_rows(
        "Flat", dict.fromkeys(range(2000, 2005), 7)
    ) + make_yield_rows("Short", dict.fromkeys(range(2000, 2004), 7))
    # With mean year 2004 and mean yield 30, the centered sums are Sxx = 40, Syy = 1000 and Sxy = 160.
    rows += make_yield_rows(
        "Rising", {2000: 10, 2002: 30, 2004: 20, 2006: 50, 2008: 40}
    )
    assert collect_sorted(
        yields.yield_trends(spark, write_data_folder(tmp_path, crop_records=rows))
    ) == [
        ("alpha", "Flat", "RICE", 5, 2000, 2004, 7, 0, None),
        (
            "alpha",
            "Rising",
            "RICE",
            5,
            2000,
            2008,
            30,
            approx(160 / 40),
            approx(160**2 / 40_000),
        ),
    ]


def test_attainable_yield_is_tenth_lowest_of_eleven_districts(spark, tmp_path):
    district_yields = [100, 200, 200, 300, 400, 500, 600, 700, 800, 900, 5000]
    rows = [
        row
        for i, value in enumerate(district_yields)
        for row in make_yield_rows(f"{i:02d}", {2000: value})
    ]
    actual = collect_sorted(
        yields.yield_gaps(
            spark,
            write_data_folder(
                tmp_path, crop_records=rows + make_yield_rows("Alone", {2001: 50})
            ),
        )
    )
    lowest, *_, highest, single_district = (row[4:] for row in actual)
    assert (lowest, highest, single_district) == (
        (100, 11, 900, 800, 1.6),
        (5000, 11, 900, 0, 0),
        (50, 1, 50, 0, 0),
    )


def test_drought_year_is_strictly_below_80_percent_of_normal_monsoon(spark, tmp_path):
    monsoon_by_year = {2000: 500, 2001: 800, 2002: 1200, 2003: 1500, 2004: -5}
    rainfall_rows = [
        make_rainfall_row("Alpha", str(year), (str(total), "0", "0", "0"))
        for year, total in monsoon_by_year.items()
    ]
    crop_rows = make_yield_rows("North", {2000: 600, 2001: 1000, 2002: 1400, 2004: 9})
    input_dir = write_data_folder(
        tmp_path, crop_records=crop_rows, rainfall_monthly=rainfall_rows
    )
    assert collect_sorted(yields.drought_yield_loss(spark, input_dir)) == [
        ("alpha", "RICE", 1, 2, 600, 1200, 0.5)
    ]


def test_low_yield_spell_ends_at_missing_year_or_75_percent_of_median(spark, tmp_path):
    yield_by_year = dict.fromkeys(range(1990, 1998), 100) | {
        2000: 70,
        2001: 20,
        2002: 74,
        2004: 10,
        2005: 75,
        2006: 10,
    }
    result_df = yields.low_yield_spells(
        spark,
        write_data_folder(
            tmp_path, crop_records=make_yield_rows("North", yield_by_year)
        ),
    )
    assert collect_sorted(result_df) == [
        ("alpha", "North", "RICE", 2000, 2002, 3, 20, 100)
    ]


def test_prediction_intervals_use_per_crop_residuals_with_at_least_fifty_rows(
    spark, tmp_path
):
    rows = [labelled("RICE", 3100.0 + residual) for residual in range(1, 51)] + [
        labelled("OATS", 3000.0)
    ] * 9
    messages = [
        make_message(0, make_reading()),
        make_message(1, make_reading(crop="OATS")),
    ]
    input_dir = write_data_folder(
        tmp_path,
        crop_features=rows,
        reading_messages=messages,
        yield_models=[RAIN_MODEL],
    )
    assert collect_sorted(scoring.prediction_intervals(spark, input_dir)) == [
        (0, "RICE", 50, 3100, 46, 3054, 3146),
        (1, "OATS", 59, 3100, 100, 3000, 3200),
    ]


def test_scenarios_adjust_soil_moisture_with_rainfall(spark, tmp_path):
    rows = [labelled("RICE", 1.0, area) for area in (10.0, 30.0)]
    result_df = scoring.rainfall_scenarios(
        spark,
        write_data_folder(tmp_path, crop_features=rows, yield_models=[RAIN_MODEL]),
    )
    assert collect_sorted(result_df) == [
        ("alpha", "RICE", percent, 2, approx(prediction), approx(production))
        for percent, prediction, production in (
            (70, 2500, 100),
            (85, 2800, 112),
            (100, 3100, 124),
            (115, 3400, 136),
        )
    ]
