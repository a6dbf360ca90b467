import csv
import io
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from furrow.functions.csv_text import split_cells
from furrow.functions.draws import keyed_uniform
from furrow.functions.names import state_key
from furrow.functions.numbers import to_measure, to_number, to_year
from furrow.functions.statistics import error_metrics
from furrow.small_tables import create_local_df
from tests.building import to_pandas


def apply_to_texts(spark, column_fn, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_to_number_parses_only_decimals_and_to_measure_also_accepts_infinity(spark):
    valid = {
        "1": 1,
        " -2.50\t": -2.5,
        "+.5": 0.5,
        "7.": 7,
        "1.2E+3": 1200,
        "1e999": math.inf,
        "\u00a03\u3000": 3,
    }
    infinite = {
        "-inf": -math.inf,
        "inf": math.inf,
        " +INFINITY ": math.inf,
        "Infinity": math.inf,
    }
    invalid = dict.fromkeys(
        [
            None,
            "",
            " ",
            "NA",
            "NaN",
            "1,204.5",
            "1.2.3",
            "5d",
            "0x10",
            "1e",
            "-",
            "1 2",
            "१",
        ]
    )
    invalid |= dict.fromkeys(['inf"', '"inf', '"inf"', "infinit"])
    expected = valid | infinite | invalid
    assert apply_to_texts(spark, to_measure, expected) == expected
    assert apply_to_texts(spark, to_number, expected) == expected | dict.fromkeys(
        infinite
    )


def test_to_year_truncates_fractional_part(spark):
    valid = {
        "1966": 1966,
        " 1966.7 ": 1966,
        "-3.9": -3,
        "2147483647": 2**31 - 1,
        "\u00a01966\u2003": 1966,
    }
    invalid = dict.fromkeys([None, "", "n/a", "1987*", "2e3", "2147483648", "2004-Q1"])
    assert apply_to_texts(spark, to_year, valid | invalid) == valid | invalid


def test_state_key_lowercases_and_trims_only_ascii_spaces(spark):
    expected = {
        "  ÉSTE ": "éste",
        "Alpha\t": "alpha\t",
        "\u00a0Alpha": "\u00a0alpha",
        None: None,
    }
    assert apply_to_texts(spark, state_key, expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é\t', max_size=5), min_size=2, max_size=6),
        min_size=30,
        max_size=60,
    )
)
def test_split_cells_round_trips_csv_records(spark, records):
    def to_csv_line(cells):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(cells)
        return buffer.getvalue()

    expected = {to_csv_line(cells): cells for cells in records}
    assert apply_to_texts(spark, split_cells, expected) == expected


def test_split_cells_preserves_very_long_quoted_cell(spark):
    long_cell = 'a "b", ' * 50_000
    line = 'x,"' + long_cell.replace('"', '""') + '",'
    assert apply_to_texts(spark, split_cells, [line]) == {line: ["x", long_cell, ""]}


def test_keyed_samples_are_uniform_independent_and_unaffected_by_partitioning(spark):
    def generate_samples(num_partitions):
        columns = [keyed_uniform(["id"], salt).alias(salt) for salt in ("a", "b")]
        return to_pandas(
            spark.range(20_000)
            .repartition(num_partitions)
            .select("id", *columns)
            .orderBy("id")
        )

    samples_pdf = generate_samples(1)
    assert samples_pdf.equals(generate_samples(7))
    assert samples_pdf["a"].between(0, 1, inclusive="left").all()
    assert (
        np.abs(np.sort(samples_pdf["a"]) - np.linspace(0, 1, len(samples_pdf))).max()
        < 0.015
    )
    assert abs(samples_pdf["a"].corr(samples_pdf["b"])) < 0.03


def test_error_metrics_skip_null_predictions_and_return_null_r2_for_constant_target(
    spark,
):
    df = create_local_df(
        spark, [(5.0, 8.0), (5.0, 2.0), (70.0, None)], "yield double, prediction double"
    )
    assert tuple(df.agg(*error_metrics()).first()) == (3.0, 3.0, None)
