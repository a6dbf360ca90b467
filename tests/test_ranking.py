import numpy as np
import pandas as pd
import pytest

from furrow.operators import ranking
from furrow.small_tables import broadcast_if_small, collect_bounded, create_local_df
from tests.building import to_tuples, to_pandas, collect_sorted


@pytest.mark.parametrize("sorted_rows", [20, 1_000_000])
def test_order_statistics_are_exact_for_any_distribution(
    spark, monkeypatch, sorted_rows
):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", sorted_rows)
    rng = np.random.default_rng(0)
    groups = {
        "both signs": rng.normal(0, 1e6, 1001),
        "ties": rng.integers(-1, 2, 3000).astype(float),
        "narrow": np.append(1000 + rng.random(4000) * 1e-9, 1001),
        "extremes": np.array([5e-324, 1e-300, 1.0, 1e300, np.inf, -np.inf, -1e308]),
        "single": np.array([4.0]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(spark, rows, "name string, value double")
    rank_fns = {
        "least": lambda size: size * 0 + 1,
        "median": ranking.quantile_rank(1, 2),
        "greatest": lambda size: size,
    }
    expected = {
        name: (
            len(values),
            values.min(),
            np.sort(values)[(len(values) - 1) // 2],
            values.max(),
        )
        for name, values in groups.items()
    }
    group_stats_df = ranking.compute_order_statistics(df, ["name"], "value", rank_fns)
    row_stats_df = ranking.with_order_statistics(df, ["name"], "value", rank_fns)
    assert collect_sorted(group_stats_df) == sorted(
        (name, *stats) for name, stats in expected.items()
    )
    assert collect_sorted(row_stats_df) == sorted(
        (name, value, *expected[name]) for name, value in rows
    )


def test_large_rank_ties_are_broken_by_next_sort_column(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", 20)
    rng = np.random.default_rng(0)
    pairs = sorted(zip(rng.choice([5.0, 5.0, 5.0, 5.001], 2000), rng.random(2000)))
    df = create_local_df(spark, pairs, "first double, second double")
    result_df = ranking.find_values_at_ranks(
        df, [], ["first", "second"], {"middle": ranking.quantile_rank(1, 2)}
    )
    assert collect_sorted(result_df) == [(2000, "middle", *pairs[999])]


def test_running_max_propagates_across_blocks_and_regions(spark):
    rng = np.random.default_rng(0)
    positions = np.unique(
        [rng.integers(-(2**bits), 2**bits, 200) for bits in (10, 18, 41, 62)]
    )
    input_pdf = pd.DataFrame(
        {
            "position": positions,
            "value": rng.integers(-1000, 1000, len(positions)).cumsum(),
        }
    )
    df = create_local_df(
        spark,
        to_tuples(input_pdf.sample(frac=1, random_state=0)),
        "position bigint, value bigint",
    )
    result_pdf = to_pandas(
        ranking.with_running_max(df, "position", "value", "so_far")
    ).sort_values("position")
    assert result_pdf["so_far"].tolist() == input_pdf["value"].cummax().tolist()


def test_join_side_over_broadcast_limit_is_not_hinted_or_truncated(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    small_df, large_df = (
        broadcast_if_small(spark.range(size), max_rows=10) for size in (10, 50)
    )
    assert has_broadcast_hint(small_df) and not has_broadcast_hint(large_df)
    assert spark.range(100).join(large_df, "id").count() == 50


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 crops"):
        collect_bounded(spark.range(4), "crops", max_rows=3)
