from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from furrow.llm import mixing, queries
from furrow.llm.mixing import (
    OTHER_SOURCES,
    mix_sources,
    preview_schedule,
    compute_temperature_weights,
)
from furrow.small_tables import create_local_df
from tests.building import to_pandas, read_pandas, collect_sorted


def make_sources_df(spark, sizes):
    return create_local_df(
        spark, enumerate(Counter(sizes).elements()), "doc_id long, source string"
    )


def assert_proportional_mix(schedule, weights):
    """Assert that each source deviates from its target share by less than one block after every slot."""
    total = sum(weights.values())
    elapsed = np.arange(1, len(schedule) + 1)
    for source, weight in weights.items():
        assert (
            abs(np.cumsum(np.asarray(schedule) == source) * total - elapsed * weight)
            < total
        ).all()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 4) | st.integers(1, 300), min_size=1, max_size=12))
def test_schedule_deviates_from_target_shares_by_less_than_one_block(weights):
    slots = sorted(
        (slot, source)
        for source, source_slots in enumerate(preview_schedule(weights))
        for slot in source_slots
    )
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert_proportional_mix(
        2 * [source for _, source in slots], dict(enumerate(weights))
    )


def test_decimal_weights_are_exact_and_irrational_weights_are_approximated():
    assert preview_schedule([0.7, 0.25, 0.05]) == preview_schedule([14, 5, 1])
    assert list(map(len, preview_schedule([2**0.5, 1]))) == [58_579, 41_421]


def test_mix_matches_earliest_deadline_first_schedule(spark):
    sizes = {"web": 900, "code": 200, "books": 53, "talk": 90}
    weights = {"web": 12, "code": 5, "books": 2, "talk": 2}
    used, expected = Counter(), []
    while True:
        released = [
            source
            for source in weights
            if used[source] * 21 // weights[source] <= len(expected)
        ]
        source = min(
            released, key=lambda source: -(-(used[source] + 1) * 21 // weights[source])
        )
        if used[source] == sizes[source]:
            break
        expected.append((len(expected), source, used[source]))
        used[source] += 1
    documents_df = make_sources_df(spark, sizes)
    mix_df = mix_sources(documents_df, weights)
    assert (
        collect_sorted(mix_df.where("selected").select("slot", "source", "block"))
        == expected
    )
    assert mix_df.where("slot >= release AND slot < deadline").count() == sum(
        sizes.values()
    )
    assert collect_sorted(
        mix_sources(documents_df.repartition(3), weights)
    ) == collect_sorted(mix_df)


def test_blocks_can_be_measured_in_tokens(spark):
    documents_df = make_sources_df(spark, {"long": 100, "short": 400}).withColumn(
        "n", expr("if(source = 'long', 50, 5)")
    )
    mix_pdf = to_pandas(
        mix_sources(
            documents_df, {"long": 1, "short": 1}, block_size=100, size=col("n")
        ).where("selected")
    )
    assert (mix_pdf.groupby("slot")["n"].sum() == 100).all()
    assert mix_pdf.groupby("source")["n"].sum().to_dict() == {
        "long": 2100,
        "short": 2000,
    }


def test_handles_edge_case_rows_and_weights(spark, cluttered):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (2, None),
        (3, "unlisted"),
        (4, "unwanted"),
    ]
    documents_df = cluttered(
        create_local_df(spark, rows, "doc_id long, source string"),
        "slot",
        "stream",
        "turn",
    )
    mix_df = mix_sources(
        documents_df,
        {"a": 1, "absent": 9, "unwanted": 0, OTHER_SOURCES: 1},
        size=lit(None),
    )
    actual = collect_sorted(
        mix_df.select(
            "slot", "selected", "target_share", col("source").eqNullSafe("a"), "stream"
        )
    )
    assert actual[0] == (None, False, None, False, "mine")
    assert actual[1:] == [(slot, True, 0.5, slot % 2 == 0, "mine") for slot in range(5)]
    assert (
        collect_sorted(mix_sources(documents_df, {}).select("slot", "selected"))
        == [(None, False)] * 6
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(documents_df, {"a": -1})


def test_temperature_weights_are_exact_quotas_capped_at_source_size(spark):
    assert compute_temperature_weights(
        make_sources_df(spark, {"a": 900, "b": 400})
    ) == {"a": 546, "b": 364}
    weights = compute_temperature_weights(
        make_sources_df(spark, {"huge": 9000, "small": 993, "tiny": 4, None: 3})
    )
    assert weights == {"huge": 6000, "small": 993, "tiny": 4, OTHER_SOURCES: 3}


def test_rare_source_is_fully_selected_at_exact_share(spark):
    documents_df = spark.range(300_000).selectExpr(
        "id AS doc_id", "if(id < 3, 'rare', 'web') AS source"
    )
    mix_pdf = to_pandas(
        mix_sources(documents_df, compute_temperature_weights(documents_df))
    ).sort_values("slot")
    rare_pdf = mix_pdf[mix_pdf["source"] == "rare"]
    assert (
        rare_pdf["selected"].all() and (rare_pdf["target_share"] == 3 / 210_000).all()
    )
    assert list(rare_pdf["release"]) == [0, 70_000, 140_000]
    assert_proportional_mix(
        mix_pdf.loc[mix_pdf["selected"], "source"], {"rare": 3, "web": 209_997}
    )


def test_shares_are_not_rounded_to_shorten_schedule_period(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_TURNS_PER_WRITE", 4)
    documents_df = make_sources_df(spark, {"rare": 3, "web": 6})
    mix_df = mix_sources(documents_df, {"rare": 1, "web": 10**12 - 1})
    actual = collect_sorted(
        mix_df.where("source = 'rare'").select("release", "deadline", "target_share")
    )
    assert actual == [
        (block * 10**12, (block + 1) * 10**12, 1e-12) for block in range(3)
    ]
    assert collect_sorted(mix_df.where("selected").select("slot", "source")) == [
        (slot, "web") for slot in range(6)
    ]
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(documents_df, {"rare": 1, "web": 1e30})


def test_long_tail_sources_get_individual_shares_and_are_mixed_proportionally(spark):
    sizes = {"hot": 6000} | {f"site{i}": 8 + i % 5 for i in range(1500)}
    documents_df = make_sources_df(spark, sizes)
    mix_pdf = to_pandas(
        mix_sources(documents_df, compute_temperature_weights(documents_df))
    ).sort_values("slot")
    # In a 14,700-document mix, sources with 8 or 9 documents are capped at their size; the rest split the remainder.
    scale = (14_700 - 300 * (8 + 9)) / sum(
        size**0.5 for size in sizes.values() if size > 9
    )
    quotas = {source: min(size, scale * size**0.5) for source, size in sizes.items()}
    assert np.allclose(
        mix_pdf["target_share"],
        mix_pdf["source"].map(quotas) / sum(quotas.values()),
        rtol=1e-12,
        atol=0,
    )
    assert len(mix_pdf) == sum(sizes.values()) and mix_pdf["slot"].is_unique
    assert (
        mix_pdf["slot"]
        .between(mix_pdf["release"], mix_pdf["deadline"], inclusive="left")
        .all()
    )
    selected_pdf = mix_pdf[mix_pdf["selected"]]
    assert list(selected_pdf["slot"]) == list(range(len(selected_pdf))) and len(
        selected_pdf
    ) >= 0.7 * len(mix_pdf)
    source_ids = {source: i for i, source in enumerate(quotas)}
    assert_proportional_mix(
        selected_pdf["source"].map(source_ids), dict(enumerate(quotas.values()))
    )


def test_query_returns_all_documents_and_mixes_proportionally(spark, data_dir):
    mix_pdf = to_pandas(queries.source_mix(spark, data_dir)).sort_values("slot")
    assert sorted(mix_pdf["doc_id"]) == sorted(
        read_pandas(data_dir, "documents")["doc_id"]
    )
    assert mix_pdf["selected"].mean() >= 0.7
    assert_proportional_mix(
        mix_pdf.loc[mix_pdf["selected"], "source"],
        dict(zip(mix_pdf["source"], mix_pdf["target_share"])),
    )
