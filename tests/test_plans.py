"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest

from furrow.execution import needs_repartition
from furrow.operators import deliveries, wide
from furrow.operators.enrich import enrich_crops
from furrow.operators.messages import with_parsed_records
from furrow.operators.readings import get_valid_readings
from furrow.operators.records import count_versions, disputed_versions, resolve
from furrow.operators.reshape import to_long
from furrow.queries import yields
from furrow.queries.folder import DataFolder
from furrow.sources.csv_files import read_delivery
from furrow.sources.message_log import FolderLog


@pytest.fixture
def data(spark, tiny_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield DataFolder(spark, tiny_dir)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reshaping_scans_and_parses_once_without_shuffle_or_python_udf(spark, data):
    plan = get_executed_plan(
        to_long(with_parsed_records(FolderLog(spark, data.crop_messages).stored()))
    )
    assert plan.count("FileScan") == plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_wide_log_is_parsed_as_struct_without_per_column_map_lookups(data):
    plan = get_executed_plan(wide.messages_to_wide(data.crop_log()))
    assert "from_json(StructField(" in plan and not re.search(r"cells#\d+\[", plan)


def test_scoring_readings_runs_each_parse_once_without_shuffle_or_python_udf(
    spark, data
):
    readings_df = get_valid_readings(FolderLog(spark, data.reading_messages).stored())
    plan = get_executed_plan(
        data.enriched_model().score(readings_df).filter("prediction < 0")
    )
    assert plan.count("from_json") == 3
    assert "Exchange" not in plan and "Python" not in plan


def test_publishing_scans_lines_once_for_layout_and_once_for_cells(
    spark, data, monkeypatch
):
    monkeypatch.setattr(deliveries, "broadcast_if_small", lambda df, _max_rows: df)
    assert (
        get_executed_plan(
            deliveries.to_messages(read_delivery(spark, data.crop_csv_lines))
        ).count("FileScan")
        == 2
    )


def test_only_large_inputs_in_few_files_need_repartition(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism

    def make_parquet_df(name, num_rows, num_files):
        spark.range(num_rows, numPartitions=num_files).selectExpr(
            "sha(string(id))"
        ).write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    many_files_df = make_parquet_df("many", 20_000 * parallelism, parallelism)
    assert (
        needs_repartition(make_parquet_df("large", 20_000, 1))
        == needs_repartition(many_files_df, max_files=1)
        == (parallelism > 1)
    )
    assert not needs_repartition(many_files_df) and not needs_repartition(
        make_parquet_df("trickle", 10, 1)
    )


def test_enrichment_uses_inner_broadcast_join_without_shuffling_crop_rows(data):
    plan = get_executed_plan(enrich_crops(data.records(), data.rainfall()))
    assert (
        "BroadcastHashJoin" in plan
        and "Inner" in plan
        and "hashpartitioning" not in plan
    )


def test_partial_deduplication_precedes_shuffle_and_filters_are_pushed_down(data):
    plan = get_executed_plan(data.harvests())
    assert (
        plan.index("Exchange")
        < plan.index("Partial")
        < plan.index("GreaterThan(yield,0.0)")
    )


@pytest.mark.parametrize("outcome", [resolve, disputed_versions])
def test_resolving_duplicates_reuses_shuffle_and_sort_from_count_versions(
    data, outcome
):
    plan = get_executed_plan(outcome(count_versions(data.records())))
    assert plan.count("Exchange") == plan.count("Sort ") == plan.count("FileScan") == 1


def test_label_filter_is_pushed_down_to_scan(data):
    assert "GreaterThan(yield,0.0)" in get_executed_plan(data.labelled())


@pytest.mark.parametrize(
    "query",
    [
        yields.yield_year_over_year,
        yields.low_yield_spells,
        yields.smoothed_yield_forecast,
    ],
)
def test_series_reports_shuffle_once_by_key_and_once_by_series(spark, tiny_dir, query):
    assert get_executed_plan(query(spark, tiny_dir)).count("Exchange") == 2
