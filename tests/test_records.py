import itertools
import math

import numpy as np
import pytest

from furrow import schemas
from furrow.operators import ranking, records
from furrow.plans.records import load_keyed_table, merge_log, resolve_records
from furrow.small_tables import create_local_df
from tests.building import (
    make_crop_record,
    in_order,
    make_message,
    count_rows_on_disk,
    collect_sorted,
    write_rows,
)

RECORD_KEY = ("alpha", "North", 2000)


def test_resolve_writes_conflicting_versions_separately_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        (" Alpha", "North", 2000, "RICE", 1.0, 9.0, 9.0),
        (*RECORD_KEY, "RICE", 1.0, 9.0, 9.0),
        (*RECORD_KEY, "RICE", 2.0, 1.0, 1.0),
        (*RECORD_KEY, "OATS", 5.0, 5.0, 5.0),
        (*RECORD_KEY, "OATS", 5.0, 5.0, 5.0),
    ]
    records_path = write_rows(
        tmp_path / "records.parquet", rows, schemas.LONG_TABLE_SCHEMA
    )
    resolved_df = resolve_records(
        spark,
        records=records_path,
        output=f"{tmp_path}/once",
        disputed=f"{tmp_path}/disputed",
    )
    assert collect_sorted(resolved_df) == [
        (*RECORD_KEY, "OATS", 5.0, 5.0, 5.0, 2, 1),
        (*RECORD_KEY, "RICE", 2.0, 1.0, 1.0, 3, 2),
    ]
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/disputed")) == [
        (*RECORD_KEY, "RICE", 1.0, 9.0, 9.0, 2),
        (*RECORD_KEY, "RICE", 2.0, 1.0, 1.0, 1),
    ]
    rerun_df = resolve_records(
        spark,
        records=f"{tmp_path}/once",
        output=f"{tmp_path}/twice",
        disputed=f"{tmp_path}/none",
    )
    assert collect_sorted(rerun_df.select(schemas.LONG_COLUMNS)) == collect_sorted(
        resolved_df.select(schemas.LONG_COLUMNS)
    )


@pytest.mark.parametrize("max_sorted_rows", [0, 3, 100])
def test_edge_case_rows_resolve_identically_regardless_of_key_skew(
    spark, tmp_path, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(ranking, "MAX_SORTED_ROWS", max_sorted_rows)
    key_with_nulls = (None, "North", None, "RICE")
    rows = [
        *[(*key_with_nulls, 1.0, 1.0, 1.0), (*key_with_nulls, 2.0, None, 1.0)] * 2,
        *[(*RECORD_KEY, "OATS", math.nan, 1.0, 1.0)] * 2,
        (*RECORD_KEY, "OATS", math.inf, 1.0, 1.0),
        (*RECORD_KEY, "OATS", None, 9.0, 9.0),
        (*RECORD_KEY, "RICE", -0.0, -0.0, -1.0),
        (*RECORD_KEY, "RICE", -0.0, 0.0, -1.0),
        *[(*RECORD_KEY, "RYE", None, None, None)] * 2,
    ]
    records_path = write_rows(
        tmp_path / "records.parquet", rows, schemas.LONG_TABLE_SCHEMA
    )
    resolved_df = resolve_records(
        spark,
        records=records_path,
        output=f"{tmp_path}/once",
        disputed=f"{tmp_path}/disputed",
    )

    def to_sorted_reprs(rows):
        return sorted(repr(tuple(row)) for row in rows)

    assert to_sorted_reprs(resolved_df.collect()) == to_sorted_reprs(
        [
            (*key_with_nulls, 2.0, None, 1.0, 4, 2),
            (*RECORD_KEY, "OATS", math.nan, 1.0, 1.0, 4, 3),
            (*RECORD_KEY, "RICE", 0.0, 0.0, -1.0, 2, 1),
            (*RECORD_KEY, "RYE", None, None, None, 2, 1),
        ]
    )
    assert to_sorted_reprs(
        spark.read.parquet(f"{tmp_path}/disputed").collect()
    ) == to_sorted_reprs(
        (*RECORD_KEY, "OATS", *version)
        for version in [
            (math.nan, 1.0, 1.0, 2),
            (math.inf, 1.0, 1.0, 1),
            (None, 9.0, 9.0, 1),
        ]
    )


def test_skewed_key_is_detected(spark):
    skewed_row_count = ranking.MAX_SORTED_ROWS + 1
    df = spark.range(skewed_row_count + 20).selectExpr(
        f"if(id < {skewed_row_count}, NULL, id) AS key"
    )
    assert collect_sorted(
        df.filter(ranking.may_be_skewed(df, ["key"])).groupBy("key").count()
    ) == [(None, skewed_row_count)]


def test_merge_is_idempotent_for_measures_and_actions_reflect_latest_merge(
    spark, tmp_path
):
    initial_rows = [
        (*RECORD_KEY, "RICE", 1.0, 1.0, 1.0),
        ("alpha", "North", 1980, "RICE", 7.0, 7.0, 7.0),
    ]
    table_path = f"{tmp_path}/table"
    load_keyed_table(
        spark,
        records=write_rows(
            tmp_path / "records.parquet", initial_rows, schemas.LONG_TABLE_SCHEMA
        ),
        table=table_path,
    )

    def merge_payloads(log_name, *payloads):
        messages = [
            make_message(offset, payload) for offset, payload in enumerate(payloads)
        ]
        log_path = write_rows(
            tmp_path / f"{log_name}.parquet", messages, schemas.MESSAGES_SCHEMA
        )
        return collect_sorted(
            merge_log(spark, log=log_path, table=table_path).select(
                "year", "crop", "area", "action"
            )
        )

    corrections = [
        make_crop_record(RICE=("2", "2", "2"), OATS=("3", "3", "3")),
        make_crop_record(RICE=("NA", "9", "9")),
    ]
    assert merge_payloads("first", *corrections) == [
        (1980, "RICE", 7.0, "kept"),
        (2000, "OATS", 3.0, "inserted"),
        (2000, "RICE", 2.0, "updated"),
    ]
    assert merge_payloads("again", *corrections)[1:] == [
        (2000, "OATS", 3.0, "unchanged"),
        (2000, "RICE", 2.0, "unchanged"),
    ]
    merged_rows = merge_payloads(
        "older", make_crop_record(year="1980", RICE=("8", "8", "8"))
    )
    assert [row[-1] for row in merged_rows] == ["updated", "kept", "kept"]


@pytest.mark.parametrize("size", [40, 400])
def test_single_upsert_writes_one_row_regardless_of_table_size(spark, tmp_path, size):
    initial_rows = [
        ("alpha", f"District {i}", 2000, "RICE", 1.0, 1.0, 1.0) for i in range(size)
    ]
    correction = [
        make_message(0, make_crop_record(district="District 3", RICE=("2", "2", "2")))
    ]
    records_path = write_rows(
        tmp_path / "records.parquet", initial_rows, schemas.LONG_TABLE_SCHEMA
    )
    table_path = f"{tmp_path}/table"
    load_keyed_table(spark, records=records_path, table=table_path)
    merged_df = merge_log(
        spark,
        log=write_rows(tmp_path / "log.parquet", correction, schemas.MESSAGES_SCHEMA),
        table=table_path,
    )
    assert collect_sorted(merged_df.groupBy("action", "area").count()) == [
        ("kept", 1.0, size - 1),
        ("updated", 2.0, 1),
    ]
    assert count_rows_on_disk(table_path) == size + 1


def test_versions_are_numbered_across_offset_blocks(spark, monkeypatch):
    monkeypatch.setattr(records, "OFFSET_BLOCK_BITS", 3)
    rng = np.random.default_rng(0)
    update_rows, expected = [], []
    for crop, change_rate in (("STEADY", 0.0), ("SLOW", 0.05), ("FAST", 0.6)):
        offsets = np.flatnonzero(rng.random(600) < 0.4) - 100
        areas = (rng.random(len(offsets)) < change_rate).cumsum() % 2.0
        update_rows += [
            (offset, *RECORD_KEY, crop, area, 1.0, 1.0)
            for offset, area in zip(offsets, areas)
        ]
        version_starts = [
            next(run)
            for _, run in itertools.groupby(
                zip(offsets, areas), key=lambda pair: pair[1]
            )
        ]
        end_offsets = [offset for offset, _ in version_starts[1:]] + [None]
        for version, ((start, area), end) in enumerate(
            zip(version_starts, end_offsets), 1
        ):
            expected.append((*RECORD_KEY, crop, version, area, 1.0, 1.0, start, end))
    updates_df = create_local_df(
        spark, update_rows, f"log_offset bigint, {schemas.LONG_TABLE_SCHEMA}"
    )
    assert collect_sorted(records.build_revision_history(updates_df)) == in_order(
        expected
    )
