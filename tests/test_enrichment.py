import math

import pytest

from furrow import schemas
from furrow.operators import rainfall
from furrow.operators.enrich import enrich_crops
from furrow.plans.enrichment import backfill_years, enrich_records, match_states
from furrow.queries.enrichment import (
    CROP_RAINFALL_JOIN_SQL,
    enrich_crop_records,
    enrich_with_state_aliases,
    state_name_suggestions,
)
from furrow.queries.folder import DataFolder
from tests import by_hand
from tests.building import (
    make_rainfall_row,
    read_pandas,
    collect_sorted,
    write_data_folder,
)
from tests.comparing import assert_same_rows, run_sql


def test_training_table_has_complete_joined_rows_with_uniform_soil_noise(
    spark, any_dir
):
    table = enrich_crop_records(spark, any_dir).toArrow()
    assert table.column_names == schemas.TRAINING_COLUMNS
    complete_rows_sql = f"SELECT * EXCLUDE (matched) FROM ({CROP_RAINFALL_JOIN_SQL}) WHERE COLUMNS(*) IS NOT NULL"
    assert_same_rows(
        table.select([*schemas.LONG_COLUMNS, *schemas.RAINFALL_TOTALS]),
        run_sql(complete_rows_sql, any_dir),
    )

    deduped_pdf = table.to_pandas().drop_duplicates(schemas.CROP_KEY)
    moisture_noise = (
        deduped_pdf["soil_moisture_index"] - deduped_pdf["kharif_rainfall"] / 1000
    ) / 0.2
    quality_noise = (
        deduped_pdf["soil_quality_index"] - deduped_pdf["annual_rainfall"] / 3000
    ) / 0.3
    assert deduped_pdf[schemas.SOIL_INDICES].equals(
        deduped_pdf[schemas.SOIL_INDICES].round(3)
    )
    assert abs(moisture_noise.corr(quality_noise)) < 4 / math.sqrt(len(deduped_pdf))
    for noise in (moisture_noise, quality_noise):
        assert noise.between(-0.003, 1.003).all()
        assert abs(noise.mean() - 0.5) < 2 / math.sqrt(len(deduped_pdf))
        assert noise.std() == pytest.approx(12**-0.5, rel=0.1)


def test_soil_noise_depends_on_seed_but_not_partitioning(spark, tiny_dir):
    data = DataFolder(spark, tiny_dir)
    expected = collect_sorted(enrich_crops(data.records(), data.rainfall()))
    assert (
        collect_sorted(
            enrich_crops(data.records().repartition(5), data.rainfall().repartition(3))
        )
        == expected
    )
    assert (
        collect_sorted(enrich_crops(data.records(), data.rainfall(), seed=7))
        != expected
    )


def test_backfill_is_idempotent_matches_rebuild_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    rainfall_pdf = read_pandas(awkward_dir, "rainfall_monthly")
    rainfall_pdf[rainfall_pdf["year_text"] < "2008"].to_parquet(
        tmp_path / "early.parquet"
    )
    paths = {"records": data.crop_records, "output": f"{tmp_path}/features"}

    def snapshot_output_files():
        return {
            (path, path.stat().st_mtime_ns)
            for path in tmp_path.glob("features/*/*.parquet")
        }

    enrich_records(spark, **paths, rainfall=f"{tmp_path}/early.parquet", by_year=True)
    files_before = snapshot_output_files()
    for _ in range(2):
        features_df = backfill_years(
            spark, **paths, rainfall=data.rainfall_monthly, first_year=2008
        )
    assert snapshot_output_files() > files_before
    assert collect_sorted(features_df) == collect_sorted(
        enrich_crops(data.records(), data.rainfall())
    )


def test_suggests_closest_known_state_by_edit_distance(spark, any_dir, monkeypatch):
    monkeypatch.setattr(rainfall, "NAMES_PER_BLOCK", 3)
    known_states = set(
        read_pandas(any_dir, "rainfall_monthly")["state_name"]
        .dropna()
        .str.strip(" ")
        .str.lower()
    )
    expected = [
        (
            state,
            count,
            *reversed(
                min((by_hand.edit_distance(state, name), name) for name in known_states)
            ),
        )
        for state, count in by_hand.normalised_records(any_dir)["state"]
        .value_counts()
        .items()
        if state not in known_states
    ]
    assert collect_sorted(state_name_suggestions(spark, any_dir)) == sorted(expected)


def test_suggestion_is_null_without_rainfall_data(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path, crop_records=[("Alpha", "North", 2000, "RICE", 1.0, 1.0, 1000.0)]
    )
    assert collect_sorted(state_name_suggestions(spark, input_dir)) == [
        ("alpha", 1, None, None)
    ]


def test_fuzzy_matching_resolves_typos_but_not_distinct_states(spark, tmp_path):
    states = ["Kirowan", "KIRROWAN ", "Kirowan\t", "North Avrane", "South Avrane"]
    records = [(state, state, 2000, "RICE", 1.0, 1.0, 1000.0) for state in states]
    rainfall_rows = [
        make_rainfall_row("Kirowan", "2000"),
        make_rainfall_row("North Avrane", "2000"),
    ]
    features_df = enrich_with_state_aliases(
        spark,
        write_data_folder(
            tmp_path, crop_records=records, rainfall_monthly=rainfall_rows
        ),
    )
    expected = [
        *(("kirowan", spelling) for spelling in states[:3]),
        ("north avrane", "North Avrane"),
    ]
    assert collect_sorted(features_df.select("state", "district")) == sorted(expected)


def test_backfill_rejects_table_not_partitioned_by_year(spark, tiny_dir, tmp_path):
    data = DataFolder(spark, tiny_dir)
    paths = {
        "records": data.crop_records,
        "rainfall": data.rainfall_monthly,
        "output": f"{tmp_path}/features",
    }
    enrich_records(spark, **paths)
    with pytest.raises(FileExistsError, match="holds part-"):
        backfill_years(spark, **paths, first_year=2010)


def test_backfill_clears_partition_when_rainfall_is_retracted(spark, tmp_path):
    records = [
        ("Alpha", "North", year, "RICE", 1.0, 1.0, 1000.0)
        for year in (2000, 2001, 2002)
    ]
    initial_rows = [
        make_rainfall_row("Alpha", year) for year in ("2000", "2001", "2002")
    ]
    corrected_rows = [make_rainfall_row("Alpha", "2001", annual="inf"), initial_rows[2]]
    for name, rainfall_rows, first_year in (
        ("first", initial_rows, 2000),
        ("corrected", corrected_rows, 2001),
    ):
        data = DataFolder(
            spark,
            write_data_folder(
                tmp_path / name, crop_records=records, rainfall_monthly=rainfall_rows
            ),
        )
        paths = {
            "records": data.crop_records,
            "rainfall": data.rainfall_monthly,
            "output": f"{tmp_path}/features",
        }
        features_df = backfill_years(spark, **paths, first_year=first_year)
    assert collect_sorted(features_df.select("year")) == [(2000,), (2002,)]


def test_aliases_unambiguous_misspellings_and_reports_unmatched_states(
    spark, tmp_path, caplog
):
    aliases = {
        "ardun & mirel": "ardun and mirel",
        "kirrowan\t": "kirowan",
        "\u00a0kirrowan": "kirowan",
    }
    unmatched_states = ["isles of renneth", "province c"]
    known_states = [
        "Ardun and Mirel",
        "Kirowan",
        "KIROWAN",
        "Kirowan\t",
        "Province A",
        "Province B",
    ]
    records = [
        (state, "North", 2000, "RICE", 1.0, 1.0, 1000.0)
        for state in (*aliases, *unmatched_states)
    ]
    rainfall_rows = [make_rainfall_row(state, "2000") for state in known_states]
    data = DataFolder(
        spark,
        write_data_folder(
            tmp_path, crop_records=records, rainfall_monthly=rainfall_rows
        ),
    )
    paths = {"output": f"{tmp_path}/aliases", "report": f"{tmp_path}/report"}
    aliases_df = match_states(
        spark, records=data.crop_records, rainfall=data.rainfall_monthly, **paths
    )
    assert dict(collect_sorted(aliases_df.select("state", "suggestion"))) == aliases
    assert collect_sorted(spark.read.parquet(paths["report"]).select("state")) == [
        (state,) for state in unmatched_states
    ]
    assert "2 states with 2 rows" in caplog.text
