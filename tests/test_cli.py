import inspect

import pytest

from furrow import cli, commands
from furrow.sources.predictions import read_predictions
from tests.building import make_message, make_reading, write_data_folder


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(commands, "build_session", lambda master, settings: spark)


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_lists_all_options(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"--{name.replace('_', '-')}" in help_text
        for name in list(inspect.signature(job).parameters)[1:]
    )


def test_pipeline_runs_end_to_end_from_csv_files(spark, tmp_path, capsys):
    header = "State Name,Dist Name,Year,RICE AREA (1000 ha),RICE PRODUCTION (1000 tons),RICE YIELD (Kg per ha)"
    crop_lines = [
        f"Alpha,District {n},{2000 + n % 4},{10 + n},{20 + n * n % 17},{1500 + 7 * n}"
        for n in range(40)
    ]
    rainfall_lines = [
        f"ALPHA,{2000 + n},100,200,300,{n * n},{1000 + n}" for n in range(4)
    ]
    (tmp_path / "crops.csv").write_text("\n".join([header, *crop_lines]))
    (tmp_path / "rain.csv").write_text(
        "\n".join(["States/UTs,YEAR,JUN,JUL,AUG,SEP,ANNUAL", *rainfall_lines])
    )
    write_data_folder(tmp_path, reading_messages=[make_message(0, make_reading())])
    paths = {
        "delivery": "crops.csv",
        "rainfall": "rain.csv",
        "readings": "reading_messages.parquet",
        "log": "log",
        "output": "out",
        "checkpoint": "checkpoint",
    }
    cli.main(
        [
            "deliver-and-serve",
            *(f"--{name}={tmp_path / path}" for name, path in paths.items()),
        ]
    )
    assert "RMSE" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/out/features").count() == 40
    assert read_predictions(
        spark, f"{tmp_path}/out/predictions"
    ).first().prediction == pytest.approx(1500 + 7 * 90)


def test_show_flag_prints_job_result(tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "--show",
            "compact-log",
            "--log",
            f"{tiny_dir}/crop_messages.parquet",
            "--output",
            f"{tmp_path}/log",
        ]
    )
    assert "last_offset" in capsys.readouterr().out


def test_query_command_prints_and_writes_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "crop_index_labels",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/codes",
        ]
    )
    assert "crop_index" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/codes").columns == [
        "crop",
        "row_count",
        "crop_index",
    ]
