"""Tests for streaming job batching, restarts and failures. Malformed payloads are intentional test data."""

import time
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException

from furrow import schemas
from furrow.models.store import load_model
from furrow.plans.scoring import compact_predictions
from furrow.queries import streams
from furrow.queries.folder import DataFolder
from furrow.sources import tables
from furrow.sources.predictions import read_rejects
from furrow.sources.tables import read_table
from furrow.sources.versioned import VersionedTable
from furrow.streaming import monitoring, replay
from furrow.streaming.crop_table import follow_crop_log
from furrow.streaming.learning import update_model
from furrow.streaming.runner import StreamRun
from furrow.streaming.scoring import archive_predictions, raise_alerts, score_stream
from tests import by_hand
from tests.building import (
    to_tuples,
    make_crop_record,
    encode,
    to_pandas,
    make_message,
    read_pandas,
    make_reading,
    count_rows_on_disk,
    make_training_frame,
    collect_sorted,
    write_rows,
)
from tests.comparing import assert_same_rows, run_sql


class FileStreamSource:
    """A source directory that tests append files to, plus a checkpoint for a job reading one file per batch."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.log = str(folder / "log")
        self.run = StreamRun(str(folder / "checkpoint"), batch_limit=1)

    def add(self, rows, schema=schemas.MESSAGES_SCHEMA):
        write_rows(
            Path(self.log, f"{len(list(self.folder.glob('log/*')))}.parquet"),
            rows,
            schema,
        )

    def lose_last_commit(self):
        """Delete the latest checkpoint commit to simulate a failure between writing a batch and committing it."""
        for commits_dir in self.folder.glob("checkpoint/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(tmp_path)


@pytest.fixture
def scoring(feed, awkward_dir, tmp_path):
    model_path = f"{awkward_dir}/yield_models.parquet"
    return {
        "log": feed.log,
        "model": model_path,
        "output": f"{tmp_path}/out",
        "run": feed.run,
    }


def test_scoring_is_idempotent_on_batch_replay_and_idle_restart(spark, feed, scoring):
    feed.add([make_message(1, make_reading()), make_message(2, "{oops")])
    score_stream(spark, **scoring)
    feed.lose_last_commit()
    feed.add(
        [
            make_message(3, make_reading(area="5")),
            make_message(4, make_reading(crop=None)),
            make_message(5, None),
        ]
    )
    for _ in range(2):
        assert collect_sorted(score_stream(spark, **scoring).select("log_offset")) == [
            (1,),
            (4,),
        ]
    rejects = collect_sorted(
        read_rejects(spark, scoring["output"]).select("log_offset", "status", "payload")
    )
    assert rejects == [
        (2, "malformed", b"{oops"),
        (3, "incomplete", encode(make_reading(area="5"))),
        (5, "empty", None),
    ]
    assert not spark.streams.active


def test_multi_file_log_is_resumed_in_place(spark, feed, scoring):
    for offset in range(3):
        feed.add([make_message(offset, make_reading())])
    log_paths = list(replay.replay_in_two_steps(spark, feed.log))
    assert all(feed.log in path for path in log_paths)
    assert [
        score_stream(spark, **scoring | {"log": path}).count() for path in log_paths
    ] == [1, 3]


def test_crop_rejected_by_model_is_quarantined(spark, feed, scoring):
    feed.add(
        [make_message(1, make_reading()), make_message(2, make_reading(crop="UNSEEN"))]
    )
    assert (
        score_stream(spark, **scoring | {"model": scoring["model"] + "#base"}).count()
        == 1
    )
    assert collect_sorted(
        read_rejects(spark, scoring["output"]).select("log_offset", "status")
    ) == [(2, "refused")]


@pytest.mark.parametrize("run_seconds", [None, 60.0])
def test_strict_scoring_fails_on_malformed_message(spark, feed, scoring, run_seconds):
    feed.add([make_message(1, make_reading()), make_message(2, "{oops")])
    with pytest.raises(StreamingQueryException, match="offset 2 is malformed"):
        score_stream(
            spark,
            **scoring | {"run": StreamRun(feed.run.checkpoint, run_seconds)},
            strict=True,
            echo=True,
        )
    assert not spark.streams.active


def test_timed_run_commits_to_table_and_console_sinks_then_stops(
    spark, feed, scoring, tmp_path
):
    feed.add([make_message(1, make_reading())])
    start_time = time.monotonic()
    timed_run = StreamRun(feed.run.checkpoint, run_seconds=0.1, trigger_seconds=0.1)
    assert score_stream(spark, **scoring | {"run": timed_run}, echo=True).count() == 1
    assert time.monotonic() - start_time < 60 and not spark.streams.active
    assert {path.parts[-3] for path in tmp_path.glob("checkpoint/*/commits/0")} == {
        "predictions",
        "console",
    }


def test_deduplicates_payloads_across_batches_and_restarts(spark, feed, scoring):
    reordered = dict(reversed(make_reading().items()))
    feed.add([make_message(1, make_reading())])
    feed.add(
        [make_message(2, make_reading(), minute=100_000), make_message(3, reordered)]
    )
    score_stream(spark, **scoring, distinct=True)
    feed.lose_last_commit()
    feed.add(
        [
            make_message(4, reordered),
            make_message(5, make_reading()),
            make_message(6, make_reading(area=1)),
        ]
    )
    assert collect_sorted(
        score_stream(spark, **scoring, distinct=True).select("log_offset")
    ) == [(1,), (3,), (6,)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_every_distinct_reading_is_scored_once(spark, any_dir):
    payloads = read_pandas(any_dir, "reading_messages").set_index("log_offset")[
        "payload"
    ]
    scored = (
        run_sql(streams.RESUME_READING_STREAM_SQL, any_dir)
        .to_pandas()
        .set_index("log_offset")
    )
    actual = to_pandas(streams.stream_dedupe_readings(spark, any_dir)).set_index(
        "log_offset"
    )
    assert sorted(payloads[actual.index]) == sorted(set(payloads[scored.index]))
    assert_allclose(actual["prediction"], scored.loc[actual.index, "prediction"])


@pytest.mark.parametrize(
    ("job", "arguments", "statement"),
    [
        (
            monitoring.watch_predictions,
            ["model", "table"],
            streams.STREAM_PREDICTION_WINDOWS_SQL,
        ),
        (monitoring.watch_health, ["model", "table"], streams.STREAM_FEED_HEALTH_SQL),
        (monitoring.watch_drift, ["model", "table"], streams.STREAM_FEATURE_DRIFT_SQL),
        (monitoring.watch_sessions, ["table"], streams.STREAM_FEED_SESSIONS_SQL),
        (
            raise_alerts,
            ["model", "records", "output"],
            streams.STREAM_LOW_YIELD_ALERTS_SQL,
        ),
    ],
    ids=["predictions", "health", "drift", "sessions", "alerts"],
)
def test_restart_counts_replayed_and_late_messages_exactly_once(
    spark, feed, awkward_dir, job, arguments, statement
):
    data = DataFolder(spark, awkward_dir)
    messages = to_tuples(read_pandas(awkward_dir, "reading_messages"))
    target = str(feed.folder / "target")
    paths = {
        "model": data.model_location(),
        "records": data.crop_records,
        "table": target,
        "output": target,
    }
    job_kwargs = {"log": feed.log, "run": feed.run} | {
        name: paths[name] for name in arguments
    }
    feed.add(messages[8:])
    job(spark, **job_kwargs)
    feed.lose_last_commit()
    feed.add(messages[:8])
    assert_same_rows(
        job(spark, **job_kwargs).toArrow(), run_sql(statement, awkward_dir)
    )


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, feed, tmp_path):
    job_kwargs = {
        "log": feed.log,
        "table": f"{tmp_path}/table",
        "quarantine": f"{tmp_path}/quarantine",
        "run": feed.run,
    }
    ones, twos = ("1", "1", "1"), ("2", "2", "2")
    feed.add(
        [
            make_message(1, make_crop_record(RICE=ones, OATS=ones)),
            make_message(9, make_crop_record(year="1980", RICE=("NA", "", ""))),
        ]
    )
    invalid_messages = [
        make_message(6, make_crop_record(year="n/a")),
        make_message(7, "{"),
    ]
    feed.add(
        [
            make_message(5, make_crop_record(" ALPHA", RICE=twos, TEFF=twos)),
            *invalid_messages,
        ]
    )
    follow_crop_log(spark, **job_kwargs)
    feed.lose_last_commit()
    feed.add(
        [
            make_message(3, make_crop_record(RYE=ones)),
            make_message(4, make_crop_record(year="1980", RICE=ones)),
        ]
    )
    expected = [
        ("alpha", "North", 2000, crop, 2.0, 2.0, 2.0) for crop in ("RICE", "TEFF")
    ]
    assert collect_sorted(follow_crop_log(spark, **job_kwargs)) == [
        (*row, 5) for row in expected
    ]
    assert (
        collect_sorted(
            read_table(spark, job_kwargs["table"], schemas.LONG_TABLE_SCHEMA)
        )
        == expected
    )
    assert collect_sorted(
        spark.read.parquet(job_kwargs["quarantine"]).select("log_offset")
    ) == [(6,), (7,)]


def test_streaming_model_matches_batch_fit(spark, any_dir):
    rows = by_hand.labelled(any_dir)
    actual = to_pandas(streams.stream_model_update(spark, any_dir)).set_index("term")
    features = by_hand.with_crop_index(rows, rows).assign(intercept=1)[actual.index]
    assert set(actual["row_count"]) == {len(rows)}
    assert_allclose(
        features @ actual["coefficient"], by_hand.predict(rows, rows), atol=1e-5
    )


def test_streaming_model_reindexes_crops_and_skips_replayed_batch(
    spark, feed, tmp_path
):
    rows = make_training_frame(150).assign(
        crop=np.repeat(["RICE", "OATS", "TEFF"], [40, 20, 90])
    )
    job_kwargs = {"features": feed.log, "model": f"{tmp_path}/model", "run": feed.run}
    feed.add(to_tuples(rows[:50]), schemas.TRAINING_TABLE_SCHEMA)
    update_model(spark, **job_kwargs)
    assert load_model(spark, job_kwargs["model"]).crop_labels == ["RICE", "OATS"]
    feed.lose_last_commit()
    feed.add(to_tuples(rows[50:]), schemas.TRAINING_TABLE_SCHEMA)
    assert update_model(spark, **job_kwargs).first().row_count == 150
    scored = to_pandas(
        load_model(spark, job_kwargs["model"]).score(spark.read.parquet(feed.log))
    )
    assert_allclose(scored["prediction"], by_hand.predict(scored, rows))


def test_new_stream_overwrites_model_from_previous_stream(spark, tmp_path):
    for name, row_count in (("first", 50), ("second", 30)):
        feed = FileStreamSource(tmp_path / name)
        feed.add(
            to_tuples(make_training_frame(row_count)), schemas.TRAINING_TABLE_SCHEMA
        )
        terms_df = update_model(
            spark, features=feed.log, model=f"{tmp_path}/model", run=feed.run
        )
        assert terms_df.first().row_count == row_count


def test_compaction_and_archiving_are_idempotent_and_ignore_uncommitted_rows(
    spark, feed, scoring, tmp_path
):
    archive = FileStreamSource(tmp_path / "archive")
    archive_kwargs = {
        "predictions": scoring["output"],
        "table": f"{tmp_path}/archive/table",
        "run": archive.run,
    }
    feed.add(
        [make_message(1, make_reading()), make_message(2, make_reading(), minute=-1)]
    )
    score_stream(spark, **scoring)
    archive_predictions(spark, **archive_kwargs)
    archive.lose_last_commit()
    feed.add([make_message(3, make_reading(crop=None)), make_message(4, "{oops")])
    committed_rows = collect_sorted(score_stream(spark, **scoring))
    part_file = next(tmp_path.glob("out/outcome=scored/*.parquet"))
    part_file.with_name("left-by-a-failed-task.parquet").write_bytes(
        part_file.read_bytes()
    )

    assert (
        collect_sorted(archive_predictions(spark, **archive_kwargs).drop("day"))
        == committed_rows
    )
    for _ in range(2):
        compacted_df = compact_predictions(
            spark, predictions=scoring["output"], output=f"{tmp_path}/compact"
        )
        assert collect_sorted(compacted_df.drop("day")) == committed_rows
    files = tmp_path.glob("compact/*/*.parquet")
    assert sorted(path.parent.name for path in files) == [
        "day=2025-03-02",
        "day=2025-03-03",
    ]


def test_console_sink_prints_prediction_columns(spark, awkward_dir, capsys):
    stored_rows = streams.score_reading_stream(spark, awkward_dir).collect()
    header, *printed_rows = (
        line.split("|")[1:-1]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    )
    assert [name.strip() for name in header] == schemas.PREDICTION_COLUMNS
    assert printed_rows and {float(cells[-1]) for cells in printed_rows} <= {
        row.prediction for row in stored_rows
    }


def test_archive_writes_each_prediction_exactly_once(spark, feed, scoring, tmp_path):
    archive = FileStreamSource(tmp_path / "archive")
    archive_kwargs = {
        "predictions": scoring["output"],
        "table": f"{tmp_path}/archive/table",
        "run": archive.run,
    }
    for batch_id in range(4):
        feed.add([make_message(100 * batch_id + i, make_reading()) for i in range(100)])
    score_stream(spark, **scoring)
    for _ in range(2):
        assert (
            archive_predictions(spark, **archive_kwargs).count()
            == count_rows_on_disk(archive_kwargs["table"])
            == 400
        )
        assert (tmp_path / "archive/checkpoint/table/commits/3").exists()
        archive.lose_last_commit()


def test_backlog_is_batched_by_default_and_sessions_are_published_per_batch(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    feed.add([make_message(1, None, minute=1435), make_message(2, None, minute=1450)])
    time.sleep(0.01)
    feed.add([make_message(3, None, minute=1441)])
    table_path = f"{tmp_path}/table"
    final_df = monitoring.watch_sessions(
        spark, log=feed.log, table=table_path, run=StreamRun(feed.run.checkpoint)
    )
    intermediate_df = VersionedTable(spark, table_path).read(version=2)
    assert collect_sorted(intermediate_df.select("message_count", "silence_ms")) == [
        (1, None),
        (1, 900_000),
    ]
    assert collect_sorted(final_df.select("message_count", "silence_ms")) == [(3, None)]


@pytest.mark.parametrize("size", [20, 200])
def test_upsert_writes_only_changed_rows_regardless_of_table_size(
    spark, feed, tmp_path, size
):
    job_kwargs = {
        "log": feed.log,
        "table": f"{tmp_path}/table",
        "quarantine": f"{tmp_path}/quarantine",
        "run": feed.run,
    }
    feed.add(
        [
            make_message(i, make_crop_record(district=str(i), RICE=("1", "1", "1")))
            for i in range(size)
        ]
    )
    feed.add([make_message(size, make_crop_record(district="3", RICE=("2", "2", "2")))])
    assert collect_sorted(
        follow_crop_log(spark, **job_kwargs).groupBy("area").count()
    ) == [(1.0, size - 1), (2.0, 1)]
    assert count_rows_on_disk(job_kwargs["table"]) == 2 * (size + 1)


def test_crop_batch_merge_uses_compact_staging_data_and_cleans_it_up(
    spark, feed, monkeypatch
):
    def get_cached_bytes():
        return sum(
            info.memSize() + info.diskSize()
            for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        )

    def merge_spy(target, changes):
        staged_bytes = sum(
            path.stat().st_size for path in table_path.glob(".batch*/**/*.parquet")
        )
        batch_sizes.append(staged_bytes + max(get_cached_bytes() - cached_before, 0))
        original_merge(target, changes)

    crops = {f"CROP {i}": ("1", "1", "1") for i in range(20)}
    records = [make_crop_record(district=str(i), **crops) for i in range(500)]
    feed.add([make_message(offset, record) for offset, record in enumerate(records)])
    table_path = feed.folder / "table"
    batch_sizes = []
    cached_before = get_cached_bytes()
    original_merge = VersionedTable.merge
    monkeypatch.setattr(VersionedTable, "merge", merge_spy)
    result_df = follow_crop_log(
        spark,
        log=feed.log,
        table=str(table_path),
        quarantine=f"{feed.folder}/rejects",
        run=feed.run,
    )
    assert result_df.count() == len(records) * len(crops)
    assert 0 < max(batch_sizes) < sum(len(encode(record)) for record in records) / 10
    assert not list(table_path.glob(".batch*"))
