from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from furrow import schemas, workspace
from furrow.operators.rainfall import compute_season_totals
from furrow.plans.scoring import score_features
from furrow.small_tables import broadcast_if_small, create_local_df
from furrow.sources import versioned
from furrow.sources.csv_files import read_delivery, read_rainfall
from furrow.sources.files import Journal, Location
from furrow.sources.message_log import (
    FolderLog,
    from_kafka_records,
    open_log,
    to_kafka_records,
)
from furrow.sources.tables import read_table, write_table
from furrow.sources.versioned import VersionedTable
from tests.building import START, to_tuples, make_training_frame, collect_sorted

KAFKA_RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary, headers array<struct<key string, value binary>>"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, tiny_splits):
    lines_by_file = {
        "b.csv": [f"b,{i}" for i in range(300)],
        "a b.csv": ["head", "", "x,é"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    assert collect_sorted(read_delivery(spark, str(tmp_path))) == [
        (file_id, line_no, text)
        for file_id, name in enumerate(sorted(lines_by_file), 1)
        for line_no, text in enumerate(lines_by_file[name])
    ]


def test_rainfall_csv_columns_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "rain.csv").write_text(
        "YEAR,States/UTs,JUN,JUL,AUG,SEP,ANNUAL,Jan-Feb\n"
        "2000,Alpha ,100,200,300,150,1200,9\n"
        "2001,Alpha,100,NA,300,150,,9\n"
    )
    assert collect_sorted(
        compute_season_totals(read_rainfall(spark, f"{tmp_path}/rain.csv"))
    ) == [
        ("alpha", 2000, 100.0, 200.0, 300.0, 150.0, 1200.0, 750.0),
        ("alpha", 2001, 100.0, None, 300.0, 150.0, None, None),
    ]


def test_read_table_enforces_schema_and_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("'extra' AS note", "id AS year").write.parquet(
        f"{tmp_path}/table"
    )
    assert read_table(spark, f"{tmp_path}/table", "year int").dtypes == [
        ("year", "int")
    ]
    with pytest.raises(ValueError, match="lacks the columns .*crop"):
        read_table(spark, f"{tmp_path}/table", "year int, crop string")


def test_empty_directory_is_read_as_empty_log(spark, tmp_path):
    log = open_log(spark, str(tmp_path))
    assert log.read().isEmpty() and log.stream().isStreaming


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    def make_df(start, end):
        return spark.range(start, end).select((col("id") % 3).alias("part"), "id")

    write_table(make_df(0, 9), str(tmp_path), ["part"])
    assert collect_sorted(write_table(make_df(9, 10), str(tmp_path), ["part"])) == [
        (0, 9)
    ]


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_write_table_does_not_overwrite_directory_with_unrelated_files(
    spark, tmp_path, name
):
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError, match=name):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).read_text() == "keep"


def test_failed_write_preserves_previous_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(PySparkException):
        write_table(
            spark.range(100).filter("assert_true(id != 99) IS NULL"),
            f"{tmp_path}/table",
        )
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["table"]


@pytest.mark.parametrize("output", ["features", "./features/", "features/scored", "."])
def test_job_rejects_overlapping_input_and_output_paths(
    spark, empty_dir, tmp_path, output
):
    features_path = f"{tmp_path}/features"
    model_path = f"{empty_dir}/yield_models.parquet"
    features_df = write_table(
        create_local_df(
            spark, to_tuples(make_training_frame(3)), schemas.TRAINING_TABLE_SCHEMA
        ),
        features_path,
    )
    with pytest.raises(ValueError, match="overlaps"):
        score_features(
            spark,
            features=features_path,
            model=model_path,
            output=f"file:{tmp_path}/{output}",
        )
    assert features_df.count() == 3


def test_merges_are_incremental_atomic_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 3)

    def make_df(start, end, note):
        return spark.range(start, end, numPartitions=1).withColumn("note", lit(note))

    table = VersionedTable(spark, str(tmp_path))
    table.replace(make_df(0, 5000, "loaded"), ["id"])
    (initial_load_dir,) = map(str, tmp_path.glob("data-*"))
    with pytest.raises(PySparkException):
        table.merge(make_df(0, 20, "failed").filter("assert_true(id != 12) IS NULL"))
    assert collect_sorted(table.read().groupBy("note").count()) == [("loaded", 5000)]

    for i, note in enumerate("abcd"):
        table.merge(make_df(4998 + i, 5000 + i, note))
    current_df = read_table(spark, str(tmp_path), "id bigint, note string")
    assert collect_sorted(current_df.groupBy("note").count()) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 2),
        ("loaded", 4998),
    ]
    assert table.read(version=1).count() == 5000
    assert (
        initial_load_dir not in table.superseded_folders()
        and len(current_df.inputFiles()) == 3
    )


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")
    assert journal.latest() is None
    for number in range(1, 10):
        journal.append({"number": number, "text": "é"})
        assert journal.latest() == {"number": number, "text": "é"}
    with pytest.raises(FileExistsError):
        journal.write(9, {})
    assert journal.latest()["number"] == 9


def test_kafka_uri_configures_connector_and_maps_records(spark):
    records = [
        (0, 5, START, b"a", None),
        (1, 5, START, b"b", []),
        (0, 6, START, None, [("other", b"1")]),
    ]
    mock_connector = MagicMock()
    mock_connector.read.load.return_value = create_local_df(
        spark, records, KAFKA_RECORD_SCHEMA
    )
    log = open_log(
        mock_connector,
        "kafka://one.invalid:9092,two.invalid:9092/crops?minPartitions=64",
    )
    options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "minPartitions": "64",
    }

    assert [
        row[2] for row in collect_sorted(log.read().dropDuplicates(["log_offset"]))
    ] == [b"a", b"b", None]
    read_options = {
        "format": "kafka",
        "subscribe": "crops",
        "includeHeaders": "true",
        **options,
    }
    mock_connector.read.load.assert_called_once_with(
        startingOffsets="earliest", **read_options
    )
    log.stream(batch_limit=500)
    mock_connector.readStream.load.assert_called_once_with(
        maxOffsetsPerTrigger="500", **read_options
    )
    log.append(mock_connector)
    mock_connector.select().write.save.assert_called_once_with(
        format="kafka", topic="crops", **options
    )


def test_publish_order_is_preserved_across_kafka_partitions(spark):
    delivery_df = spark.range(6).selectExpr(
        "id AS position", "binary(string(id)) AS payload"
    )
    sent_records = (
        to_kafka_records(delivery_df).collect()
        + to_kafka_records(delivery_df.filter("position < 2")).collect()
    )
    partitioned_records = [
        (i % 3, -i, START, *record) for i, record in enumerate(sent_records)
    ]
    received_df = from_kafka_records(
        create_local_df(spark, partitioned_records, KAFKA_RECORD_SCHEMA)
    )
    assert (
        b"".join(payload for _, _, payload in collect_sorted(received_df))
        == b"01234501"
    )


@pytest.mark.parametrize("max_rows", [5, 50])
def test_join_side_is_computed_once_with_or_without_broadcast(spark, max_rows):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    right_df = broadcast_if_small(
        spark.range(20, numPartitions=1).mapInArrow(count_rows, "id long"), max_rows
    )
    assert spark.range(30).join(right_df, "id").count() == row_counter.value == 20


def test_open_log_defaults_to_folder_log_and_requires_topic_for_kafka(spark):
    assert open_log(spark, "hdfs://cluster/logs/crops") == FolderLog(
        spark, "hdfs://cluster/logs/crops"
    )
    with pytest.raises(ValueError, match="topic"):
        open_log(spark, "kafka://one.invalid:9092")


def test_materialize_result_deletes_only_its_own_intermediate_tables(spark):
    existing_df = workspace.materialize(spark.range(5), "earlier")
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(
            workspace.materialize(existing_df.filter("id > 0"), "interim")
        )
        return intermediate_dfs[0].filter("id > 1")

    assert (
        workspace.materialize_result(build_result, "outcome").count() == 3
        and existing_df.count() == 5
    )
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_scratch_space_uses_checkpoint_dir_and_is_never_local_on_a_cluster(spark):
    def make_fake_session(master):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert workspace.new_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert workspace.new_folder(make_fake_session("local[2]"), "test").startswith(
        "file:"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder(make_fake_session("yarn"), "test")
