"""Tests for publishing and reshaping. The corrupt payloads are intentionally synthetic."""

import csv
import json
import math

import pytest

from furrow import schemas
from furrow.operators import deliveries, wide
from furrow.operators.messages import with_parsed_records
from furrow.operators.readings import decode
from furrow.operators.reshape import to_long
from furrow.plans import ingestion
from furrow.queries.ingestion import publish_crop_csv
from furrow.small_tables import create_local_df
from furrow.sources import csv_files
from furrow.sources.csv_files import read_wide_csv
from furrow.sources.message_log import open_log
from tests import by_hand
from tests.building import (
    make_crop_record,
    encode,
    in_order,
    make_message,
    read_pandas,
    make_reading,
    collect_sorted,
    write_rows,
)

WIDE_CSV = """\
State Name,Dist Name,Year,RICE AREA (1000 ha),RICE PRODUCTION (1000 tons),RICE YIELD (Kg per ha),\
MISC. PULSES AREA (1000 ha),MISC. PULSES PRODUCTION (1000 tons),MISC. PULSES YIELD (Kg per ha),FODDER AREA (1000 ha)
Alpha,North,2000,100,200,2000,50,75,1500,9
 ALPHA ,South,2000,40,NA,1000,0,0,0,9
Alpha,North,2001,-1,-1,-1,20,30,1500,9
Beta,,2000,10,30,3000,NaN,5,500,9
Gamma,East,2000,10,10,1000,,,,9
Alpha,West,n/a,10,10,1000,10,10,1000,9
"""
LONG_ROWS = in_order(
    [
        ("Alpha", "North", 2000, "RICE", 100.0, 200.0, 2000.0),
        ("Alpha", "North", 2000, "MISC. PULSES", 50.0, 75.0, 1500.0),
        (" ALPHA ", "South", 2000, "MISC. PULSES", 0.0, 0.0, 0.0),
        ("Alpha", "North", 2001, "RICE", -1.0, -1.0, -1.0),
        ("Alpha", "North", 2001, "MISC. PULSES", 20.0, 30.0, 1500.0),
        ("Beta", "", 2000, "RICE", 10.0, 30.0, 3000.0),
        ("Gamma", "East", 2000, "RICE", 10.0, 10.0, 1000.0),
    ]
)


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "crops.csv").write_text(WIDE_CSV)
    return str(tmp_path / "crops.csv")


def make_messages_df(spark, payloads):
    return create_local_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        schemas.MESSAGES_SCHEMA,
    )


def make_array_injection_payloads(json_text):
    """Return malformed payloads that would parse as a JSON array if prefixed with an opening bracket."""
    return [
        f"{json_text},{json_text}]",
        f"{json_text},null]",
        f"{json_text},{{}}] junk",
        f"{json_text}]",
    ]


def test_published_messages_match_reference_csv_reader(spark, any_dir):
    expected = by_hand.published_records(any_dir)
    published = publish_crop_csv(spark, any_dir).collect()
    assert len(published) == len(expected)
    assert {
        (row.file_id, row.line_no): json.loads(row.payload) for row in published
    } == expected
    for row in published:
        record = expected[row.file_id, row.line_no]
        assert row[2:6] == (
            record.get("State Name"),
            record.get("Dist Name"),
            record.get("Year"),
            len(record),
        )


def test_messages_are_unchanged_when_headers_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    expected = collect_sorted(publish_crop_csv(spark, awkward_dir))
    monkeypatch.setattr(deliveries, "LINES_PER_BLOCK", 4)
    monkeypatch.setattr(deliveries, "MAX_BROADCAST_LAYOUTS", 2)
    assert collect_sorted(publish_crop_csv(spark, awkward_dir)) == expected


def test_offsets_follow_file_and_line_order_across_deliveries(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingestion.publish_delivery(
            spark,
            delivery=f"{awkward_dir}/crop_csv_lines.parquet",
            log=f"{tmp_path}/log",
        )
    published = collect_sorted(
        spark.read.parquet(f"{tmp_path}/log").select("log_offset", "file_id", "line_no")
    )
    assert len({row[0] for row in published}) == len(published)
    assert [row[1:] for row in published] == 2 * sorted(
        by_hand.published_records(awkward_dir)
    )


def test_replays_produce_duplicates_unless_drop_replays_is_set(
    spark, delivery, tmp_path, capsys
):
    paths = {"log": f"{tmp_path}/log", "output": f"{tmp_path}/long"}
    for _ in range(2):
        ingestion.publish_delivery(spark, delivery=delivery, log=paths["log"])
    assert collect_sorted(ingestion.ingest_log(spark, **paths)) == in_order(
        2 * LONG_ROWS
    )
    assert "only showing top 10 rows" in capsys.readouterr().out
    assert (
        collect_sorted(ingestion.ingest_log(spark, **paths, drop_replays=True))
        == LONG_ROWS
    )


def test_multiline_mode_preserves_line_breaks_in_cells(spark, tmp_path):
    (tmp_path / "crops.csv").write_text(
        'Year,Remarks\n2000,"dry,\nthen ""wet"""\n2001,\n'
    )
    ingestion.publish_delivery(
        spark, delivery=f"{tmp_path}/crops.csv", log=f"{tmp_path}/log", multiline=True
    )
    published = [
        json.loads(payload)
        for _, _, payload in collect_sorted(open_log(spark, f"{tmp_path}/log").read())
    ]
    assert published == [
        {"Year": "2000", "Remarks": 'dry,\nthen "wet"'},
        {"Year": "2001", "Remarks": ""},
    ]


def test_unpivot_returns_same_rows_directly_and_via_messages(spark, delivery):
    wide_df = read_wide_csv(spark, delivery)
    messages_df = wide.wide_to_payloads(wide_df)
    inferred_df = wide.messages_to_wide(messages_df)
    assert inferred_df.columns == sorted(wide_df.columns)
    assert collect_sorted(wide.wide_to_long(wide_df)) == LONG_ROWS
    assert collect_sorted(wide.wide_to_long(inferred_df)) == LONG_ROWS
    assert collect_sorted(to_long(with_parsed_records(messages_df))) == LONG_ROWS


def test_wide_to_long_raises_on_missing_crop_or_identifier_columns(spark, delivery):
    wide_df = read_wide_csv(spark, delivery)
    with pytest.raises(ValueError, match="no crop"):
        wide.wide_to_long(
            wide_df.select("State Name", "Dist Name", "Year", "FODDER AREA (1000 ha)")
        )
    with pytest.raises(ValueError, match="Dist Name"):
        wide.wide_to_long(wide_df.drop("Dist Name"))


def test_files_with_no_output_rows_are_reported(spark, awkward_dir, tmp_path, caplog):
    lines_path = f"{awkward_dir}/crop_csv_lines.parquet"
    ingestion.ingest_delivery(
        spark,
        delivery=lines_path,
        output=f"{tmp_path}/long",
        report=f"{tmp_path}/report",
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/report")) == [
        (3, 2, "no_complete_crop"),
        (5, 2, "missing_identifier"),
        (6, 2, "no_complete_crop"),
        (7, 1, "no_header"),
    ]
    assert "4 delivered files" in caplog.text


def test_only_well_formed_json_objects_are_reshaped(spark):
    json_text = json.dumps(make_crop_record(RICE=("1", "2", "3")))
    payloads = [
        f" {json_text}\n",
        json_text.replace('"3"', "1e999"),
        json_text.replace('"3"', "-Infinity"),
    ]
    payloads += [
        json_text.replace('"3"', '"\u00a03"'),
        json_text.replace('"3"', r'"inf\""'),
        *make_array_injection_payloads(json_text),
    ]
    payloads += [
        f"{json_text} x",
        f"{json_text},{json_text}",
        f"[{json_text}]",
        json_text.replace('"', "'"),
    ]
    assert collect_sorted(
        to_long(
            with_parsed_records(make_messages_df(spark, payloads)), "log_offset"
        ).select("log_offset", "yield")
    ) == [
        (0, 3.0),
        (1, math.inf),
        (2, -math.inf),
        (3, 3.0),
    ]


def test_dropped_cells_and_malformed_payloads_are_quarantined_verbatim(
    spark, awkward_dir, tmp_path
):
    quarantined_df = ingestion.quarantine_cells(
        spark, log=f"{awkward_dir}/crop_messages.parquet", quarantine=f"{tmp_path}/q"
    )
    log_pdf = read_pandas(awkward_dir, "crop_messages")
    malformed = [
        message
        for message in zip(log_pdf["log_offset"], log_pdf["payload"])
        if by_hand.json_object(message[1]) is None
    ]
    assert (
        collect_sorted(
            quarantined_df.where("reason = 'not_an_object'").select(
                "log_offset", "payload"
            )
        )
        == malformed
    )
    assert ("RICE", "area", "not_a_number", "NA") in collect_sorted(
        quarantined_df.select("crop", "field", "reason", "area_text")
    )


def test_log_compaction_keeps_first_occurrence_of_each_payload(
    spark, awkward_dir, tmp_path
):
    ingestion.compact_log(
        spark, log=f"{awkward_dir}/crop_messages.parquet", output=f"{tmp_path}/log"
    )
    expected_pdf = (
        read_pandas(awkward_dir, "crop_messages").dropna().drop_duplicates("payload")
    )
    compacted_df = open_log(spark, f"{tmp_path}/log").read()
    assert collect_sorted(compacted_df.select("log_offset", "payload")) == list(
        zip(expected_pdf["log_offset"], expected_pdf["payload"])
    )


def test_decoded_readings_match_strict_json_parser(spark):
    json_text = json.dumps(make_reading())
    values = ["7", "7.0", "7e0", "-0", "3000000000", "1" + "0" * 45]
    values += ['"7"', '""', '"NaN"', "null", "true", "[7]", '{"a":7}']
    duplicate_key_last = [
        f'{json_text[:-1]}, "{key}": {value}}}'
        for key in ("year", "crop", "area")
        for value in values
    ]
    duplicate_key_first = [
        f'{{"{key}": {value}, {json_text[1:]}'
        for key in ("year", "area")
        for value in values
    ]
    non_finite = [
        json_text.replace("100.0", value)
        for value in ("NaN", "Infinity", "-Infinity", "1e999")
    ]
    malformed = [
        f"{json_text} x",
        f"{json_text}{json_text}",
        f"{json_text},{json_text}",
        f"[{json_text}]",
        f"{json_text[:-1]},}}",
        " ",
        "null",
    ]
    malformed += [
        json_text.replace('"', "'"),
        json_text.replace("100.0", "[tru]"),
        json_text.replace("100.0", "0100"),
    ]
    malformed += [
        json_text.encode("utf-16"),
        json_text.encode("utf-8-sig"),
        *make_array_injection_payloads(json_text),
    ]
    truncated = [json_text[:length] for length in range(len(json_text))]
    edge_cases = [
        None,
        f"\t{json_text}\n",
        make_reading(crop="A: B"),
        make_reading(crop="CAÑIHUA"),
        json_text.replace("area", "\\u0061rea"),
    ]
    payloads = (
        duplicate_key_last
        + duplicate_key_first
        + non_finite
        + malformed
        + truncated
        + edge_cases
    )

    decoded_df = decode(make_messages_df(spark, payloads)).select(
        "log_offset", "status", *schemas.READING_COLUMNS
    )
    expected = [
        (offset, *by_hand.decode_reading(encode(payload)))
        for offset, payload in enumerate(payloads)
    ]
    assert collect_sorted(decoded_df) == expected


def test_invalid_readings_are_quarantined_with_their_payload(
    spark, awkward_dir, tmp_path
):
    log_path = f"{awkward_dir}/reading_messages.parquet"
    ingestion.decode_log(
        spark, log=log_path, output=f"{tmp_path}/decoded", quarantine=f"{tmp_path}/q"
    )
    messages = collect_sorted(
        spark.read.parquet(log_path).select("log_offset", "payload")
    )
    invalid = [
        message
        for message in messages
        if by_hand.decode_reading(message[1])[0] != "valid"
    ]
    assert (
        collect_sorted(
            spark.read.parquet(f"{tmp_path}/q").select("log_offset", "payload")
        )
        == invalid
    )


def test_wide_log_preserves_number_formatting_and_precision(spark):
    literals = [
        "1e3",
        "12.50",
        "-0",
        "12345678.9",
        "0.1234567890123456789012",
        "1E+400",
        "NaN",
        "-Infinity",
        "true",
    ]
    cases = {literal: literal for literal in literals}
    cases |= {
        '[ 1.0e1, {"2": 2.50}, "3.0", null ]': '[1.0e1,{"2":2.50},"3.0",null]',
        "null": None,
    }
    cases |= {
        r'"NI \"1.50\" \\"': 'NI "1.50" \\',
        '"' + r"\n1" * 50_000 + '"': "\n1" * 50_000,
    }
    payloads = [
        (offset, f'{{"x 1": 0.10, "x 1": {value}, "y": 7.00}}'.encode())
        for offset, value in enumerate(cases)
    ]
    messages_df = spark.createDataFrame(
        [*payloads, (-1, b"{1.5: 2}"), (-2, b'{"y": 1.2.3}')], "at int, payload binary"
    )
    assert collect_sorted(wide.messages_to_wide(messages_df, "at")) == [
        (*case, "7.00") for case in enumerate(cases.values())
    ]


def test_wide_log_has_one_column_per_verbatim_key(spark, tmp_path):
    record = {
        "": "1",
        "a": "2",
        "A": "3",
        "a_": "4",
        "log_offset": "5",
        "x.`y` z": "",
        "é": None,
        "list": ["p", 1],
    }
    messages = [
        make_message(0, record),
        make_message(1, "{}"),
        make_message(2, "[]"),
        make_message(3, '{"a": "old", "a": "new"}'),
    ]
    log_path = write_rows(tmp_path / "log.parquet", messages, schemas.MESSAGES_SCHEMA)
    ingestion.widen_log(spark, log=log_path, output=f"{tmp_path}/wide")
    assert collect_sorted(
        wide.extract_cells_by_offset(spark.read.parquet(f"{tmp_path}/wide"))
    ) == [
        (
            0,
            8,
            ["", "A", "a", "a_", "list", "log_offset", "x.`y` z"],
            ["1", "3", "2", "4", '["p",1]', "5", ""],
        ),
        (1, 8, [], []),
        (3, 8, ["a"], ["new"]),
    ]


@pytest.mark.parametrize("last_value", ['"1.50"', "1.50"])
def test_edge_case_messages_produce_same_wide_cells_with_or_without_numeric_literal(
    spark, tmp_path, last_value
):
    cases = {
        '"a": "old", "a": null': {},
        '"a": null, "\\u0061"\n:\t"new"': {"a": "new"},
        '"a": true, "b": false': {"a": "true", "b": "false"},
        '"a"\n:\t-0.10': {"a": "-0.10"},
        '"a": { "b": [ "c", 1e3 ] }': {"a": '{"b":["c",1e3]}'},
        r'"a": "\"b\": 1.0"': {"a": '"b": 1.0'},
        '"_corrupt_record": "", "i": "1", "İ": "2"': {
            "_corrupt_record": "",
            "i": "1",
            "İ": "2",
        },
        r'"\ud83c\udf3e": "whole", "\ud83c": "half"': {
            "\U0001f33e": "whole",
            "?": "half",
        },
        r'"\uDF3E": "half"': {"?": "half"},
    }
    payloads = [
        *(f'{{{fields}, "z": {last_value}}}' for fields in cases),
        None,
        "",
        '{"lost": "1"} x',
        b'{"\xff": ""}',
    ]
    log_path = write_rows(
        tmp_path / "log.parquet",
        [make_message(*entry) for entry in enumerate(payloads)] * 2,
        schemas.MESSAGES_SCHEMA,
    )
    wide_df = ingestion.widen_log(spark, log=log_path, output=f"{tmp_path}/wide")
    expected_cells = [
        dict(sorted({**cells, "z": "1.50"}.items())) for cells in cases.values()
    ]
    expected = [
        (offset, 8, list(cells), list(cells.values()))
        for offset, cells in enumerate(expected_cells)
    ]
    assert collect_sorted(wide.extract_cells_by_offset(wide_df)) == in_order(
        expected * 2
    )


def test_export_with_many_crops_writes_full_header_to_every_csv_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "CELLS_PER_FILE", 50_000)
    districts = ["North", "", ' Hill, "Upper" ', "Two\r\nLines", "Île"]
    crops = sorted(['A, "B"\nC', *(f"CROP {i}" for i in range(6700))])
    rows = [
        ("alpha", districts[i % 5], 2000, crop, float(i), -1.0, 1e10)
        for i, crop in enumerate(crops)
    ]
    records_path = write_rows(
        tmp_path / "records.parquet", rows, schemas.LONG_TABLE_SCHEMA
    )
    export_df = ingestion.export_csv(
        spark, records=records_path, output=f"{tmp_path}/export"
    )
    assert collect_sorted(wide.export_to_long(export_df)) == in_order(rows)

    suffixes = [" AREA (1000 ha)", " PRODUCTION (1000 tons)", " YIELD (Kg per ha)"]
    header = [
        "State Name",
        "Dist Name",
        "Year",
        *(crop + suffix for crop in crops for suffix in suffixes),
    ]
    files = sorted(tmp_path.glob("export/*.csv"))
    actual = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert reader.fieldnames == header
            actual += [row for record in reader for row in by_hand.long_rows(record)]
    assert len(files) >= 3 and in_order(actual) == in_order(rows)
