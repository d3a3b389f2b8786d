"""Tests for reading and writing CSV files. All data, including malformed files, is synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, lit

from linewright.operators.loading import validate_files, extract_raw_lines
from linewright.plans import loading, outputs
from linewright.plans.loading import InvalidInputError, read_csv, read_delivery
from linewright.queries import runs
from linewright.schema import TYPED_SCHEMA
from linewright.sources import csv_records
from linewright.sources.csv_records import read_folder_records, extract_records
from linewright.sources.csv_tables import write_csv, write_report_csv
from linewright.sources.scratch import pin
from linewright.sources.tables import CSV_FILES, RAW_LINES
from linewright.sources.warehouse import Warehouse
from tests.awkward_tables import to_csv_text
from tests.support import (
    append_rows,
    assert_same_rows,
    collect_dicts,
    keyed,
    make_raw_df,
    raw_line,
    read_stored_rows,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ",",
    '"',
    '""',
    '",',
    "\n",
    "\r\n",
    "\r",
    "\\",
    '\\"',
    "NULL",
]
EDGE_CASE_TEXTS += ["\x00", "\x01", "#", "\u2028", "\ufeff", "\uffff"]


@pytest.fixture(params=["whole files", "split files"])
def either_reader(request, monkeypatch, configure):
    if request.param == "split files":
        monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
        configure({"spark.sql.files.maxPartitionBytes": "1500"})


def make_edge_case_lines(count=120):
    rng = random.Random(5)
    fragments = [text for text in EDGE_CASE_TEXTS if text]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.choice([2, 5, 300]))) for _ in range(count)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, 'é"\n' * 3000]
    return [
        raw_line(key, product_name=text, profit=text) for key, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_rows(spark, tmp_path, either_reader):
    raw_df = make_raw_df(spark, *make_edge_case_lines())
    write_csv(raw_df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), raw_df)
    assert_same_rows(
        extract_raw_lines(read_folder_records(spark, str(tmp_path))).drop("file_id"),
        raw_df,
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_records_are_numbered_in_file_order(spark, tmp_path, either_reader, end):
    (tmp_path / "one.csv").write_bytes(
        to_csv_text(make_edge_case_lines(), end).encode()
    )
    records = keyed(read_folder_records(spark, str(tmp_path)), "record_no", "record")
    assert "".join(records[n] + end for n in range(len(records))) == to_csv_text(
        make_edge_case_lines(), end
    )


def test_validation_matches_for_folder_and_table_sources(
    spark, awkward_data, tmp_path, either_reader
):
    for file in read_stored_rows(CSV_FILES, awkward_data):
        (tmp_path / f"{file['file_id']}.csv").write_bytes(
            (file["content"] or "").encode()
        )
    files_df = CSV_FILES.read(spark, awkward_data).where("content <> ''")
    named_files_df = files_df.withColumn("file_name", concat("file_id", lit(".csv")))
    assert_same_rows(
        validate_files(read_folder_records(spark, str(tmp_path))).drop("file_id"),
        validate_files(extract_records(named_files_df)).drop("file_id"),
    )


def test_malformed_file_is_fully_rejected_and_reported(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    contents = {
        "sound.csv": to_csv_text([raw_line(" +1 ", city="", region=None)]),
        "blank line.csv": to_csv_text([raw_line(2)]) + "\n",
        "key+1%.csv": to_csv_text([raw_line(3), raw_line(4), raw_line("4.0")]),
        "cut.csv": to_csv_text([raw_line(5)]) + '6,"SO',
        "notes.txt": "not a delivery",
    }
    for name, content in contents.items():
        (landing_dir / name).write_text(content)

    loaded_df = runs.load_raw_orders(spark, str(landing_dir), out_dir).drop("file_id")
    assert collect_dicts(loaded_df) == [raw_line(1, city="", region=None)]
    rejected_files = Warehouse(spark, out_dir).read(outputs.REJECTED_FILES).collect()
    assert {
        (file.file_name, file.status, file.first_bad_record) for file in rejected_files
    } == {
        ("blank line.csv", "bad_field_count", 2),
        ("key+1%.csv", "bad_row_id", 3),
        ("cut.csv", "open_quote", None),
    }


def test_fields_are_quoted_only_when_required(spark, tmp_path):
    lines = [
        {"text": text, "place": position}
        for position, text in enumerate([*EDGE_CASE_TEXTS, "#10 Pin"])
    ]
    report = spark.createDataFrame(lines, "text string, place int")
    write_report_csv(report, str(tmp_path), ["place"])
    (file,) = tmp_path.glob("*.csv")
    assert (
        file.read_bytes().decode()
        == "text,place\n" + to_csv_text(lines).partition("\n")[2]
    )


def test_write_csv_fails_if_output_exists(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path))


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (to_csv_text([raw_line(), raw_line("x")]), "bad_row_id"),
        (to_csv_text([raw_line()]) + "\n", "bad_field_count"),
        (to_csv_text([raw_line()]).replace("20.2500", '"20.25'), "open_quote"),
        (to_csv_text([raw_line(quantity="many")]), "many"),
    ],
    ids=["key", "blank line", "quote", "type"],
)
def test_strict_reader_fails_eagerly_on_invalid_input(spark, tmp_path, content, reason):
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(InvalidInputError, match=reason):
        read_csv(spark, str(tmp_path / "bad.csv"), TYPED_SCHEMA)


def test_carriage_return_is_preserved_unless_part_of_record_terminator(
    spark, tmp_path, either_reader
):
    embedded_crlf_line = raw_line(1, city="a\r\nb")
    contents = {
        "inside": to_csv_text([embedded_crlf_line], "\r\n"),
        "bare": to_csv_text([raw_line(2)] * 20)[:-1] + "\r",
        "marked": "\ufeff" + to_csv_text([raw_line(3)])[:-1] + "\r",
        "after quotes": to_csv_text([raw_line(4, profit="1,0")])[:-1] + "\r",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    delivery = read_delivery(spark, str(tmp_path))
    assert keyed(delivery.refused, "file_name", "status") == {
        "after quotes": "bad_field_count"
    }
    trailing_cr_lines = [raw_line(key, profit="20.2500\r") for key in (2, 3)]
    expected = make_raw_df(
        spark, embedded_crlf_line, *[raw_line(2)] * 19, *trailing_cr_lines
    )
    assert_same_rows(delivery.sound_lines().drop("file_id"), expected)


def test_every_input_file_is_loaded_or_reported_as_rejected(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    names = ["a.csv", "B.CSV", "day2/a.csv", "x=1/plain", "o.csv.gz"]
    names += ["_c.csv", "d/.e/_f", "g._COPYING_"]
    for key, name in enumerate(names):
        content = to_csv_text([raw_line(key)]).encode()
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            gzip.compress(content) if name.endswith("gz") else content
        )
    (landing_dir / "_SUCCESS").touch()
    append_rows(
        CSV_FILES, landing_dir, [{"file_id": 1, "content": to_csv_text([raw_line(9)])}]
    )

    loaded_df = runs.load_raw_orders(spark, str(landing_dir), str(tmp_path / "out"))
    assert keyed(loaded_df, "row_id").keys() == {0, 1, 2, 3, 4, 9}
    rejected_df = Warehouse(spark, str(tmp_path / "out")).read(outputs.REJECTED_FILES)
    assert keyed(rejected_df, "file_name", "status") == dict.fromkeys(
        names[5:], loading.HIDDEN_NAME_STATUS
    )


@pytest.mark.parametrize(
    ("opening", "closing"),
    [('12" rule', '6" rule'), ('"12 rule', '6" rule'), ('"12 rule', 'rule",6')],
)
def test_lines_between_stray_quotes_are_not_merged(
    spark, tmp_path, monkeypatch, opening, closing
):
    lines = [
        raw_line(product_name="FIRST"),
        *[raw_line()] * 500,
        raw_line(product_name="LAST"),
    ]
    content = to_csv_text(lines).replace("FIRST", opening).replace("LAST", closing)
    (tmp_path / "a.csv").write_text(content)
    whole_file_rejections = collect_dicts(read_delivery(spark, str(tmp_path)).refused)
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    assert (
        collect_dicts(read_delivery(spark, str(tmp_path)).refused)
        == whole_file_rejections
        != []
    )
    records = read_folder_records(spark, str(tmp_path), fields=21).collect()
    assert max(len(row.record) for row in records) < 500


def test_lines_are_numbered_across_batches_without_shuffle(
    spark, tmp_path, monkeypatch, configure, capsys
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(csv_records, "pin", lambda df: df.explain() or pin(df))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    configure({"spark.sql.files.openCostInBytes": "1"})
    contents = {
        f"{n}.csv": to_csv_text(make_edge_case_lines(n)[:-1]) for n in range(30)
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    actual = dict.fromkeys(contents, "")
    for row in read_folder_records(spark, str(tmp_path)).orderBy("record_no").collect():
        actual[row.file_name] += f"{row.record}\n"
    assert actual == contents
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    (scan_plan,) = (plan for plan in plans if "FileScan text" in plan)
    assert "Exchange" not in scan_plan and "Sort" not in scan_plan


def test_contents_are_split_only_once(spark, small_data, monkeypatch, capsys):
    monkeypatch.setattr(loading, "pin", lambda df: df.explain() or pin(df))
    delivery = read_delivery(spark, small_data)
    delivery.sound_lines().explain()
    assert capsys.readouterr().out.count("Generate posexplode(regexp_extract_all") == 1


def test_export_is_globally_sorted_and_lossless(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("linewright.sources.csv_tables.ROWS_PER_FILE", 50)
    records = keyed(
        runs.export_clean_csv(spark, awkward_data, str(tmp_path)), "position", "record"
    )
    snapshot = Warehouse(spark, str(tmp_path)).snapshot()
    (export_dir,) = snapshot.paths(outputs.export_of(outputs.CLEAN))
    paths = sorted(Path(export_dir).glob("*.csv"))
    files = [path.read_bytes().decode().partition("\n") for path in paths]
    expected_body = "".join(f"{records[n]}\n" for n in sorted(records))

    assert len(files) > 1
    assert {header for header, _, _ in files} == {",".join(RAW_LINES.schema.names)}
    assert "".join(body for _, _, body in files) == expected_body
    assert_same_rows(
        read_csv(spark, export_dir, TYPED_SCHEMA), snapshot.read(outputs.CLEAN)
    )
