"""Tests for CSV folder and line ingestion, request payloads and downcasting, on synthetic data."""

import random

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.errors import DataError
from shelfcast.plans import ingest, panel
from shelfcast.sources.csv_records import read_fields
from shelfcast.sources.files import Location
from shelfcast.sources.inputs import CORE_TABLES, read_input
from shelfcast.sources.tables import Table
from tests.comparing import assert_same_rows
from tests.made_up import INF, NAN, SALES_LINES, make_numbered_lines, write_inputs
from tests.planning import spark_settings

CSV_EXPORT_FILES = {
    "sales_train.csv": (
        "date,date_block_num,shop_id,item_id,item_price,item_cnt_day\r\n"
        "02.01.2021,0,0,7,10.0,1.0\r\n02.01.2021,0,0,7,10.0,1.0\r\n,0,2,7,NaN,nan\r\n"
    ),
    "shops.csv": 'shop_name,shop_id\n"Город ""Б"", 5",2\n" a\0\\",3\n"two\r\nlines\n",4\n"",5\n',
    "items.csv": "item_name,item_id,item_category_id\n#1 \t,7,\n",
    "item_categories.csv": "item_category_name,item_category_id\n",
    "test.csv": "ID,shop_id,item_id\n0,2,7\n",
}


def write_csv(folder, files):
    folder.mkdir()
    for name, text in files.items():
        if text is not None:
            (folder / name).write_bytes(text.encode())
    return str(folder)


def test_loaded_tables_are_readable_by_downstream_jobs(spark, tmp_path, out_dir):
    input_dir = write_csv(tmp_path / "csv", CSV_EXPORT_FILES)
    for _ in range(2):
        report_df = ingest.load_csv_folder(spark, input_dir, out_dir, layout="export")
    counts = {row[:2]: row[2:] for row in report_df.collect()}
    assert counts["daily_sales", "item_price"] == (3, 2, 1, None)
    assert counts["item_categories", "item_category_name"] == (0, 0, 0, 0)

    names = dict(read_input(spark, out_dir, "shops").collect())
    assert names == {2: 'Город "Б", 5', 3: " a\0\\", 4: "two\r\nlines\n", 5: None}
    assert read_input(spark, out_dir, "catalog_items").collect() == [(7, "#1 \t", None)]
    assert panel.monthly_sales(spark, out_dir).collect() == [(0, 57, 7, 2, 10, 2)]


@pytest.mark.parametrize(
    "damage",
    [
        {"sales_train.csv": CSV_EXPORT_FILES["sales_train.csv"].replace("nan", "many")},
        {"test.csv": None},
        {"test.csv": ""},
        {"test.csv": "ID,item_id,shop_id\n0,2,7\n"},
        {"test.csv": "ID,shop_id,item_id\n0,2\n"},
        {"test.csv": "ID,shop_id,item_id\n0,2,7,8\n"},
        {"test.csv": "ID,shop_id,item_id\n0,two,7\n"},
        {"shops.csv": 'shop_name,shop_id\n"a"b",2\n'},
        {"shops.csv": 'shop_name,shop_id\n"open,2\nnext,3\n'},
        {"shops.csv": 'shop_id,shop_name\n"two\nlines",2\n'},
        {"shops.csv": 'shop_name,shop_id\n"two\nlines",2,3\n'},
        {"shops.csv": 'shop_name,shop_id\n"two\nlines"x,2\n'},
        {"shops.csv": 'shop_name,shop_id\n"two\nlines",2.5\n'},
    ],
)
def test_load_fails_on_missing_or_malformed_file(spark, tmp_path, damage):
    input_dir = write_csv(tmp_path / "csv", CSV_EXPORT_FILES | damage)
    with pytest.raises((DataError, PySparkException, Py4JJavaError)):
        ingest.load_csv_folder(spark, input_dir, layout="export")


def test_failed_load_leaves_all_tables_unchanged(spark, tmp_path, out_dir):
    ingest.load_csv_folder(
        spark, write_csv(tmp_path / "good", CSV_EXPORT_FILES), out_dir, layout="export"
    )
    tables = [Table(Location(spark, out_dir) / name) for name in CORE_TABLES]
    original_folders = [table.folders() for table in tables]
    malformed_files = CSV_EXPORT_FILES | {
        "sales_train.csv": CSV_EXPORT_FILES["sales_train.csv"] + "cut,0\n"
    }
    input_dir = write_csv(tmp_path / "bad", malformed_files)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest.load_csv_folder(spark, input_dir, out_dir, layout="export")
    assert [table.folders() for table in tables] == original_folders


def test_multiline_csv_is_read_in_multiple_splits(spark, tmp_path):
    rng = random.Random(3)
    names = ["".join(rng.choices('a😀 ,"\n\r\uffff', k=1 + n % 40)) for n in range(300)]
    names[100] = "spans several splits\n" * 200
    records = [
        '"{}",{}\r\n'.format(name.replace('"', '""'), n) for n, name in enumerate(names)
    ]
    input_dir = write_csv(
        tmp_path / "csv", {"shops.csv": "\ufeffname,id\r\n" + "".join(records)}
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_fields(Location(spark, input_dir), ["name", "id"])
    assert len(df.inputFiles()) > 10
    assert sorted((int(row.id), row.name) for row in df.collect()) == list(
        enumerate(names)
    )


def test_multiline_record_size_is_checked_before_concatenation(spark, tmp_path):
    record = '"opened,0\n' + "plain é,1\n" * 500 + 'closed",2\n'
    source = Location(
        spark, write_csv(tmp_path / "csv", {"shops.csv": f"name,id\n{record}z,3\n"})
    )
    size = len(record.encode())
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(DataError, match=f"502 lines and {size} bytes"):
            read_fields(source, ["name", "id"], max_record_bytes=size - 1)
        df = read_fields(source, ["name", "id"], max_record_bytes=size)
    assert sorted(df.collect()) == [(record[1:-4], "2"), ("z", "3")]


def test_load_respects_max_record_bytes(spark, tmp_path):
    input_dir = write_csv(tmp_path / "csv", CSV_EXPORT_FILES)
    with pytest.raises(DataError, match="shops.csv has a record of 3 lines"):
        ingest.load_csv_folder(spark, input_dir, layout="export", max_record_bytes=10)


def test_sales_ingest_is_idempotent_and_quarantines_malformed_lines(
    spark, tmp_path, out_dir
):
    input_dir = write_inputs(tmp_path, sales_csv_lines=make_numbered_lines(SALES_LINES))
    for _ in range(2):
        result_df = ingest.ingest_sales_lines(spark, input_dir, out_dir)
    assert [row[3:] for row in sorted(result_df.filter("accepted").collect())] == [
        ("01.02.2021", 1, 0, 7, 10.5, 2),
        ("01.02.2021", 1, 39, 7, 10.5, 2),
        ('a,"b"', 0, -3, 7, None, None),
        (None, 2**31 - 1, 2**63 - 1, -(2**63), None, 1),
        ("x", 1, 2, 3, 50000, 1),
        ("x", 1, 2, 3, 5, -1),
    ]
    quarantine = sorted(
        Table(Location(spark, out_dir) / "sales_quarantine").read().collect()
    )
    malformed = list(enumerate(SALES_LINES, 2))[6:]
    assert [(row.line_no, row.line_text) for row in quarantine] == malformed


def reference_split_line(line):
    """Split a CSV line into fields character by character. Return None if its quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def reference_parse_line(line):
    fields = reference_split_line(line) or []
    name, item, category = fields if len(fields) == 3 else ("", "", "")
    if all(number.removeprefix("-").isdigit() for number in (item, category or "0")):
        return (True, name or None, int(item), int(category) if category else None)
    return (False, None, None, None)


def test_random_catalog_lines_match_reference_parser(spark, tmp_path):
    rng = random.Random(3)

    def make_field(alphabet):
        text = "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        return rng.choice([text, f'"{text}"', '"' + text.replace('"', '""') + '"'])

    id_chars = '0123456789-,"'
    lines = [
        ",".join([make_field('a😀 ,"\\\n'), make_field(id_chars), make_field(id_chars)])
        for _ in range(4000)
    ]
    input_dir = write_inputs(tmp_path, catalog_csv_lines=make_numbered_lines(lines))
    parsed = [
        row[2:]
        for row in sorted(ingest.ingest_catalog_lines(spark, input_dir).collect())
    ]
    assert parsed == [reference_parse_line(line) for line in lines]
    assert 500 < sum(row[0] for row in parsed) < 3500


DOWNCAST_CASES = [
    ("bigint", [-128, 127], "tinyint"),
    ("bigint", [0, 128], "smallint"),
    ("bigint", [None, None], "tinyint"),
    ("bigint", [None, 2**63 - 1], "bigint"),
    ("boolean", [True, None], "tinyint"),
    ("double", [1.0, 40000.0], "int"),
    ("double", [1.0, -(2.0**63)], "bigint"),
    ("double", [1.0, 2.0**63], "float"),
    ("double", [1.0, 1.5], "float"),
    ("double", [1.0, None], "float"),
    ("double", [1.0, NAN], "float"),
    ("double", [1.0, INF], "float"),
    ("string", ["1", None], "string"),
]


def test_downcast_inputs_round_trip(spark, awkward_dir, out_dir):
    ingest.narrow_column_types(spark, awkward_dir, out_dir)
    for table in ("daily_sales", "catalog_items", "forecast_pairs"):
        original_df = read_input(spark, awkward_dir, table)
        assert_same_rows(read_input(spark, out_dir, table), original_df, 1e-7)
