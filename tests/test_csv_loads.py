"""Tests for CSV loading. The malformed files are synthetic test data."""

import gzip
from decimal import Decimal

import pytest

from tests.cafe import parse_timestamp
from tests.compare import assert_rows_equal
from tillhouse.operators.csv_records import validate_files
from tillhouse.plans.csv_loads import load_csv_files
from tillhouse.plans.runs import Run
from tillhouse.plans.untyped_csv import UntypedFiles
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.csv_files import read_csv_lines
from tillhouse.sources.landing import read_input
from tillhouse.sources.schemas import CSV_LINES


@pytest.fixture
def file_of(frame):
    return lambda *lines: frame(
        CSV_LINES,
        [("a.csv", "other", line_no, line) for line_no, line in enumerate(lines, 1)],
    )


@pytest.fixture
def untyped(spark, tmp_path):
    return UntypedFiles(spark, str(tmp_path))


def test_validates_every_line_of_each_file(spark, messy_dir):
    assert_rows_equal(
        validate_files(read_input(spark, messy_dir, "csv_lines")).drop("table_name"),
        [
            ("good.csv", 3, 0, None, "success", 3),
            ("values.csv", 6, 5, 3, "error", 0),
            ("renamed.csv", 1, 1, 1, "error", 0),
            ("menu.csv", 3, 0, None, "success", 3),
            ("quotes.csv", 7, 6, 2, "error", 0),
            ("rates.csv", 6, 3, 5, "error", 0),
            ("flags.csv", 3, 0, None, "success", 3),
            ("maybe.csv", 2, 2, 2, "error", 0),
            ("header_only.csv", 0, 0, None, "success", 0),
            ("blank.csv", 0, 1, 1, "error", 0),
            ("other.csv", 1, 2, 1, "error", 0),
        ],
    )


def test_load_writes_only_when_enabled_and_is_idempotent(spark, messy_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    lines_df = read_input(spark, messy_dir, "csv_lines")
    products = warehouse.raw_table("raw_products")

    report_df = load_csv_files(warehouse, lines_df, Run(), tables=["raw_products"])
    assert not products.exists()
    assert {row.rows_loaded for row in report_df.collect()} == {0}

    for _ in range(2):
        load_csv_files(
            warehouse, lines_df, Run(), enabled=True, tables=["raw_products"]
        )
    assert products.count() == 3
    assert_rows_equal(
        products.read().filter("sku = 'P1'"),
        [("P1", 'tea, "large" ', "beverage ", 300, "C:\\new\\")],
    )
    assert not warehouse.raw_table("raw_orders").exists()
    assert_rows_equal(
        warehouse.csv_report.read().select("file_name", "rows_loaded"),
        [("menu.csv", 3), ("other.csv", 0)],
    )


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "512"})
    lines = ["id,name\r", "", *(f"c{i},name {i}\r" for i in range(300))]
    (tmp_path / "raw_customers.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "raw_items").mkdir()
    (tmp_path / "raw_items" / "monday.csv.gz").write_bytes(
        gzip.compress(b"id,order_id,sku\na,b,c\n")
    )
    (tmp_path / "notes.txt").write_text("not a CSV file")

    expected = [
        ("raw_customers", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    expected += [("raw_items", 1, "id,order_id,sku"), ("raw_items", 2, "a,b,c")]
    assert_rows_equal(read_csv_lines(spark, str(tmp_path)).drop("file_name"), expected)


def test_infers_schema_for_untyped_file(file_of, untyped):
    lines_df = file_of(
        "n,rate,open,since,huge,note",
        f"1,7,True,2024-03-10T02:30:00,{'9' * 39},",
        "-2,010.125,false,,1,x",
    )
    untyped.load(lines_df, enabled=True)
    records_df = untyped.read_file("a.csv")
    inferred_types = [dtype for _, dtype in records_df.dtypes]
    assert inferred_types == [
        "bigint",
        "decimal(5,3)",
        "boolean",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert_rows_equal(
        records_df,
        [
            (
                1,
                Decimal("7.000"),
                True,
                parse_timestamp("2024-03-10 02:30"),
                "9" * 39,
                None,
            ),
            (-2, Decimal("10.125"), False, None, "1", "x"),
        ],
    )


@pytest.mark.parametrize(
    "lines",
    [("a,b", "1,2", "3"), ("a,A", "1,2"), ("a,", "1,2"), ("a", '5" pan'), ("",)],
)
def test_rejects_untyped_file_with_one_malformed_line(file_of, untyped, lines):
    report_df = untyped.load(file_of(*lines), enabled=True)
    assert_rows_equal(
        report_df.select("bad_lines", "status", "rows_loaded"), [(1, "error", 0)]
    )
    with pytest.raises(FileNotFoundError):
        untyped.read_file("a.csv")


def test_reload_overwrites_untyped_file_when_enabled_and_formats_values_canonically(
    file_of, untyped
):
    tiny_decimal = f"-0.{'0' * 37}1"
    untyped.load(file_of("old", "1", "2", "3"), enabled=True)
    untyped.load(
        file_of(
            "a,b,c", f"+0100.50,{tiny_decimal},2024-03-10T02:30:00.12345678", '-0.0,"",'
        ),
        enabled=True,
    )
    untyped.load(file_of("ignored", "1"))
    expected = [
        (2, "100.5"),
        (2, tiny_decimal),
        (2, "2024-03-10T02:30:00.123456"),
        (3, "0"),
        (3, None),
        (3, None),
    ]
    assert_rows_equal(untyped.cells().select("line_no", "value"), expected)
