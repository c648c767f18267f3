"""Tests for table storage and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tests.cafe import parse_timestamp, on
from tests.compare import assert_rows_equal
from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.session import run_concurrently
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tillhouse.sources.tables import (
    BatchTable,
    WriteResult,
    DatedBatchTable,
    MonthlyTable,
    Table,
    IncompleteSwapError,
)

SCHEMA = "id string, time timestamp_ntz, note string"
JANUARY = parse_timestamp("2024-01-15")
FEBRUARY = parse_timestamp("2024-02-15")
MARCH = parse_timestamp("2024-03-15")
EXISTING_ROWS = [
    ("a", JANUARY, "old"),
    ("b", FEBRUARY, "old"),
    ("b", FEBRUARY, "old"),
    (None, None, "old"),
]


@pytest.fixture
def table(spark, frame, tmp_path):
    monthly_table = MonthlyTable(spark, str(tmp_path / "table"), SCHEMA, "time")
    monthly_table.replace(frame(SCHEMA, EXISTING_ROWS))
    return monthly_table


def list_data_files(table, partition="*"):
    return set(Path(table.path).glob(f"month={partition}/*.parquet"))


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = MonthlyTable(spark, str(tmp_path / "absent"), SCHEMA, "time")
    assert (
        missing_table.exists(),
        missing_table.count(),
        missing_table.latest_time(),
        missing_table.read().collect(),
    ) == (False, 0, None, [])
    missing_table.create()
    assert missing_table.exists()
    assert missing_table.read().dtypes == [
        ("id", "string"),
        ("time", "timestamp_ntz"),
        ("note", "string"),
    ]


def test_upsert_replaces_by_key_and_preserves_duplicates_and_null_keys(table, frame):
    batch = [("b", MARCH, "new"), ("b", MARCH, "new"), (None, None, "new")]
    assert table.upsert(frame(SCHEMA, batch), "id") == WriteResult(
        rows_written=3, rows_replaced=2, table_rows=5
    )
    assert_rows_equal(table.read(), [EXISTING_ROWS[0], EXISTING_ROWS[3], *batch])


def test_upsert_on_composite_key_is_null_safe(table, frame):
    batch = [(None, None, "new"), ("a", None, "new")]
    table.upsert(frame(SCHEMA, batch), "id", "time")
    assert_rows_equal(table.read(), [*EXISTING_ROWS[:3], *batch])


def test_upsert_does_not_rewrite_unaffected_partitions(table, frame):
    january_files = list_data_files(table, 202401)
    table.upsert(frame(SCHEMA, [("b", FEBRUARY, "new")]), "id")
    assert list_data_files(table, 202401) == january_files


def test_upsert_of_new_keys_does_not_rewrite_existing_files(table, frame):
    files_before = list_data_files(table)
    assert table.upsert(frame(SCHEMA, [("c", FEBRUARY, "new")]), "id") == WriteResult(
        1, 0, 5
    )
    assert table.upsert(frame(SCHEMA, []), "id") == WriteResult(0, 0, 5)
    assert files_before < list_data_files(table)


@pytest.mark.parametrize(("key", "rewritten"), [("c", []), ("b", ["old"])])
def test_upsert_writes_batch_once(table, frame, monkeypatch, key, rewritten):
    original_write = DataFrameWriter.parquet
    written_notes = []

    def record_written_rows(writer, *args, **kwargs):
        if "note" in writer._df.columns:
            written_notes.extend(row.note for row in writer._df.collect())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_written_rows)
    table.upsert(frame(SCHEMA, [(key, JANUARY, "new")]), "id")
    assert sorted(written_notes) == ["new", *rewritten]
    assert_rows_equal(
        table.read(),
        [*(row for row in EXISTING_ROWS if row[0] != key), (key, JANUARY, "new")],
    )


def test_upsert_scans_retained_rows_once(table, frame, monkeypatch):
    original_write = DataFrameWriter.parquet
    scans = []

    def record_scans(writer, *args, **kwargs):
        plan_lines = (
            writer._df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        scans.extend(
            line for line in plan_lines if "FileScan" in line and "note#" in line
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans)
    assert table.upsert(frame(SCHEMA, [("b", JANUARY, "new")]), "id") == WriteResult(
        1, 2, 3
    )
    assert len(scans) == 1


@pytest.mark.parametrize("address_bits", [1, 3, 22])
def test_upsert_retains_false_positives_from_saturated_bloom_filter(
    table, frame, monkeypatch, address_bits
):
    monkeypatch.setattr("tillhouse.operators.joins._SIEVE_ADDRESS_BITS", address_bits)
    extra_rows = [(str(i), (JANUARY, MARCH, None)[i % 3], "old") for i in range(600)]
    table.append(frame(SCHEMA, extra_rows * 2))
    batch = [(None, None, "new"), *((str(i), MARCH, "new") for i in range(-30, 60))]
    assert table.upsert(frame(SCHEMA, batch), "id") == WriteResult(91, 120, 1175)
    assert_rows_equal(table.read(), [*EXISTING_ROWS, *extra_rows[60:] * 2, *batch])


def test_row_counts_for_empty_keys_empty_batch_and_new_partitions(table, frame):
    new_df = frame(SCHEMA, [("c", MARCH, "new")])
    assert table.upsert(new_df, "id", within=[202403]) == WriteResult(1, 0, 1)
    assert table.replace_keys(frame("id string", []), new_df) == WriteResult(1, 0, 6)
    assert table.replace_keys(
        frame("id string", [(None,), ("c",)]), frame(SCHEMA, [])
    ) == WriteResult(0, 3, 3)
    assert table.upsert(frame(SCHEMA, EXISTING_ROWS[3:]), "id") == WriteResult(1, 0, 4)
    assert_rows_equal(table.read(), EXISTING_ROWS)


def test_rejected_batch_leaves_no_staging_files(table, frame):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.upsert(frame(SCHEMA, [("a", MARCH, "new")]), "id", within=[202401])
    assert_rows_equal(table.read(), EXISTING_ROWS)
    assert [path.name for path in Path(table.path).parent.iterdir()] == ["table"]


def test_latest_time_skips_empty_partition(table, frame):
    assert table.latest_time() == FEBRUARY
    table.upsert(frame(SCHEMA, [("b", None, "new")]), "id")
    assert table.latest_time() == JANUARY


def test_failed_write_leaves_table_unchanged(spark, table):
    note = when(col("id") == 3, raise_error(lit("disk full"))).otherwise("new")
    failing_df = (
        spark.range(4)
        .select(lit("a"), timestamp_ntz_literal(MARCH), note)
        .toDF("id", "time", "note")
    )
    for write in (table.append, table.replace, lambda df: table.upsert(df, "id")):
        with pytest.raises(SparkRuntimeException, match="disk full"):
            write(failing_df)
        assert_rows_equal(table.read(), EXISTING_ROWS)
    assert [path.name for path in Path(table.path).parent.iterdir()] == ["table"]


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    numbers_table = Table(spark, str(tmp_path / "numbers"), "id bigint")
    numbers_table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="disk full"):
        numbers_table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            )
        )
    assert_rows_equal(numbers_table.read_existing(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("renames_done", [1, 2, 3])
@pytest.mark.parametrize("whole", [True, False])
def test_interrupted_swap_fails_reads_and_completes_on_next_write(
    spark, table, frame, monkeypatch, whole, renames_done
):
    batch = [("a", MARCH, "new"), ("b", FEBRUARY, "new")]
    original_rename = Folder._rename
    completed_renames = []

    def failing_rename(folder, location, path):
        if len(completed_renames) == renames_done:
            raise OSError("power cut")
        completed_renames.append(original_rename(folder, location, path))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "_rename", failing_rename)
        (
            table.replace(frame(SCHEMA, batch))
            if whole
            else table.upsert(frame(SCHEMA, batch), "id")
        )
    reopened_table = MonthlyTable(spark, table.path, SCHEMA, "time")
    for read in (reopened_table.read, reopened_table.latest_time):
        with pytest.raises(IncompleteSwapError):
            read()
    reopened_table.append(frame(SCHEMA, []))
    assert_rows_equal(
        reopened_table.read(), batch if whole else [*batch, EXISTING_ROWS[3]]
    )


def test_delete_before_does_not_rewrite_empty_partitions(table):
    table.delete_before(on("2024-03-01"))
    files_before = list_data_files(table)
    table.delete_before(on("2024-04-01"))
    assert list_data_files(table) == files_before


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    numbers_table = Table(spark, str(tmp_path / "numbers"), "id bigint")
    numbers_table.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_first_attempt, "id bigint")
    )
    assert_rows_equal(numbers_table.read(), [(i,) for i in range(100)])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_replace_removes_old_partitions(table, frame, settings, mode):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    table.replace(frame(SCHEMA, [("z", MARCH, "new")]))
    assert_rows_equal(table.read(), [("z", MARCH, "new")])


def test_replace_rejects_non_table_directory(spark, frame, tmp_path):
    (tmp_path / "accounts.txt").write_text("keep me")
    with pytest.raises(ValueError, match="not replacing"):
        Table(spark, str(tmp_path), SCHEMA).replace(frame(SCHEMA, EXISTING_ROWS))
    assert (tmp_path / "accounts.txt").exists()


@pytest.mark.parametrize(
    ("cutoff", "kept"),
    [
        ("2023-01-01", EXISTING_ROWS),
        ("2024-02-15", EXISTING_ROWS[1:]),
        ("2024-02-16", EXISTING_ROWS[3:]),
    ],
)
def test_delete_before_removes_rows_from_data_files(spark, table, cutoff, kept):
    table.delete_before(on(cutoff))
    table.delete_before(on(cutoff))
    assert_rows_equal(spark.read.parquet(*map(str, list_data_files(table))), kept)


def test_write_batch_is_idempotent(spark, frame, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "batches"), SCHEMA)
    for batch_id, rows in (
        (0, EXISTING_ROWS[:1]),
        (1, EXISTING_ROWS[1:]),
        (1, EXISTING_ROWS[1:]),
    ):
        batch_table.write_batch(frame(SCHEMA, rows), batch_id)
    assert_rows_equal(batch_table.read(), EXISTING_ROWS)


def test_dated_batch_writes_are_idempotent_and_reads_skip_old_batches(
    spark, frame, tmp_path
):
    batch_table = DatedBatchTable(
        spark, str(tmp_path / "batches"), "day date", "day", days=10
    )
    days = [on("2024-01-01"), on("2024-03-01"), on("2024-03-02")]
    for batch_id in (0, 1, 2, 2):
        batch_table.write_batch(frame("day date", [(days[batch_id],)]), batch_id)
    assert_rows_equal(batch_table.read_since(days[1]), [(days[1], 1), (days[2], 2)])
    assert len(batch_table.read_since(days[1]).inputFiles()) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_folder(spark, "earlier")
    with scratch_scope():
        inner_dirs = [
            create_scratch_folder(spark, "inner"),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark, "thread")]),
        ]
    assert [Folder(spark, path).exists() for path in (outer_dir, *inner_dirs)] == [
        True,
        False,
        False,
    ]


def test_retained_result_is_readable_after_scope_exit(spark):
    with scratch_scope() as retain:
        retained_df = retain(materialize(spark.range(3)))
    assert retained_df.count() == 3


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_tables_and_intermediate_results_are_compressed_with_zstd(
    spark, table, tmp_path
):
    unpartitioned_table = Table(spark, str(tmp_path / "plain"), SCHEMA)
    unpartitioned_table.replace(table.read())
    for df in (table.read(), unpartitioned_table.read(), materialize(table.read())):
        footers = [pq.read_metadata(path) for path in df.inputFiles()]
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
