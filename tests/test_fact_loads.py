"""Tests for fact tables and their incremental loads against hand-computed values."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tests.cafe import parse_timestamp, on
from tests.compare import assert_rows_equal, collect_rows
from tillhouse.operators.facts import find_changed_order_ids
from tillhouse.plans.fact_loads import load_facts, repair_facts
from tillhouse.plans.layers import check_marts
from tillhouse.plans.quarantine import build_clean_facts
from tillhouse.plans.runs import Run
from tillhouse.plans.warehouse import Warehouse
from tillhouse.queries.facts import facts_full_refresh
from tillhouse.sources.folders import Folder
from tillhouse.sources.landing import RawTables
from tillhouse.sources.schemas import INPUT_SCHEMAS
from tillhouse.sources.tables import WriteResult

LATER_DATE = on("2024-10-02")


def order(order_id, ordered_at, total=0):
    return (
        order_id,
        "s1",
        "c1",
        ordered_at and parse_timestamp(ordered_at),
        total,
        0,
        total,
        LATER_DATE,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def raw(spark, clean_dir):
    return RawTables.in_folder(spark, clean_dir)


@pytest.fixture
def extended(raw, frame):
    """Return a factory that appends extra rows to the clean raw tables."""

    def extend(**extra_rows):
        return raw.replacing(
            **{
                name: raw[name].union(frame(INPUT_SCHEMAS[name], rows))
                for name, rows in extra_rows.items()
            }
        )

    return extend


def load(warehouse, raw, run):
    return load_facts(warehouse, warehouse.staging(raw), run)


def test_full_build(warehouse, extended):
    run = Run("first")
    load(warehouse, extended(raw_items=[("orphan", "o9", "B1", LATER_DATE)]), run)

    items_df = warehouse.item_facts.read()
    assert_rows_equal(
        items_df.select(
            "order_item_id",
            "product_price",
            "is_food_item",
            "is_drink_item",
            "supply_cost",
        ),
        [
            ("i1", Decimal("10.99"), True, False, Decimal("1.53")),
            ("i2", Decimal("10.99"), True, False, Decimal("1.53")),
            ("i3", Decimal("4.50"), False, True, Decimal("0.52")),
            ("i4", Decimal("8.00"), False, False, None),
            ("i5", None, None, None, None),
        ],
    )
    orders_df = warehouse.order_facts.read()
    assert_rows_equal(
        orders_df.select("order_id", *orders_df.columns[7:12]),
        [
            ("o1", Decimal("3.58"), Decimal("26.48"), 3, 2, 1),
            ("o2", Decimal("0.00"), Decimal("8.00"), 2, 0, 0),
            ("o3", Decimal("0.00"), Decimal("0.00"), 0, 0, 0),
        ],
    )
    for facts_df in (items_df, orders_df):
        assert set(collect_rows(facts_df.select("data_loaded_at", "job_id"))) == {
            (run.started_at, "first")
        }


def test_each_table_uses_own_watermark_and_full_refresh_backfills_skipped_rows(
    warehouse, raw, extended
):
    load(warehouse, raw, Run("first"))
    updated_raw = extended(
        raw_orders=[
            order("new", "2024-09-04 09:00"),
            order("late", "2024-09-02 10:00"),
            order("on the mark", "2024-09-03 12:00"),
            order("o1", "2024-10-01 09:00"),
        ],
        raw_items=[
            ("i7", "late", "B1", LATER_DATE),
            ("i8", "new", "B1", LATER_DATE),
            ("added to old", "o2", "B1", LATER_DATE),
        ],
    )
    item_load, order_load = load(warehouse, updated_raw, Run("second"))

    assert (item_load.mark, item_load.change) == (
        parse_timestamp("2024-09-01 23:59:59"),
        WriteResult(5, 3, 7),
    )
    assert (order_load.mark, order_load.change) == (
        parse_timestamp("2024-09-03 12:00"),
        WriteResult(2, 1, 4),
    )
    assert_rows_equal(
        warehouse.order_facts.read().select("order_id", "job_id"),
        [("o1", "second"), ("o2", "first"), ("o3", "first"), ("new", "second")],
    )
    failed_checks = [
        step
        for step in check_marts(warehouse, warehouse.staging(updated_raw), Run())
        if step.status == "fail"
    ]
    (orphan_check,) = failed_checks
    assert (orphan_check.table_name, orphan_check.step, orphan_check.row_count) == (
        "fact_order_items",
        "relationships",
        1,
    )

    assert [
        result.change.rows_written
        for result in load(warehouse, updated_raw, Run("third"))
    ] == [0, 0]
    refresh_results = load(warehouse, updated_raw, Run("fourth", full_refresh=True))
    assert [result.change for result in refresh_results] == [
        WriteResult(11, 7, 11),
        WriteResult(7, 4, 7),
    ]


def test_empty_table_is_loaded_like_missing_table(warehouse, raw):
    warehouse.item_facts.create()
    warehouse.order_facts.create()
    assert [result.change.table_rows for result in load(warehouse, raw, Run())] == [
        5,
        3,
    ]


def test_null_watermark_upserts_all_orders(warehouse, raw, frame):
    null_timestamp_raw = raw.replacing(
        raw_orders=frame(
            INPUT_SCHEMAS["raw_orders"], [order("o1", None), order("gone", None)]
        )
    )
    load(warehouse, null_timestamp_raw, Run())
    _, order_load = load(warehouse, raw, Run())
    assert (order_load.mark, order_load.change) == (None, WriteResult(3, 1, 4))


def test_load_can_be_retried_after_order_table_failure(spark, warehouse, raw, extended):
    load(warehouse, raw, Run("first"))
    original_rows = collect_rows(warehouse.order_facts.read())
    new_item = [("i8", "new", "B1", LATER_DATE)]

    with pytest.raises(SparkRuntimeException, match="does not fit"):
        load(
            warehouse,
            extended(
                raw_orders=[order("new", "2024-09-04", 10**17)], raw_items=new_item
            ),
            Run("second"),
        )
    assert_rows_equal(warehouse.order_facts.read(), original_rows)

    reopened = Warehouse(spark, warehouse.root)
    corrected_raw = extended(
        raw_orders=[order("new", "2024-09-04", 450)], raw_items=new_item
    )
    assert [
        result.change for result in load(reopened, corrected_raw, Run("third"))
    ] == [WriteResult(0, 0, 6), WriteResult(1, 0, 4)]
    assert (
        reopened.order_facts.read().filter("job_id = 'third'").first().drink_item_count
        == 1
    )


def test_interrupted_upsert_leaves_one_row_per_key_after_restart(
    spark, warehouse, raw, extended, monkeypatch
):
    def simulate_crash(folder, path):
        raise OSError("power cut")

    load(warehouse, raw, Run("first"))
    updated_raw = extended(raw_orders=[order("o1", "2024-10-01 09:00")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "move_data_to", simulate_crash)
        load(warehouse, updated_raw, Run("second"))
    load(Warehouse(spark, warehouse.root), updated_raw, Run("third"))
    expected = [
        ("i1", "second"),
        ("i2", "second"),
        ("i3", "second"),
        ("i4", "first"),
        ("i5", "first"),
    ]
    assert_rows_equal(
        warehouse.item_facts.read().select("order_item_id", "job_id"), expected
    )


def test_repair_rewrites_only_stale_orders(warehouse, extended):
    load(
        warehouse, extended(raw_orders=[order("withdrawn", "2024-05-01")]), Run("first")
    )
    late_raw = extended(
        raw_orders=[order("late", "2024-06-01"), order(None, None)],
        raw_items=[("i6", "o2", "B1", LATER_DATE)],
    )
    repairs = [
        repair_facts(warehouse, warehouse.staging(late_raw), Run(job_id))
        for job_id in ("repair", "again")
    ]
    assert [[result.change for result in results] for results in repairs] == [
        [(3, 2, 6), (3, 2, 5)],
        [(0, 0, 6), (0, 0, 5)],
    ]
    assert_rows_equal(
        warehouse.order_facts.read().select("order_id", "order_item_count", "job_id"),
        [
            ("o1", 3, "first"),
            ("o2", 3, "repair"),
            ("o3", 0, "first"),
            ("late", 0, "repair"),
            (None, 0, "repair"),
        ],
    )


def test_repair_scans_raw_items_once_to_rebuild_stale_orders(
    warehouse, raw, extended, monkeypatch
):
    load(warehouse, raw, Run("first"))
    late_raw = extended(
        raw_items=[("i6", "o2", "B1", LATER_DATE)] * 2
        + [(None, None, None, LATER_DATE)]
    )
    raw_item_scans = []

    def track_scans(action, get_df):
        def wrapper(instance, *args, **kwargs):
            raw_item_scans.append(
                any("raw_items" in path for path in get_df(instance).inputFiles())
            )
            return action(instance, *args, **kwargs)

        return wrapper

    df_class = type(raw["raw_items"])
    monkeypatch.setattr(
        df_class, "collect", track_scans(df_class.collect, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        track_scans(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    repairs = repair_facts(warehouse, warehouse.staging(late_raw), Run("repair"))
    assert [result.change for result in repairs] == [(4, 2, 7), (1, 1, 3)]
    # One scan rebuilds the stale orders; the other three are the comparison and its two samples.
    assert sum(raw_item_scans) == 4


def test_row_counts_reflect_stored_tables_not_full_rebuild(warehouse, raw, extended):
    load(warehouse, raw, Run())
    warehouse.raw_table("raw_orders").replace(
        extended(raw_orders=[order("late", "2024-06-01")])["raw_orders"]
    )
    counts = dict(collect_rows(warehouse.row_counts()))
    assert (
        len(counts),
        counts["stg_orders"],
        counts["fact_orders"],
        counts["fact_order_items"],
    ) == (15, 4, 3, 5)


def test_food_and_drink_types_are_configurable(spark, tmp_path, raw):
    staging = Warehouse(
        spark, str(tmp_path), food_type="beverage", drink_type="juice"
    ).staging(raw)
    assert_rows_equal(
        staging.products.filter("is_food_item OR is_drink_item").select("product_id"),
        [("B1",)],
    )


def test_quarantine_and_facts_account_for_every_raw_row(spark, warehouse, messy_dir):
    messy_raw = RawTables.in_folder(spark, messy_dir)
    build_clean_facts(warehouse, messy_raw, Run())
    for name, fact_table in (
        ("raw_orders", warehouse.order_facts),
        ("raw_items", warehouse.item_facts),
    ):
        quarantined_rows = warehouse.quarantine(name).read().collect()
        assert {"copy", "null_key", "repeated_key", "no_parent"} <= {
            row.outcome for row in quarantined_rows
        }
        assert (
            sum(row.row_count for row in quarantined_rows) + fact_table.count()
            == messy_raw[name].count()
        )


@pytest.mark.parametrize(("nameless", "stale"), [("x", []), ("y", [(None,)])])
def test_detects_changed_orders_without_shuffling_full_rows(frame, nameless, stale):
    schema = "order_id string, one string, other string"
    unchanged_rows = [("same", "a", None), ("same", "b", "c")]
    stored_rows = [("twice", "a", "b")] * 3 + [
        ("null", "a", None),
        ("cut", "ab", "c"),
        ("gone", "", ""),
        (None, "x", ""),
    ]
    source_rows = [
        ("twice", "a", "b"),
        ("null", None, "a"),
        ("cut", "a", "bc"),
        ("new", "", ""),
        (None, nameless, ""),
    ]
    changed_df = find_changed_order_ids(
        frame(schema, stored_rows + unchanged_rows),
        frame(schema, unchanged_rows[::-1] + source_rows),
    )
    plan_lines = changed_df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("Exchange" in line and "other" in line for line in plan_lines)
    assert_rows_equal(
        changed_df, [("twice",), ("null",), ("cut",), ("gone",), ("new",), *stale]
    )


def test_fact_writes_do_not_shuffle(warehouse, raw):
    load_facts(warehouse, warehouse.staging(raw), Run("run1"))
    for table in (warehouse.item_facts, warehouse.order_facts):
        assert (
            "Exchange"
            not in table._writer(table.read())
            ._df._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize("query", [facts_full_refresh])
def test_loads_do_not_write_facts_to_scratch(spark, messy_dir, monkeypatch, query):
    original_parquet = DataFrameWriter.parquet
    output_dirs = set()

    def record_output_dir(writer, path, **options):
        if {"order_id", "job_id"} <= set(writer._df.columns):
            output_dirs.add("marts" if "/marts/" in path else path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_output_dir)
    query(spark, messy_dir)
    assert output_dirs == {"marts"}
