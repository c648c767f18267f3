"""Streaming jobs under other batch boundaries, other arrival orders and stops at the worst moment."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.cafe import parse_timestamp, on
from tests.compare import assert_matches_sql, collect_rows
from tillhouse.operators.staging import Staging
from tillhouse.queries import streams_sql
from tillhouse.queries.csv_files_sql import LINE_OUTCOMES
from tillhouse.queries.hybrid import sales_lines
from tillhouse.queries.hybrid_sql import DEFAULT_RECOMMENDATIONS
from tillhouse.sources.landing import read_input
from tillhouse.sources.schemas import INPUT_SCHEMAS
from tillhouse.sources.tables import Table
from tillhouse.streaming.csv_ingest import CsvIngest
from tillhouse.streaming.items import CoPurchaseCounts, ItemFacts
from tillhouse.streaming.job_health import JobHealth
from tillhouse.streaming.orders import DailyRevenue, LatestOrders, OrderChecks
from tillhouse.streaming.replay import replay


def in_landing_order(row):
    return row[-1]


def in_no_order(row):
    return repr(row)[::-1]


def newest_first(row):
    return -row[-1].toordinal()


@pytest.fixture
def staging(spark, messy_dir):
    return Staging.of_folder(spark, messy_dir)


@pytest.fixture
def assert_survives(spark, frame, messy_dir, tmp_path):
    """Feeds a job in three parts, and stops it after the second is written but before that is recorded."""

    def check(job_class, arguments, tables, arrival, sql):
        class Stopping(job_class):
            def _apply(self, rows, batch_id):
                super()._apply(rows, batch_id)
                raise OSError("power cut")

        inboxes = {
            name: Table(spark, str(tmp_path / name), INPUT_SCHEMAS[name])
            for name in tables
        }

        def run(kind):
            job = kind(spark, str(tmp_path / "job"), *arguments)
            streams = [
                spark.readStream.schema(inbox.schema).parquet(inbox.path)
                for inbox in inboxes.values()
            ]
            job.start(*streams).awaitTermination()
            return job

        for part in range(3):
            for name, inbox in inboxes.items():
                rows = sorted(
                    collect_rows(read_input(spark, messy_dir, name)), key=arrival
                )
                inbox.append(
                    frame(
                        inbox.schema,
                        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3],
                    )
                )
            if part == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run(Stopping)
            resumed = run(job_class)
        assert_matches_sql(resumed.result(), sql, messy_dir)

    return check


def test_an_older_version_never_replaces_a_newer_one(assert_survives):
    assert_survives(
        LatestOrders, [], ["raw_orders"], newest_first, streams_sql.LATEST_ORDERS
    )


def test_resends_in_later_batches_count_once(assert_survives):
    assert_survives(
        DailyRevenue,
        [],
        ["raw_orders"],
        in_landing_order,
        streams_sql.STORE_DAILY_REVENUE,
    )


def test_seen_ids_are_remembered(assert_survives, staging):
    sql = streams_sql.DAILY_ORDER_VIOLATIONS
    assert_survives(
        OrderChecks, [staging.customers], ["raw_orders"], in_landing_order, sql
    )


def test_items_and_orders_wait_for_each_other(assert_survives, staging):
    menu = [staging.products, staging.supplies]
    feeds = ["raw_items", "raw_orders"]
    assert_survives(
        ItemFacts,
        menu,
        feeds,
        in_landing_order,
        streams_sql.ITEM_FACTS_WITHIN_JOIN_WINDOW,
    )


def test_baskets_grow_across_batches(assert_survives, staging):
    assert_survives(
        CoPurchaseCounts,
        [staging.products],
        ["raw_items"],
        in_no_order,
        streams_sql.CO_PURCHASE_COUNTS,
    )


def test_no_log_row_is_too_late(assert_survives):
    assert_survives(
        JobHealth, [], ["job_run_log"], in_no_order, streams_sql.JOB_HEALTH_WINDOWS
    )


def test_lines_are_judged_in_any_order(assert_survives):
    assert_survives(CsvIngest, [], ["csv_lines"], in_no_order, LINE_OUTCOMES)


def test_the_files_that_a_batch_opens_do_not_grow_with_the_streams_age(
    spark, frame, staging, tmp_path, monkeypatch
):
    batches = 20
    scan = Table._scan_folders
    opened = {}
    for number in range(batches):
        time = parse_timestamp("2020-01-01") + timedelta(days=16 * number)
        order = (f"o{number}", "s1", "c1", time, 1, 0, 1)
        item = (f"i{number}", f"o{number}", "F5")
        for name, row in (("raw_orders", order), ("raw_items", item)):
            frame(INPUT_SCHEMAS[name], [(*row, time.date())]).write.parquet(
                str(tmp_path / name), mode="append"
            )

    def counted_scan(table, schema, paths):
        rows = scan(table, schema, paths)
        opened[table.path.rpartition("/")[0]][-1] += len(rows.inputFiles())
        return rows

    def files_per_batch(job_class, arguments, feeds):
        class Counting(job_class):
            def _apply(self, rows, batch_id):
                opened.setdefault(self.folder, []).append(0)
                super()._apply(rows, batch_id)

        session = spark.newSession()
        job = Counting(session, str(tmp_path / job_class.__name__), *arguments)
        job.state_partitions = 1
        reader = session.readStream.option("maxFilesPerTrigger", 1)
        job.start(
            *(
                reader.schema(INPUT_SCHEMAS[name]).parquet(str(tmp_path / name))
                for name in feeds
            )
        ).awaitTermination()
        return opened[job.folder]

    monkeypatch.setattr(Table, "_scan_folders", counted_scan)
    jobs = [
        (LatestOrders, [], ["raw_orders"]),
        (OrderChecks, [staging.customers], ["raw_orders"]),
        (ItemFacts, [staging.products, staging.supplies], ["raw_items", "raw_orders"]),
        (CoPurchaseCounts, [staging.products], ["raw_items"]),
    ]
    with ThreadPoolExecutor() as pool:
        for counts in pool.map(lambda job: files_per_batch(*job), jobs):
            assert len(counts) == batches
            assert 0 < max(counts[6:]) <= max(counts[:6])


def test_a_job_chooses_its_state_partitions_and_leaves_the_session_as_it_was(
    spark, messy_dir, tmp_path
):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job = JobHealth(spark, str(tmp_path), state_partitions=3)
    replay(job, [read_input(spark, messy_dir, "job_run_log")], "run_started_at", [])
    assert sorted(path.name for path in tmp_path.glob("checkpoint/state/0/[0-9]*")) == [
        "0",
        "1",
        "2",
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_replay_copes_with_empty_periods_and_cannot_be_doubled(
    spark, clean_dir, tmp_path
):
    job = DailyRevenue(spark, str(tmp_path))
    orders = read_input(spark, clean_dir, "raw_orders")
    result = replay(
        job, [orders], "landed_on", [lit(on("2001-01-01")), lit(on("2099-01-01"))]
    )
    assert_matches_sql(result, streams_sql.STORE_DAILY_REVENUE, clean_dir)
    with pytest.raises(ValueError, match="second replay"):
        replay(job, [orders], "landed_on", [])
