"""Tests for JDBC reads and writes, using an embedded database."""

from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.cafe import parse_timestamp
from tests.compare import assert_rows_equal
from tillhouse.operators.facts import item_facts
from tillhouse.sources.database import URL_SETTING, session_database

SCHEMA = "note string, time timestamp_ntz"


@pytest.fixture(scope="module")
def database(spark):
    with session_database(spark) as embedded_db:
        yield embedded_db


def test_embedded_database_is_dropped_on_exit(spark):
    with session_database(spark) as embedded_db:
        embedded_db.create_table("notes", SCHEMA)
    with pytest.raises(Exception, match="does not exist"):
        embedded_db.read("notes")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_embedded_database_is_rejected_on_cluster(master):
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master=master)
    )
    with pytest.raises(RuntimeError, match=URL_SETTING), session_database(
        cluster_session
    ):
        pass


def test_partitioned_read_is_balanced_despite_outlier_timestamp(database, frame):
    rows = [
        ("sale", parse_timestamp(f"2024-05-{day:02} {hour:02}:00"))
        for day in range(1, 25)
        for hour in range(10)
    ]
    rows += [("reset", parse_timestamp("2000-01-01")), ("timeless", None)]
    database.replace(frame(SCHEMA, rows), "sales")
    sales_df = database.read("sales", split_by="time")
    assert_rows_equal(sales_df, rows)
    assert (
        max(
            row["count"]
            for row in sales_df.groupBy(spark_partition_id()).count().collect()
        )
        <= len(rows) / 5
    )


def test_partitioned_read_handles_empty_table(database):
    database.create_table("nothing_yet", SCHEMA)
    assert database.read("nothing_yet", split_by="time").collect() == []


def test_append_does_not_duplicate_rows_on_task_retry(database, frame, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    pending_retry_modes = ["append"]

    def write_with_simulated_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "overwrite" and pending_retry_modes:
            original_jdbc(writer, url, table, pending_retry_modes.pop(), properties)

    database.replace(frame(SCHEMA, [("earlier", None)]), "notes")
    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.append(frame(SCHEMA, [("same", None), ("same", None)]), "notes")
    assert not pending_retry_modes
    assert_rows_equal(
        database.read("notes"), [("earlier", None), ("same", None), ("same", None)]
    )
