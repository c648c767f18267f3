"""Warehouse table definitions. A warehouse is a folder whose tables hold all of its state."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.staging import DRINK_TYPE, FOOD_TYPE, VIEW_SOURCES, Staging
from tillhouse.plans.runs import RunLog
from tillhouse.plans.untyped_csv import UntypedFiles
from tillhouse.session import (
    run_concurrently,
    estimate_input_bytes,
    create_local_dataframe,
)
from tillhouse.sources import schemas
from tillhouse.sources.landing import RawTables
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import MonthlyTable, Table

_INPUT_BYTES_PER_WRITER = 2**25
# Cap the writer count: inputs not backed by files have no known size and are treated as unbounded.
_MAX_WRITERS = 2**20


class FactTable(MonthlyTable):
    """A fact table partitioned by order month and upserted by `key`. Audit columns record which run wrote each row."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, key: str
    ) -> None:
        super().__init__(
            spark, f"{folder}/{name}", f"{schema}, {schemas.AUDIT}", "ordered_at"
        )
        self.name = name
        self.key = key

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Coalesce without a shuffle, since the joins distribute facts evenly. Each writer emits one file per month."""
        num_writers = min(
            estimate_input_bytes(df) // _INPUT_BYTES_PER_WRITER, _MAX_WRITERS
        )
        return df.coalesce(max(num_writers, self.spark.sparkContext.defaultParallelism))


class Warehouse:
    """The warehouse under `root`. `food_type` and `drink_type` are the product type values for food and drink."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        food_type: str = FOOD_TYPE,
        drink_type: str = DRINK_TYPE,
    ) -> None:
        self.spark = spark
        self.root = root
        self._product_types = (food_type, drink_type)
        marts = f"{root}/marts"
        self.item_facts = FactTable(
            spark, marts, "fact_order_items", schemas.ITEM_FACTS, "order_item_id"
        )
        self.order_facts = FactTable(
            spark, marts, "fact_orders", schemas.ORDER_FACTS, "order_id"
        )
        self.time_spine = Table(spark, f"{marts}/time_spine", "date_day date")
        self.customers = MonthlyTable(
            spark, f"{marts}/customers", schemas.CUSTOMERS, "landed_on"
        )
        self.run_log = RunLog(spark, f"{root}/control/job_run_log")
        self.csv_report = Table(
            spark, f"{root}/control/csv_load_report", schemas.CSV_REPORT
        )
        self.untyped_files = UntypedFiles(spark, f"{root}/raw/untyped_files")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def raw_table(self, name: str, with_file_name: bool = False) -> Table:
        """Return a stored raw table. `with_file_name` adds the source file lineage column used by CSV loads."""
        lineage = "file_name string, " if with_file_name else ""
        return Table(
            self.spark, f"{self.root}/raw/{name}", lineage + schemas.INPUT_SCHEMAS[name]
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for a raw table. Each row has a rejection reason and a source row count."""
        schema = f"{schemas.INPUT_SCHEMAS[name]}, outcome string, row_count bigint"
        return Table(self.spark, f"{self.root}/quarantine/{name}", schema)

    def staging(self, raw: RawTables | None = None) -> Staging:
        """Return the staging views over `raw`, defaulting to the stored raw tables."""
        return (
            Staging(raw, *self._product_types)
            if raw
            else _StoredStaging(self, *self._product_types)
        )

    def row_counts(self) -> DataFrame:
        """Return the current `row_count` by `table_name` for raw tables, staging views, facts and the time spine."""
        tables = {name: self.raw_table(name) for name in VIEW_SOURCES.values()}
        tables |= {
            table.name: table for table in (self.item_facts, self.order_facts)
        } | {"time_spine": self.time_spine}
        counts = dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [table.count for table in tables.values()]
                ),
                strict=True,
            )
        )
        counts |= {view: counts[source] for view, source in VIEW_SOURCES.items()}
        return create_local_dataframe(
            self.spark, counts.items(), "table_name string, row_count bigint"
        )


class _StoredStaging(Staging):
    """Staging views over a warehouse's stored raw tables. Published views reflect later reloads of those tables."""

    def __init__(self, warehouse: Warehouse, food_type: str, drink_type: str) -> None:
        super().__init__(
            RawTables(lambda name: warehouse.raw_table(name).read_existing()),
            food_type,
            drink_type,
        )
        self._warehouse = warehouse

    def publish(self) -> dict[str, DataFrame]:
        def build_view(name: str, df: DataFrame) -> DataFrame:
            return self._warehouse.staging(RawTables(lambda _: df)).view(name)

        tables = {
            name: self._warehouse.raw_table(source)
            for name, source in VIEW_SOURCES.items()
        }
        return {
            name: table.publish(name, partial(build_view, name))
            for name, table in tables.items()
        }
