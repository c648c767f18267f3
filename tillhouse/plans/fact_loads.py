"""Full and incremental loads of the two fact tables.

An incremental load selects orders strictly after the table's watermark (its latest order time) and upserts the
resulting facts. It therefore misses late-arriving orders and items added to old orders; a repair recovers those.
Watermarks are read from the tables themselves, so an interrupted load is safe to restart.
"""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillhouse.operators import facts
from tillhouse.operators.joins import bloom_filter_matches, semi_join_batch
from tillhouse.operators.staging import Staging
from tillhouse.plans.runs import Run, Step
from tillhouse.plans.warehouse import FactTable, Warehouse
from tillhouse.sources.landing import RawTables
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import WriteResult

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one fact table. `mark` is the watermark used, or None if all orders were processed."""

    table_name: str
    mark: datetime | None
    change: WriteResult
    seconds: float

    def as_step(self) -> Step:
        """Convert the result to a run log step."""
        return Step(
            "marts",
            self.table_name,
            row_count=self.change.table_rows,
            rows_written=self.change.rows_written,
            materialization="incremental",
            seconds=self.seconds,
            message=f"wrote {self.change.rows_written} rows in place of {self.change.rows_replaced}",
        )


def iter_backfill_runs(
    raw: RawTables, load_days: Sequence[date], **options: bool
) -> Iterator[tuple[Run, RawTables]]:
    """Yield (run, raw snapshot) pairs from 'run1' onwards: one as of each of `load_days`, then one with all data."""
    for run_number, snapshot in enumerate(
        [*map(raw.landed_before, load_days), raw], start=1
    ):
        yield Run(f"run{run_number}", **options), snapshot


def load_facts(warehouse: Warehouse, staging: Staging, run: Run) -> list[LoadResult]:
    """Load the item facts and then the order facts, which are aggregated from the stored items."""
    return [
        load_item_facts(warehouse, staging, run),
        load_order_facts(warehouse, staging, run),
    ]


def load_item_facts(warehouse: Warehouse, staging: Staging, run: Run) -> LoadResult:
    """Load the items of new orders. Existing rows keep their original product names and prices."""

    def build(watermark: datetime | None) -> DataFrame:
        orders = facts.filter_after_watermark(staging.orders, "ordered_at", watermark)
        # Materialize the batch so that sampling for hot keys does not rescan the full history.
        items = (
            staging.items
            if watermark is None
            else materialize(bloom_filter_matches(staging.items, orders, "order_id"))
        )
        return facts.item_facts(items, orders, staging.products, staging.supplies)

    return load_incrementally(warehouse.item_facts, build, run)


def load_order_facts(warehouse: Warehouse, staging: Staging, run: Run) -> LoadResult:
    """Load new orders, with measures aggregated over all of their stored items."""

    def build(watermark: datetime | None) -> DataFrame:
        orders = facts.filter_after_watermark(staging.orders, "ordered_at", watermark)
        item_table = warehouse.item_facts
        items = (
            item_table.read()
            if watermark is None
            else item_table.read_sieved(orders, "order_id")
        )
        return facts.order_facts(orders, facts.aggregate_order_items(items))

    return load_incrementally(warehouse.order_facts, build, run)


@scratch_scope()
def load_incrementally(
    table: FactTable, build: Callable[[datetime | None], DataFrame], run: Run
) -> LoadResult:
    """Upsert the rows `build` returns for the table's watermark, or overwrite on an initial load or full refresh."""
    started = time.monotonic()
    table.recover()
    watermark = None if run.full_refresh else table.latest_time()
    batch = facts.with_audit_columns(
        build(watermark), run.invocation_id, run.started_at
    )
    rows_before = table.count() if watermark is None else None
    if run.full_refresh or rows_before == 0:
        table.replace(batch)
        rows_written = table.count()
        result = WriteResult(rows_written, rows_before, rows_written)
    else:
        result = table.upsert(batch, table.key)
    logger.info(
        "%s, run %s: wrote %d rows in place of %d; %d stored",
        table.name,
        run.invocation_id,
        *result,
    )
    return LoadResult(table.name, watermark, result, time.monotonic() - started)


def repair_facts(warehouse: Warehouse, staging: Staging, run: Run) -> list[LoadResult]:
    """Reconcile both fact tables with a full build, rewriting only the orders that differ.

    Every row is compared, but unchanged orders keep their audit columns, and monthly partitions without a
    stale order are not rewritten.
    """

    def build_items(stale_ids: DataFrame | None) -> DataFrame:
        items, orders = staging.items, staging.orders.select("order_id", "ordered_at")
        if stale_ids is not None:
            # Materialize the stale orders' rows so that sampling for hot keys does not rescan the full history.
            items, orders = (
                materialize(bloom_filter_matches(df, stale_ids, "order_id"))
                for df in (items, orders)
            )
        return facts.item_facts(items, orders, staging.products, staging.supplies)

    def build_orders(stale_ids: DataFrame | None) -> DataFrame:
        items = warehouse.item_facts.read()
        orders = staging.orders
        if stale_ids is not None:
            items = bloom_filter_matches(items, stale_ids, "order_id")
            orders = materialize(bloom_filter_matches(orders, stale_ids, "order_id"))
        return facts.order_facts(orders, facts.aggregate_order_items(items))

    return [
        _repair_table(warehouse.item_facts, build_items, run),
        _repair_table(warehouse.order_facts, build_orders, run),
    ]


@scratch_scope()
def _repair_table(
    table: FactTable, build: Callable[[DataFrame | None], DataFrame], run: Run
) -> LoadResult:
    """Diff the table against a full build, which is never materialized, then rebuild and replace the stale orders."""
    started = time.monotonic()
    table.recover()
    stale_ids = materialize(facts.find_changed_order_ids(table.read(), build(None)))
    candidates = build(stale_ids)
    # Wrap the join key in a struct to make the join null-safe.
    keyed = [
        df.withColumn("order", struct("order_id")) for df in (candidates, stale_ids)
    ]
    updates = facts.with_audit_columns(
        semi_join_batch(*keyed, "order"), run.invocation_id, run.started_at
    )
    result = table.replace_keys(stale_ids, updates)
    logger.info(
        "%s, repair %s: wrote %d rows in place of %d; %d stored",
        table.name,
        run.invocation_id,
        *result,
    )
    return LoadResult(table.name, None, result, time.monotonic() - started)
