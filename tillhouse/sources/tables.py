"""Tables stored as directories of Parquet files. Rows are only ever deleted through Spark's own writers.

An append takes effect when its job commits. Replacement rows are first written to a hidden staging directory
next to the table, so a failed write leaves the table unchanged. That directory is then swapped in, and its
suffix records the state of the swap. If the application stops mid-swap, reads fail until the next writer
completes the swap. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, struct, unix_date
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.joins import (
    hot_keys,
    salted_join,
    bloom_filter_matches,
    bloom_filter_misses,
)
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources import views
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import COMPRESSION, materialize, scratch_scope

# Non-data files that Spark's writers leave in a table directory.
_METADATA_FILE_PATTERNS = "_SUCCESS,_temporary,.spark-staging-*,.*.crc"
# Swap states: writing to staging; ready for a full overwrite; ready for a partition overwrite; moving files in.
_WRITING = "writing"
_WHOLE = "whole"
_PARTS = "parts"
_MOVING = "moving"


class WriteResult(NamedTuple):
    """Row counts for a write to a table."""

    rows_written: int
    rows_replaced: int
    table_rows: int


class IncompleteSwapError(RuntimeError):
    """Raised when a table is mid-swap, so its files represent neither the old nor the new version."""


class Table:
    """A table with a declared schema that supports appends and full overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return Folder(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table is missing. Call again after every write."""
        return self._conform(self._scan(self.schema))

    def read_existing(self) -> DataFrame:
        """Read the table, raising `FileNotFoundError` rather than treating a missing table as empty."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self.read()

    def publish(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Register the transformed table as a temp view that is refreshed after this session's writes."""
        return views.publish(name, lambda: transform(self.read_existing()), self.path)

    def count(self) -> int:
        """Return the row count. Only Parquet footers are read."""
        return self._scan(self.schema).count() if self.exists() else 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.recover()
        if not self.exists():
            self.append(self._nothing(self.schema))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.recover()
        self._writer(df).parquet(self.path, mode="append")
        views.refresh_views(self.spark, self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.recover()
        folder = Folder(self.spark, self.path)
        if folder.count() > folder.count(
            f"{{{_METADATA_FILE_PATTERNS},{self._data_pattern()}}}"
        ):
            raise ValueError(
                f"{self.path} holds files that are not this table's; not replacing it"
            )
        with self._staged(df) as staging_dir:
            self._swap_in(staging_dir, _WHOLE)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._nothing(self.schema))

    def recover(self) -> None:
        """Complete any pending or interrupted swap. Only the table's writer may call this."""
        for stem, state in self._open_swaps():
            staging_dir = Folder(self.spark, f"{stem}.{state}")
            if state != _MOVING:
                partition_paths = [
                    f"{self.path}/{name}"
                    for name in staging_dir.names(self._data_pattern())
                ]
                self._empty([self.path] if state == _WHOLE else partition_paths)
                staging_dir = staging_dir.renamed(f"{stem}.{_MOVING}")
            staging_dir.move_data_to(self.path)
            views.refresh_views(self.spark, self.path)

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[Folder]:
        """Write `df` to a staging directory next to the table. It is deleted on exit unless it was swapped in."""
        parent, name = Folder(self.spark, self.path).split()
        staging_dir = Folder(
            self.spark, f"{parent}/.{name}.{uuid.uuid4().hex}.{_WRITING}"
        )
        try:
            self._writer(df).parquet(staging_dir.path)
            yield staging_dir
        finally:
            staging_dir.file_system.delete(staging_dir.location, True)

    def _swap_in(
        self, staging_dir: Folder, initial_state: str, partitions: Collection[str] = ()
    ) -> None:
        """Commit a `_staged` directory. Directories in `partitions` are overwritten even if they have no staged rows."""
        stem = staging_dir.path.removesuffix(f".{_WRITING}")
        for partition in partitions:
            Folder(self.spark, f"{staging_dir.path}/{partition}").make()
        staging_dir.renamed(f"{stem}.{initial_state}")
        self.recover()
        moving_dir = Folder(self.spark, f"{stem}.{_MOVING}")
        moving_dir.file_system.delete(moving_dir.location, True)

    def _open_swaps(self) -> list[tuple[str, str]]:
        """Return the path stem and state of each swap that is fully staged but not yet fully moved into the table."""
        parent, name = Folder(self.spark, self.path).split()
        entries = [
            entry.rsplit(".", 2) for entry in Folder(self.spark, parent).names(".*.*.*")
        ]
        swaps = [
            (f"{parent}/{prefix}.{swap_id}", state)
            for prefix, swap_id, state in entries
            if prefix == f".{name}"
        ]
        return [
            (stem, state)
            for stem, state in swaps
            if state in (_WHOLE, _PARTS)
            or state == _MOVING
            and Folder(self.spark, f"{stem}.{state}").holds_data()
        ]

    def _require_finished(self) -> None:
        if self._open_swaps():
            raise IncompleteSwapError(
                f"a write to {self.path} is under way or was stopped; the next write finishes it"
            )

    def _empty(self, paths: Collection[str]) -> None:
        """Overwrite each existing directory in `paths` with an empty DataFrame."""
        empty_df = self._nothing(self.schema)
        existing_paths = [path for path in paths if Folder(self.spark, path).exists()]
        run_concurrently(
            self.spark,
            [partial(self._overwrite, empty_df, path) for path in existing_paths],
        )

    def _overwrite(self, df: DataFrame, path: str) -> None:
        writer = self._writer(df) if path == self.path else self._conform(df).write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite"
        )

    def _data_pattern(self) -> str:
        return "part-*.parquet"

    def _scan(self, schema: str) -> DataFrame:
        return self._scan_folders(schema, [self.path] if self.exists() else [])

    def _scan_folders(self, schema: str, paths: Collection[str]) -> DataFrame:
        """Read only the given directories. A filter would return the same rows but list every file in the table."""
        self._require_finished()
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths) if paths else self._nothing(schema)

    def _numbered_folders(self, partition_column: str) -> dict[int, str]:
        names = Folder(self.spark, self.path).names(f"{partition_column}=*")
        return dict(
            sorted((int(name.split("=")[1]), f"{self.path}/{name}") for name in names)
        )

    def _nothing(self, schema: str) -> DataFrame:
        return create_local_dataframe(self.spark, [], schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        target_schema = StructType.fromDDL(self.schema)
        return df.selectExpr(*(f"`{name}`" for name in target_schema.names)).to(
            target_schema
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._conform(df).write.option("compression", COMPRESSION)


class BatchTable(Table):
    """A table with one partition per streaming micro-batch. A replayed batch overwrites its own partition."""

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        self._overwrite(df, f"{self.path}/batch={batch_id:d}")


class DatedBatchTable(Table):
    """Micro-batches partitioned into periods of `days` days, so reads of recent rows skip older partitions."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str, days: int
    ) -> None:
        super().__init__(spark, path, schema)
        self._day_column = day_column
        self._days = days

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. A replayed batch overwrites its own partitions."""
        period = floor(unix_date(self._day_column) / self._days)
        output_df = self._conform(df).withColumns(
            {"period": period, "batch": lit(batch_id)}
        )
        writer = output_df.hint("rebalance", "period").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=["period", "batch"])

    def read_since(self, start: date) -> DataFrame:
        """Return the rows dated on or after `start`, including the `batch` column."""
        first_period = (start - date(1970, 1, 1)).days // self._days
        paths = [
            path
            for period, path in self._numbered_folders("period").items()
            if period >= first_period
        ]
        df = self._scan_folders(f"{self.schema}, period int, batch bigint", paths)
        return df.filter(col(self._day_column) >= start).drop("period")


class PartitionedTable(Table):
    """A table partitioned by a derived integer column, so an upsert rewrites only the affected partitions.

    `partition_expr` is the SQL expression for that column, and `partition_column` is its name in directory paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_column: str,
        partition_expr: str,
    ) -> None:
        super().__init__(spark, path, schema)
        self._partition = partition_column
        self._partition_value = partition_expr

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in `df`."""
        return [
            value
            for (value,) in self._placed(df)
            .select(self._partition)
            .distinct()
            .collect()
        ]

    def read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing or opening files in any others."""
        return self._scan_partitions(partitions).drop(self._partition)

    def read_sieved(self, batch_df: DataFrame, key: str) -> DataFrame:
        """Read the rows that match a Bloom filter of the batch's keys. In partitions with no match, only `key` is read."""
        partitions_df = (
            bloom_filter_matches(
                self._scan_partitions(self._partitions()), batch_df, key
            )
            .select(self._partition)
            .distinct()
        )
        return bloom_filter_matches(
            self.read_partitions([value for (value,) in partitions_df.collect()]),
            batch_df,
            key,
        )

    @scratch_scope()
    def upsert(
        self, batch_df: DataFrame, *keys: str, within: Collection[int] | None = None
    ) -> WriteResult:
        """Delete every existing row whose key appears in the batch, then insert the entire batch.

        The batch is not deduplicated. A null single-column key never matches, but composite keys use null-safe
        equality. The full-table scan reads only the key columns, and partitions with no matched or new rows
        are not rewritten. To avoid that scan, pass `within`: partitions known to contain all existing and new
        rows for these keys. `table_rows` then counts only those partitions.
        """
        with self._staged(batch_df) as staging_dir:
            return self._exchange(
                staging_dir,
                None,
                col(keys[0]) if len(keys) == 1 else struct(*keys),
                within,
            )

    @scratch_scope()
    def replace_keys(
        self,
        keys_df: DataFrame,
        batch_df: DataFrame,
        within: Collection[int] | None = None,
    ) -> WriteResult:
        """Like `upsert`, but delete the keys in `keys_df`, which may be null or absent from the batch."""
        with self._staged(batch_df) as staging_dir:
            return self._exchange(
                staging_dir, keys_df, struct(*keys_df.columns), within
            )

    def _exchange(
        self,
        staging_dir: Folder,
        keys_df: DataFrame | None,
        key: Column,
        within: Collection[int] | None,
    ) -> WriteResult:
        """Replace rows matching `keys_df` (or the batch's keys if None) with a staged batch, moving its files in as is."""
        self.recover()
        staging_table = PartitionedTable(
            self.spark,
            staging_dir.path,
            self.schema,
            self._partition,
            self._partition_value,
        )
        batch_df = staging_table._scan_partitions(staging_table._partitions())
        key = key.alias("row_key")
        target_df = self._scan_partitions(
            self._partitions() if within is None else within
        )
        target_keys = target_df.select(key, self._partition)
        source_keys = (batch_df if keys_df is None else keys_df).select(key)
        has_keys = (
            bool(staging_table._partitions())
            if keys_df is None
            else not keys_df.isEmpty()
        )
        if self.exists() and has_keys:
            observation = Observation()
            # Most batch keys are new. Bloom filter each side by the other so only likely matches are shuffled.
            candidates_df = materialize(
                bloom_filter_matches(
                    target_keys.observe(observation, F.count("*").alias("rows")),
                    source_keys,
                    "row_key",
                )
            )
            matched_df = materialize(
                candidates_df.join(
                    bloom_filter_matches(source_keys, candidates_df, "row_key"),
                    "row_key",
                    "left_semi",
                )
            )
            rows_before = observation.get["rows"]
        else:
            # Spark skips the scan when the Bloom filter is empty, so there would be nothing to observe.
            candidates_df = matched_df = target_keys.limit(0)
            rows_before = target_df.count() if self.exists() else 0
        changes = self._changes(batch_df, matched_df)
        if within is not None and not set(changes) <= set(within):
            raise ValueError(
                f"the batch has rows outside the partitions {sorted(within)}"
            )
        total = WriteResult(
            *map(
                sum, zip(WriteResult(0, 0, rows_before), *changes.values(), strict=True)
            )
        )

        if total.rows_replaced:
            self._writer(
                self._survivors(key, candidates_df, matched_df, changes)
            ).parquet(staging_dir.path, mode="append")
            self._replace_partitions(staging_dir, changes)
        elif total.rows_written:
            self._swap_in(staging_dir, _MOVING)
        else:
            self.create()
        return total

    def _survivors(
        self,
        key: Column,
        candidates_df: DataFrame,
        matched_df: DataFrame,
        changes: dict[int, WriteResult],
    ) -> DataFrame:
        """Return the rows to retain in the changed partitions: those whose key is not in `matched_df`.

        A partition is read a second time only if the Bloom filter of matched keys has a false positive in it.
        That filter's bits are a subset of the batch filter's, so every false positive is in `candidates_df`.
        """
        retained_df = bloom_filter_misses(
            self.read_partitions(changes).select("*", key), matched_df, "row_key"
        )
        hit_counts = dict(
            bloom_filter_matches(candidates_df, matched_df, "row_key")
            .groupBy(self._partition)
            .count()
            .collect()
        )
        false_positive_partitions = [
            value
            for value, change in changes.items()
            if hit_counts.get(value, 0) > change.rows_replaced
        ]
        if not false_positive_partitions:
            return retained_df
        recheck_df = self.read_partitions(false_positive_partitions).select("*", key)
        matched_keys = matched_df.select("row_key").distinct()
        skewed_keys = hot_keys(matched_df, "row_key")
        return retained_df.unionByName(
            salted_join(
                bloom_filter_matches(recheck_df, matched_df, "row_key"),
                matched_keys,
                "row_key",
                "left_anti",
                skewed_keys,
            )
        )

    def _changes(
        self, batch_df: DataFrame, matched_df: DataFrame
    ) -> dict[int, WriteResult]:
        """Return the upsert's row counts per affected partition. Here `table_rows` is the net change in row count."""
        deltas = ((batch_df, WriteResult(1, 0, 1)), (matched_df, WriteResult(0, 1, -1)))
        deltas_df = reduce(
            DataFrame.union,
            [df.select(self._partition, *map(lit, delta)) for df, delta in deltas],
        )
        totals_df = (
            deltas_df.toDF(self._partition, *WriteResult._fields)
            .groupBy(self._partition)
            .sum(*WriteResult._fields)
        )
        return {value: WriteResult(*change) for value, *change in totals_df.collect()}

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self._partition, expr(self._partition_value))

    def _partitions(self) -> list[int]:
        self._require_finished()
        return list(self._numbered_folders(self._partition))

    def _scan_partitions(self, partitions: Collection[int]) -> DataFrame:
        paths = [
            path
            for value, path in self._numbered_folders(self._partition).items()
            if value in partitions
        ]
        return self._scan_folders(f"{self.schema}, {self._partition} int", paths)

    def _replace_partitions(
        self, staging_dir: Folder, partitions: Collection[int]
    ) -> None:
        self._swap_in(
            staging_dir,
            _PARTS,
            [f"{self._partition}={value:d}" for value in partitions],
        )

    def _data_pattern(self) -> str:
        return f"{self._partition}=*"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = self._arranged(self._placed(self._conform(df)))
        return output_df.write.option("compression", COMPRESSION).partitionBy(
            self._partition
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small partitions into few files and splits skewed ones across many tasks.
        return df.hint("rebalance", self._partition)


class MonthlyTable(PartitionedTable):
    """A table partitioned by the month of a time column, e.g. `month=202407`. Null times go to `month=0`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str
    ) -> None:
        date_expr = f"CAST(`{time_column}` AS date)"
        super().__init__(
            spark,
            path,
            schema,
            "month",
            f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)",
        )
        self.time_column = time_column

    def latest_time(self) -> datetime | None:
        """Return the maximum of the time column, read from the newest partition with a non-null value."""
        for month in reversed(self._partitions()):
            latest = (
                self.read_partitions([month]).agg(F.max(self.time_column)).first()[0]
            )
            if latest is not None:
                return latest
        return None

    def read_since(self, start: date) -> DataFrame:
        """Return the rows whose time is at or after `start`. Earlier partitions are pruned."""
        months = [
            month
            for month in self._partitions()
            if month >= _month_partition_value(start)
        ]
        return self.read_partitions(months).filter(
            col(self.time_column) >= timestamp_ntz_literal(start)
        )

    def delete_before(self, cutoff: date) -> None:
        """Delete the rows whose time is before `cutoff`. Only partitions with expired rows are rewritten."""
        self.recover()
        cutoff_month = _month_partition_value(cutoff)
        is_expired = col(self.time_column) < timestamp_ntz_literal(cutoff)
        candidates_df = self._scan_partitions(
            [month for month in self._partitions() if 0 < month <= cutoff_month]
        )
        affected_months = [
            month
            for (month,) in candidates_df.filter(is_expired)
            .select(self._partition)
            .distinct()
            .collect()
        ]
        if affected_months:
            with self._staged(
                self.read_partitions({cutoff_month} & set(affected_months)).filter(
                    ~is_expired
                )
            ) as staging_dir:
                self._replace_partitions(staging_dir, affected_months)


def _month_partition_value(day: date) -> int:
    return day.year * 100 + day.month
