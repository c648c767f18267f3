"""Base class and shared helpers for streaming jobs.

Each job stores its tables and checkpoint in one directory and resumes from that checkpoint on restart.
Spark may then replay the last micro-batch, so every job must be idempotent. Anything that has to be
tracked indefinitely is held in keyed state, so no batch scans the full history.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import SHUFFLE_PARTITIONS, overridden
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.tables import PartitionedTable


class StreamJob(ABC):
    """A streaming job that stores its state under `folder`.

    `state_partitions` is the number of state store partitions, fixed at the first start. Defaults to one per core.
    """

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.state_partitions = (
            state_partitions or spark.sparkContext.defaultParallelism
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. `every` is a trigger interval such as '1 minute'; the default is `availableNow`."""
        batch_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(), overridden(
                batch_df.sparkSession, SHUFFLE_PARTITIONS, batch_partitions
            ):
                self._apply(batch_df, batch_id)

        writer = (
            self._prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        # The query copies the session's configuration when it starts.
        with overridden(self.spark, SHUFFLE_PARTITIONS, self.state_partitions):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's inputs."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int, /) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""


def increment_totals(
    table: PartitionedTable,
    increments_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Add a batch's counts to running totals. Each row records its last `batch_id` to prevent double counting.

    The keys must determine a row's partition. Only the partitions affected by the batch are read.
    """
    table.recover()
    increments_df = materialize(increments_df)
    partitions = table.partitions_of(increments_df)
    count_columns = [column for column in increments_df.columns if column not in keys]
    existing_df = table.read_partitions(partitions).select(
        *keys, struct(*count_columns, "batch_id").alias("stored")
    )
    pending_df = increments_df.join(existing_df, list(keys), "left").filter(
        ~col("stored.batch_id").eqNullSafe(batch_id)
    )
    new_totals = {
        column: col(column) + zeroifnull(f"stored.{column}") for column in count_columns
    }
    table.upsert(
        pending_df.withColumns({**new_totals, "batch_id": lit(batch_id)}),
        *keys,
        within=partitions,
    )


def upsert_partitions(table: PartitionedTable, df: DataFrame, *keys: str) -> None:
    """Upsert `df`, reading only the partitions it affects. The keys must determine a row's partition."""
    df = materialize(df)
    table.upsert(df, *keys, within=table.partitions_of(df))
