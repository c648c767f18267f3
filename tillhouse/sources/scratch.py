"""Scratch storage for intermediate results, in the shared directory set by `spark.checkpoint.dir`.

No data is stored only on an executor, so losing an executor loses only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark's default codec, Snappy, only eliminates repeated sequences, so it does not compress ids.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary one if it is unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        temp_folder = Folder(spark, checkpoint_dir)
        temp_folder.file_system.deleteOnExit(temp_folder.location)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory and return its path. It is deleted when the `scratch_scope` or application exits."""
    path = (
        f"{get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"
    )
    folder = Folder(spark, path)
    folder.make()
    if (scope := _scoped_folders.get()) is None:
        folder.file_system.deleteOnExit(folder.location)
    else:
        scope.append(folder)
    return path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch directories created in the block on exit, so long-running jobs do not leak them.

    Yields a variant of `materialize` for results that must outlive the scope.
    """
    created_folders: list[Folder] = []
    outer_context = copy_context()
    token = _scoped_folders.set(created_folders)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.location, True)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `rows` once, write them to scratch storage and read them back.

    Unlike a checkpoint, Parquet files allow column pruning downstream and give the planner an accurate
    size, so Spark broadcasts the result when it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "rows")
    rows.write.parquet(
        path, mode="append", partitionBy=partition_by, compression=COMPRESSION
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Materialize `rows` at a scratch `path`, bucketed so that Spark can group by `key` without a shuffle."""
    spark = rows.sparkSession
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", "overwrite", path=path, compression=COMPRESSION
    )
    bucketed_df = spark.table(table_name)
    # Bucketing metadata requires the catalog. The plan has now captured it, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df
