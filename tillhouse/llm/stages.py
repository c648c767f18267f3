"""Run a corpus pipeline with per-stage checkpoints, so an interrupted application loses only the stage in progress."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.llm.documents import working_space
from tillhouse.session import create_local_dataframe
from tillhouse.sources.folders import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SIZE_COLUMNS = ("n_chars", "n_tokens")
_FUNNEL_SCHEMA = "stage string, was_reused boolean, documents bigint, n_chars bigint, n_tokens bigint, path string"


def run_resumably(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, output_dir: str
) -> DataFrame:
    """Run `stages` in order, each writing the table `<number>_<name>` in `output_dir` as input for the next.

    Tables are renamed into place only when complete, and a stage is skipped if its table exists, so `output_dir`
    must be dedicated to one corpus and one pipeline. Returns one row per stage: whether its table `was_reused`,
    its number of `documents`, and its `n_chars` and `n_tokens` totals if it has those columns.
    """
    spark, stage_metrics = docs.sparkSession, []
    tables = [
        Folder(spark, f"{output_dir}/{number}_{name}")
        for number, (name, _) in enumerate(stages, start=1)
    ]
    completed = [table.exists() for table in tables]
    if completed != sorted(completed, reverse=True):
        raise ValueError(
            f"{output_dir} holds a stage's table but not that of an earlier one; use a new folder"
        )
    for (name, stage), table, is_complete in zip(
        stages, tables, completed, strict=True
    ):
        if not is_complete:
            with working_space(spark):
                _write_atomically(stage(spark, docs, data_dir), table)
        docs = spark.read.parquet(table.path)
        totals = (
            F.sum(column) if column in docs.columns else lit(None)
            for column in _SIZE_COLUMNS
        )
        stage_metrics.append(
            (name, is_complete, *docs.agg(count("*"), *totals).first(), table.path)
        )
    return create_local_dataframe(spark, stage_metrics, _FUNNEL_SCHEMA)


def _write_atomically(df: DataFrame, table: Folder) -> None:
    parent, name = table.split()
    staging_dir = Folder(df.sparkSession, f"{parent}/.{name}.{uuid.uuid4().hex}")
    try:
        df.write.parquet(staging_dir.path)
        staging_dir.renamed(table.path)
    finally:
        staging_dir.file_system.delete(staging_dir.location, True)
