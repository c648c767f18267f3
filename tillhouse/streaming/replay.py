"""Replay historical data through a streaming job to backfill its tables before live data arrives."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table
from tillhouse.streaming.job import StreamJob


def replay(
    job: StreamJob,
    history_dfs: Sequence[DataFrame],
    arrival_col: str,
    cutoffs: Sequence[Column],
) -> DataFrame:
    """Replay all rows of `history_dfs` through a new job, one period at a time, and return the job's result.

    `cutoffs` are the ascending values of `arrival_col` at which a new period starts. Each DataFrame is staged
    in its own source table (`inbox/0`, `inbox/1`, etc.) under the job's folder. After each period is appended,
    the job starts from its checkpoint, processes the available data and stops, so no micro-batch spans more
    than one period.
    """
    spark = job.spark
    sources = [
        Table(spark, f"{job.folder}/inbox/{i}", df.schema.toDDL())
        for i, df in enumerate(history_dfs)
    ]
    if any(table.exists() for table in sources):
        raise ValueError(
            f"{job.folder} has had deliveries already; a second replay would double them"
        )
    cutoff_filters = [
        lit(True),
        *(
            (col(arrival_col) >= cutoff) & col(arrival_col).isNotNull()
            for cutoff in cutoffs
        ),
        lit(False),
    ]
    for start_reached, end_reached in pairwise(cutoff_filters):
        table_df_pairs = zip(sources, history_dfs, strict=True)
        run_concurrently(
            spark,
            [
                partial(table.append, df.filter(start_reached & ~end_reached))
                for table, df in table_df_pairs
            ],
        )
        job.start(
            *(
                spark.readStream.schema(table.schema).parquet(table.path)
                for table in sources
            )
        ).awaitTermination()
    return job.result()
