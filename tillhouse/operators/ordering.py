"""Ranking and sequential indexing without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, which reduces the data shuffled for skewed groups.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def add_sequential_index(
    df: DataFrame, key: str, index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based index ordered by the unique `key`, and return the result with its row count.

    Range partitions are indexed in parallel and materialized. Only one summary row per partition is
    collected to the driver to compute the partition offsets.
    """
    sorted_df = materialize(
        df.orderBy(key).withColumns(
            {"range": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    offsets, row_count = {}, 0
    for partition_id, size, min_id in sorted(
        sorted_df.groupBy("range").agg(count("*"), F.min("serial")).collect()
    ):
        offsets[partition_id] = row_count - min_id
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    offset = get(expr(f"array({offsets_sql})"), col("range"))
    return (
        sorted_df.select(*df.columns, (col("serial") + offset).alias(index_col)),
        row_count,
    )


def encode_ids(df: DataFrame, column: str, index_col: str) -> tuple[DataFrame, int]:
    """Return the distinct non-null values of `column`, indexed from 0 in sorted order, and their count."""
    return add_sequential_index(
        df.select(column).dropna().distinct(), column, index_col
    )
