"""Read CSV files as numbered lines for the loaders to validate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from tillhouse.sources.schemas import RAW_TABLES
from tillhouse.sources.scratch import materialize


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line of the CSV files under `input_dir` as (file_name, table_name, line_no, line).

    The target raw table is inferred from the file name (`raw_orders.csv`), falling back to the parent
    directory name (`raw_orders/monday.csv`). Large files are read in splits, so a line's number is its
    position within its split plus the line counts of the preceding splits.
    """
    raw_lines = spark.read.text(
        input_dir,
        lineSep="\n",
        pathGlobFilter="*.{csv,csv.gz}",
        recursiveFileLookup=True,
    )
    indexed_lines = materialize(
        raw_lines.select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - col("lines")
    file_stem = regexp_extract("file_name", r"([^/.]*)[^/]*$", 1)
    parent_dir = regexp_extract("file_name", r"([^/]*)/[^/]*$", 1)
    splits = (
        indexed_lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumn("offset", lines_before - col("first_serial") + 1)
        .withColumn(
            "table_name",
            when(file_stem.isin(*RAW_TABLES), file_stem).otherwise(parent_dir),
        )
    )
    return indexed_lines.join(splits, ["file_name", "split"]).select(
        "file_name",
        "table_name",
        (col("serial") + col("offset")).alias("line_no"),
        "line",
    )
