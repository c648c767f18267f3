"""Word spans, represented as half-open intervals [`start`, `end`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans that share the same `keys`."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans_df.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    runs_df = flagged_df.withColumn("run", count_if("opens").over(window))
    return (
        runs_df.groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
