"""Input tables in the landing zone: one `<name>.parquet` file or directory per table."""

from collections.abc import Callable
from datetime import date
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.sources import schemas


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
        input_path(data_dir, name)
    )


class RawTables:
    """Raw tables by name. Tables are loaded lazily, so a job requires only the ones it reads."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = cache(open_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Return the raw tables stored in `data_dir`."""
        return cls(lambda name: read_input(spark, data_dir, name))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the named tables overridden."""
        return type(self)(lambda name: tables[name] if name in tables else self[name])

    def landed_before(self, cutoff: date) -> Self:
        """Return a copy with feeds filtered to rows landed before `cutoff`, for backfilling one period at a time."""
        is_before_cutoff = col("landed_on") < lit(cutoff)
        return type(self)(
            lambda name: (
                self[name].filter(is_before_cutoff)
                if name in schemas.FEEDS
                else self[name]
            )
        )
