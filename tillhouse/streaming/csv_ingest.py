"""Streaming ingestion of CSV lines."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.csv_records import validate_records, cast_records
from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import CSV_LINES, RAW_SCHEMAS
from tillhouse.sources.tables import BatchTable
from tillhouse.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends valid records to their typed raw tables and quarantines invalid lines with their original text.

    Files may be incomplete, so lines are validated individually and headers are skipped without validation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.tables = {
            name: BatchTable(
                spark, f"{folder}/{name}", f"file_name string, line_no bigint, {schema}"
            )
            for name, schema in RAW_SCHEMAS.items()
        }
        self.quarantine = BatchTable(
            spark,
            f"{folder}/quarantine",
            f"{CSV_LINES}, outcome string, bad_column string",
        )

    def result(self) -> DataFrame:
        """Return the outcome of each line, read from the raw tables and the quarantine table."""
        loaded_dfs = [
            table.read().selectExpr(
                "file_name", "line_no", f"'{name}' AS table_name", "'loaded' AS outcome"
            )
            for name, table in self.tables.items()
        ]
        quarantined_df = self.quarantine.read().drop("line")
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            [*loaded_dfs, quarantined_df],
        )

    def _prepare(self, lines: DataFrame) -> DataFrame:
        return validate_records(lines)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("outcome") == "loaded"
        outputs = [
            (table, cast_records(batch_df.filter(is_valid), name))
            for name, table in self.tables.items()
        ]
        outputs.append((self.quarantine, batch_df.filter(~is_valid)))
        batch_df.persist()
        try:
            run_concurrently(
                self.spark,
                [partial(table.write_batch, df, batch_id) for table, df in outputs],
            )
        finally:
            batch_df.unpersist()
