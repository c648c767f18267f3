"""Load CSV files that have no declared schema, using each file's own column names and inferred types.

There may be millions of files, each with its own schema, so they share one table that stores each line as an
array of typed cells. A load therefore takes only a few Spark jobs, regardless of the number of files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    left,
    length,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    replace,
    right,
    rpad,
    struct,
    when,
    zip_with,
)

from tillhouse.functions import csv
from tillhouse.operators.csv_records import (
    HEADER_LINE,
    parse_non_empty_lines,
    infer_file_schemas,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import PartitionedTable, Table

# A cell holds its column metadata, plus its value in the field named after its type. Decimals are stored
# unscaled and read back with the column's scale. The header is also stored, as a line with null values.
_COLUMN_FIELDS = ("column_name", "stored_type", "digits", "scale")
_VALUE_TYPES = {
    "integer": "bigint",
    "decimal": "decimal(38,0)",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "text": "string",
}
_VALUE_FIELDS_DDL = ", ".join(
    f"`{name}`: {data_type}" for name, data_type in _VALUE_TYPES.items()
)
_LINES_SCHEMA = (
    "file_name string, line_no bigint, "
    f"cells array<struct<column_name: string, stored_type: string, digits: int, scale: int, {_VALUE_FIELDS_DDL}>>"
)
_REPORT_SCHEMA = "file_name string, records bigint, bad_lines bigint, status string, rows_loaded bigint"


class UntypedFiles:
    """The CSV files loaded under `path`, hash-partitioned by file name into `buckets` partitions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16) -> None:
        self._lines = PartitionedTable(
            spark,
            f"{path}/lines",
            _LINES_SCHEMA,
            "bucket",
            f"pmod(hash(file_name), {buckets:d})",
        )
        self.last_report = Table(spark, f"{path}/last_report", _REPORT_SCHEMA)

    def load(self, lines: DataFrame, *, enabled: bool = False) -> DataFrame:
        """Overwrite the stored rows of each valid file, then save and return a report covering every file.

        A file with an invalid header or a malformed line is rejected entirely, and its previously stored rows
        are kept. Unless `enabled`, this is a dry run that only validates the files.
        """
        file_schemas = materialize(infer_file_schemas(lines))
        is_valid = col("bad_lines") == 0
        report = file_schemas.drop("columns").withColumns(
            {
                "status": when(is_valid, "success").otherwise("error"),
                "rows_loaded": when(is_valid & lit(enabled), col("records")).otherwise(
                    0
                ),
            }
        )
        if enabled:
            valid_files = file_schemas.filter(is_valid).select("file_name", "columns")
            parsed = parse_non_empty_lines(
                lookup_join(lines, valid_files, "file_name", "inner")
            )
            typed = parsed.withColumn(
                "cells", zip_with("columns", "fields", _build_cell)
            )
            self._lines.replace_keys(
                valid_files.select("file_name"),
                typed,
                self._lines.partitions_of(valid_files),
            )
            self.last_report.replace(report)
        return report

    def read_file(self, file_name: str) -> DataFrame:
        """Read one loaded file as a DataFrame with its inferred schema."""
        bucket = self._lines.partitions_of(
            create_local_dataframe(
                self._lines.spark, [(file_name,)], "file_name string"
            )
        )
        lines = self._lines.read_partitions(bucket).filter(
            col("file_name") == file_name
        )
        header = lines.filter(col("line_no") == HEADER_LINE).first()
        if header is None:
            raise FileNotFoundError(f"no file named {file_name} has been loaded")
        columns = []
        for position, cell in enumerate(header.cells):
            value = col("cells")[position][cell.stored_type]
            if cell.stored_type == "decimal":
                value = _format_decimal(value, lit(cell.scale)).cast(
                    f"decimal({cell.digits},{cell.scale})"
                )
            columns.append(value.alias(cell.column_name))
        return lines.filter(col("line_no") > HEADER_LINE).select(*columns)

    def cells(self) -> DataFrame:
        """Return one row per data cell across all files, with its column, type and canonical string value."""
        records = self._lines.read().filter(col("line_no") > HEADER_LINE)
        cell = col("cell")
        iso_time = replace(cell["timestamp"].cast("string"), lit(" "), lit("T"))
        formatted_values = [
            *(cell[name].cast("string") for name in ("text", "integer", "boolean")),
            _format_decimal(cell["decimal"], cell["scale"]),
            rpad(
                when(iso_time.contains("."), iso_time).otherwise(
                    concat(iso_time, lit("."))
                ),
                26,
                "0",
            ),
        ]
        return records.select(
            "file_name", "line_no", posexplode("cells").alias("position", "cell")
        ).select(
            "file_name",
            "line_no",
            (col("position") + 1).alias("column_no"),
            "cell.column_name",
            "cell.stored_type",
            coalesce(*formatted_values).alias("value"),
        )


def _build_cell(column: Column, field: Column) -> Column:
    text = when(col("line_no") > HEADER_LINE, field)
    fraction = rpad(csv.fraction_digits(text), column["scale"], "0")
    unscaled = concat(
        when(text.startswith("-"), "-0").otherwise("0"),
        csv.whole_digits(text),
        fraction,
    )
    values = [
        when(column["stored_type"] == name, unscaled if name == "decimal" else text)
        .cast(data_type)
        .alias(name)
        for name, data_type in _VALUE_TYPES.items()
    ]
    return struct(*(column[name].alias(name) for name in _COLUMN_FIELDS), *values)


def _format_decimal(unscaled: Column, scale: Column) -> Column:
    """Format a decimal from its unscaled value and scale, without an exponent or redundant zeros."""
    digits = F.abs(unscaled).cast("string")
    padded = lpad(digits, greatest(length(digits), scale + 1), "0")
    parts = left(padded, length(padded) - scale), lit("."), right(padded, scale)
    return regexp_replace(
        concat(when(unscaled < 0, "-").otherwise(""), *parts), r"\.?0*\z", ""
    )
