"""Validation, type casting and profiling for CSV files loaded as one row per line.

Input rows are (file_name, table_name, line_no, line), with the header on line 1. Lines are processed
within their input partitions and only per-file aggregates are shuffled, so one large file scales as well
as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tillhouse.functions import csv
from tillhouse.sources.schemas import RAW_TABLES, RAW_SCHEMAS, column_names

HEADER_LINE = 1

_MAX_DECIMAL_DIGITS = 38


def _with_fields(lines: DataFrame) -> DataFrame:
    stripped_lines = lines.withColumn("text", csv.strip_carriage_return("line"))
    return stripped_lines.withColumn("fields", csv.split_fields(col("text")))


def _is_non_empty() -> Column:
    return ~col("line").isin("", "\r")


def _is_header() -> Column:
    return (col("line_no") == HEADER_LINE) & _is_non_empty()


def _is_record() -> Column:
    return (col("line_no") > HEADER_LINE) & _is_non_empty()


def _lookup_by_table(exprs_by_table: dict[str, Column]) -> Column:
    """Select the expression for the row's `table_name`, or null for an unknown table."""
    return coalesce(
        *(
            when(col("table_name") == name, expr)
            for name, expr in exprs_by_table.items()
        )
    )


def _first_invalid_column(schema: StructType) -> Column:
    type_mismatches = [
        when(~csv.conforms_to_type(get("fields", position), field.dataType), field.name)
        for position, field in enumerate(schema)
        if field.dataType != StringType()
    ]
    return coalesce(*type_mismatches, lit(None).cast("string"))


def _validate_lines(lines: DataFrame, tables: Sequence[str]) -> DataFrame:
    schemas = {name: StructType.fromDDL(RAW_SCHEMAS[name]) for name in tables}
    expected_field_count = _lookup_by_table(
        {name: lit(len(schema)) for name, schema in schemas.items()}
    )
    is_well_formed = (array_size("fields") == expected_field_count).eqNullSafe(True)
    invalid_column = _lookup_by_table(
        {name: _first_invalid_column(schema) for name, schema in schemas.items()}
    )
    outcome = when(~is_well_formed, "bad_shape").when(
        col("bad_column").isNotNull(), "bad_value"
    )
    return (
        _with_fields(lines)
        .withColumn("bad_column", when(is_well_formed, invalid_column))
        .withColumn("outcome", outcome.otherwise("loaded"))
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Parse and validate records, adding `outcome` and the first column with a type mismatch as `bad_column`.

    The outcome is 'bad_shape' for malformed quoting, a wrong field count or an unknown table, 'bad_value'
    for a value that does not match its column's type, and otherwise 'loaded'.
    """
    return _validate_lines(lines.filter(_is_record()), RAW_TABLES).drop("text")


def validate_files(lines: DataFrame, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Return one report row per file. An invalid line or a wrong or missing header rejects the whole file."""
    header_checks = {
        name: csv.matches_header(col("text"), column_names(RAW_SCHEMAS[name]))
        for name in tables
    }
    is_valid_header = _is_header() & _lookup_by_table(header_checks)
    is_bad_record = _is_record() & (col("outcome") != "loaded")
    file_stats = (
        _validate_lines(lines, tables)
        .groupBy("file_name", "table_name")
        .agg(
            count_if(_is_record()).alias("records"),
            count_if(is_bad_record).alias("bad_records"),
            F.min(when(is_bad_record, col("line_no"))).alias("first_bad_record"),
            (count_if(is_valid_header) == 0).alias("bad_header"),
        )
    )
    bad_lines = col("bad_records") + col("bad_header").cast("bigint")
    return file_stats.select(
        "file_name",
        "table_name",
        "records",
        bad_lines.alias("bad_lines"),
        when(col("bad_header"), HEADER_LINE)
        .otherwise(col("first_bad_record"))
        .alias("first_bad_line"),
        when(bad_lines == 0, "success").otherwise("error").alias("status"),
        when(bad_lines == 0, col("records")).otherwise(0).alias("rows_loaded"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a `fields` array."""
    return _with_fields(lines.filter(_is_record()))


def cast_records(records: DataFrame, table: str) -> DataFrame:
    """Cast the `parse_records` rows for `table` to its declared schema, keeping `file_name` and `line_no` first.

    Validate the lines first: values that cannot be cast become null.
    """
    cast_exprs = [
        f"try_cast(get(fields, {position}) AS {field.dataType.simpleString()}) AS `{field.name}`"
        for position, field in enumerate(StructType.fromDDL(RAW_SCHEMAS[table]))
    ]
    return records.filter(col("table_name") == table).selectExpr(
        "file_name", "line_no", *cast_exprs
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    Lines with malformed quoting or a field count that differs from the header's are ignored.
    """
    return _profile_columns(lines).drop("whole_digits", "scale")


def _profile_columns(lines: DataFrame) -> DataFrame:
    group_keys = ["file_name", "width", "position"]

    def explode_fields(df: DataFrame) -> DataFrame:
        # With a non-outer explode, Spark would parse each line a second time to check that it has fields.
        exploded = posexplode_outer("fields").alias("position", "value")
        return _with_fields(df).select(
            "file_name", array_size("fields").alias("width"), exploded
        )

    value = col("value")
    type_checks = {
        "integer": csv.conforms_to_type(value, LongType()),
        "decimal": csv.is_number(value),
        "boolean": csv.conforms_to_type(value, BooleanType()),
        "timestamp": csv.conforms_to_type(value, TimestampNTZType()),
    }
    types_by_precedence = [
        when(bool_and(conforms), name) for name, conforms in type_checks.items()
    ]
    profiles = (
        explode_fields(lines.filter(_is_record()))
        .groupBy(*group_keys)
        .agg(
            coalesce(*types_by_precedence).alias("fitting_type"),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            F.max(length(csv.whole_digits(value))).alias("whole_digits"),
            F.max(length(csv.fraction_digits(value))).alias("scale"),
        )
    )
    headers = explode_fields(lines.filter(_is_header())).filter("position IS NOT NULL")
    return headers.join(profiles, group_keys, "left").select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        value.alias("column_name"),
        coalesce("fitting_type", lit("text")).alias("inferred_type"),
        zeroifnull("value_count").alias("value_count"),
        zeroifnull("null_count").alias("null_count"),
        "whole_digits",
        "scale",
    )


def parse_non_empty_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line, including the header, into a `fields` array."""
    return _with_fields(lines.filter(_is_header() | _is_record()))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the `columns` of each file without a declared schema, and count its `records` and `bad_lines`.

    A header is invalid if it is missing or has an empty or duplicate name (case-insensitive). A record is
    invalid if it has malformed quoting or the wrong field count. A decimal column gets the precision (`digits`)
    and `scale` its values require, or falls back to text if that exceeds the maximum decimal precision.
    """
    precision = greatest(col("whole_digits") + col("scale"), lit(1))
    exceeds_max_precision = (col("inferred_type") == "decimal") & (
        precision > _MAX_DECIMAL_DIGITS
    )
    stored_type = (
        when(exceeds_max_precision, "text")
        .otherwise(col("inferred_type"))
        .alias("stored_type")
    )
    column_spec = struct(
        "column_no", "column_name", stored_type, precision.alias("digits"), "scale"
    )
    file_schemas = (
        _profile_columns(lines)
        .groupBy("file_name")
        .agg(
            sort_array(collect_list(column_spec)).alias("columns"),
            F.max(col("value_count") + col("null_count")).alias("sound_records"),
            (size(collect_set(lower("column_name"))) == count("*")).alias(
                "has_sound_header"
            ),
        )
    )
    record_counts = lines.groupBy("file_name").agg(
        count_if(_is_record()).alias("records")
    )
    bad_lines = (
        col("records")
        - zeroifnull("sound_records")
        + when(col("has_sound_header"), 0).otherwise(1)
    )
    file_stats = record_counts.join(file_schemas, "file_name", "left")
    return file_stats.select(
        "file_name", "records", bad_lines.alias("bad_lines"), "columns"
    )
