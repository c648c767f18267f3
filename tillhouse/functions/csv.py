"""Strict parsing and validation of CSV lines.

Spark's CSV reader and casts are permissive: they trim numbers, accept stray quotes and parse dates as
timestamps. The loader must detect all of these to reject malformed files, so every value is validated
against a regex for its type before it is cast.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    TimestampNTZType,
)

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_BOOLEAN_PATTERN = r"(?i)true|false"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove a single trailing carriage return, if present."""
    return regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, with empty fields as null. Return null if the quoting is malformed."""
    is_well_formed = _is_full_match(
        line, f"(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(
        when(~line.contains('"'), split(line, ",")).when(is_well_formed, raw_fields),
        _unquote_field,
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def matches_header(line: Column, column_names: Sequence[str]) -> Column:
    """Check whether a line contains exactly `column_names`, in order, each optionally quoted."""
    return _is_full_match(
        line, ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in column_names)
    )


def is_number(text: Column) -> Column:
    """Check whether a string is a number of any length, with an optional sign and fractional part."""
    return _is_full_match(text, _NUMBER_PATTERN)


def conforms_to_type(text: Column, data_type: DataType) -> Column:
    """Check whether a string parses as `data_type` without trimming or rounding. Return null for null input."""
    match data_type:
        case LongType():
            pattern = _INTEGER_PATTERN
        case DecimalType(scale=scale):
            pattern = rf"{_INTEGER_PATTERN}(\.(?=[0-9])[0-9]{{0,{scale}}}0*)?"
        case BooleanType():
            pattern = _BOOLEAN_PATTERN
        case TimestampNTZType():
            pattern = _TIMESTAMP_PATTERN
        case _:
            raise TypeError(f"CSV files cannot hold {data_type.simpleString()} values")
    return when(
        text.isNotNull(),
        _is_full_match(text, pattern) & text.try_cast(data_type).isNotNull(),
    )


def whole_digits(number: Column) -> Column:
    """Extract the digits before the decimal point, without leading zeros."""
    return regexp_extract(number, r"\A[+-]?0*+([0-9]*+)", 1)


def fraction_digits(number: Column) -> Column:
    """Extract the digits after the decimal point, without trailing zeros."""
    return regexp_extract(number, r"\A[+-]?[0-9]++\.([0-9]*[1-9])", 1)
