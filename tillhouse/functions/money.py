"""Helpers for monetary amounts, which are exact decimal dollars and are never converted to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

MONEY_TYPE = "decimal(16,2)"
MONEY_TOTAL_TYPE = "decimal(26,2)"
MAX_CENTS = 10**16 - 1


def cents_to_dollars(column: str) -> Column:
    """Convert integer cents to dollars. Overflowing `MONEY_TYPE` fails the job, regardless of ANSI mode."""
    return expr(f"""
        CASE WHEN `{column}` > {MAX_CENTS} OR `{column}` < -{MAX_CENTS}
             THEN raise_error(concat('{column} does not fit {MONEY_TYPE}: ', `{column}`))
             ELSE CAST(CAST(`{column}` AS decimal(16,0)) * 0.01 AS {MONEY_TYPE}) END
        """)


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return coalesce(total(amount), lit(0).cast(MONEY_TOTAL_TYPE))
