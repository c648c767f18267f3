"""Data quality checks. `violations` returns one check's failures; `run_checks` counts failures for many at once."""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, when, xxhash64, zeroifnull
from pyspark.sql.types import CharType, StringType, VarcharType

from tillhouse.operators.joins import bloom_filter_matches, skew_join
from tillhouse.session import create_local_dataframe

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for a data quality check on one column of a named table."""

    kind: ClassVar[str]
    table: str
    column: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""
        raise NotImplementedError

    def labels(self) -> list[Column]:
        """Return the `table_name` and `column_name` literals that identify this check in a report."""
        return [
            lit(self.table).alias("table_name"),
            lit(self.column).alias("column_name"),
        ]


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently for each row."""

    def fails(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""
        raise NotImplementedError

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column has no nulls. Empty strings pass."""

    kind = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Expression(RowCheck):
    """Check that a SQL condition is never false. Rows where it evaluates to null pass."""

    kind = "expression"
    condition: str

    def fails(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class Unique(Check):
    """Check that the column is unique. Each duplicated value counts as one failure, and nulls are ignored."""

    kind = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return _count_by_key(tables[self.table], self.column).filter(
            col("occurrences") > 1
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Check that every non-null foreign key exists in the parent table. Each orphaned row counts as one failure."""

    kind = "relationships"
    parent_table: str
    parent_column: str

    def violations(self, tables: Tables) -> DataFrame:
        non_null = tables[self.table].filter(col(self.column).isNotNull())
        return skew_join(
            non_null, self._parents(tables), self.column, "left_anti"
        ).select(*non_null.columns)

    def mark_orphans(
        self,
        df: DataFrame,
        tables: Tables,
        join_fn: Callable[..., DataFrame] = skew_join,
    ) -> DataFrame:
        """Add an `is_orphan` flag to `df`. If its keys are unique, `join_fn` can be a plain join."""
        joined = join_fn(df, self._parents(tables), self.column, "left")
        is_orphan = col(self.column).isNotNull() & col("parent_rows").isNull()
        return joined.select(*df.columns, is_orphan.alias("is_orphan"))

    def _parents(self, tables: Tables) -> DataFrame:
        return _count_by_key(tables[self.parent_table], self.parent_column).toDF(
            self.column, "parent_rows"
        )


@dataclass(frozen=True)
class Textual(Check):
    """Check that the column has a string type. Only the schema is inspected."""

    kind = "textual"

    def wrong_type(self, df: DataFrame) -> str | None:
        """The name of the column's type if it is not text. A column that does not exist is an error."""
        if self.column not in df.columns:
            raise ValueError(f"{self.table} has no column {self.column!r}")
        data_type = df.schema[self.column].dataType
        is_string = isinstance(data_type, StringType | VarcharType | CharType)
        return None if is_string else data_type.simpleString()

    def violations(self, tables: Tables) -> DataFrame:
        df = tables[self.table]
        data_type = self.wrong_type(df)
        rows = [(self.column, data_type)] if data_type else []
        return create_local_dataframe(
            df.sparkSession, rows, "column_name string, data_type string"
        )


def run_checks(
    tables: Tables, checks: Sequence[Check], failed_status: str = "fail"
) -> DataFrame:
    """Return one result row per check: table_name, check_kind, column_name, failures, status and table_rows.

    All checks run even if some fail. A table's row checks share one scan, together with a relationship check if
    it has one. Parent keys are read and shuffled once for both the uniqueness check and the foreign key lookup.
    """
    checks_by_table: dict[str, list[Check]] = defaultdict(list)
    for check in checks:
        checks_by_table[check.table].append(check)
    parent_keys = {
        (check.parent_table, check.parent_column)
        for check in checks
        if isinstance(check, Relationship)
    }
    failure_counts = [
        _count_table_failures(tables, group, parent_keys)
        for group in checks_by_table.values()
    ]
    status = when(col("failures") == 0, "pass").otherwise(failed_status)
    return reduce(DataFrame.unionByName, failure_counts).select(
        "table_name",
        "check_kind",
        "column_name",
        "failures",
        status.alias("status"),
        "table_rows",
    )


def _count_table_failures(
    tables: Tables, checks: Sequence[Check], parent_keys: Collection[tuple[str, str]]
) -> DataFrame:
    """Count the failures of each check on a single table."""
    df = tables[checks[0].table]
    count_dfs = []
    fk_checks = {}
    partial_aggs = [F.count("*").alias("occurrences")]
    failure_aggs = {}
    for index, check in enumerate(checks):
        alias = f"failures_{index}"
        failure_aggs[check] = F.sum(alias)
        if isinstance(check, Unique):
            # A relationship check runs the same aggregation over all parent keys, and Spark reuses that shuffle.
            candidates = (
                df
                if (check.table, check.column) in parent_keys
                else _find_duplicate_candidates(df, check.column)
            )
            count_dfs.append(
                check.violations({check.table: candidates}).select(lit(1).alias(alias))
            )
        elif isinstance(check, Relationship):
            fk_checks[alias] = check
        elif isinstance(check, Textual):
            failure_aggs[check] = lit(1 if check.wrong_type(df) else 0).cast("bigint")
        else:
            partial_aggs.append(count_if(check.fails()).alias(alias))
    orphan_counts = {
        alias: _count_orphans(tables, fk, alias, partial_aggs)
        for alias, fk in fk_checks.items()
    }
    # Every relationship check covers all rows, so take the partial aggregates from only one of them.
    base_counts = orphan_counts.popitem()[1] if orphan_counts else df.agg(*partial_aggs)
    count_dfs += [
        key_counts.select(alias) for alias, key_counts in orphan_counts.items()
    ]
    return _aggregate_failures(
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            count_dfs,
            base_counts,
        ),
        failure_aggs,
    )


def _count_by_key(df: DataFrame, column: str) -> DataFrame:
    """Count the `occurrences` of each non-null value in `column`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def _find_duplicate_candidates(df: DataFrame, column: str) -> DataFrame:
    """Filter out most unique values of a string column by first counting their hashes, which are much smaller."""
    values = df.select(column)
    if values.schema[0].dataType != StringType():
        return df
    hash_col = f"{column}_hash"
    hashed = values.withColumn(hash_col, xxhash64(column))
    return bloom_filter_matches(
        hashed, hashed.groupBy(hash_col).count().filter(col("count") > 1), hash_col
    )


def _count_orphans(
    tables: Tables, check: Relationship, alias: str, partial_aggs: Sequence[Column]
) -> DataFrame:
    """Return each key's orphaned row count as `alias`, along with `partial_aggs`, which must include `occurrences`.

    Rows are aggregated by key before the lookup, so a hot key reaches the join as a single row.
    """
    counts = check.mark_orphans(
        tables[check.table].groupBy(check.column).agg(*partial_aggs),
        tables,
        DataFrame.join,
    )
    return counts.withColumn(alias, when(col("is_orphan"), col("occurrences"))).drop(
        check.column, "is_orphan"
    )


def _aggregate_failures(
    partial_counts: DataFrame, failure_aggs: Mapping[Check, Column]
) -> DataFrame:
    """Evaluate all `failure_aggs` in a single aggregation and unpivot the result to one row per check."""
    stack_args = [
        expr
        for check, count in failure_aggs.items()
        for expr in (
            lit(check.table),
            lit(check.kind),
            lit(check.column),
            zeroifnull(count),
        )
    ]
    totals = partial_counts.agg(
        stack(lit(len(failure_aggs)), *stack_args), zeroifnull(F.sum("occurrences"))
    )
    return totals.toDF(
        "table_name", "check_kind", "column_name", "failures", "table_rows"
    )
