"""Read and write relational database tables over parallel JDBC connections.

JDBC converts timestamps using the JVM's default time zone, regardless of the session time zone. Run every
JVM in UTC, or timezone-naive timestamps will be shifted on read and write.
"""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    percentile,
    transform,
    unix_date,
)

from tillhouse.session import create_local_dataframe
from tillhouse.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.jdbc.url"
_MAX_WRITE_ATTEMPTS = 3


class Database:
    """Client for a database reachable from every executor. `properties` holds JDBC options, such as `user`."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
        }
        self._options.update(self.properties)
        jvm_tz = spark._jvm.java.util.TimeZone.getDefault()
        if jvm_tz.getRawOffset() or jvm_tz.useDaylightTime():
            logger.warning(
                "the JVM runs in %s, so times will be shifted; set -Duser.timezone=UTC",
                jvm_tz.getID(),
            )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table or a subquery of the form `(SELECT ...) name`. Filters and projections are pushed down.

        `split_by` names a timestamp column used to range-partition the read. Null timestamps are included.
        """
        predicates = self._time_ranges(table, split_by) if split_by else None
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def create_table(self, table: str, schema: str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        create_local_dataframe(self.spark, [], schema).write.jdbc(
            self.url, table, "ignore", self._options
        )

    @scratch_scope()
    def replace(self, df: DataFrame, table: str) -> None:
        """Overwrite a table with `df`.

        Each task commits independently, so a task retried after its commit writes duplicates. The row
        count is therefore verified afterwards and the write is retried on a mismatch.
        """
        df = materialize(df)
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            df.repartition(self.connections).write.jdbc(
                self.url, table, "overwrite", self._options
            )
            if (
                self.read(
                    f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
                ).first()[0]
                == expected_count
            ):
                return
        raise RuntimeError(
            f"{table} did not come to hold {expected_count} rows in {_MAX_WRITE_ATTEMPTS} attempts"
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append `df` exactly once: write a staging table in parallel, then insert from it in one transaction."""
        staging_table = f"staged_{uuid.uuid4().hex[:20]}"
        columns = ", ".join(map(self._quote, df.columns))
        self.create_table(staging_table, df.schema.toDDL())
        try:
            self.replace(df, staging_table)
            self._execute(
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _time_ranges(self, table: str, column: str) -> list[str] | None:
        """Build predicates that split a table into roughly equal partitions, based on daily row counts.

        Equal-width time ranges would be skewed: a few outliers from a point-of-sale terminal with a wrong
        clock would leave almost all rows in one partition.
        """
        ts_col = self._quote(column)
        date_expr = f"CAST({ts_col} AS DATE)"
        daily_counts = self.read(
            f"(SELECT {date_expr} AS each_day, COUNT(*) AS day_rows FROM {table} GROUP BY {date_expr}) days"
        )
        fractions = [index / self.connections for index in range(self.connections)]
        quantiles = percentile(
            unix_date("each_day"), fractions, col("day_rows").cast("bigint")
        )
        start_dates = transform(
            quantiles, lambda value: date_from_unix_date(value.cast("int"))
        )
        bounds = [
            f"{{ts '{start} 00:00:00'}}"
            for start in sorted(set(daily_counts.agg(start_dates).first()[0] or []))[1:]
        ]
        if not bounds:
            return None
        inner_predicates = [
            f"{ts_col} >= {lower} AND {ts_col} < {upper}"
            for lower, upper in pairwise(bounds)
        ]
        return [
            f"{ts_col} < {bounds[0]} OR {ts_col} IS NULL",
            *inner_predicates,
            f"{ts_col} >= {bounds[-1]}",
        ]

    def _quote(self, identifier: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(identifier)

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in `spark.tillhouse.jdbc.url`, or an embedded one that is dropped on exit.

    The embedded Derby database runs in memory on the driver without a server, so it only works in
    local mode.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    # Stop Derby from writing a log file to the working directory; errors are already raised as exceptions.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:tillhouse{uuid.uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby reports even a successful drop as an error.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
