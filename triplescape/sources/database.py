"""A JDBC database as a job output target.

Executors load staging tables in parallel batches. A single transaction then copies the rows into the target tables,
so the viewer never sees a partially written drawing and task retries never produce duplicate rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import ExitStack, closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplescape.runtime.scratch import scratch_scope, materialize_to_parquet
from triplescape.sources.tables import (
    CANVAS_META,
    DRAWN_EDGES,
    PREDICATE_CATALOG,
    Table,
)
from triplescape.sources.target import Replace, Write

# Table names expected by the viewer and the curation tool.
VIEWER_TABLES = {
    PREDICATE_CATALOG.name: "predict",
    CANVAS_META.name: "meta",
    DRAWN_EDGES.name: "edge",
}

_SPATIAL_TYPES = ("GEOMETRY", "LINESTRING")

# "Table not found" SQLSTATEs: standard (MySQL, H2), Derby (table, schema), PostgreSQL, Db2, SQL Server.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42X05", "42Y07", "42P01", "42704", "S0002")
# Oracle returns a generic SQLSTATE, so its vendor error code must be checked too.
_ORACLE_TABLE_NOT_FOUND_ERROR = ("42000", 942)

# A SQL string followed by its bind parameter values.
_Statement = tuple[str, ...]


class DatabaseTarget:
    """Reads and writes tables over JDBC. Writes create missing tables and fill spatial columns from WKT or WKB.

    `options` are Spark's JDBC options, such as `user`, `password`, `batchsize` and `numPartitions` (the maximum
    number of concurrent connections). `text_type` overrides the SQL type of string columns in created tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        table_names: Mapping[str, str] = VIEWER_TABLES,
        text_type: str | None = None,
    ) -> None:
        self.spark = spark
        self._url = url
        self._options = {"batchsize": "10000", "numPartitions": "16", **(options or {})}
        self._table_names = table_names
        self._text_type = text_type

    def has(self, table: Table) -> bool:
        with closing(self._connect()) as connection:
            try:
                return bool(_get_declared_columns(connection, self._name(table)))
            except Py4JJavaError as error:
                sql_state = error.java_exception.getSQLState()
                error_code = error.java_exception.getErrorCode()
                if (
                    sql_state in _TABLE_NOT_FOUND_SQLSTATES
                    or (sql_state, error_code) == _ORACLE_TABLE_NOT_FOUND_ERROR
                ):
                    return False
                raise

    def read(self, table: Table) -> DataFrame:
        """Read the table with predicate pushdown and column pruning. A missing table reads as empty and is not created."""
        if not self.has(table):
            return table.empty(self.spark)
        return table.conform(
            self._scan(self._name(table), self._ranges(table)).select(*table.types)
        )

    def _ranges(self, table: Table) -> dict[str, str]:
        """Return the JDBC options for a partitioned read, querying the database for the bounds."""
        if table.split_by is None:
            return {}
        table_name = self._name(table)
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as statement:
            quote = connection.getMetaData().getIdentifierQuoteString()
            declared_name, _ = _get_declared_columns(connection, table_name)[
                table.split_by
            ]
            quoted_column = f"{quote}{declared_name}{quote}"
            bounds = statement.executeQuery(
                f"SELECT MIN({quoted_column}), MAX({quoted_column}) FROM {table_name}"
            )
            bounds.next()
            lower = bounds.getLong(1)
            upper = bounds.getLong(2)
        return {
            "partitionColumn": declared_name,
            "lowerBound": str(lower),
            "upperBound": str(upper),
        }

    def commit(self, *writes: Write) -> None:
        with ExitStack() as cleanup:
            statements = []
            for write in writes:
                staging_table = f"staging_{uuid.uuid4().hex[:16]}"
                self._save(
                    write.table.empty(self.spark).withColumn("row_no", F.expr("0L")),
                    staging_table,
                    "error",
                )
                cleanup.callback(self._transact, [(f"DROP TABLE {staging_table}",)])
                statements += self._statements(write, self._load(write, staging_table))
            self._transact(statements)

    def _load(self, write: Write, staging_table: str) -> str:
        """Load the staging table and return a FROM clause source that excludes duplicates from task retries."""
        with scratch_scope():
            numbered_df = write.table.conform(write.rows).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
            df = materialize_to_parquet(numbered_df)
            expected_count = df.count()
            self._save(df, staging_table, "append")
        staged_count = self._scan(
            f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
        ).first()[0]
        if staged_count < expected_count:
            raise RuntimeError(
                f"the database took {staged_count} of {expected_count} rows for {write.table.name}"
            )
        return (
            staging_table
            if staged_count == expected_count
            else f"(SELECT DISTINCT * FROM {staging_table}) staged"
        )

    def _statements(self, write: Write, source: str) -> list[_Statement]:
        table_name = self._name(write.table)
        if not self.has(write.table):
            self._save(write.table.empty(self.spark), table_name, "ignore")
        with closing(self._connect()) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            declared_columns = _get_declared_columns(connection, table_name)
        columns, select_exprs = {}, []
        for column, spark_type in write.table.conform(write.rows).dtypes:
            declared_name, sql_type = declared_columns[column]
            columns[column] = f"{quote}{declared_name}{quote}"
            is_spatial = any(
                spatial_type in sql_type.upper() for spatial_type in _SPATIAL_TYPES
            )
            parser = "ST_GeomFromWKB" if spark_type == "binary" else "ST_GeomFromText"
            select_exprs.append(
                f"{parser}({quote}{column}{quote})"
                if is_spatial
                else f"{quote}{column}{quote}"
            )
        insert = (
            f"INSERT INTO {table_name} ({', '.join(columns.values())}) SELECT {', '.join(select_exprs)} FROM {source}",
        )
        if not isinstance(write, Replace):
            return [insert]
        if write.dataset is None:
            return [(f"DELETE FROM {table_name}",), insert]
        return [
            (f"DELETE FROM {table_name} WHERE {columns['dataset']} = ?", write.dataset),
            insert,
        ]

    def _transact(self, statements: list[_Statement]) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql, *parameters in statements:
                    with closing(connection.prepareStatement(sql)) as prepared:
                        for index, value in enumerate(parameters, start=1):
                            prepared.setString(index, value)
                        prepared.executeUpdate()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _name(self, table: Table) -> str:
        return self._table_names.get(table.name, table.name)

    def _scan(
        self, source: str, extra_options: Mapping[str, str] | None = None
    ) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, source, properties={**self._options, **(extra_options or {})}
        )

    def _save(self, df: DataFrame, table_name: str, mode: str) -> None:
        options = dict(self._options)
        text_column_defs = [
            f"`{column}` {self._text_type}"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        if self._text_type and text_column_defs:
            options["createTableColumnTypes"] = ", ".join(text_column_defs)
        df.write.jdbc(self._url, table_name, mode, options)

    def _connect(self) -> JavaObject:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for key, value in self._options.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self._url, properties)


def _get_declared_columns(
    connection: JavaObject, table_name: str
) -> dict[str, tuple[str, str]]:
    """Return the declared name and SQL type of each column in the table, keyed by lowercase name."""
    with closing(connection.createStatement()) as statement:
        metadata = statement.executeQuery(
            f"SELECT * FROM {table_name} WHERE 1 = 0"
        ).getMetaData()
        indices = range(1, metadata.getColumnCount() + 1)
        columns = [
            (metadata.getColumnName(index), metadata.getColumnTypeName(index))
            for index in indices
        ]
    return {
        declared_name.lower(): (declared_name, sql_type)
        for declared_name, sql_type in columns
    }
