"""Relational-database targets reached over JDBC.

``JdbcTable`` has the same operations as ``ParquetTable`` so loads can use
either:

* ``append`` writes the batch in parallel with Spark's JDBC writer into a new
  staging table, then moves it into the target with one
  ``INSERT ... SELECT`` in a single transaction on one connection, and drops
  the staging table it created. Spark commits JDBC writes per partition, so
  writing the target directly could leave part of a failed batch behind; the
  staging step makes the load all or nothing.
* ``overwrite`` replaces the table with Spark's JDBC writer (drop, create,
  fill), as the question load does; it is not transactional.

With ``assigns_ids`` the database fills the serial column itself (an
identity or SERIAL column), so it is left out of every insert.

Tables declared with unquoted names have lower-case columns in PostgreSQL
and most other databases. With ``fold_case`` (the default) the staging table
and the publishing statement use lower-case column names, so a DataFrame
column ``Country`` lands in the column ``country``.

The JDBC driver of the database must be on the Spark driver's and the
executors' class path.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_identifier(name: str) -> str:
    """An SQL identifier in double quotes, inner quotes doubled."""
    return '"' + name.replace('"', '""') + '"'


def quote_table(name: str) -> str:
    """A possibly schema-qualified table name, each part quoted."""
    return ".".join(quote_identifier(part) for part in name.split("."))


class JdbcTable:
    """A database table with a declared schema."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: T.StructType,
        properties: dict[str, str] | None = None,
        assigns_ids: str | None = None,
        batch_size: int = 10_000,
        connect: Callable[[], object] | None = None,
        fold_case: bool = True,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.schema = schema
        self.properties = dict(properties or {})
        self.assigns_ids = assigns_ids
        self.batch_size = batch_size
        self.fold_case = fold_case
        self._connect = connect or self._jvm_connection

    # -- connections ---------------------------------------------------

    def _jvm_connection(self):
        """A JDBC connection opened on the Spark driver through the JVM."""
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _execute_in_transaction(self, statements: list[str]) -> None:
        conn = self._connect()
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                for sql in statements:
                    stmt.executeUpdate(sql)
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.close()
        finally:
            conn.close()

    # -- table operations ---------------------------------------------

    def _columns(self) -> list[str]:
        names = [f.name for f in self.schema.fields if f.name != self.assigns_ids]
        return [n.lower() for n in names] if self.fold_case else names

    def conform(self, df: DataFrame) -> DataFrame:
        """Columns of ``df`` by name, in table order and type; the id column is left out when the database assigns it."""
        extra = [c for c in df.columns if c not in self.schema.fieldNames()]
        if extra:
            raise ValueError(f"columns not in table {self.table}: {', '.join(extra)}")
        return df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
            if f.name != self.assigns_ids
        ])

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, quote_table(self.table), properties=self.properties)

    def max_value(self, column: str) -> int:
        query = f"(SELECT max({quote_identifier(column)}) AS m FROM {quote_table(self.table)}) AS top_value"
        row = self.spark.read.jdbc(self.url, query, properties=self.properties).first()
        return int(row["m"]) if row and row["m"] is not None else 0

    def reserve_ids(self, column: str, count: int) -> int:
        """The greatest id in use. One load at a time is assumed, unless the database assigns the ids."""
        return self.max_value(column)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        props = {**self.properties, "batchsize": str(self.batch_size)}
        df.write.jdbc(self.url, quote_table(table), mode=mode, properties=props)

    def publish_statements(self, staging: str) -> list[str]:
        cols = ", ".join(quote_identifier(c) for c in self._columns())
        return [
            f"INSERT INTO {quote_table(self.table)} ({cols}) SELECT {cols} FROM {quote_table(staging)}",
        ]

    def append(self, df: DataFrame) -> None:
        """Append all of ``df`` or, on any failure, nothing."""
        staging = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        rows = self.conform(df)
        if self.fold_case:
            rows = rows.toDF(*[c.lower() for c in rows.columns])
        try:
            self._write(rows, staging, "errorifexists")
            self._execute_in_transaction(self.publish_statements(staging))
        finally:
            # The staging table has a fresh name and is created by this call
            # only, so it is always dropped, also after a failed write.
            self._execute_in_transaction([f"DROP TABLE IF EXISTS {quote_table(staging)}"])

    def overwrite(self, df: DataFrame, schema: T.StructType | None = None) -> None:
        """Replace the table (drop, create, fill) with Spark's JDBC writer."""
        if schema is not None:
            self.schema = schema
        self._write(self.conform(df), self.table, "overwrite")
