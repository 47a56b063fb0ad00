"""A JDBC table sink that supports upserts and deletes by key."""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from haulbook.storage import materialize

_TABLE_NAME = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
_DEFAULT_READ_PARTITIONS = 8

# Key values come from the data, so only those that need no escaping in any database are interpolated into SQL.
_SAFE_KEY_PATTERN = r"\A[\w.-]+\z"


class JdbcTable:
    """The JDBC counterpart of :class:`~haulbook.sinks.keyed_table.KeyedTable`. Supports one writer at a time.

    Executors write to ``<table>_staging`` in parallel, then a single transaction applies those rows, so readers never
    see a partial load. Task retries can stage duplicates, so rows are deduplicated on insert. Keys must not be null.
    ``options`` are Spark's JDBC options, such as ``user``, ``password`` and ``numPartitions``. String columns are
    limited to ``text_length`` characters; a longer value fails the load up front with an error naming the column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        keys: Sequence[str],
        schema: StructType,
        options: Mapping[str, str] | None = None,
        text_length: int = 1024,
    ):
        """Open the table, creating an empty one if it does not exist."""
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.url = url
        self.table = table
        self.keys = list(keys)
        self.schema = schema
        self.options = dict(options or {})
        self.text_length = text_length
        self._texts = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        self._text_types = ", ".join(
            f"{name} VARCHAR({text_length})" for name in self._texts
        )
        self._write(spark.createDataFrame([], schema), table, "ignore")

    def read(self) -> DataFrame:
        """Read the table, range-partitioned on the first key column if it is a string or an integer.

        Uses up to ``numPartitions`` (default 8) partitions. Each runs a separate query, so do not read while a load is
        committing. The ``partitionColumn`` option takes precedence.
        """
        predicates = None if "partitionColumn" in self.options else self._key_ranges()
        return self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self.options
        ).to(self.schema)

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        """In one transaction, delete all rows whose key appears in ``keys`` or ``df``, then insert ``df``."""
        staging_table = f"{self.table}_staging"
        deletes_df = keys.select(*self.keys, F.lit(1).alias("is_cleared"))
        inserts_df = df.select(*self.schema.names, F.lit(0).alias("is_cleared"))
        # Spark binds null strings as CLOBs, which some databases reject for VARCHAR, so stage a sentinel instead.
        null_sentinel = uuid.uuid4().hex[: self.text_length]
        staged_df = materialize(
            inserts_df.unionByName(deletes_df, allowMissingColumns=True),
            "database-load",
        )
        self._check_lengths(staged_df)
        self._write(staged_df.fillna(null_sentinel), staging_table, "overwrite")

        with self._transaction() as connection:
            quote_char = connection.getMetaData().getIdentifierQuoteString()
            quoted = {
                name: f"{quote_char}{name}{quote_char}" for name in inserts_df.columns
            }
            columns = ", ".join(quoted[name] for name in self.schema.names)
            values = ", ".join(
                (
                    f"NULLIF({quoted[name]}, '{null_sentinel}')"
                    if name in self._texts
                    else quoted[name]
                )
                for name in self.schema.names
            )
            join_condition = " AND ".join(
                f"staged.{quoted[key]} = {self.table}.{quoted[key]}"
                for key in self.keys
            )
            statement = connection.createStatement()
            statement.executeUpdate(
                f"DELETE FROM {self.table} WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {join_condition})"
            )
            statement.executeUpdate(
                f"INSERT INTO {self.table} ({columns}) "
                f"SELECT DISTINCT {values} FROM {staging_table} WHERE {quoted['is_cleared']} = 0"
            )

    def _key_ranges(self) -> list[str] | None:
        """Build disjoint, exhaustive range predicates from sampled keys. Returns None if there are no boundaries."""
        key_name = self.keys[0]
        key_type = self.schema[key_name].dataType
        if not isinstance(key_type, StringType | IntegralType):
            return None
        to_literal = ("'{}'" if isinstance(key_type, StringType) else "{}").format
        key = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(key_name)
        keys_query = f"SELECT DISTINCT {key} FROM {self.table}"
        keys_df = self.spark.read.jdbc(
            self.url, f"({keys_query}) all_keys", properties=self.options
        )
        candidates_df = keys_df.filter(
            F.col(key_name).cast("string").rlike(_SAFE_KEY_PATTERN)
        ).orderBy(F.xxhash64(key_name))
        sampled_keys = [
            to_literal(row[0])
            for row in candidates_df.take(
                int(self.options.get("numPartitions", _DEFAULT_READ_PARTITIONS)) - 1
            )
        ]
        if not sampled_keys:
            return None
        # Sort the boundaries in the database, since its collation may differ from Spark's.
        with self._transaction() as connection:
            query = f"{keys_query} WHERE {key} IN ({', '.join(sampled_keys)}) ORDER BY {key}"
            result_set = connection.createStatement().executeQuery(query)
            bounds = []
            while result_set.next():
                bounds.append(to_literal(result_set.getString(1)))
        inner_ranges = (
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        )
        return (
            [
                f"{key} IS NULL OR {key} < {bounds[0]}",
                *inner_ranges,
                f"{key} >= {bounds[-1]}",
            ]
            if bounds
            else None
        )

    def _check_lengths(self, df: DataFrame) -> None:
        max_lengths = df.agg(
            F.count("*"), *(F.max(F.length(name)).alias(name) for name in self._texts)
        ).first()
        for name in self._texts:
            if (max_lengths[name] or 0) > self.text_length:
                raise ValueError(
                    f"{name} holds {max_lengths[name]} characters, but text_length is {self.text_length}"
                )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = (
            df.write.option("createTableColumnTypes", self._text_types)
            if self._text_types
            else df.write
        )
        writer.jdbc(self.url, table, mode, self.options)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
