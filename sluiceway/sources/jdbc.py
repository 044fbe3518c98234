"""JDBC tables with the same ``read``, ``append`` and ``replace`` interface as Parquet tables."""

import logging
import math
import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sluiceway.operators.keyed import anti_join_on_keys
from sluiceway.runtime import is_local, create_literal_df, materialize, new_scratch_path
from sluiceway.schemas import DOUBLE, STRING, conform_to_schema
from sluiceway.sources.folders import HadoopFolder

log = logging.getLogger(__name__)

# SQLSTATE codes for "table not found" in Derby, PostgreSQL and MySQL.
_TABLE_NOT_FOUND_STATES = {"42X05", "42P01", "42S02"}
_DERBY_MAX_VARCHAR = 32_672
# Sentinel values for databases that don't support NaN or infinity. They preserve Spark's sort order.
_NON_FINITE_SENTINELS = {-math.inf: -1.78e308, math.inf: 1.78e308, math.nan: 1.79e308}
_JDBC_BATCH_SIZE = 5_000
_BUCKETS_PER_PARTITION = 128
_MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Database connection settings. ``properties`` holds the user, password and other JDBC options.

    The properties and URL are excluded from ``repr`` and this library's logs. If ``stores_nan`` is false,
    NaN and the infinities are written as three large sentinel values and restored on read.
    ``max_key_length`` is the maximum number of characters in a new table's string key.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    stores_nan: bool = True
    max_key_length: int = 4_000

    @property
    def stores_lists(self) -> bool:
        """Whether the database supports array columns. If not, arrays are stored as JSON strings."""
        return self.url.startswith("jdbc:postgresql:")


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-process Derby database for local testing, without starting a server or opening a port."""
    if not is_local(spark):
        raise RuntimeError(
            "executors can't see an embedded database; pass a Database that they can reach"
        )
    # Derby needs a plain local path. It treats a path with two leading slashes as a server address.
    path = HadoopFolder(
        spark, new_scratch_path(spark, "database")
    ).local_path() or tempfile.mkdtemp(prefix="sluiceway-")
    os.makedirs(path, exist_ok=True)
    spark._jvm.System.setProperty("derby.stream.error.file", f"{path}/derby.log")
    return Database(
        f"jdbc:derby:{path}/data;create=true",
        stores_nan=False,
        max_key_length=_DERBY_MAX_VARCHAR,
    )


class JdbcTable:
    """A database table with parallel I/O. Reads are range-partitioned on ``key``, an integer or a hashed ID.

    Spark's JDBC tasks commit independently, and a task is retried if its executor is lost just after
    the commit. To avoid duplicates, tasks write to a new staging table instead of the target. Once
    the staging row count is verified, a single transaction moves the rows into the target table.

    An existing table may use any case for column names and have extra nullable columns. Rows that would
    not round-trip unchanged are rejected. A table without a key, such as a log, is read over one connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        key: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.key = key
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_JDBC_BATCH_SIZE),
            "batchsize": str(_JDBC_BATCH_SIZE),
            **database.properties,
        }
        self._dialect = getattr(
            spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(database.url)
        self._has_text_key = key is not None and schema[key].dataType == STRING
        self._made_finite = (
            []
            if database.stores_nan
            else [f.name for f in schema if f.dataType == DOUBLE]
        )
        self._made_text = (
            []
            if database.stores_lists
            else [f for f in schema if isinstance(f.dataType, ArrayType)]
        )

    def read(self) -> DataFrame:
        """Read all rows with one partition per connection. Return an empty DataFrame if the table doesn't exist."""
        if not (quoted_cols := self._columns(self.name)):
            return create_literal_df(self.spark, [], self.schema)
        predicates = self._slices(quoted_cols[self.key]) if self.key else None
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=predicates,
            properties=self._options,
        )
        value_by_sentinel = {
            sentinel: value for value, sentinel in _NON_FINITE_SENTINELS.items()
        }
        decoded_cols = {
            name: _replace_values(name, value_by_sentinel) for name in self._made_finite
        }
        decoded_cols |= {
            f.name: F.from_json(f.name, f.dataType) for f in self._made_text
        }
        return conform_to_schema(df.withColumns(decoded_cols), self.schema)

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``. This implementation reads the full table."""
        return self.read()

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return self._count(self.name) if self._columns(self.name) else 0

    def append(
        self, df: DataFrame, before_commit: Callable[[], None] | None = None
    ) -> DataFrame:
        """Atomically append the rows and return them with all input columns. Empty input writes nothing."""
        input_df = materialize(df)
        df = conform_to_schema(input_df, self.schema)
        if row_count := self._count_storable(df):
            if before_commit:
                before_commit()
            self._move_in(self._load_side_table(df, row_count))
        return input_df

    def append_missing(self, df: DataFrame) -> DataFrame:
        """Append idempotently to a log table, skipping rows that match an existing row on every column."""
        return self.append(
            anti_join_on_keys(
                conform_to_schema(df, self.schema),
                materialize(self.read()),
                self.schema.names,
            )
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, preserving its definition and grants, and return the new contents."""
        df = conform_to_schema(df, self.schema)
        self._move_in(
            self._load_side_table(df, self._count_storable(df)),
            f"DELETE FROM {self.name}",
        )
        return self.read()

    def clear(self) -> None:
        """Delete all rows from the table."""
        if self._columns(self.name):
            self._execute(f"DELETE FROM {self.name}")

    def read_seal(self) -> str | None:
        """Return the marker stored by ``write_seal``, or None if there is none."""
        marker_rows = (
            self._ask(f"SELECT note FROM {self.name}_seal")
            if self._columns(f"{self.name}_seal")
            else []
        )
        return marker_rows[0][0] if marker_rows else None

    def write_seal(self, marker: str) -> None:
        """Permanently store a short alphanumeric marker in a single-row companion table."""
        self._execute(
            f"CREATE TABLE {self.name}_seal (note VARCHAR(200))",
            f"INSERT INTO {self.name}_seal VALUES ('{marker}')",
        )

    def _count_storable(self, df: DataFrame) -> int:
        """Return the row count, raising ValueError if any row would not round-trip unchanged."""
        violations = {
            f"a reserved number in {name}": F.col(name).isin(
                *_NON_FINITE_SENTINELS.values()
            )
            for name in self._made_finite
        }
        if self._has_text_key:
            max_length = self.database.max_key_length
            violations[f"a key of over {max_length} characters"] = (
                F.length(self.key) > max_length
            )
        row_count, *violation_counts = df.agg(
            F.count("*"), *map(F.count_if, violations.values())
        ).first()
        for violation, count in zip(violations, violation_counts, strict=True):
            if count:
                raise ValueError(f"{count} rows for {self.name} have {violation}")
        return row_count

    def _load_side_table(self, df: DataFrame, row_count: int) -> str:
        num_batches = row_count // _JDBC_BATCH_SIZE + 1
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
            count_matches = False
            try:
                self._write(
                    df.repartition(min(self.database.connections, num_batches)),
                    staging_table,
                )
                count_matches = self._count(staging_table) == row_count
            finally:
                if not count_matches and self._columns(staging_table):
                    self._execute(f"DROP TABLE {staging_table}")
            if count_matches:
                return staging_table
            log.warning(
                "a task wrote its rows for %s twice; loading them again", self.name
            )
        raise RuntimeError(f"no load of {self.name} had the expected {row_count} rows")

    def _write(self, df: DataFrame, table: str) -> None:
        encoded_cols = {
            name: _replace_values(name, _NON_FINITE_SENTINELS)
            for name in self._made_finite
        }
        writer = df.withColumns(
            encoded_cols | {f.name: F.to_json(f.name) for f in self._made_text}
        ).write
        if self._has_text_key:
            writer = writer.option(
                "createTableColumnTypes",
                f"{self.key} VARCHAR({self.database.max_key_length})",
            )
        writer.jdbc(self.database.url, table, "append", self._options)

    def _move_in(self, staging_table: str, *pre_statements: str) -> None:
        if not (quoted_cols := self._columns(self.name)):
            is_derby = self.database.url.startswith("jdbc:derby:")
            rename_sql = (
                f"RENAME TABLE {staging_table} TO"
                if is_derby
                else f"ALTER TABLE {staging_table} RENAME TO"
            )
            self._execute(f"{rename_sql} {self.name.rpartition('.')[2]}")
            return
        source_cols = ", ".join(map(self._dialect.quoteIdentifier, self.schema.names))
        target_cols = ", ".join(quoted_cols[name] for name in self.schema.names)
        insert_sql = f"INSERT INTO {self.name} ({target_cols}) SELECT {source_cols} FROM {staging_table}"
        try:
            self._execute(*pre_statements, insert_sql)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _slices(self, key: str) -> list[str]:
        """Return partition predicates that together match every row exactly once, including null keys."""
        boundaries = self._hash_cuts() if self._has_text_key else self._number_cuts(key)
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)
        ]
        return [
            f"{key} < {boundaries[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {boundaries[-1]}",
        ]

    def _hash_cuts(self) -> list[str]:
        num_partitions = self.database.connections
        return [
            f"'{i * 0x10000 // num_partitions:04x}'" for i in range(1, num_partitions)
        ]

    def _number_cuts(self, key: str) -> list[int]:
        """Compute partition boundaries from a coarse histogram, so gaps in the key range don't cause skew."""
        ((min_key, max_key),) = self._ask(
            f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {self.name}"
        )
        if min_key is None:
            return []
        width = (int(max_key) - int(min_key)) // (
            _BUCKETS_PER_PARTITION * self.database.connections
        ) + 1
        keys_sql = f"SELECT {key} AS k, FLOOR({key} / {width}) AS b FROM {self.name} WHERE {key} IS NOT NULL"
        histogram = self._ask(
            f"SELECT MIN(k) AS k, COUNT(*) AS n FROM ({keys_sql}) t GROUP BY b"
        )
        starts, counts = zip(
            *sorted((int(start), int(count)) for start, count in histogram), strict=True
        )
        *row_offsets, total_rows = accumulate(counts, initial=0)
        partition_ids = [
            offset * self.database.connections // total_rows for offset in row_offsets
        ]
        return [
            start
            for start, (prev, curr) in zip(
                starts[1:], pairwise(partition_ids), strict=True
            )
            if curr > prev
        ]

    def _columns(self, table: str) -> dict[str, str]:
        """Map lowercase column names to quoted identifiers. Return an empty dict if the table doesn't exist.

        Errors other than "table not found" propagate, so a failure is never mistaken for an empty production table.
        """
        try:
            with self._transaction() as connection:
                metadata = (
                    connection.createStatement()
                    .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                    .getMetaData()
                )
                names = [
                    metadata.getColumnName(i + 1)
                    for i in range(metadata.getColumnCount())
                ]
        except Py4JJavaError as error:
            if _sql_state(error) in _TABLE_NOT_FOUND_STATES:
                return {}
            raise
        return {name.lower(): self._dialect.quoteIdentifier(name) for name in names}

    def _count(self, table: str) -> int:
        return int(self._ask(f"SELECT COUNT(*) FROM {table}")[0][0])

    def _ask(self, summary_query: str) -> list[list[str | None]]:
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(summary_query)
            rows = []
            num_cols = result_set.getMetaData().getColumnCount()
            while result_set.next():
                rows.append([result_set.getString(i + 1) for i in range(num_cols)])
        return rows

    def _execute(self, *statements: str) -> None:
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(
                self.database.url, properties
            )
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


def _replace_values(name: str, replacements: Mapping[float, float]) -> Column:
    return F.coalesce(
        *[F.when(F.col(name) == old, new) for old, new in replacements.items()],
        F.col(name),
    )


def _sql_state(error: Py4JJavaError) -> str | None:
    cause = error.java_exception
    while cause is not None and "getSQLState" not in dir(cause):
        cause = cause.getCause()
    return None if cause is None else cause.getSQLState()
