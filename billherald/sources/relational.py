"""JDBC-backed contact history, as an alternative to the Parquet ledger."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from urllib.parse import urlsplit

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, java_method, lit, sha2, unix_seconds

from billherald.operators.history import CONTACTED
from billherald.operators.narrowing import prefilter_with_pushdown
from billherald.operators.skew import lookup
from billherald.session import is_local_mode, scratch_folder
from billherald.settings import DEFAULT_WINDOW_DAYS
from billherald.sources.schemas import TABLES

URL_SETTING = "spark.billherald.history.url"

# Databases cannot index or compare unbounded text columns, so rows are looked up by digest instead.
# Digests have a fixed length, but use VARCHAR because Spark does not push down filters on CHAR columns.
_DIGEST_SQL_TYPE = "VARCHAR(64) NOT NULL"
_KEY_COLUMNS = {"id_digest": _DIGEST_SQL_TYPE, "account_digest": _DIGEST_SQL_TYPE}
_VALUE_COLUMNS = {**TABLES["contact_history"], "added_by": "string"}
_STORED_COLUMNS = {**_VALUE_COLUMNS, "rotation_id": "string"}
_CHANGE_COLUMNS = {
    "account_digest": _DIGEST_SQL_TYPE,
    "new_digest": _DIGEST_SQL_TYPE,
    "new_hash": _DIGEST_SQL_TYPE,
}
_INDEXES = {"by_account": ("account_digest", "contact_ts"), "by_time": ("contact_ts",)}

# SQLSTATE classes that indicate a concurrent write conflict: constraint violation and transaction rollback.
_CONFLICT_SQLSTATE_CLASSES = ("23", "40")
_MAX_CONFLICT_ATTEMPTS = 5


@dataclass(frozen=True, repr=False)
class RelationalHistory:
    """A history table accessed over JDBC by at most ``connections`` concurrent tasks. It is created if missing.

    In addition to the history columns, ``added_by`` identifies the processor load that wrote a row (null for rows
    from other sources), and ``rotation_id`` the rotation that last rehashed it. The primary key is the SHA-256 of
    ``history_id``, and the SHA-256 of ``ban_hash`` is indexed.
    """

    spark: SparkSession
    url: str | None
    table: str = "contact_history"
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url:
            raise ValueError(
                f"The relational history needs a JDBC URL, such as that in {URL_SETTING}"
            )

    def append(self, history: DataFrame, added_by: str | None = None) -> int:
        """Atomically insert the rows with a new ``history_id``, and return the number inserted.

        Tasks write to a new staging table in parallel, where task retries may leave duplicates. A single statement
        then inserts one row per new ID, so the call is idempotent and safe to retry after an interruption. If a
        concurrent writer inserts one of the IDs, the statement violates the primary key and is retried without it.
        """
        tagged_history = history.withColumn("added_by", lit(added_by).cast("string"))
        staging_df = tagged_history.select(
            sha2("history_id", 256).alias("id_digest"),
            _account_digest(),
            *_VALUE_COLUMNS,
        )
        with self._staging_table(
            "id_digest", _KEY_COLUMNS, _VALUE_COLUMNS
        ) as staging_table:
            self._stage(staging_df, staging_table)
            return self._insert_new(staging_table)

    def rehash(self, rotation_id: str, changes: DataFrame) -> None:
        """Atomically replace each ``ban_hash`` found in ``changes`` with its ``new_hash``, and set ``rotation_id``.

        Tasks stage one row per account that has history, and a single statement updates all matching rows.
        """
        matched_changes = lookup(
            changes,
            self._all_rows().select("ban_hash").distinct(),
            ["ban_hash"],
            "left_semi",
        )
        staging_df = matched_changes.select(
            _account_digest(), sha2("new_hash", 256).alias("new_digest"), "new_hash"
        )
        with self._staging_table(
            "account_digest", _CHANGE_COLUMNS, {}
        ) as staging_table:
            self._stage(staging_df, staging_table)
            self._replace_hashes(staging_table, rotation_id)

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by ``contact_ts``."""
        return self._all_rows().select(*_VALUE_COLUMNS)

    def rotations(self) -> DataFrame:
        """Return the ``ban_hash`` and ``rotation_id`` of every row."""
        return self._all_rows().select("ban_hash", "rotation_id")

    def recent_contacts(
        self, now: datetime, days: int = DEFAULT_WINDOW_DAYS
    ) -> DataFrame:
        """Return the contacts in the lookback window ending at ``now``."""
        contacts = self.contacts_since(
            now.astimezone(timezone.utc) - timedelta(days), expected_days=days
        )
        return contacts.filter(col("contact_ts") <= now)

    def contacts_since(
        self,
        start: datetime,
        accounts: DataFrame | None = None,
        expected_days: int = DEFAULT_WINDOW_DAYS,
    ) -> DataFrame:
        """Read the contacts at or after ``start`` in parallel, with partition bounds spanning ``expected_days``.

        If ``accounts`` is given, prefilter on its ``ban_hash`` values; a few false positives may remain.
        Small sets of accounts are looked up through the index.
        """
        history = self._sliced(start, timedelta(expected_days))
        contacts = history.filter(
            (col("contact_ts") >= start) & (col("status") == CONTACTED)
        )
        if accounts is not None:
            contacts = prefilter_with_pushdown(
                contacts, accounts.select(_account_digest()), "account_digest"
            )
        return contacts.select(*_VALUE_COLUMNS)

    @contextmanager
    def _staging_table(
        self, key: str, sql_types: Mapping[str, str], spark_types: Mapping[str, str]
    ) -> Iterator[str]:
        """Create a staging table and drop it on exit. ``copy_id`` distinguishes rows with the same key."""
        staging_table = f"{self.table}_staging_{uuid.uuid4().hex[:12]}"
        with self._database() as database:
            database.create(
                staging_table,
                {**sql_types, "copy_id": "CHAR(36) NOT NULL"},
                spark_types,
                key=(key, "copy_id"),
            )
        try:
            yield staging_table
        finally:
            with self._database() as database:
                database.run(f"DROP TABLE {staging_table}")

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        # Use Java UUIDs because Spark's random functions produce the same values when a task is retried.
        with_copy_id = df.withColumn(
            "copy_id", java_method(lit("java.util.UUID"), lit("randomUUID"))
        )
        with_copy_id.write.format("jdbc").options(
            **self._options(staging_table), batchsize=10_000
        ).mode("append").save()

    def _insert_new(self, staging_table: str) -> int:
        with self._database() as database:
            columns = database.quoted(*_KEY_COLUMNS, *_VALUE_COLUMNS)
            key = database.quoted("id_digest")
            copy_id = database.quoted("copy_id")
            return database.run_among_writers(f"""
                INSERT INTO {self.table} ({columns})
                SELECT {columns} FROM {staging_table} staged
                WHERE {copy_id} = (SELECT MIN(twin.{copy_id}) FROM {staging_table} twin WHERE twin.{key} = staged.{key})
                AND NOT EXISTS (SELECT 1 FROM {self.table} known WHERE known.{key} = staged.{key})
            """)

    def _replace_hashes(self, staging_table: str, rotation_id: str) -> None:
        with self._database() as database:
            key = database.quoted("account_digest")
            match_clause = (
                f"FROM {staging_table} staged WHERE staged.{key} = {self.table}.{key}"
            )
            # Set the digest last, since some databases let later SET assignments see the results of earlier ones.
            database.run(f"""
                UPDATE {self.table}
                SET {database.quoted("rotation_id")} = {database.literal(rotation_id)},
                    {database.quoted("ban_hash")} = (SELECT MAX({database.quoted("new_hash")}) {match_clause}),
                    {key} = (SELECT MAX({database.quoted("new_digest")}) {match_clause})
                WHERE EXISTS (SELECT 1 {match_clause})
            """)

    def _all_rows(self) -> DataFrame:
        with self._database() as database:
            ts_column = database.quoted("contact_ts")
        bounds_query = f"(SELECT MIN({ts_column}) AS first_ts, MAX({ts_column}) AS last_ts FROM {self.table}) span"
        bounds = (
            self.spark.read.format("jdbc").options(**self._options(bounds_query)).load()
        )
        min_ts, max_ts = (
            seconds or 0
            for seconds in bounds.select(*map(unix_seconds, bounds.columns)).first()
        )
        return self._sliced(
            datetime.fromtimestamp(min_ts, timezone.utc),
            timedelta(seconds=max_ts - min_ts + 1),
        )

    def _sliced(self, start: datetime, duration: timedelta) -> DataFrame:
        """Read the whole table. The time range only sets the JDBC partition bounds and does not filter rows."""
        lower_bound = start.astimezone(timezone.utc).replace(tzinfo=None)
        partition_options = {
            "partitionColumn": "contact_ts",
            "lowerBound": str(lower_bound),
            "upperBound": str(lower_bound + duration),
        }
        with self._database():
            reader = self.spark.read.format("jdbc").options(
                **self._options(self.table), **partition_options, fetchsize=10_000
            )
            history = reader.load()
        # Prevent pushdown of string filters, since databases may ignore trailing spaces or refuse to compare long text.
        string_columns = (
            name for name, data_type in _STORED_COLUMNS.items() if data_type == "string"
        )
        return history.withColumns(
            {name: col(name).cast("binary").cast("string") for name in string_columns}
        )

    @contextmanager
    def _database(self) -> Iterator[_DriverConnection]:
        """Open a database connection, creating the history table if it does not exist."""
        with closing(
            _DriverConnection(self.spark, self._options(self.table))
        ) as database:
            if not database.has_table():
                try:
                    database.create(
                        self.table,
                        _KEY_COLUMNS,
                        _STORED_COLUMNS,
                        key=("id_digest",),
                        indexes=_INDEXES,
                    )
                except Py4JJavaError:
                    # A concurrent writer may have created the table first.
                    if not database.has_table():
                        raise
            yield database

    def _options(self, table: str) -> dict[str, str]:
        return {
            **self.properties,
            "url": self.url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }


class _DriverConnection:
    """A connection on the Spark driver for statements the JDBC writer doesn't support. It transfers no row data."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self._spark = spark
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            options["url"]
        )
        self._options = self._jdbc.JdbcOptionsInWrite(
            spark._jvm.PythonUtils.toScalaMap(dict(options))
        )
        self._connection = self._dialect.createConnectionFactory(self._options).apply(
            -1
        )

    def has_table(self) -> bool:
        return self._jdbc.JdbcUtils.tableExists(self._connection, self._options)

    def quoted(self, *columns: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def literal(self, text: str) -> str:
        return self._dialect.compileValue(text)

    def create(
        self,
        table: str,
        sql_types: Mapping[str, str],
        spark_types: Mapping[str, str],
        key: tuple[str, ...],
        indexes: Mapping[str, tuple[str, ...]] | None = None,
    ) -> None:
        """Create a table and its indexes, mapping ``spark_types`` to the dialect's timestamp and long text types."""
        column_types = {
            **sql_types,
            **{
                name: self._type_for(spark_type)
                for name, spark_type in spark_types.items()
            },
        }
        columns_ddl = ", ".join(
            f"{self.quoted(name)} {sql_type}" for name, sql_type in column_types.items()
        )
        self.run(
            f"CREATE TABLE {table} ({columns_ddl}, PRIMARY KEY ({self.quoted(*key)}))",
            *(
                f"CREATE INDEX {table.rpartition('.')[2]}_{name} ON {table} ({self.quoted(*index_columns)})"
                for name, index_columns in (indexes or {}).items()
            ),
        )

    def run(self, *statements: str) -> int:
        """Execute statements in a single transaction and return the number of affected rows."""
        self._connection.setAutoCommit(False)
        try:
            with closing(self._connection.createStatement()) as cursor:
                affected_rows = sum(map(cursor.executeUpdate, statements))
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)
        return affected_rows

    def run_among_writers(self, statement: str) -> int:
        """Execute a statement with :meth:`run`, retrying a limited number of times on concurrent write conflicts."""
        for _ in range(_MAX_CONFLICT_ATTEMPTS - 1):
            try:
                return self.run(statement)
            except Py4JJavaError as error:
                if not self._is_conflict(error):
                    raise
        return self.run(statement)

    def close(self) -> None:
        self._connection.close()

    def _is_conflict(self, error: Py4JJavaError) -> bool:
        cause = error.java_exception
        is_sql_exception = is_instance_of(
            self._spark.sparkContext._gateway, cause, "java.sql.SQLException"
        )
        return is_sql_exception and (cause.getSQLState() or "").startswith(
            _CONFLICT_SQLSTATE_CLASSES
        )

    def _type_for(self, spark_type: str) -> str:
        data_type = self._spark._jsparkSession.parseDataType(f'"{spark_type}"')
        return self._jdbc.JdbcUtils.getJdbcType(
            data_type, self._dialect
        ).databaseTypeDefinition()


def _account_digest() -> Column:
    return sha2("ban_hash", 256).alias("account_digest")


def resolve_jdbc_url(spark: SparkSession) -> str | None:
    """Return the session's configured JDBC URL, falling back to a new embedded Derby database in local mode.

    There is no fallback on a cluster, since an embedded database is only visible to the process that opened it.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url or not is_local_mode(spark):
        return url
    database_path = urlsplit(scratch_folder(spark, "database")).path
    # Derby would otherwise write its log to the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_path}.log"
    )
    return f"jdbc:derby:{database_path};create=true"
