"""Create catalog tables and register published directories for SQL access."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from feedmart import storage
from feedmart.frames import create_empty_df
from feedmart.operators.days import Day, is_in_days
from feedmart.session import temporary_settings
from feedmart.sinks.tables import (
    NO_MARKER_FILES,
    Transform,
    ParquetTable,
    day_partition,
)
from feedmart.workspace import DENSE_CODEC

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def truncate(spark: SparkSession, table: str) -> DataFrame:
    """Truncate a table by overwriting it, since Spark's ``TRUNCATE`` rejects external tables."""
    empty_df = create_empty_df(spark, spark.table(table).schema)
    with temporary_settings(spark, {_OVERWRITE_MODE: "static"}):
        return spark.sql(f"INSERT OVERWRITE {table} TABLE {{rows}}", rows=empty_df)


class Database:
    """A mart's database in the session catalog, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        self.location = storage.qualified(spark, location)
        self._partition_columns: dict[str, Sequence[str]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {sql_literal(self.location)}"
        )
        registered_location = unquote(
            spark.catalog.getDatabase(identifier(name)).locationUri
        )
        if registered_location != self.location:
            raise ValueError(
                f"database {name} belongs to the mart at {registered_location}"
            )

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of ``table``."""
        return f"{identifier(self.name)}.{identifier(table)}"

    def read(self, table: str) -> DataFrame:
        """Read ``table`` through the catalog."""
        return self.spark.table(self.qualified(table))

    def define(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        widths: Mapping[str, int] | None = None,
        not_null_cols: Collection[str] = (),
        path: str | None = None,
        buckets: tuple[str, int] | None = None,
    ) -> bool:
        """Create ``table`` and recover its partitions; return False if it already exists.

        String columns listed in ``widths`` become ``varchar``, with lengths enforced on insert.
        Spark does not enforce ``not_null_cols`` on Parquet, so loads must validate them.
        """
        self._partition_columns[table] = partition_by
        if self.spark.catalog.tableExists(self.qualified(table)):
            self.spark.catalog.refreshTable(self.qualified(table))
            return False
        table_path = (
            storage.qualified(self.spark, path) if path else f"{self.location}/{table}"
        )
        columns_ddl = ", ".join(
            _column_ddl(field, widths or {}, not_null_cols) for field in schema
        )
        options = {**NO_MARKER_FILES, "compression": DENSE_CODEC}
        options_ddl = ", ".join(
            f"{sql_literal(k)} = {sql_literal(v)}" for k, v in options.items()
        )
        partitions_ddl = ", ".join(map(identifier, partition_by))
        layout_ddl = f"PARTITIONED BY ({partitions_ddl})" if partitions_ddl else ""
        if buckets:
            layout_ddl += (
                f" CLUSTERED BY ({identifier(buckets[0])}) INTO {buckets[1]} BUCKETS"
            )
        storage.make_folder(self.spark, table_path)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) "
            f"USING parquet OPTIONS ({options_ddl}) LOCATION {sql_literal(table_path)} {layout_ddl}"
        )
        if partitions_ddl and storage.list_subfolders(self.spark, table_path):
            self._repair(table)
        return True

    def register(
        self, table: str, source: ParquetTable, days: Collection[Day] | None = None
    ) -> None:
        """Register a published directory as ``table``. Call again to sync changed partitions.

        If only certain ``days`` can be new, pass them to avoid a full partition listing.
        """
        is_new = self.define(
            table, source.schema, source.partition_by, path=source.path
        )
        if is_new or not source.partition_by:
            return
        if days is None:
            self._repair(table)
        elif days:
            specs = (
                _partition_clause(source.partition_by, day_partition(day))
                for day in days
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD IF NOT EXISTS{''.join(specs)}"
            )

    def truncate(self, table: str) -> None:
        """Delete all rows from ``table``, keeping its definition."""
        truncate(self.spark, self.qualified(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append ``rows`` to ``table``, matching columns by name."""
        self._by_name(table, rows).write.insertInto(self.qualified(table))

    def overwrite(
        self, table: str, rows: DataFrame, **partition_values: int | date | None
    ) -> None:
        """Overwrite all of ``table``, or only the partitions matching ``partition_values``."""
        target = self.qualified(table)
        if partition_values:
            target += _partition_clause(
                self._partition_columns[table], partition_values
            )
        insert_df = self._by_name(table, rows, skip=partition_values)
        with temporary_settings(self.spark, {_OVERWRITE_MODE: "static"}):
            self.spark.sql(f"INSERT OVERWRITE {target} TABLE {{rows}}", rows=insert_df)

    def replace_partitions(self, table: str, rows: DataFrame) -> None:
        """Overwrite only the partitions of ``table`` present in ``rows`` (dynamic overwrite)."""
        with temporary_settings(self.spark, {_OVERWRITE_MODE: "dynamic"}):
            self._by_name(table, rows).write.insertInto(
                self.qualified(table), overwrite=True
            )

    def _repair(self, table: str) -> None:
        self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(table)} SYNC PARTITIONS")

    def _by_name(
        self, table: str, rows: DataFrame, skip: Collection[str] = ()
    ) -> DataFrame:
        return rows.select(
            *(name for name in self.read(table).columns if name not in skip)
        )


class CatalogTable(ParquetTable):
    """A :class:`Database` table with the same crash-safe rewrites as :class:`ParquetTable`."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(
            database.spark, f"{database.location}/{name}", schema, partition_by
        )
        self.database, self.name = database, name

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        return self.database.read(self.name)

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the ``bus_dt`` partitions for ``days``."""
        return self.read().filter(is_in_days(col("bus_dt"), days))

    def rewrite_days(self, days: Collection[Day], transform: Transform) -> None:
        """Rewrite only the partitions for ``days``. See :meth:`rewrite`."""
        self.recover()
        if days:
            self._publish_staged(transform(self.read_days(days)), days, self._arrange)

    def _replace(
        self, rows: DataFrame, days: Collection[Day] | None, arrange: Transform
    ) -> None:
        existing_df = self.read() if days is None else self.read_days(days)
        before_df, after_df = (
            df.select(*self.partition_by) for df in (existing_df, rows)
        )
        stale_partitions = before_df.distinct().subtract(after_df.distinct()).collect()
        self.database.replace_partitions(self.name, arrange(rows))
        empty_df = create_empty_df(self.spark, self.schema)
        for partition in stale_partitions:
            self.database.overwrite(self.name, empty_df, **partition.asDict())

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by)


def _partition_clause(columns: Sequence[str], values: Mapping[str, object]) -> str:
    def format_column(name: str) -> str:
        if name not in values:
            return identifier(name)
        value = "null" if values[name] is None else sql_literal(str(values[name]))
        return f"{identifier(name)} = {value}"

    return f" PARTITION ({', '.join(map(format_column, columns))})"


def _column_ddl(
    field: StructField, widths: Mapping[str, int], not_null_cols: Collection[str]
) -> str:
    is_varchar = isinstance(field.dataType, StringType) and field.name in widths
    dtype = (
        f"varchar({widths[field.name]})"
        if is_varchar
        else field.dataType.simpleString()
    )
    return f"{identifier(field.name)} {dtype}" + (
        " NOT NULL" if field.name in not_null_cols else ""
    )
