"""Access to the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billherald.sources.schemas import TABLES, to_ddl

# Tables to bucket and their join keys. Without bucketing, the daily audience query shuffles them in full.
BUCKET_COLUMNS = {"subscriptions": "line_id", "accounts": "acct_id"}


@dataclass(frozen=True)
class Warehouse:
    """Input tables stored at ``<location>/<table>.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(
            f"{self.location}/{name}.parquet"
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, oldest file first. Fails if the table does not exist."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source accepts a single file only when its path is a glob pattern.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}")

    def bucketed_by(self, name: str) -> list[str]:
        """Return a table's bucket columns. Only catalog tables have bucketing metadata."""
        return []


class CatalogWarehouse(Warehouse):
    """Input tables in the ``location`` namespace of any Spark catalog, including JDBC catalogs."""

    def table(self, name: str) -> DataFrame:
        return self._declared(self.spark.read.table(f"{self.location}.{name}"), name)

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        return self._declared(
            self.spark.readStream.options(**options).table(f"{self.location}.{name}"),
            name,
        )

    def bucketed_by(self, name: str) -> list[str]:
        columns = self.spark.catalog.listColumns(f"{self.location}.{name}")
        return [column.name.lower() for column in columns if column.isBucket]

    @staticmethod
    def _declared(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in TABLES[name].items()
            )
        )


def bucket_tables(
    warehouse: Warehouse, namespace: str, folder: str, n_buckets: int
) -> CatalogWarehouse:
    """Register the warehouse's tables in a new namespace, with bucketed, sorted copies of those in ``BUCKET_COLUMNS``.

    Copies are written to ``folder``; other tables are registered in place. The cost is amortized over multiple runs.
    """
    spark = warehouse.spark
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {{folder}}", folder=folder)
    for name in TABLES:
        df = warehouse.table(name)
        target = f"{namespace}.{name}"
        if join_key := BUCKET_COLUMNS.get(name):
            df.repartition(n_buckets, join_key).write.bucketBy(
                n_buckets, join_key
            ).sortBy(join_key).saveAsTable(target)
        else:
            spark.catalog.createTable(
                target, f"{warehouse.location}/{name}.parquet", "parquet", df.schema
            )
    return CatalogWarehouse(spark, namespace)


def query_warehouse(
    warehouse: Warehouse, query: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a SQL query that references tables as ``{table}`` and parameters as ``:name``.

    Parameters are bound as values and never interpolated into the query text.
    """
    tables = {
        name: warehouse.table(name)
        for _, name, _, _ in Formatter().parse(query)
        if name
    }
    return warehouse.spark.sql(query, args=dict(parameters), **tables)
