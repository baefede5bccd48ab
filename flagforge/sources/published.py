"""One fixed place for the newest output of a job that writes every run to a folder of its own: a catalog
table whose location moves from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DESCRIPTION = "Newest output of a flagforge job"


def publish(spark: SparkSession, table: str, path: str, source: str, schema: T.StructType, **options: str) -> DataFrame:
    """Let ``table`` show the finished output in ``path`` instead of an earlier run's, and return it.

    Readers of the table see the old rows or the new ones, never both. The files of earlier runs stay where
    they are. A table of that name that wasn't made here is left alone and raises an error."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source=source, schema=schema, description=DESCRIPTION, **options)
        return spark.table(table)
    if spark.catalog.getTable(table).description != DESCRIPTION:
        raise ValueError(f"the table {table} exists and holds something else; name another one")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
