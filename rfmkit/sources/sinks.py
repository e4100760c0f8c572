"""Stored outputs: tables, views and snapshots.

Tables are external Parquet tables under the session's warehouse folder, so a
new session (or a new catalog) can replace them in place. Replacing a table
goes through Spark's overwrite; nothing here deletes files directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds a stored table's files."""
    return f"{warehouse_dir(spark)}/{name}"


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table ``name``, replacing any earlier contents, and read it back."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet").option("path", table_location(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Forget a table if the catalog has it (its files are replaced by the next write)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_view(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def publish_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Create or replace a named view from SQL text and return its rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Copy ``df`` to a new location and return the copy as read back.

    Fails, leaving existing data untouched, when ``path`` already exists.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new version folder of table ``name`` and point the table at it.

    Readers of the table see the old version until the new one is completely
    written; the switch is one catalog update. Because the new version never
    overwrites the folder it may read from, ``df`` may be computed from the
    table itself, as merges and refreshes are.
    """
    import uuid

    spark = df.sparkSession
    path = f"{table_location(spark, name)}__versions/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def table_or_none(spark: SparkSession, name: str) -> DataFrame | None:
    """The table ``name`` if the catalog has it."""
    return spark.table(name) if spark.catalog.tableExists(name) else None
