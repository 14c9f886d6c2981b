"""Catalog tables over written folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_csv_table(spark: SparkSession, database: str, table: str, path: str,
                       database_location: str | None = None) -> None:
    """Register a headed CSV folder as ``database.table``; registering again replaces the entry.
    The table is external: dropping or replacing the entry never copies or deletes the data."""
    loc = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(database)}{loc}")
    spark.sql(f"DROP TABLE IF EXISTS {_q(database)}.{_q(table)}")
    spark.sql(
        f"CREATE TABLE {_q(database)}.{_q(table)} USING csv "
        f"OPTIONS (header 'true', escape '\"', multiLine 'true') LOCATION '{path}'")


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a catalog table by name."""
    return spark.table(f"{_q(database)}.{_q(table)}")
