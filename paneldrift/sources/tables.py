"""Typed readers for the panel's input tables.

Every table is read with a declared schema, so the plan never depends on schema inference and the
Parquet scan only materialises the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paneldrift.schema import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the panel's tables (bars, sectors, periods, regimes, requests)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bars")


def read_sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sectors")


def read_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "periods")


def read_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regimes")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "requests")
