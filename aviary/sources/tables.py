"""Access to the input tables, each stored as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``; Catalyst prunes columns and
    pushes filters into the Parquet scan."""
    return spark.read.parquet(table_path(base, name))
