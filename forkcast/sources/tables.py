"""Scans and sinks for the stored tables.

Every table is Parquet. Scans select only the columns a job needs, so the
Parquet reader prunes the rest; filters written after a scan are pushed into
it by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forkcast.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``, optionally a few columns only."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "gzip") -> str:
    """Write a new table; refuses to replace an existing one."""
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_parquet(df: DataFrame, path: str) -> str:
    """Append rows to a table, creating it when absent."""
    df.write.mode("append").parquet(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan JSON-lines records with a declared schema (no inference pass)."""
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per row."""
    df.write.mode("errorifexists").json(path)
    return path
