"""Sinks: tables, CSV exports and database writes.

Writes go through Spark's writers, one output file per task.  Database
writes use the JDBC sink in batches; a failed task retries its whole
partition, so the database table should tolerate a retried batch (load into a
staging table and swap, or use the overwrite mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str) -> str:
    """Replace a Parquet table's contents with ``df``."""
    df.write.mode("overwrite").parquet(path)
    return path


def append_table(df: DataFrame, path: str) -> str:
    """Append ``df`` to a Parquet table, keeping every existing row."""
    df.write.mode("append").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Export ``df`` as CSV files with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, *, mode: str = "append",
               properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Write ``df`` to a database table in batches of ``batch_size`` rows."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
