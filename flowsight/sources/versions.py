"""Tables that are replaced together: readers see all old or all new contents.

A folder holds, for each table, one subfolder for each version, and ``versions``:
one small record for each finished replacement.  The newest record names the
contents to read.  A record appears whole or not at all, so a job that stops at
any point leaves the earlier contents in place for every table.  Earlier
versions stay stored; readers that began before a switch finish on them.  One
job at a time may replace tables of a folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from flowsight.sources.sinks import append_table

_RECORD = "number long, version string, schemas map<string,string>"


def replace_tables(root: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> None:
    """Replace the contents of all ``tables`` (by name) under ``root`` in one switch.

    ``partition_by`` names the columns by which a table is stored.  Tables that an
    earlier replacement wrote and this one leaves out can't be read any more.
    """
    spark = next(iter(tables.values())).sparkSession
    version = uuid.uuid4().hex
    for name, frame in tables.items():
        frame.write.partitionBy(*(partition_by or {}).get(name, [])).parquet(f"{root}/{name}/{version}")
    current = newest_version(spark, root)
    record = (current["number"] + 1 if current else 1, version, {name: frame.schema.json() for name, frame in tables.items()})
    append_table(spark.createDataFrame([record], _RECORD).coalesce(1), f"{root}/versions")


def newest_version(spark: SparkSession, root: str):
    """The record of the last finished replacement, or None."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/versions")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema(_RECORD).parquet(f"{root}/versions").orderBy(F.desc("number")).first()


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current contents of a table; ValueError if it has none."""
    record = newest_version(spark, root)
    if record is None or name not in record["schemas"]:
        raise ValueError(f"no finished version of {name}")
    schema = T.StructType.fromJson(json.loads(record["schemas"][name]))
    return spark.read.schema(schema).parquet(f"{root}/{name}/{record['version']}").select(*schema.fieldNames())
