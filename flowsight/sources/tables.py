"""Readers for the tables the jobs work on.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.
Relational sources are read through Spark's JDBC source, partitioned on a
numeric column so that a large table is scanned by many tasks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowsight.schema import FLOW_SCHEMA, conform, declared_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a folder; filters and projections push down."""
    return spark.read.parquet(table_path(folder, name))


PLACE = "__at"


def read_flows(spark: SparkSession, folder: str, name: str = "network_flows",
               locate: bool = False) -> DataFrame:
    """Scan the flow table with the default flow schema.

    With ``locate`` the scan adds ``__at``, each row's file (hashed) and row
    index, by which rows chosen on a few columns are found again.
    """
    raw = read_table(spark, folder, name)
    flows = conform(raw, FLOW_SCHEMA)
    if locate:
        flows = flows.withColumn(PLACE, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                                 F.col("_metadata.row_index").alias("row")))
    return flows


def read_flow_table(spark: SparkSession, path: str, target_columns: DataFrame) -> DataFrame:
    """Scan a stored flow table with the types its catalog declares.

    Names and order follow ``target_columns``; absent columns come back null.
    The scan itself is a plain Parquet read, so column pruning and predicate
    pushdown still apply to whatever is selected afterwards.
    """
    return conform(spark.read.parquet(path), declared_schema(target_columns))


def read_jdbc(spark: SparkSession, url: str, table: str, *, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 64,
              fetch_size: int = 10_000) -> DataFrame:
    """Scan a database table in parallel.

    With ``partition_column`` the scan is split into ``num_partitions`` range
    queries; credentials come from ``properties`` and are never written out.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            bounds = spark.read.format("jdbc").option("url", url).options(**(properties or {})) \
                .option("query", f"SELECT MIN({partition_column}) lo, MAX({partition_column}) hi FROM {table}") \
                .load().first()
            lower_bound, upper_bound = bounds["lo"], bounds["hi"]
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", lower_bound).option("upperBound", upper_bound) \
            .option("numPartitions", num_partitions)
    return reader.load()


def flow_table_profile(flows: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Per declared column: its Spark type in ``flows``, the row count and the non-null count.

    One aggregation pass computes every column's non-null count; the result is
    unpivoted into one row per column and joined with the (85-row) catalog.
    """
    cols = flows.columns
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)]
    wide = flows.agg(*aggs)
    stack = ", ".join(f"'{c}', '{t}', nn_{i}" for i, (c, t) in enumerate(flows.dtypes))
    long = wide.selectExpr("__rows AS rows", f"stack({len(cols)}, {stack}) AS (column_name, spark_type, non_null)")
    catalog = target_columns.select("column_name", F.col("ordinal").cast("int").alias("ordinal"))
    return catalog.join(F.broadcast(long), "column_name", "left").select(
        "column_name", "ordinal", "spark_type",
        F.col("rows").cast("bigint").alias("rows"), F.col("non_null").cast("bigint").alias("non_null"))


READ_FLOW_TABLE_SQL = """
WITH nn AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM network_flows)
  ON COLUMNS(*) INTO NAME column_name VALUE non_null
)
SELECT c.column_name, c.ordinal,
       CASE c.data_type WHEN 'integer' THEN 'int' WHEN 'bigint' THEN 'bigint'
            WHEN 'double precision' THEN 'double' WHEN 'text' THEN 'string'
            ELSE 'timestamp_ntz' END AS spark_type,
       (SELECT CAST(count(*) AS BIGINT) FROM network_flows) AS rows,
       CAST(nn.non_null AS BIGINT) AS non_null
FROM target_columns c JOIN nn USING (column_name)
"""
