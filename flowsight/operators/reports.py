"""Traffic reports that follow every load, correction or rejection without recounting the flow table.

Each load stores how often every reported value occurs in each file it accepts.
These counts become visible by the same commit record as the load's rows, so
table and reports change together or not at all.  A report adds up the counts of
the copies that are current: a few rows for each file instead of its flows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from flowsight.functions.labels import attack_flag, normalized_label
from flowsight.operators import ingest

COUNTS = "counts"


def value_counts(flows: DataFrame, *keys: str) -> DataFrame:
    """Flows and attacks for every class, hour, destination port and protocol, as text, within ``keys``."""
    values = {"class": normalized_label("label"), "hour": F.date_format(F.date_trunc("hour", "timestamp"), "yyyy-MM-dd HH:mm:ss"),
              "dst_port": F.col("dst_port").cast("string"), "protocol": F.col("protocol").cast("string")}
    pairs = F.array(*[F.struct(F.lit(name).alias("report"), value.alias("value")) for name, value in values.items()])
    return (flows.select(*keys, attack_flag("label").alias("attack"), F.explode(pairs).alias("v"))
            .groupBy(*keys, "v.report", "v.value")
            .agg(F.count(F.lit(1)).alias("n_flows"), F.sum("attack").cast("bigint").alias("n_attacks")))


def refresh_reports(spark: SparkSession, table_path: str, arrivals: DataFrame, lines: DataFrame,
                    target_columns: DataFrame) -> DataFrame:
    """Load all pending arrivals into the flow table and return its reports as they are then.

    A corrected copy replaces a file's rows; a rejected one changes nothing.  Only
    the rows of new arrivals are counted, and arrivals loaded before are left
    alone, so the job can be stopped and run again at any time.
    """
    ingest.load_pending(spark, table_path, arrivals, lines, target_columns,
                        extras={COUNTS: lambda rows: value_counts(rows, ingest.ARRIVAL_KEY)})
    return current_reports(spark, table_path)


def current_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored reports: report, value, n_flows, n_attacks and last_file_id.

    last_file_id is the last accepted arrival that holds a row with the value or
    replaced a copy that did.  Values that no current copy holds are left out.
    """
    place = F.struct("arrived_at", "file_id")
    copies = (ingest.load_log(spark, table_path).filter("status = 'loaded'")
              .withColumn("next", F.lead(place).over(Window.partitionBy("source_file").orderBy("arrived_at", "file_id")))
              .select(F.col("file_id").alias(ingest.ARRIVAL_KEY), F.coalesce("next", place).alias("touched"), F.col("next").isNull().alias("current")))
    total = lambda name: F.sum(F.when(F.col("current"), F.col(name)).otherwise(0)).alias(name)
    return (ingest.committed(spark, table_path, COUNTS).join(copies, ingest.ARRIVAL_KEY).groupBy("report", "value")
            .agg(total("n_flows"), total("n_attacks"), F.max("touched")["file_id"].alias("last_file_id"))
            .filter("n_flows > 0"))
