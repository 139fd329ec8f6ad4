"""Attack incidents: runs of one source's attack flows without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.functions.labels import attack_flag
from flowsight.functions.sqltext import IS_ATTACK
from flowsight.operators.timeseries import bucket_start


def attack_incidents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Group the attack flows of two sensors by source into runs with pauses of at most one hour.

    Flows of one source within the same clock hour always belong together, so the
    runs are found on one row per source and hour; a source with a large part of
    all flows stays spread over its hours.  Rows without a source or time are
    ignored.
    """
    columns = ["src_ip", "timestamp", "dst_ip", "dst_port"]
    attacks = (first.select(*columns, "label", F.lit(1).alias("sensor"))
               .unionByName(second.select(*columns, "label", F.lit(2).alias("sensor")))
               .where(F.col("src_ip").isNotNull() & F.col("timestamp").isNotNull() & (attack_flag("label") == 1))
               .select(*columns, "sensor", bucket_start("timestamp").alias("hour")))
    by_source = Window.partitionBy("src_ip").orderBy("hour")
    hours = attacks.groupBy("src_ip", "hour").agg(F.min("timestamp").alias("low"), F.max("timestamp").alias("high"))
    starts = F.when(F.lag("high").over(by_source) + F.expr("INTERVAL 1 HOUR") >= F.col("low"), None).otherwise(F.col("low"))
    runs = (hours.withColumn("start", starts)
            .select("src_ip", "hour", F.last("start", ignorenulls=True).over(by_source).alias("started_at")))
    return (attacks.join(runs, ["src_ip", "hour"]).groupBy("src_ip", "started_at").agg(
        F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("n_flows"),
        F.count_distinct("dst_ip").alias("n_targets"), F.count_distinct("dst_port").alias("n_ports"),
        (F.min("sensor") < F.max("sensor")).alias("both_sensors")))


# Reference SQL over views named network_flows and branch_flows.

ATTACK_INCIDENTS_SQL = f"""
WITH flows AS (
  SELECT src_ip, "timestamp" AS t, dst_ip, dst_port, label, 1 AS sensor FROM network_flows
  UNION ALL SELECT src_ip, "timestamp", dst_ip, dst_port, label, 2 FROM branch_flows
), attacks AS (
  SELECT * FROM flows WHERE src_ip IS NOT NULL AND t IS NOT NULL AND {IS_ATTACK} = 1
), marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY src_ip ORDER BY t) <= INTERVAL 1 HOUR THEN 0 ELSE 1 END AS fresh
  FROM attacks
), runs AS (
  SELECT *, sum(fresh) OVER (PARTITION BY src_ip ORDER BY t) AS run FROM marked
)
SELECT src_ip, CAST(min(t) AS TIMESTAMP) AS started_at, CAST(max(t) AS TIMESTAMP) AS ended_at, count(*) AS n_flows,
       count(DISTINCT dst_ip) AS n_targets, count(DISTINCT dst_port) AS n_ports,
       count(DISTINCT sensor) = 2 AS both_sensors
FROM runs GROUP BY src_ip, run
"""
