"""Publish one clean flow table from all sensors, for training and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowsight.functions.labels import ATTACK, normalized_label
from flowsight.operators.cleaning import dedup_flows
from flowsight.sources.versions import read_current, replace_tables

PUBLISHED, QUARANTINE = "published", "quarantine"


def publish_flows(root: str, sensors: list[DataFrame], positive: str = ATTACK) -> None:
    """Replace the tables ``published`` and ``quarantine`` under ``root`` by the flows of all ``sensors``.

    Rows equal in every column count once, also across sensors.  Those with a
    timestamp are published with their label as one of two classes, stored by
    ``flow_date``.  Those without one go to quarantine unchanged.  Both tables
    switch at the same moment.

    Rows with and without a timestamp can't be equal, so each table removes its
    own repeats and is written in one pass.  Days are split or joined into files
    of similar size, so a day of heavy traffic doesn't land in one task.
    """
    flows = reduce(DataFrame.unionByName, sensors)
    dated = (dedup_flows(flows.filter("timestamp is not null"))
             .withColumns({"label": normalized_label("label", positive=positive), "flow_date": F.to_date("timestamp")}))
    undated = dedup_flows(flows.filter("timestamp is null"))
    replace_tables(root, {PUBLISHED: dated.hint("rebalance", "flow_date"), QUARANTINE: undated}, {PUBLISHED: ["flow_date"]})


def published_days(spark: SparkSession, root: str, positive: str = ATTACK) -> DataFrame:
    """Flows, attacks and capture files of each day in the published table."""
    return (read_current(spark, root, PUBLISHED).groupBy("flow_date")
            .agg(F.count(F.lit(1)).alias("n_flows"), F.count_if(F.col("label") == positive).alias("n_attacks"),
                 F.count_distinct("source_file").alias("n_files")))


# Reference SQL over views named network_flows and branch_flows.

PUBLISH_DAILY_FLOWS_SQL = """
WITH d AS (SELECT * FROM network_flows UNION SELECT * FROM branch_flows)
SELECT CAST("timestamp" AS DATE) AS flow_date, count(*) AS n_flows,
       count_if(coalesce(upper(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
                         NOT IN ('BENIGN', 'NORMAL', 'BENIGNO'), true)) AS n_attacks,
       count(DISTINCT source_file) AS n_files
FROM d WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""
