"""Gap-free attack time series.

Flows are reduced to counts per (keys, bucket) by one aggregation.  The gap
filling spine is generated from each key's first and last bucket with
``sequence`` + ``explode``; its size is the number of buckets in the span
(bounded by the time range, not by the data volume), and the join of spine
and counts is a join of two small, equally keyed tables.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.functions.labels import attack_flag, attack_type
from flowsight.functions.sqltext import CANON_LABEL, IS_ATTACK


_CALENDAR = re.compile(r"(?:1 )?(week|month|quarter|year)s?", re.IGNORECASE)


def bucket_start(ts: str, every: str = "1 hour"):
    """Start of a timestamp's bucket, without zone.

    Weeks start on Monday, months, quarters and years on their first day; every
    other length is aligned to midnight.
    """
    unit = _CALENDAR.fullmatch(every.strip())
    if unit:
        return F.trunc(F.col(ts).cast("date"), unit[1].lower()).cast("timestamp_ntz")
    return F.window(F.col(ts), every).start


def bucket_length(every: str) -> str:
    """SQL text of the interval from one bucket to the next."""
    every = every.strip()
    length = every if every[0].isdigit() else f"1 {every}"
    return "INTERVAL 3 MONTH" if "quarter" in every.lower() else f"INTERVAL {length}"


def _gap_free(counts: DataFrame, keys: list[str], every: str, value: str) -> DataFrame:
    """Fill the buckets between two counted ones with 0.

    Each count also writes the empty buckets that follow it, so the table behind
    ``counts`` is read once.  The window runs over one row for each bucket.
    """
    step = F.expr(bucket_length(every))
    following = F.lead("bucket").over(Window.partitionBy(*keys).orderBy("bucket"))
    last = F.coalesce(following - step, F.col("bucket"))
    return (counts.withColumn("__to", last)
            .select(*keys, F.col("bucket").alias("__from"), value, F.explode(F.sequence("bucket", "__to", step)).alias("bucket"))
            .select(*keys, "bucket", F.when(F.col("bucket") == F.col("__from"), F.col(value)).otherwise(0)
                    .cast("bigint").alias(value)))


def attacks_over_time(flows: DataFrame, ts: str = "timestamp", label: str = "label",
                      every: str = "1 hour") -> DataFrame:
    """Attack rows per bucket from the first to the last timestamp, gaps as 0.

    Benign rows count towards the span; rows without a timestamp are ignored.
    """
    counts = (flows.where(F.col(ts).isNotNull())
              .groupBy(bucket_start(ts, every).alias("bucket"))
              .agg(F.sum(attack_flag(label)).alias("attacks")))
    return _gap_free(counts, [], every, "attacks")


def attacks_by_type(flows: DataFrame, ts: str = "timestamp", label: str = "label",
                    every: str = "1 hour") -> DataFrame:
    """One gap-free attack series per attack type (canonical label text)."""
    counts = (flows.where(F.col(ts).isNotNull())
              .select(attack_type(label).alias("attack_type"), bucket_start(ts, every).alias("bucket"))
              .where(F.col("attack_type").isNotNull())
              .groupBy("attack_type", "bucket").agg(F.count(F.lit(1)).alias("attacks")))
    return _gap_free(counts, ["attack_type"], every, "attacks")


def attacks_by_host(flows: DataFrame, host: str = "dst_ip", ts: str = "timestamp", label: str = "label",
                    every: str = "1 hour") -> DataFrame:
    """One gap-free attack series per host; its benign rows count towards the span."""
    counts = (flows.where(F.col(ts).isNotNull() & F.col(host).isNotNull())
              .groupBy(host, bucket_start(ts, every).alias("bucket")).agg(F.sum(attack_flag(label)).alias("attacks")))
    return _gap_free(counts, [host], every, "attacks")


def forecastable_series(series: DataFrame, keys=("attack_type",), min_buckets: int = 48) -> DataFrame:
    """Keys whose gap-free series has at least ``min_buckets`` buckets."""
    return (series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_buckets"),
        F.min("bucket").alias("first_bucket"),
        F.max("bucket").alias("last_bucket"),
        F.sum("attacks").cast("bigint").alias("total"))
        .where(F.col("n_buckets") >= min_buckets))


# Reference SQL over a view named network_flows.

ATTACKS_OVER_TIME_SQL = f"""
WITH hourly AS (
  SELECT date_trunc('hour', "timestamp") AS bucket, sum({IS_ATTACK}) AS attacks
  FROM network_flows WHERE "timestamp" IS NOT NULL GROUP BY 1
), spine AS (
  SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket FROM hourly
)
SELECT CAST(spine.bucket AS TIMESTAMP) AS bucket, CAST(coalesce(attacks, 0) AS BIGINT) AS attacks
FROM spine LEFT JOIN hourly USING (bucket)
"""

_TYPED = f"""
  SELECT {CANON_LABEL} AS attack_type, date_trunc('hour', "timestamp") AS bucket
  FROM network_flows
  WHERE "timestamp" IS NOT NULL AND label IS NOT NULL
    AND {CANON_LABEL} NOT IN ('BENIGN', 'NORMAL', 'BENIGNO', '')
"""

ATTACKS_BY_TYPE_HOURLY_SQL = f"""
WITH typed AS ({_TYPED}), hourly AS (
  SELECT attack_type, bucket, count(*) AS attacks FROM typed GROUP BY 1, 2
), spine AS (
  SELECT attack_type, unnest(generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)) AS bucket
  FROM hourly GROUP BY attack_type
)
SELECT attack_type, CAST(bucket AS TIMESTAMP) AS bucket, CAST(coalesce(attacks, 0) AS BIGINT) AS attacks
FROM spine LEFT JOIN hourly USING (attack_type, bucket)
"""

FORECASTABLE_SERIES_SQL = f"""
WITH typed AS ({_TYPED})
SELECT attack_type,
       CAST(date_diff('hour', min(bucket), max(bucket)) + 1 AS BIGINT) AS n_buckets,
       min(bucket) AS first_bucket, max(bucket) AS last_bucket, CAST(count(*) AS BIGINT) AS total
FROM typed GROUP BY attack_type
HAVING date_diff('hour', min(bucket), max(bucket)) + 1 >= 48
"""
