"""Approximate statistics in one bounded-memory pass.

* distinct sources per destination: DataSketches HLL sketches
  (``hll_sketch_agg``) merged per key.  A sketch counts exactly while a key
  has few distinct values (its list and set modes) and switches to HLL
  registers beyond that, with a relative standard error of about
  1.04 / sqrt(2^lg_k) (0.07% at lg_k = 21), so the relative error stays small
  for small and large hosts alike, and a sketch never exceeds 2^lg_k bytes;
* duration quantiles per class: Greenwald-Khanna summaries
  (``percentile_approx``), rank error at most n / accuracy;
* most frequent destination ports: the port domain has at most 65,536
  values, so a partial count per task holds at most that many counters,
  whatever the number of flows; merged counts are exact, which is within
  any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.functions.labels import ATTACK, NEGATIVE, normalized_label


def distinct_sources(flows: DataFrame, lg_k: int = 21) -> DataFrame:
    """Per destination: exact flow count and an estimate of distinct non-null sources."""
    return flows.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("src_ip", lg_k)).cast("bigint").alias("n_sources_est"))


def duration_quantiles(flows: DataFrame, label: str = "label", accuracy: int = 10_000,
                       negative: str = NEGATIVE, positive: str = ATTACK) -> DataFrame:
    """Per normalised class: n and estimated 50th, 90th and 99th percentile durations."""
    q = F.percentile_approx("flow_duration", [0.5, 0.9, 0.99], accuracy)
    return (flows.where(F.col("flow_duration").isNotNull())
            .groupBy(normalized_label(label, negative, positive).alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("label", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def top_ports(flows: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most frequent destination ports with their counts, ties by port."""
    counts = flows.where(F.col("dst_port").isNotNull()).groupBy("dst_port") \
        .agg(F.count(F.lit(1)).alias("n_est"))
    top = counts.orderBy(F.desc("n_est"), "dst_port").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_est"), "dst_port")).alias("rank"),
                      "dst_port", "n_est")
