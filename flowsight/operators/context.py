"""What a flow's source and target did in the hour before it.

A sliding count of distinct values needs no list of them: a value counts from one
of its flows until its next one, but for an hour at most.  These stretches don't
overlap, so the number of distinct values at any time is the number of stretches
that have begun and not ended: a running sum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.operators.timeseries import bucket_start


def _stretches(rows: DataFrame, key: str, value: str) -> DataFrame:
    """When each value of ``value`` counts as recently seen with ``key``: after ``since``, up to ``until``.

    A stretch ends in its own clock hour or the next, so each hour is handled by
    itself, with the first flow of the hour after it.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    seen = rows.filter(F.col(value).isNotNull()).select(key, value, "hour", "timestamp").distinct()
    following = seen.groupBy(key, value, (F.col("hour") - hour).alias("hour")).agg(F.min("timestamp").alias("timestamp"))
    both = seen.withColumn("own", F.lit(True)).unionByName(following.withColumn("own", F.lit(False)))
    later = F.lead("timestamp").over(Window.partitionBy(key, value, "hour").orderBy("timestamp"))
    return (both.withColumn("later", later).filter("own")
            .select(key, "hour", F.col("timestamp").alias("since"), F.least("later", F.col("timestamp") + hour).alias("until")))


def recent_activity(rows: DataFrame, key: str, flows: str, distinct: dict[str, str]) -> DataFrame:
    """For each ``key`` and time with flows: what the key did in the hour before, that time itself left out.

    ``flows`` names the count of earlier flows; ``distinct`` maps the name of each
    further count to the column whose distinct values it counts.  ``rows`` has the
    key, timestamp and those columns.  The work is split by key and clock hour.
    """
    hour, counts = F.expr("INTERVAL 1 HOUR"), [flows, *distinct]
    rows = rows.filter(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).withColumn("hour", bucket_start("timestamp"))
    each = rows.groupBy(key, "hour", F.col("timestamp").alias("since")).agg(F.count(F.lit(1)).alias(flows))
    parts = [each.withColumn("until", F.col("since") + hour)]
    parts += [_stretches(rows, key, value).withColumn(name, F.lit(1).cast("long")) for name, value in distinct.items()]
    stretches = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def change(in_hour, at, sign: int):
        return F.struct(in_hour.alias("hour"), at.alias("timestamp"), *[(sign * F.coalesce(c, F.lit(0))).alias(c) for c in counts])

    # A stretch that reaches into the next hour begins anew there, just before the hour's first moment.
    own, after = F.col("hour"), F.col("hour") + hour
    begin, end = F.col("since"), F.col("until")
    changes = F.when(end < after, F.array(change(own, begin, 1), change(own, end, -1))).otherwise(
        F.array(change(own, begin, 1), change(after, after - F.expr("INTERVAL 0.000001 SECOND"), 1), change(after, end, -1)))
    before = Window.partitionBy(key, "hour").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    return (stretches.select(key, F.inline(changes)).groupBy(key, "hour", "timestamp").agg(*[F.sum(c).alias(c) for c in counts])
            .select(key, "timestamp", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in counts], "hour")
            .filter(F.col("timestamp") >= F.col("hour")).drop("hour"))


def flow_context(flows: DataFrame) -> DataFrame:
    """Add to every flow what its source and its target did in the hour before it.

    src_flows, src_targets and src_ports count the source's earlier flows and their
    distinct target addresses and ports; dst_flows and dst_sources count the target's
    earlier flows and their distinct sources.  Flows of the same moment don't count.
    Counts are null where the flow lacks the time or the address.  Repeated rows stay
    and count each time.  The wide rows are shuffled once, to meet the finished counts.
    """
    rows = flows.select("timestamp", "src_ip", "dst_ip", "dst_port")
    source = recent_activity(rows, "src_ip", "src_flows", {"src_targets": "dst_ip", "src_ports": "dst_port"})
    target = recent_activity(rows, "dst_ip", "dst_flows", {"dst_sources": "src_ip"})
    keys = ["timestamp", "src_ip", "dst_ip"]
    found = (rows.select(*keys).distinct().join(source, ["src_ip", "timestamp"], "left").join(target, ["dst_ip", "timestamp"], "left")
             .withColumnsRenamed({k: f"__{k}" for k in keys}))
    same = reduce(lambda a, b: a & b, [flows[k].eqNullSafe(found[f"__{k}"]) for k in keys])
    return flows.join(found, same, "left").drop(*[f"__{k}" for k in keys])


# Reference SQL over views named network_flows and branch_flows.

FLOW_CONTEXT_SQL = """
WITH flows AS (
  SELECT flow_id, "timestamp", src_ip, dst_ip, dst_port FROM network_flows
  UNION ALL SELECT flow_id, "timestamp", src_ip, dst_ip, dst_port FROM branch_flows
), source AS (
  SELECT a.src_ip, a."timestamp", count(b."timestamp") AS src_flows, count(DISTINCT b.dst_ip) AS src_targets,
         count(DISTINCT b.dst_port) AS src_ports
  FROM (SELECT DISTINCT src_ip, "timestamp" FROM flows) a LEFT JOIN flows b
    ON a.src_ip = b.src_ip AND b."timestamp" < a."timestamp" AND b."timestamp" >= a."timestamp" - INTERVAL 1 HOUR
  WHERE a.src_ip IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY ALL
), target AS (
  SELECT a.dst_ip, a."timestamp", count(b."timestamp") AS dst_flows, count(DISTINCT b.src_ip) AS dst_sources
  FROM (SELECT DISTINCT dst_ip, "timestamp" FROM flows) a LEFT JOIN flows b
    ON a.dst_ip = b.dst_ip AND b."timestamp" < a."timestamp" AND b."timestamp" >= a."timestamp" - INTERVAL 1 HOUR
  WHERE a.dst_ip IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY ALL
)
SELECT flow_id, "timestamp", src_ip, dst_ip, dst_port, src_flows, src_targets, src_ports, dst_flows, dst_sources
FROM flows LEFT JOIN source USING (src_ip, "timestamp") LEFT JOIN target USING (dst_ip, "timestamp")
"""
