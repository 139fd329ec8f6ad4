"""A seeded generator of labelled flow tables, distributed over ``spark.range``.

For an inclusive date range, day ``d`` gets between ``n`` and ``1.2 n``
rows (a hash of the seed and the day).  Rows are generated from one
``spark.range`` over (day, slot) pairs, filtered to each day's count, so
every task generates its own slice and nothing is looped over on the driver.
Every value is a hash of (seed, day, slot, column), so the table is the same
whatever the partitioning.  About 10% of rows are attacks, and every row of a
spike day is.  Independent measures are uniform in the given ranges; the
ten derived measures are recomputed from their inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from flowsight.operators.cleaning import derive_flow_metrics
from flowsight.schema import FLOW_COLUMNS, FLOW_SCHEMA

_MASK63 = 0x7FFFFFFFFFFFFFFF

# Attack class names, as sensors label them.
ATTACK_NAMES = ("Brute Force", "DDoS", "DoS GoldenEye", "DoS Hulk", "DoS Slowhttptest",
                "DoS slowloris", "Heartbleed", "Infiltration", "PortScan", "Web Attack Brute Force",
                "Web Attack Sql Injection", "Web Attack XSS")


def measure_ranges(flows: DataFrame) -> dict[str, tuple]:
    """Smallest and largest finite value of every numeric column of a flow table but the protocol, in one pass.

    Columns without a finite value are left out.
    """
    names = [f.name for f in FLOW_SCHEMA.fields if isinstance(f.dataType, T.NumericType) and f.name != "protocol"]
    finite = {n: F.when(F.abs(F.col(n).cast("double")) < float("inf"), F.col(n)) for n in names}
    found = flows.agg(*[F.struct(F.min(v), F.max(v)).alias(n) for n, v in finite.items()]).first()
    return {n: tuple(found[n]) for n in names if found[n][0] is not None}


def _uniform(seed: int, tag: str, day: Column, slot: Column) -> Column:
    h = F.xxhash64(F.lit(f"{seed}:{tag}"), day, slot).bitwiseAND(F.lit(_MASK63))
    return F.shiftright(h, 10).cast("double") / F.lit(float(1 << 53))


def _day_count(seed: int, day: Column, n: int) -> Column:
    span = int(n * 0.2) + 1
    h = F.xxhash64(F.lit(f"{seed}:count"), day).bitwiseAND(F.lit(_MASK63))
    return F.lit(n) + F.pmod(h, F.lit(span))


def generate_flows(spark: SparkSession, start: dt.date, end: dt.date, rows_per_day: int, ranges: dict[str, tuple],
                   spike_days=(), attack_share: float = 0.1, seed: int = 42,
                   source_file: str = "generated_flows.csv", rows_per_task: int = 2_000_000) -> DataFrame:
    """A labelled flow table with the flow schema for the inclusive range [start, end].

    ``ranges`` gives the smallest and largest value of each measure, as
    ``measure_ranges`` finds them in a real table; other measures are null.
    The slot range is split into tasks of about ``rows_per_task`` slots, so the
    number of generating tasks grows with the table.
    """
    n_days = (end - start).days + 1
    if n_days <= 0 or rows_per_day <= 0:
        return spark.createDataFrame([], FLOW_SCHEMA)
    max_per_day = rows_per_day + int(rows_per_day * 0.2)
    total = n_days * max_per_day
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // rows_per_task))
    slots = spark.range(0, total, 1, tasks)
    day_no = (F.col("id") / F.lit(max_per_day)).cast("long")
    slot = F.pmod(F.col("id"), F.lit(max_per_day))
    base = (slots.select(day_no.alias("__day"), slot.alias("__slot"))
            .where(F.col("__slot") < _day_count(seed, F.col("__day"), rows_per_day)))
    day, s = F.col("__day"), F.col("__slot")
    date = F.date_add(F.lit(start.isoformat()).cast("date"), day.cast("int"))
    spikes = [d.isoformat() for d in spike_days]
    is_spike = date.cast("string").isin(*spikes) if spikes else F.lit(False)
    attack = is_spike | (_uniform(seed, "attack", day, s) < F.lit(attack_share))
    names = F.array(*[F.lit(x) for x in ATTACK_NAMES])
    pick = (F.floor(_uniform(seed, "attack_name", day, s) * len(ATTACK_NAMES)) + 1).cast("int")
    cols = {
        "timestamp": (F.to_timestamp(date).cast("timestamp_ntz")
                      + F.make_dt_interval(secs=F.floor(_uniform(seed, "second", day, s) * 86400))),
        "protocol": F.when(_uniform(seed, "protocol", day, s) < 0.5, F.lit(6)).otherwise(F.lit(17)),
        "label": F.when(attack, F.element_at(names, pick)).otherwise(F.lit("Benign")),
        "source_file": F.lit(source_file),
        "flow_id": F.concat(F.lit("flow_"), (F.floor(_uniform(seed, "flow_id", day, s) * 999_999_999) + 1)
                            .cast("long").cast("string")),
        "src_ip": F.concat(F.lit("192.168.1."), (F.floor(_uniform(seed, "src_ip", day, s) * 254) + 1)
                           .cast("int").cast("string")),
        "src_port": (F.floor(_uniform(seed, "src_port", day, s) * (65535 - 49152 + 1)) + 49152)
        .cast("int").cast("string"),
        "dst_ip": F.concat(F.lit("10.0.0."), (F.floor(_uniform(seed, "dst_ip", day, s) * 254) + 1)
                           .cast("int").cast("string")),
    }
    for name, (low, high) in ranges.items():
        u = _uniform(seed, name, day, s)
        if isinstance(low, float):
            cols[name] = F.lit(low) + u * F.lit(high - low)
        else:
            cols[name] = F.least(F.lit(low) + F.floor(u * F.lit(float(high - low + 1))), F.lit(high))
    for name in FLOW_COLUMNS:
        cols.setdefault(name, F.lit(None))
    flows = base.select(*[cols[c].cast(FLOW_SCHEMA[c].dataType).alias(c) for c in FLOW_COLUMNS])
    return derive_flow_metrics(flows).select(
        *[F.col(c).cast(FLOW_SCHEMA[c].dataType).alias(c) for c in FLOW_COLUMNS])
