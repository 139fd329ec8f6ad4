"""What sources and targets did in the hour before a flow, against a plain count over all pairs of flows."""

from __future__ import annotations

import datetime as dt
import random

from flowsight.operators.context import flow_context
from tests.oracle import spark_rows

SCHEMA = "flow_id string, timestamp timestamp_ntz, src_ip string, dst_ip string, dst_port int"


def _plain(rows):
    hour = dt.timedelta(hours=1)
    for row in rows:
        _, at, src, dst, _ = row
        earlier = [r for r in rows if at and r[1] and at - hour <= r[1] < at]
        sent, got = [r for r in earlier if r[2] == src], [r for r in earlier if r[3] == dst]
        by_source = (len(sent), len({r[3] for r in sent} - {None}), len({r[4] for r in sent} - {None}))
        by_target = (len(got), len({r[2] for r in got} - {None}))
        yield (*row, *(by_source if at and src else (None,) * 3), *(by_target if at and dst else (None,) * 2))


def test_counts_match_a_plain_count(spark):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 2, 23)
    # Steps of ten minutes make many flows that share a moment, lie an hour apart or on the hour.
    times = [None, *[start + dt.timedelta(minutes=10 * k) for k in range(30)]]
    rows = [(str(k), draw.choice(times), draw.choice([None, "a", "a", "b"]), draw.choice([None, "x", "y", "a"]),
             draw.choice([None, 22, 80, 443])) for k in range(400)]
    rows += rows[:20] + [("late", dt.datetime(2026, 3, 9), "a", "x", 1), ("micro", start + dt.timedelta(microseconds=1), "a", "x", 1)]
    expected = spark_rows(spark.createDataFrame(list(_plain(rows)), SCHEMA + ", a long, b long, c long, d long, e long"))
    assert spark_rows(flow_context(spark.createDataFrame(rows, SCHEMA))) == expected


def test_no_flows(spark):
    assert flow_context(spark.createDataFrame([], SCHEMA)).count() == 0
