"""The seeded flow generator."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowsight.functions.labels import attack_flag
from flowsight.operators.synthetic import generate_flows, measure_ranges
from flowsight.schema import FLOW_SCHEMA
from flowsight.sources.tables import read_flows


def test_generator_is_seeded_sized_and_labelled(spark, sf0001):
    start, end, n = dt.date(2026, 3, 1), dt.date(2026, 3, 5), 400
    ranges = measure_ranges(read_flows(spark, sf0001))
    spike = dt.date(2026, 3, 3)
    flows = generate_flows(spark, start, end, n, ranges, spike_days=[spike], seed=7).cache()
    assert [(f.name, f.dataType) for f in flows.schema.fields] == \
        [(f.name, f.dataType) for f in FLOW_SCHEMA.fields]
    per_day = {r["d"]: (r["n"], r["a"]) for r in flows.groupBy(F.to_date("timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(attack_flag("label")).alias("a")).collect()}
    assert sorted(per_day) == [start + dt.timedelta(days=i) for i in range(5)]
    for day, (rows, attacks) in per_day.items():
        assert n <= rows <= int(n * 1.2)
        if day == spike:
            assert attacks == rows
        else:
            assert 0.04 * rows < attacks < 0.18 * rows
    again = generate_flows(spark, start, end, n, ranges, spike_days=[spike], seed=7).repartition(3)
    assert flows.exceptAll(again).count() == 0 and again.exceptAll(flows).count() == 0
    r = flows.first()
    assert r["fwd_pkt_len_mean"] == (r["fwd_pkt_len_max"] + r["fwd_pkt_len_min"]) / 2
    assert r["pkt_len_var"] == r["pkt_len_std"] ** 2
    found = measure_ranges(flows)
    for name in ("dst_port", "flow_duration", "tot_fwd_pkts", "fwd_pkt_len_max"):
        assert ranges[name][0] <= found[name][0] < found[name][1] <= ranges[name][1]
