"""Queries without exact reference SQL: error bounds, laws and held-out quality."""

from __future__ import annotations

import math

import pytest
from flowsight.plans import jobs
from tests.oracle import duck


def test_approx_distinct_sources_within_five_percent(spark, sf001):
    got = {r["dst_ip"]: (r["n_flows"], r["n_sources_est"]) for r in jobs.approx_distinct_sources_job(spark, sf001).collect()}
    _, exact = duck(sf001, "SELECT dst_ip, count(*), count(DISTINCT src_ip) FROM network_flows GROUP BY dst_ip")
    assert len(got) == len(exact)
    for ip, n, d in exact:
        assert got[ip][0] == n
        assert abs(got[ip][1] - d) <= 0.05 * d


def test_approx_duration_quantiles_rank_error_within_one_percent(spark, sf001):
    got = {r["label"]: r for r in jobs.approx_duration_quantiles_job(spark, sf001).collect()}
    _, rows = duck(sf001, """
        SELECT CASE WHEN upper(trim(label, ' \t\r\n\f\v')) IN ('BENIGN','NORMAL','BENIGNO') THEN 'BENIGN'
               ELSE 'ATTACK' END AS label, flow_duration
        FROM network_flows WHERE flow_duration IS NOT NULL""")
    for label in ("BENIGN", "ATTACK"):
        values = sorted(v for lab, v in rows if lab == label)
        n = len(values)
        assert got[label]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[label][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_top_ports_within_bounds(spark, sf001):
    got = jobs.approx_top_ports_job(spark, sf001).orderBy("rank").collect()
    _, exact = duck(sf001, "SELECT dst_port, count(*) AS n FROM network_flows WHERE dst_port IS NOT NULL "
                           "GROUP BY 1 ORDER BY n DESC, dst_port")
    counts = dict(exact)
    total = sum(counts.values())
    e = 0.001 * total
    fifteenth = exact[min(14, len(exact) - 1)][1]
    listed = {r["dst_port"] for r in got}
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r["n_est"] - counts[r["dst_port"]]) <= e
        assert counts[r["dst_port"]] >= fifteenth - 2 * e
    for port, n in exact:
        if n > fifteenth + 2 * e:
            assert port in listed


def test_audit_sample_exports_a_mixed_sample(spark, sf001):
    out = {r["label"]: (r["sampled"], r["exported"]) for r in jobs.audit_sample_job(spark, sf001).collect()}
    sampled = sum(v[0] for v in out.values())
    assert sum(v[1] for v in out.values()) == min(50_000, sampled)
    assert all(0 <= e <= s for s, e in out.values())


def test_top_features_laws(spark, sf001):
    top = jobs.top_features_job(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, 21))
    values = [r["importance"] for r in top]
    assert all(v >= 0 for v in values) and values == sorted(values, reverse=True) and sum(values) <= 1 + 1e-9
    assert len({r["feature"] for r in top}) == 20


@pytest.mark.parametrize("name", ["forecast_attacks_job", "forecast_attacks_per_type_job"])
def test_sarima_forecasts_have_ordered_bounds(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    assert rows and all(r["status"] in ("ok", "not_converged") for r in rows)
    for r in rows:
        if r["status"] == "ok":
            assert r["lower_ci"] <= r["forecast"] <= r["upper_ci"]
