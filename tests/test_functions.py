"""Column functions: labels, header names, timestamps and derived measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from flowsight.functions.labels import attack_flag, attack_type, normalized_label
from flowsight.operators.cleaning import derive_flow_metrics
from flowsight.schema import FLOW_SCHEMA


def test_labels_normalise_with_nulls_and_padding(spark):
    rows = [("Benign",), (" normal ",), ("BENIGNO\t",), ("DDoS",), ("benign traffic",), ("",), (None,)]
    df = spark.createDataFrame(rows, "label string").select(
        "label", normalized_label("label").alias("n"), attack_flag("label").alias("a"),
        attack_type("label").alias("t"))
    got = {r["label"]: (r["n"], r["a"], r["t"]) for r in df.collect()}
    assert got["Benign"] == ("BENIGN", 0, None)
    assert got[" normal "] == ("BENIGN", 0, None)
    assert got["BENIGNO\t"] == ("BENIGN", 0, None)
    assert got["DDoS"] == ("ATTACK", 1, "DDOS")
    assert got["benign traffic"] == ("ATTACK", 1, "BENIGN TRAFFIC")
    assert got[""] == ("ATTACK", 1, None)
    assert got[None] == ("ATTACK", 1, None)


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([("BENIGN",), ("ATTACK",)], "label string")
    assert [r[0] for r in df.select(normalized_label("label")).collect()] == ["BENIGN", "ATTACK"]


def test_derived_measures_with_zero_duration(spark):
    values = {f.name: None for f in FLOW_SCHEMA.fields}
    values.update(flow_duration=0, tot_fwd_pkts=10, tot_bwd_pkts=5, totlen_fwd_pkts=100, totlen_bwd_pkts=50,
                  fwd_pkt_len_max=30, fwd_pkt_len_min=10, bwd_pkt_len_max=40, bwd_pkt_len_min=20,
                  pkt_len_std=3.0)
    row = spark.createDataFrame([tuple(values[c] for c in FLOW_SCHEMA.fieldNames())], FLOW_SCHEMA)
    r = derive_flow_metrics(row).first()
    assert r["fwd_pkts_s"] is None and r["flow_byts_s"] is None
    assert r["fwd_pkt_len_mean"] == 20.0 and r["bwd_pkt_len_mean"] == 30.0
    assert r["pkt_len_min"] == 10 and r["pkt_len_max"] == 40 and r["pkt_len_mean"] == 25.0
    assert r["pkt_len_var"] == 9.0
    two = derive_flow_metrics(row.withColumn("flow_duration", F.lit(2_000_000).cast("long"))).first()
    assert two["fwd_pkts_s"] == 5.0 and two["flow_pkts_s"] == 7.5 and two["flow_byts_s"] == 75.0


def test_fingerprint_counts_distinct_rows_exactly(spark):
    from flowsight.operators.cleaning import dedup_summary
    # Made-up rows: repeats, NaN, -0.0 and nulls in different positions.
    rows = [("f", 1.0, None, "x"), ("f", 1.0, None, "x"), ("f", None, 1.0, "x"), ("f", float("nan"), 2.0, None),
            ("f", float("nan"), 2.0, None), ("f", -0.0, 3.0, "y"), ("f", 0.0, 3.0, "y"), (None, 1.0, 1.0, "z")]
    df = spark.createDataFrame(rows, "source_file string, a double, b double, c string")
    got = {r["source_file"]: (r["rows_in"], r["rows_out"]) for r in dedup_summary(df).collect()}
    want = {r["source_file"]: (r["n"], r["d"]) for r in df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n")).join(
        df.distinct().groupBy("source_file").agg(F.count(F.lit(1)).alias("d")), "source_file", "left").collect()}
    assert got == {"f": (7, 4), None: (1, 1)}
    assert want["f"] == (7, 4)


def test_drop_duplicate_columns_keeps_the_first(spark):
    from flowsight.operators.cleaning import drop_duplicate_columns
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = drop_duplicate_columns(df)
    assert out.columns == ["a", "b"] and tuple(out.first()) == (1, 2)
