"""Exact quotas of the sampling operators, against reference SQL and by property."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsight.operators import sampling
from flowsight.plans import jobs
from tests.oracle import assert_matches

CASES = {
    "stratified_fraction": (jobs.stratified_fraction_job, sampling.STRATIFIED_FRACTION_SQL),
    "stratified_cap": (jobs.stratified_cap_job, sampling.STRATIFIED_CAP_SQL),
    "read_sampled": (jobs.read_sampled_job, sampling.READ_SAMPLED_SQL),
    "sample_per_class": (jobs.sample_per_class_job, sampling.SAMPLE_PER_CLASS_SQL),
    "random_split": (jobs.random_split_job, sampling.RANDOM_SPLIT_SQL),
    "stratified_split": (jobs.stratified_split_job, sampling.STRATIFIED_SPLIT_SQL),
    "store_sample": (jobs.store_sample_job, sampling.STORE_SAMPLE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sampling_counts_match_reference_sql(spark, data_root, name, folder_name):
    job, sql = CASES[name]
    folder = f"{data_root}/{folder_name}"
    assert_matches(job(spark, folder), folder, sql)


def _flows(spark):
    # Made-up rows: two classes of 5 and 7 rows, with an exact repeat.
    rows = [("Benign", i % 3) for i in range(5)] + [("DDoS", i % 2) for i in range(7)]
    return spark.createDataFrame(rows, "label string, v int").withColumn(
        "timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))


def test_quotas_are_exact_and_rows_come_from_the_input(spark):
    flows = _flows(spark)
    sample, counts = sampling.stratified_fraction(flows, rows=6)
    got = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert got == {"BENIGN": 2, "ATTACK": 4}  # round-half-even of 2.5 and 3.5
    # A sample is a sub-multiset of the input.
    inp = {(r["v"], r["label"]): r["count"] for r in
           flows.withColumn("label", F.when(F.col("label") == "Benign", "BENIGN").otherwise("ATTACK"))
           .groupBy("v", "label").count().collect()}
    for r in sample.groupBy("v", "label").count().collect():
        assert r["count"] <= inp[(r["v"], r["label"])]


def test_sample_does_not_depend_on_partitioning(spark):
    flows = _flows(spark)
    a, _ = sampling.stratified_fraction(flows.repartition(1), rows=6)
    b, _ = sampling.stratified_fraction(flows.repartition(7), rows=6)
    key = ["label", "v"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_random_split_is_complete_and_disjoint(spark):
    flows = spark.range(101).withColumnRenamed("id", "v")
    split = sampling.random_split(flows, test_share=0.3)
    assert split.count() == 101
    assert split.where("split = 'test'").count() == 31
    assert split.select("v").distinct().count() == 101


def test_stratified_quotas_use_largest_remainder(spark):
    counts = spark.createDataFrame([("A", 70), ("B", 31)], "label string, n long")
    q = {r["label"]: r["quota"] for r in sampling.stratified_quotas(counts, "label", 0.2).collect()}
    assert q == {"A": 15, "B": 6}


def test_a_stored_table_gives_the_same_sample_however_it_is_stored(spark, sf001, tmp_path):
    from flowsight.sources.tables import read_flows
    flows = read_flows(spark, sf001)
    one, many = tmp_path / "one file", tmp_path / "many files"
    flows.coalesce(1).write.parquet(f"{one}/network_flows.parquet")
    flows.repartition(7, "dst_port").write.partitionBy("protocol").parquet(f"{many}/network_flows.parquet")
    from tests.oracle import spark_rows
    for draw in (lambda t: sampling.read_sampled(t, rows=300)[0], lambda t: sampling.stratified_cap(t, rows=300)[0],
                 lambda t: sampling.random_split(t).where("split = 'test'")):
        a, b = (draw(read_flows(spark, str(x), locate=True)) for x in (one, many))
        assert 100 < a.count() < flows.count()
        assert spark_rows(a) == spark_rows(b.select(*a.columns))


def test_quotas_are_exact_on_huge_tables(spark):
    sizes = {"A": 700_000_000_001, "B": 300_000_000_002}
    counts = spark.createDataFrame(list(sizes.items()), "label string, n long")
    quotas = {r["label"]: r["quota"] for r in sampling.stratified_quotas(counts, "label", 0.2).collect()}
    assert quotas == {"A": 140_000_000_000, "B": 60_000_000_001}


def test_a_row_repeated_for_a_third_of_the_table_samples_exactly(spark):
    # Made-up rows: one identical row makes up a third of the table.
    rows = [("DDoS", 7, "same")] * 600 + [("DDoS", i, "x") for i in range(300)] + \
           [("Benign", i, "y") for i in range(900)]
    df = spark.createDataFrame(rows, "label string, v int, s string").withColumn(
        "timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp_ntz"))
    a, _ = sampling.stratified_fraction(df.repartition(1), rows=900)
    b, _ = sampling.stratified_fraction(df.repartition(11, "s"), rows=900)
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == {"ATTACK": 450, "BENIGN": 450}
    key = ["label", "v", "s"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
    assert a.where("s = 'same'").count() <= 600


def test_a_small_sample_leaves_the_table_where_it_is(spark, sf0001):
    from flowsight.sources.tables import read_flows
    sample, _ = sampling.read_sampled(read_flows(spark, sf0001, locate=True), rows=100, positive="ATTACK")
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_folds_are_even_within_each_class(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 7, "rare").otherwise("common").alias("label"))
    dealt = sampling.deal_folds(rows, 3)
    sizes = {(r["label"], r["fold"]): r["count"] for r in dealt.groupBy("label", "fold").count().collect()}
    assert sorted(n for (k, _), n in sizes.items() if k == "rare") == [2, 2, 3]
    assert sorted(n for (k, _), n in sizes.items() if k == "common") == [331, 331, 331]
    assert dealt.select("id").distinct().count() == 1000
    again = sampling.deal_folds(rows.repartition(5), 3)
    assert again.exceptAll(dealt).isEmpty()
