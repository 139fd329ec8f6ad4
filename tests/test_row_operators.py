"""Operators that deliver rows agree with the summaries computed from them."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowsight.operators import cleaning, profiling
from flowsight.schema import FLOW_COLUMNS
from flowsight.sources.tables import read_flows


def test_drop_null_timestamps_keeps_every_column_and_row(spark, odd):
    flows = read_flows(spark, odd)
    kept = cleaning.drop_null_timestamps(flows)
    assert kept.columns == FLOW_COLUMNS
    summary = cleaning.null_timestamp_summary(flows).agg(F.sum("rows_kept")).first()[0]
    assert kept.count() == summary == flows.where("timestamp IS NOT NULL").count()


def test_dedup_flows_matches_its_summary_and_is_idempotent(spark, odd):
    flows = read_flows(spark, odd)
    distinct = cleaning.dedup_flows(flows)
    assert distinct.columns == FLOW_COLUMNS
    n = distinct.count()
    assert n == cleaning.dedup_summary(flows).agg(F.sum("rows_out")).first()[0]
    assert cleaning.dedup_flows(distinct).count() == n
    assert distinct.exceptAll(flows).count() == 0


def test_derived_measures_keep_the_other_columns(spark, odd):
    flows = read_flows(spark, odd)
    derived = cleaning.derive_flow_metrics(flows)
    assert derived.columns == FLOW_COLUMNS
    others = [c for c in FLOW_COLUMNS if c not in cleaning.DERIVED_OUTPUTS]
    assert derived.select(*others).exceptAll(flows.select(*others)).count() == 0


def test_normalised_labels_are_stable(spark, odd):
    flows = read_flows(spark, odd)
    once = cleaning.normalize_labels(flows)
    twice = cleaning.normalize_labels(once)
    assert once.columns == FLOW_COLUMNS
    assert {r[0] for r in once.select("label").distinct().collect()} <= {"BENIGN", "ATTACK"}
    assert once.exceptAll(twice).count() == 0
    total = profiling.label_normalization(flows).agg(F.sum("n")).first()[0]
    assert total == flows.count()


def test_numeric_feature_table_has_no_missing_values(spark, odd):
    table = cleaning.numeric_features(read_flows(spark, odd))
    assert len(table.columns) == 78
    bad = table.select([F.sum((F.col(c).isNull() | F.isnan(F.col(c).cast("double"))
                               | F.col(c).cast("double").isin(float("inf"), float("-inf"))).cast("int"))
                        for c in table.columns]).first()
    assert all(v == 0 for v in bad)
