"""Published tables: what they hold, and what readers see when a job stops midway."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowsight.operators.publishing import PUBLISHED, QUARANTINE, publish_flows, published_days
from flowsight.sources.tables import read_flows
from flowsight.sources.versions import read_current, replace_tables


def test_every_distinct_flow_is_published_or_quarantined_once(spark, odd, tmp_path):
    root, sensors = str(tmp_path / "flows"), [read_flows(spark, odd, x) for x in ("network_flows", "branch_flows")]
    distinct = sensors[0].unionByName(sensors[1]).distinct()
    publish_flows(root, sensors)
    days = sorted(published_days(spark, root).collect())
    published, quarantine = read_current(spark, root, PUBLISHED), read_current(spark, root, QUARANTINE)
    assert published.columns == [*sensors[0].columns, "flow_date"] and quarantine.columns == sensors[0].columns
    assert quarantine.exceptAll(distinct.filter("timestamp is null")).isEmpty()
    unlabelled = distinct.filter("timestamp is not null").drop("label")
    assert published.drop("label", "flow_date").exceptAll(unlabelled).isEmpty()
    assert published.count() + quarantine.count() == distinct.count()
    assert {r[0] for r in published.select("label").distinct().collect()} == {"ATTACK", "BENIGN"}
    publish_flows(root, sensors[::-1])
    assert sorted(published_days(spark, root).collect()) == days


def test_a_stop_between_two_tables_leaves_both_old(spark, tmp_path):
    root = str(tmp_path / "pair")
    with pytest.raises(ValueError):
        read_current(spark, root, "a")
    old, new = spark.range(3), spark.range(5)
    replace_tables(root, {"a": old, "b": old})
    broken = new.select(F.when(F.col("id") < 9, F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        replace_tables(root, {"a": new, "b": broken})
    assert [read_current(spark, root, x).count() for x in "ab"] == [3, 3]
    replace_tables(root, {"a": new, "b": new.limit(0)})
    assert [read_current(spark, root, x).count() for x in "ab"] == [5, 0]


def test_an_empty_table_stored_by_day_can_be_read(spark, sf0001, tmp_path):
    root, flows = str(tmp_path / "none"), read_flows(spark, sf0001).limit(0)
    publish_flows(root, [flows])
    assert published_days(spark, root).count() == 0
