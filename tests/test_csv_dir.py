"""Loading a real folder of sensor CSV files."""

from __future__ import annotations

import os
from flowsight.schema import FLOW_SCHEMA
from flowsight.sources.csv_dir import landing_from_folder, union_batches


def _target(spark):
    kinds = {"IntegerType": "integer", "LongType": "bigint", "DoubleType": "double precision",
             "StringType": "text", "TimestampNTZType": "timestamp without time zone"}
    return spark.createDataFrame(
        [(f.name, i + 1, kinds[type(f.dataType).__name__], True) for i, f in enumerate(FLOW_SCHEMA.fields)],
        "column_name string, ordinal int, data_type string, is_nullable boolean")


def test_lines_keep_their_numbers_when_a_file_is_shared_among_tasks(spark, tmp_path):
    # Made-up lines: empty ones, carriage returns, with and without a last newline.
    texts = {"long.csv": "\n".join(f"line {k}" * (k % 4) for k in range(500)), "b c.csv": "x\r\n\ny\n", "one.csv": "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        arrivals, lines = landing_from_folder(spark, str(tmp_path))
        found = {(r["file_name"], r["line_no"]): r["line"] for r in lines.join(arrivals, "file_id").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {(name, k + 1): line for name, text in texts.items()
                     for k, line in enumerate(text.removesuffix("\n").split("\n"))}


def test_union_batches_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([(1,), (1,)], "k int")
    out = union_batches([a, b]).collect()
    assert sorted((r["k"], r["v"] or "") for r in out) == [(1, ""), (1, ""), (1, "x")]
