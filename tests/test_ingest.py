"""Landing-area ingest on a small made-up landing folder with broken files."""

from __future__ import annotations

import datetime as dt

import pytest
from flowsight.schema import FLOW_SCHEMA, declared_schema
from flowsight.sources.landing import convert_lines

# Made-up sensor files for the test; the names and values are invented.
FILES = [
    (1, "incoming", "a.csv", ["Dst Port,Protocol,Timestamp,Flow Byts/s,Label",
                              "80,6,02/03/2026 08:47:38,12.5,Benign", "443,17,2026-03-02 09:00:00,7,DDoS"]),
    (2, "incoming", "b day.csv", ["Label , Src IP,Unknown,dst port,Timestamp\r",
                                  "PortScan,10.0.0.1,x,22,14/03/2026 1:00\r"]),
    (3, "incoming", "c.csv", ["Dst Port,Timestamp,Flow Byts/s,Flow Pkts/s",
                              "53,junk,Infinity,NaN", "53,,,-Infinity"]),
    (4, "incoming", "d.csv", ["Dst Port,Label", "80,Benign", "Dst Port,Label"]),
    (5, "incoming", "e.csv", []),
    (6, "incoming", "f.CSV", ["Dst Port", "1"]),
    (7, "incoming", "notes.txt", ["Dst Port", "1"]),
    (8, "incoming/archive", "g.csv", ["Dst Port", "1"]),
    (9, "incoming", "h.csv", ["Dst Port,Label", "80,Benign,extra"]),
    (10, "incoming", "i.csv", ["Dst Port,Dst Port,Protocol", "81,99,6"]),
    (11, "incoming", "j.csv", ["Dst Port,Label"]),
    (12, "incoming", "a.csv", ["Dst Port,Label", "8080,Benign"]),
]


@pytest.fixture()
def landing(spark):
    t0 = dt.datetime(2026, 4, 1)
    files = spark.createDataFrame(
        [(fid, d, name, t0 + dt.timedelta(hours=fid), sum(len(x) + 1 for x in lines))
         for fid, d, name, lines in FILES],
        "file_id long, dir string, file_name string, arrived_at timestamp, size_bytes long")
    lines = spark.createDataFrame(
        [(fid, i + 1, text) for fid, _, _, ls in FILES for i, text in enumerate(ls)],
        "file_id long, line_no int, line string")
    kinds = {"IntegerType": "integer", "LongType": "bigint", "DoubleType": "double precision",
             "StringType": "text", "TimestampNTZType": "timestamp without time zone"}
    target = spark.createDataFrame(
        [(f.name, i + 1, kinds[type(f.dataType).__name__], True) for i, f in enumerate(FLOW_SCHEMA.fields)],
        "column_name string, ordinal int, data_type string, is_nullable boolean")
    return files, lines, target


def test_each_field_is_converted_once(spark, landing):
    arrivals, lines, target = landing
    one = target.where("column_name = 'protocol'")
    converted = convert_lines(arrivals, lines, one, declared_schema(one))
    plan = converted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast") == 1
