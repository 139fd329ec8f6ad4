"""The landing stream: late rows, hourly counts and restarts, on made-up arrivals."""

from __future__ import annotations

import datetime as dt
import json
import os

from flowsight.schema import FLOW_SCHEMA
from flowsight.streaming import landing as stream

# Made-up sensor files: f2 is more than 48 hours behind f1, f3 is rejected, f4 is on time.
FILES = [
    (1, "f1.csv", dt.datetime(2026, 4, 10, 1), ["Timestamp,Label", "2026-04-10 00:10:00,DDoS",
                                                "2026-04-10 00:20:00,Benign"]),
    (2, "f2.csv", dt.datetime(2026, 4, 10, 2), ["Timestamp,Label", "2026-04-07 23:00:00,DDoS",
                                                "2026-04-09 12:00:00,PortScan", ",Benign"]),
    (3, "f3.csv", dt.datetime(2026, 4, 10, 3), ["Dst Port,Timestamp", "eighty,2026-04-01 00:00:00"]),
    (4, "f4.csv", dt.datetime(2026, 4, 10, 4), ["Timestamp,Label", "2026-04-08 01:00:00,Benign"]),
]


def _target(spark):
    kinds = {"IntegerType": "integer", "LongType": "bigint", "DoubleType": "double precision",
             "StringType": "text", "TimestampNTZType": "timestamp without time zone"}
    return spark.createDataFrame(
        [(f.name, i + 1, kinds[type(f.dataType).__name__], True) for i, f in enumerate(FLOW_SCHEMA.fields)],
        "column_name string, ordinal int, data_type string, is_nullable boolean")


def _drop(folder, files):
    os.makedirs(folder, exist_ok=True)
    for fid, name, at, _ in files:
        path = os.path.join(folder, f"{fid:04d}.json")
        with open(path, "w", encoding="utf-8") as f:
            f.write(json.dumps({"file_id": fid, "dir": "incoming", "file_name": name,
                                "arrived_at": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "size_bytes": 1}) + "\n")
        os.utime(path, (1_700_000_000 + fid, 1_700_000_000 + fid))


def _run(spark, drop, lines, target, state):
    q = stream.start(spark, stream.arrival_stream(spark, drop, files_per_batch=1), lines, target, state)
    q.awaitTermination()


def test_late_rows_are_quarantined_and_restarts_count_once(spark, tmp_path):
    lines = spark.createDataFrame([(fid, i + 1, t) for fid, _, _, ls in FILES for i, t in enumerate(ls)],
                                  "file_id long, line_no int, line string")
    target, drop, state = _target(spark), str(tmp_path / "drop"), str(tmp_path / "state")
    _drop(drop, FILES[:2])
    _run(spark, drop, lines, target, state)
    _drop(drop, FILES[2:])
    _run(spark, drop, lines, target, state)
    _run(spark, drop, lines, target, state)
    status = {r["file_id"]: (r["status"], r["n_rows"]) for r in stream.arrival_status(spark, state).collect()}
    assert status == {1: ("loaded", 2), 2: ("loaded", 3), 3: ("skipped", 0), 4: ("loaded", 1)}
    late = [(r["file_id"], r["line_no"], r["watermark"]) for r in stream.quarantined(spark, state).collect()]
    assert late == [(2, 2, dt.datetime(2026, 4, 10, 0, 20))]  # 2026-04-07 23:00 is over 48 h behind
    hourly = {r["bucket"]: (r["flows"], r["attacks"]) for r in stream.hourly_counts(spark, state).collect()}
    assert hourly == {dt.datetime(2026, 4, 10, 0): (2, 1), dt.datetime(2026, 4, 9, 12): (1, 1),
                      dt.datetime(2026, 4, 8, 1): (1, 0)}
    classes = {r["label"]: r["n"] for r in stream.class_counts(spark, state).collect()}
    assert classes == {"ATTACK": 3, "BENIGN": 3}


def test_a_backlog_is_worked_off_in_one_batch_with_the_same_results(spark, tmp_path):
    lines = spark.createDataFrame([(fid, i + 1, t) for fid, _, _, ls in FILES for i, t in enumerate(ls)],
                                  "file_id long, line_no int, line string")
    target, drop = _target(spark), str(tmp_path / "drop")
    _drop(drop, FILES)
    one_by_one, together = str(tmp_path / "one"), str(tmp_path / "all")
    _run(spark, drop, lines, target, one_by_one)
    q = stream.start(spark, stream.arrival_stream(spark, drop), lines, target, together)
    q.awaitTermination()
    assert [p["numInputRows"] for p in q.recentProgress if p["numInputRows"]] == [len(FILES)]
    for read in (stream.arrival_status, stream.quarantined, stream.hourly_counts, stream.class_counts, stream.flow_rows):
        assert sorted(map(str, read(spark, together).collect())) == sorted(map(str, read(spark, one_by_one).collect()))


def test_a_folder_of_landed_files_streams_directly(spark, tmp_path):
    # Made-up sensor files dropped into a landing folder one after another.
    folder = tmp_path / "landing"
    os.makedirs(folder)
    texts = {"f1.csv": "Timestamp,Label\n2026-04-10 00:10:00,DDoS\n2026-04-10 00:20:00,Benign\n",
             "f2.csv": "Dst Port,Label\neighty,Benign\n",
             "f3.txt": "not a csv\n"}
    for i, (name, text) in enumerate(texts.items()):
        with open(folder / name, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(folder / name, (1_700_000_000 + i, 1_700_000_000 + i))
    state = str(tmp_path / "state")
    q = stream.start(spark, stream.folder_stream(spark, str(folder)), None, _target(spark), state)
    q.awaitTermination()
    status = {r["source_file"]: (r["status"], r["n_rows"]) for r in stream.arrival_status(spark, state).collect()}
    assert status == {"f1.csv": ("loaded", 2), "f2.csv": ("skipped", 0)}
    hourly = {r["bucket"]: (r["flows"], r["attacks"]) for r in stream.hourly_counts(spark, state).collect()}
    assert hourly == {dt.datetime(2026, 4, 10, 0): (2, 1)}


def test_files_are_judged_by_stored_rows(spark, tmp_path, monkeypatch):
    plans, judge = [], stream.landing.arrival_status

    def watched(arrivals, lines, converted):
        plans.append(converted._jdf.queryExecution().optimizedPlan().toString())
        return judge(arrivals, lines, converted)

    monkeypatch.setattr(stream.landing, "arrival_status", watched)
    lines = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(FILES[0][3])], "file_id long, line_no int, line string")
    _drop(str(tmp_path / "drop"), FILES[:1])
    _run(spark, str(tmp_path / "drop"), lines, _target(spark), str(tmp_path / "state"))
    assert len(plans) == 1 and "Project" not in plans[0]  # no conversion is left to do
    assert {r["label"]: r["n"] for r in stream.class_counts(spark, str(tmp_path / "state")).collect()} == {"ATTACK": 1, "BENIGN": 1}
