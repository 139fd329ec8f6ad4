"""The two end-to-end jobs: basic and full.

* ``basic_run``: working sample (50,000 rows, positive ATTACK) -> profile
  (class balance, top ports and protocols, hourly attacks) -> 70/30 random
  split -> 100-tree forest -> held-out report -> 48-hour SARIMA(1,1,1)(0,1,1,24)
  forecast with 95% bounds -> store the labelled sample (overwrite).
* ``full_run``: sample of 200,000 rows (positive MALICIOUS) -> profile ->
  stratified 80/20 split -> scaling and SMOTE on training rows -> forest of
  200 trees and logistic regression -> comparison and best model (by AUC;
  note the winner is picked on the same held-out rows it is scored on, so
  its score is slightly optimistic) -> top-20 importances if the winner is
  a forest -> 168-hour SARIMA(1,0,1)(1,0,1,24) forecast with 80% bounds ->
  exports: metrics JSON, report, forecast, importances and a 50,000-row
  audit CSV.

Both write their artifacts under ``out_dir`` and return one row per artifact
(step, artifact, rows, path).  Series and forecasts are computed from the
sample, as the profiling step charts it; pass ``rows=None`` in a preset for
true counts over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowsight.functions.labels import ATTACK, MALICIOUS
from flowsight.operators import evaluation, forecast, models, profiling, sampling, timeseries
from flowsight.plans import training
from flowsight.session import reliable
from flowsight.sources import sinks


def _artifact(spark, rows):
    return spark.createDataFrame(rows, "step string, artifact string, rows long, path string")


def basic_run(spark: SparkSession, flows: DataFrame, out_dir: str) -> DataFrame:
    out = out_dir.rstrip("/")
    produced = []
    sample, _ = sampling.read_sampled(flows, rows=training.BASIC.rows, positive=ATTACK, keep_row_id=True)
    sample = reliable(sample)
    profiles = {
        "class_balance": profiling.class_balance(sample, positive=ATTACK),
        "top_ports": profiling.top_ports(sample),
        "top_protocols": profiling.top_protocols(sample),
        "attacks_hourly": timeseries.attacks_over_time(sample),
    }
    for name, df in profiles.items():
        df = reliable(df)
        sinks.write_csv(df, f"{out}/{name}")
        produced.append(("profile", name, df.count(), f"{out}/{name}"))
    prepared = training.prepare(sample, training.BASIC, sampled=True)
    model = models.fit(training.forest_for(training.BASIC), prepared.train, prepared.positive)
    models.save(model, f"{out}/model")
    produced.append(("train", "random_forest", prepared.train.count(), f"{out}/model"))
    scored = reliable(training.held_out_scores(model, prepared).withColumn("model", F.lit("random_forest")))
    report = evaluation.classification_report(scored)
    sinks.write_csv(report, f"{out}/report")
    produced.append(("evaluate", "report", report.count(), f"{out}/report"))
    hourly = spark.read.option("header", True).schema("bucket timestamp_ntz, attacks long") \
        .csv(f"{out}/attacks_hourly")
    fc = reliable(forecast.whole_table_sarima(hourly, order=(1, 1, 1), seasonal=(0, 1, 1, 24), steps=48,
                                              z=forecast.Z95))
    sinks.write_csv(fc, f"{out}/forecast")
    produced.append(("forecast", "forecast", fc.count(), f"{out}/forecast"))
    stored = sample.drop(sampling.ROW_ID)
    sinks.overwrite_table(stored, f"{out}/sample_table")
    produced.append(("store", "sample_table", spark.read.parquet(f"{out}/sample_table").count(),
                     f"{out}/sample_table"))
    return _artifact(spark, produced)


def full_run(spark: SparkSession, flows: DataFrame, out_dir: str) -> DataFrame:
    out = out_dir.rstrip("/")
    produced = []
    sample, _ = sampling.read_sampled(flows, rows=training.FULL.rows, positive=MALICIOUS, keep_row_id=True)
    sample = reliable(sample)
    for name, df in {
        "class_balance": profiling.class_balance(sample, positive=MALICIOUS),
        "top_ports": profiling.top_ports(sample),
        "top_protocols": profiling.top_protocols(sample),
        "attacks_hourly": timeseries.attacks_over_time(sample),
    }.items():
        df = reliable(df)
        sinks.write_csv(df, f"{out}/{name}")
        produced.append(("profile", name, df.count(), f"{out}/{name}"))
    prepared, fitted = training.train_models(spark, sample, training.FULL, sampled=True)
    scored = reliable(training.scored_by_model(prepared, fitted))
    records = reliable(evaluation.metrics_records(scored, positive=MALICIOUS))
    evaluation.write_metrics_json(records, f"{out}/metrics_json")
    produced.append(("evaluate", "metrics_json", records.count(), f"{out}/metrics_json"))
    comparison = reliable(evaluation.model_comparison(scored, positive=MALICIOUS))
    sinks.write_csv(comparison, f"{out}/comparison")
    produced.append(("evaluate", "comparison", comparison.count(), f"{out}/comparison"))
    best = evaluation.best_model(comparison).first()
    produced.append(("select", f"best={best['model']}", 1, ""))
    winner = fitted[best["model"]]
    if hasattr(winner.stages[-1], "featureImportances"):
        top = models.importances(spark, winner, prepared.names, top=20)
        sinks.write_csv(top, f"{out}/importances")
        produced.append(("explain", "importances", top.count(), f"{out}/importances"))
    hourly = spark.read.option("header", True).schema("bucket timestamp_ntz, attacks long") \
        .csv(f"{out}/attacks_hourly")
    fc = reliable(forecast.whole_table_sarima(hourly, order=(1, 0, 1), seasonal=(1, 0, 1, 24), steps=168,
                                              z=forecast.Z80))
    sinks.write_csv(fc, f"{out}/forecast")
    produced.append(("forecast", "forecast", fc.count(), f"{out}/forecast"))
    audit = sampling.audit_sample(sample, rows=50_000)
    sinks.write_csv(audit, f"{out}/audit")
    produced.append(("export", "audit", spark.read.option("header", True).csv(f"{out}/audit").count(),
                     f"{out}/audit"))
    return _artifact(spark, produced)
