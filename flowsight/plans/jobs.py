"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

A folder holds one Parquet file per table (``network_flows``,
``landing_files``, ``landing_lines``, ``target_columns``,
``holdout_scores``).  Each job reads what it needs and composes operators.
Jobs that only read return a lazy DataFrame that runs when the caller acts on
it; jobs that write (ingest, stored samples, exports) or fit models do that
work when called and return a DataFrame over its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowsight.functions.labels import ATTACK, MALICIOUS, NEGATIVE
from flowsight.functions.timestamps import parse_flow_timestamp
from flowsight.operators import (approx, cleaning, context, drift, evaluation, forecast, incidents, ingest, models, profiling,
                                 publishing, rebalance, reports, sampling, synthetic, timeseries, uncertainty)
from flowsight.operators import features as feats
from flowsight.plans import detection, pipelines, training
from flowsight.session import reliable, scratch_path
from flowsight.sources import landing, sinks
from flowsight.sources.tables import (flow_table_profile, read_flow_table, read_flows,
                                      read_table, table_path)


def _flows(spark: SparkSession, folder: str) -> DataFrame:
    return read_flows(spark, folder)


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    """The flow table with each row's place (for exact sampling)."""
    return read_flows(spark, folder, locate=True)


# Profiling ---------------------------------------------------------------

def row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.row_count(_flows(spark, folder))


def table_extent_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_extent(_flows(spark, folder))


def class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.class_balance(_flows(spark, folder), negative=NEGATIVE, positive=MALICIOUS)


def label_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_distribution(_flows(spark, folder))


def normalize_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.label_normalization(_flows(spark, folder), negative=NEGATIVE, positive=ATTACK)


def missing_value_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_value_profile(_flows(spark, folder))


def source_file_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.source_file_summary(_flows(spark, folder))


def target_host_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.target_host_summary(_flows(spark, folder))


def daily_class_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.daily_class_balance(_flows(spark, folder))


def top_attack_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_attack_sources(_flows(spark, folder), k=20)


def port_attack_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.port_attack_profile(_flows(spark, folder))


def port_scan_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.scan_sources(_flows(spark, folder), min_ports=5, every="1 hour")


def weekly_attack_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.weekly_attack_pattern(_flows(spark, folder))


def top_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_ports(_flows(spark, folder), k=15)


def top_protocols_job(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_protocols(_flows(spark, folder), k=15)


# Cleaning and features ---------------------------------------------------

def _delivered(frame: DataFrame, name: str) -> DataFrame:
    """Write an operator's rows as a table and read them back."""
    path = scratch_path(frame.sparkSession, name)
    sinks.overwrite_table(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _rows_per_file(flows: DataFrame, kept: DataFrame, name: str) -> DataFrame:
    """Rows of each capture file before and after an operator, counted in both tables."""
    before = flows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_in"))
    after = kept.groupBy(F.col("source_file").alias("__file")).agg(F.count(F.lit(1)).alias(name))
    return before.join(after, before["source_file"].eqNullSafe(after["__file"]), "left").select(
        "source_file", "rows_in", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def drop_null_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flows that have a time, with all columns, and count them per capture file."""
    flows = _flows(spark, folder)
    return _rows_per_file(flows, _delivered(cleaning.drop_null_timestamps(flows), "timed-flows"), "rows_kept")


def dedup_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the distinct flows, with all columns, and count them per capture file."""
    flows = _flows(spark, folder)
    return _rows_per_file(flows, _delivered(cleaning.dedup_flows(flows), "distinct-flows"), "rows_out")


def publish_daily_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the distinct flows of both sensors and report the published table day by day."""
    root = scratch_path(spark, "published-flows")
    publishing.publish_flows(root, [_flows(spark, folder), read_flows(spark, folder, "branch_flows")])
    return publishing.published_days(spark, root)


def flow_context_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flows of both sensors with what their source and target did in the hour before; return those counts."""
    both = _flows(spark, folder).unionByName(read_flows(spark, folder, "branch_flows"))
    return _delivered(context.flow_context(both), "flows-in-context").select(
        "flow_id", "timestamp", "src_ip", "dst_ip", "dst_port", "src_flows", "src_targets", "src_ports", "dst_flows", "dst_sources")


def numeric_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feature table and describe each feature: rows and sum as stored, values that were filled."""
    flows = _flows(spark, folder)
    table = _delivered(cleaning.numeric_features(flows), "numeric-features")
    filled = cleaning.numeric_feature_summary(flows).select("feature", "zeroed")
    return (cleaning.numeric_feature_summary(table).drop("zeroed").join(filled, "feature")
            .select("feature", "position", "rows", "zeroed", "value_sum"))


def select_features_job(spark: SparkSession, folder: str) -> DataFrame:
    from flowsight.schema import declared_schema
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    return cleaning.feature_list(spark, schema, label="label", id_columns=(), categorical=("protocol",))


def derive_flow_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flows with their derived measures computed anew, and return those and their inputs."""
    derived = _delivered(cleaning.derive_flow_metrics(_flows(spark, folder)), "derived-flows")
    return derived.select(*cleaning.DERIVED_INPUTS, *cleaning.DERIVED_OUTPUTS)


def read_flow_table_job(spark: SparkSession, folder: str) -> DataFrame:
    target = read_table(spark, folder, "target_columns")
    flows = _delivered(read_flow_table(spark, table_path(folder, "network_flows"), target), "typed-flows")
    return flow_table_profile(flows, target)


# Time series -------------------------------------------------------------

def attacks_over_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.attacks_over_time(_flows(spark, folder))


def attacks_by_type_hourly_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.attacks_by_type(_flows(spark, folder))


def forecastable_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return timeseries.forecastable_series(timeseries.attacks_by_type(_flows(spark, folder)))


# Evaluation of held-out scores -------------------------------------------

def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_scores")


def confusion_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.confusion_matrix(_scores(spark, folder))


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.classification_report(_scores(spark, folder))


def roc_auc_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.roc_auc(_scores(spark, folder), positive=MALICIOUS)


def model_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.model_comparison(_scores(spark, folder), positive=MALICIOUS)


def best_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.best_model(evaluation.model_comparison(_scores(spark, folder)))


def model_uncertainty_job(spark: SparkSession, folder: str) -> DataFrame:
    return uncertainty.model_uncertainty(_scores(spark, folder))


def write_metrics_json_job(spark: SparkSession, folder: str) -> DataFrame:
    records = evaluation.metrics_records(_scores(spark, folder))
    path = evaluation.write_metrics_json(records, scratch_path(spark, "metrics-json"))
    return spark.read.schema(records.schema).option("multiLine", True).json(path)



# Landing area and ingest ---------------------------------------------------

def _landing(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "landing_files"), read_table(spark, folder, "landing_lines"),
            read_table(spark, folder, "target_columns"))


def list_landing_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.latest_csv_files(read_table(spark, folder, "landing_files"))


def clean_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, _ = _landing(spark, folder)
    eligible = landing.eligible_arrivals(arrivals).select("file_id")
    return landing.header_fields(lines.join(eligible, "file_id", "left_semi"))


def conform_to_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, target = _landing(spark, folder)
    eligible = landing.eligible_arrivals(arrivals).select("file_id")
    return landing.column_positions(lines.join(eligible, "file_id", "left_semi"), target)


def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, _ = _landing(spark, folder)
    texts = landing.timestamp_texts(landing.eligible_arrivals(arrivals), lines)
    return texts.withColumn("ts", parse_flow_timestamp("raw"))


def csv_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, target = _landing(spark, folder)
    status = ingest.ingest_latest(spark, scratch_path(spark, "flows"), arrivals, lines, target)
    return status.select("source_file", "file_id", "status", "n_rows")


def ingest_file_status_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, target = _landing(spark, folder)
    return ingest.file_status(arrivals, lines, target)


def csv_ingest_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, target = _landing(spark, folder)
    return ingest.upsert_latest(spark, scratch_path(spark, "flows-upsert"), arrivals, lines, target)


def csv_ingest_resume_job(spark: SparkSession, folder: str) -> DataFrame:
    arrivals, lines, target = _landing(spark, folder)
    return ingest.ingest_incremental(spark, scratch_path(spark, "flows-incremental"), arrivals, lines, target)


def refresh_flow_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of a table into which all landed files were loaded, one arrival after the other."""
    return reports.refresh_reports(spark, scratch_path(spark, "reported-flows"), *_landing(spark, folder))


# Sampling and splitting ------------------------------------------------------

def stratified_fraction_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, counts = sampling.stratified_fraction(_keyed(spark, folder), rows=50_000)
    return counts.select("label", "rows_in").join(sampling.taken_counts(_delivered(sample, "fraction-sample")), "label", "left") \
        .select("label", "rows_in", F.coalesce("rows_taken", F.lit(0)).cast("bigint").alias("rows_taken"))


def stratified_cap_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, counts = sampling.stratified_cap(_keyed(spark, folder), rows=50_000)
    return counts.select("label", "rows_in").join(sampling.taken_counts(_delivered(sample, "capped-sample")), "label", "left") \
        .select("label", "rows_in", F.coalesce("rows_taken", F.lit(0)).cast("bigint").alias("rows_taken"))


def read_sampled_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, _ = sampling.read_sampled(_keyed(spark, folder), rows=50_000, positive=ATTACK)
    return sampling.taken_counts(_delivered(sample, "working-sample"))


def sample_per_class_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, counts = sampling.sample_per_class(read_flows(spark, folder, locate=True), per_group=150_000)
    taken = _delivered(sample, "class-sample").groupBy(F.col("is_benign").alias("__b")).agg(F.count(F.lit(1)).alias("taken"))
    return counts.join(taken, counts["is_benign"].eqNullSafe(taken["__b"]), "left").select(
        "is_benign", "rows_in", F.coalesce("taken", F.lit(0)).cast("bigint").alias("rows_taken"))


def random_split_job(spark: SparkSession, folder: str) -> DataFrame:
    split = _delivered(sampling.random_split(_keyed(spark, folder), test_share=0.3), "random-split")
    both = spark.createDataFrame([("train",), ("test",)], "split string")
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    return both.join(counts, "split", "left").select(
        "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def stratified_split_job(spark: SparkSession, folder: str) -> DataFrame:
    split = _delivered(sampling.stratified_split(_keyed(spark, folder), test_share=0.2, positive=MALICIOUS), "stratified-split")
    counts = split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("rows"))
    cells = split.select("label").distinct().select(
        "label", F.explode(F.array(F.lit("train"), F.lit("test"))).alias("split"))
    return cells.join(counts, ["label", "split"], "left").select(
        "label", "split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def audit_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, _ = sampling.read_sampled(_keyed(spark, folder), rows=200_000, positive=MALICIOUS,
                                      keep_row_id=True)
    sample = reliable(sample)
    export = sampling.audit_sample(sample, rows=50_000)
    path = scratch_path(spark, "audit-sample")
    sinks.write_csv(export, path)
    exported = spark.read.option("header", True).csv(path).groupBy("label") \
        .agg(F.count(F.lit(1)).alias("exported"))
    sampled = sample.groupBy("label").agg(F.count(F.lit(1)).alias("sampled"))
    return sampled.join(exported, "label", "left").select(
        "label", F.col("sampled").cast("bigint"), F.coalesce("exported", F.lit(0)).cast("bigint").alias("exported"))


def store_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    sample, _ = sampling.read_sampled(_keyed(spark, folder), rows=50_000, positive=ATTACK)
    path = scratch_path(spark, "sample-table")
    sinks.overwrite_table(sample, path)
    return spark.read.parquet(path).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))


# Features, rebalancing and models ----------------------------------------------

def scale_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return feats.fit_scale_factors(cleaning.numeric_features(_flows(spark, folder)))


def assemble_features_job(spark: SparkSession, folder: str) -> DataFrame:
    flows = _flows(spark, folder)
    numeric, categorical = feats.feature_names(flows, categorical=("protocol",))
    filled = flows.select(*[feats._filled(c, flows.schema[c].dataType).alias(c) for c in numeric])
    factors = feats.factors_dict(feats.fit_scale_factors(filled))
    return feats.assemble(flows, factors, numeric, categorical, positive=MALICIOUS)


def smote_job(spark: SparkSession, folder: str) -> DataFrame:
    flows = sampling.with_row_identity(_flows(spark, folder))
    numeric = cleaning.numeric_feature_columns(flows, exclude=("label", "timestamp", sampling.ROW_ID))
    filled = cleaning.numeric_features(flows, exclude=("label", "timestamp", sampling.ROW_ID))
    factors = feats.factors_dict(feats.fit_scale_factors(filled))
    x = feats.assemble(flows, factors, numeric, [], positive=MALICIOUS, keep=(sampling.ROW_ID,))
    out = _delivered(rebalance.smote(x), "rebalanced-flows")
    return out.groupBy("label", "synthetic").agg(F.count(F.lit(1)).alias("rows"))


def train_random_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_random_forest(spark, _keyed(spark, folder), training.BASIC)


def train_logistic_job(spark: SparkSession, folder: str) -> DataFrame:
    return training.train_logistic(spark, _keyed(spark, folder), training.FULL)


def train_models_job(spark: SparkSession, folder: str) -> DataFrame:
    prepared, fitted = training.train_models(spark, _keyed(spark, folder), training.FULL)
    scored = reliable(training.scored_by_model(prepared, fitted))
    comparison = evaluation.model_comparison(scored, positive=MALICIOUS)
    n_train, n_test = prepared.train.count(), prepared.test.count()
    return comparison.select("model", F.lit(n_train).alias("train_rows"), F.lit(n_test).alias("test_rows"),
                             "roc_auc", "f1_positive")


def _basic_forest(spark: SparkSession, folder: str):
    prepared = training.prepare(_keyed(spark, folder), training.BASIC)
    return prepared, models.fit(training.forest_for(training.BASIC), prepared.train, prepared.positive)


def score_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    _, model = _basic_forest(spark, folder)
    flows = _flows(spark, folder)
    numeric = cleaning.numeric_feature_columns(flows)
    x = feats.assemble(flows, {}, numeric, [], positive=ATTACK,
                       keep=("timestamp", "src_ip", "dst_ip", "dst_port"))
    return models.score(model, x, ATTACK, NEGATIVE, keep=("timestamp", "src_ip", "dst_ip", "dst_port", "label"))


def save_model_job(spark: SparkSession, folder: str) -> DataFrame:
    prepared, model = _basic_forest(spark, folder)
    path = models.save(model, scratch_path(spark, "forest-model"))
    reloaded = models.load(path)
    test = reliable(prepared.test.withColumn("__row", F.monotonically_increasing_id()))
    a = models.score(model, test, ATTACK, NEGATIVE, keep=("__row",))
    b = models.score(reloaded, test, ATTACK, NEGATIVE, keep=("__row",)) \
        .withColumnRenamed("predicted", "p2").withColumnRenamed("score", "s2")
    both = a.join(b, "__row")
    return both.agg(F.count(F.lit(1)).alias("rows_scored"),
                    F.count_if(F.col("predicted") == F.col("p2")).alias("same_prediction"),
                    F.max(F.abs(F.col("score") - F.col("s2"))).alias("max_score_difference")) \
        .select(F.lit(path).alias("model_path"), "*")


def top_features_job(spark: SparkSession, folder: str) -> DataFrame:
    prepared = training.prepare(_keyed(spark, folder), training.FULL)
    model = models.fit(training.forest_for(training.FULL), prepared.train, prepared.positive)
    return models.importances(spark, model, prepared.names, top=20)


def evaluate_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out report of the basic forest with its AUC and, per actual class, predictions per class."""
    prepared, model = _basic_forest(spark, folder)
    return evaluation.evaluate_model(model, prepared.test, "random_forest", ATTACK, NEGATIVE)


def detect_landed_attacks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a detector on the flow table, then raise alerts in the landed CSV files."""
    model = detection.train_detector(_flows(spark, folder), scratch_path(spark, "detector"))
    return detection.detect_in_landed_files(spark, model, *_landing(spark, folder), scratch_path(spark, "detection"))


def classify_attack_types_job(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out results, by label, of a forest that tells benign traffic and all attack types apart."""
    return detection.classify_attack_types(_flows(spark, folder), scratch_path(spark, "attack-types"))


def tune_detectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated candidates for the attack detector, with the chosen one's result on untouched flows."""
    return detection.tune_detectors(_flows(spark, folder), scratch_path(spark, "tuned-detector"))


def detector_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detectors trained on the flows before 30 March 2026, evaluated week by week after that."""
    return detection.detector_aging(_flows(spark, folder), "2026-03-30 00:00:00", scratch_path(spark, "aging-detectors"))


# Forecasting ---------------------------------------------------------------

def _forecastable_by_type(spark: SparkSession, folder: str) -> DataFrame:
    series = timeseries.attacks_by_type(_flows(spark, folder))
    keep = timeseries.forecastable_series(series).select("attack_type")
    return series.join(keep, "attack_type", "left_semi")


def per_host_hourly_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.forecast_hosts(_flows(spark, folder))


def attack_outlook_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.attack_outlook(_flows(spark, folder))


def attack_incidents_job(spark: SparkSession, folder: str) -> DataFrame:
    return incidents.attack_incidents(_flows(spark, folder), read_flows(spark, folder, "branch_flows"))


def flow_feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's features before and from 30 March 2026 on, when measures changed."""
    tables = [drift.feature_drift(read_flows(spark, folder, name), "2026-03-30 00:00:00")
              .select(F.lit(name).alias("flow_table"), "*") for name in ("network_flows", "branch_flows")]
    return tables[0].unionByName(tables[1])


def seasonal_naive_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.seasonal_naive(_forecastable_by_type(spark, folder), ["attack_type"], steps=168,
                                   period=24, z=forecast.Z80)


def forecast_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.backtest(timeseries.attacks_by_type(_flows(spark, folder)))


def forecast_attacks_job(spark: SparkSession, folder: str) -> DataFrame:
    series = timeseries.attacks_over_time(_flows(spark, folder))
    return forecast.whole_table_sarima(series, order=(1, 1, 1), seasonal=(0, 1, 1, 24), steps=48,
                                       z=forecast.Z95)


def forecast_attacks_per_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.sarima(_forecastable_by_type(spark, folder), ["attack_type"], order=(1, 0, 1),
                           seasonal=(1, 0, 1, 24), steps=168, z=forecast.Z80)


# Approximate statistics ------------------------------------------------------

def approx_distinct_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.distinct_sources(_flows(spark, folder))


def approx_duration_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.duration_quantiles(_flows(spark, folder))


def approx_top_ports_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_ports(_flows(spark, folder), k=15)


# Generated tables and end-to-end runs -----------------------------------------

def generate_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a table shaped like the given flow table: same days, volume and spike days.

    The date range, the mean rows per day, the spike days (days where attacks
    are the majority) and the range of every measure come from the given table;
    the generated table is written under the checkpoint folder and summarised per day.
    """
    import datetime as dt
    flows = _flows(spark, folder)
    daily = profiling.daily_class_balance(flows).groupBy("day").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == ATTACK, F.col("n")).otherwise(0)).alias("a"))
    extent = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"), F.sum("n").alias("rows")).first()
    if extent["lo"] is None:
        return spark.createDataFrame([], "day date, rows bigint, attacks bigint, spike boolean")
    spikes = [r["day"] for r in daily.where(F.col("a") * 2 > F.col("n")).select("day").collect()]
    n_days = (extent["hi"] - extent["lo"]).days + 1
    per_day = max(1, int(extent["rows"] / n_days))
    generated = synthetic.generate_flows(spark, extent["lo"], extent["hi"], per_day,
                                         synthetic.measure_ranges(flows), spike_days=spikes, seed=42,
                                         source_file="generated_flows.csv")
    path = scratch_path(spark, "generated-flows")
    generated.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    spike_days = [F.lit(d.isoformat()) for d in spikes] if spikes else [F.lit(dt.date.min.isoformat())]
    return (stored.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(~F.col("label").isin("Benign")).alias("attacks"))
            .withColumn("spike", F.col("day").cast("string").isin(*spike_days)))


def basic_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.basic_run(spark, _keyed(spark, folder), scratch_path(spark, "basic-run"))


def full_run_job(spark: SparkSession, folder: str) -> DataFrame:
    return pipelines.full_run(spark, _keyed(spark, folder), scratch_path(spark, "full-run"))
