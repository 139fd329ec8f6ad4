"""Forecasting hourly attack counts, one model per series key.

Flows are first reduced to gap-free hourly series (``timeseries``), so the
forecasting input is small: one row per key and hour.  Each key's series is
fitted independently:

* ``seasonal_naive`` has a closed form and runs as plain DataFrame
  operations (a window per key over its buckets, then a join of the last
  period with the exploded horizon);
* ``sarima`` fits SARIMA(p,d,q)(P,D,Q,s) per key inside
  ``groupBy(keys).applyInPandas``, so keys are fitted in parallel on
  executors.  A group is one series, whose length is bounded by the time
  range, not by the number of flows.

Output, per key and step: bucket (one bucket after the last, and so on),
forecast, lower_ci and upper_ci (Gaussian, not clipped at 0) and a status.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from flowsight.functions import sarima as kernel
from flowsight.functions.sqltext import IS_ATTACK
from flowsight.operators.timeseries import (attacks_by_host, attacks_over_time, bucket_length, bucket_start,
                                            forecastable_series)
from flowsight.session import reliable, ship_package

Z80 = 1.2815516
Z95 = 1.959964


def _bucket_ahead(every: str):
    """The bucket ``step`` buckets of length ``every`` after ``last``."""
    return F.expr(f"last + step * {bucket_length(every)}").alias("bucket")


def seasonal_naive(series: DataFrame, keys=("attack_type",), steps: int = 168, period: int = 24,
                   z: float = Z80, every: str = "1 hour") -> DataFrame:
    """Seasonal random walk of ``period``: repeat the last period; widen each cycle.

    sigma^2 is the mean squared seasonal difference; the h-step error is
    sigma * sqrt(floor((h-1)/period) + 1).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("bucket")
    indexed = (series.withColumn("t", F.row_number().over(w))
               .withColumn("d", F.col("attacks") - F.lag("attacks", period).over(w)))
    stats = indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.max("bucket").alias("last"),
        F.avg(F.col("d") * F.col("d")).alias("sigma2"))
    last = (indexed.join(stats, keys)
            .where(F.col("t") > F.col("n_buckets") - period)
            .select(*keys, (F.col("t") - (F.col("n_buckets") - period)).alias("p"), F.col("attacks").alias("y")))
    horizon = stats.select(*keys, "last", "sigma2",
                           F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    horizon = horizon.withColumn("p", (F.col("step") - 1) % period + 1)
    out = horizon.join(last, [*keys, "p"])
    stderr = F.sqrt(F.coalesce("sigma2", F.lit(0.0))) * F.sqrt(F.floor((F.col("step") - 1) / period) + 1)
    forecast = F.col("y").cast("double")
    return out.select(
        *keys, F.col("step").cast("int").alias("step"),
        _bucket_ahead(every),
        forecast.alias("forecast"), (forecast - F.lit(z) * stderr).alias("lower_ci"),
        (forecast + F.lit(z) * stderr).alias("upper_ci"), F.lit("ok").alias("status"))


def _sarima_group(keys, order, seasonal, steps, z, min_buckets, fit):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y = pdf["attacks"].to_numpy(dtype="float64")
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        base = {**{k: [v] * steps for k, v in key_vals.items()},
                "step": np.arange(1, steps + 1, dtype="int32"), "last": pdf["bucket"].iloc[-1]}
        if len(y) < min_buckets:
            status, mean, se = "too_short", np.full(steps, np.nan), np.full(steps, np.nan)
        else:
            try:
                fitted = fit(y, order, seasonal)
                mean, se = kernel.forecast(y, fitted, steps, order, seasonal)
                status = "ok" if fitted.converged and np.all(np.isfinite(mean)) else "not_converged"
            except (np.linalg.LinAlgError, ValueError, FloatingPointError):
                status, mean, se = "failed", np.full(steps, np.nan), np.full(steps, np.nan)
        return pd.DataFrame({**base, "forecast": mean, "lower_ci": mean - z * se,
                             "upper_ci": mean + z * se, "status": [status] * steps})
    return run


def sarima(series: DataFrame, keys=("attack_type",), order=(1, 0, 1), seasonal=(1, 0, 1, 24),
           steps: int = 168, z: float = Z80, min_buckets: int = 48, every: str = "1 hour", exact: bool = True) -> DataFrame:
    """Fit SARIMA per key in parallel and forecast ``steps`` buckets of length ``every`` ahead.

    The fit is by exact maximum likelihood or, where ``exact`` is false, by
    conditional sum of squares, which takes about a quarter of the time.
    """
    keys = list(keys)
    ship_package(series.sparkSession)
    key_types = {f.name: f.dataType.simpleString() for f in series.schema.fields}
    schema = ", ".join([f"{k} {key_types[k]}" for k in keys] + [
        "step int", "last timestamp_ntz", "forecast double", "lower_ci double",
        "upper_ci double", "status string"])
    return (series.select(*keys, "bucket", "attacks").groupBy(*keys)
            .applyInPandas(_sarima_group(keys, order, seasonal, steps, z, min_buckets,
                                         kernel.fit_exact if exact else kernel.fit), schema)
            .select(*keys, "step", _bucket_ahead(every), "forecast", "lower_ci", "upper_ci", "status"))


def whole_table_sarima(series: DataFrame, order=(1, 1, 1), seasonal=(0, 1, 1, 24), steps: int = 48,
                       z: float = Z95, min_buckets: int = 48, every: str = "1 hour") -> DataFrame:
    """SARIMA for a single series without keys (e.g. all attacks per hour)."""
    keyed = series.withColumn("series", F.lit("all"))
    return sarima(keyed, ["series"], order, seasonal, steps, z, min_buckets, every).drop("series")


def forecast_hosts(flows: DataFrame, host: str = "dst_ip", steps: int = 168, min_buckets: int = 48) -> DataFrame:
    """Forecast the hourly attacks on every host seen for at least ``min_buckets`` hours.

    There can be very many hosts, so their models get the quicker, conditional fit.
    A host without a fitted model gets the status 'failed' and null forecasts.
    """
    series = attacks_by_host(flows, host)
    keep = forecastable_series(series, [host], min_buckets).select(host)
    done = sarima(series.join(keep, host, "left_semi"), [host], steps=steps, min_buckets=min_buckets, exact=False)
    fitted = F.coalesce(F.abs("forecast") < float("inf"), F.lit(False)) & ~F.isnan("upper_ci")
    return done.select(host, "step", "bucket",
                       *[F.when(fitted, F.col(c)).alias(c) for c in ("forecast", "lower_ci", "upper_ci")],
                       F.when(fitted, "ok").otherwise("failed").alias("status"))


def backtest(series: DataFrame, keys=("attack_type",), held_out: int = 168, min_buckets: int = 216) -> DataFrame:
    """Hold out the last buckets of each series and compare two forecasts of them.

    Takes series of at least ``min_buckets`` buckets.  Both models see only the
    buckets before the held-out ones.  Returns per series: n_train (buckets seen),
    actual_total (attacks held out), naive_mae and sarima_mae (mean absolute
    error per bucket) and better, the model with the lower error.  Where SARIMA
    can't be fitted, its error is null and 'naive' is better; other series go on.
    """
    keys = list(keys)
    every = Window.partitionBy(*keys)
    aged = reliable(series.withColumns({"age": F.row_number().over(every.orderBy(F.desc("bucket"))),
                                        "buckets": F.count(F.lit(1)).over(every)}).filter(F.col("buckets") >= min_buckets))
    seen = aged.filter(F.col("age") > held_out).drop("age", "buckets")
    actual = aged.filter(F.col("age") <= held_out).select(*keys, "bucket", "buckets", "attacks")
    naive = seasonal_naive(seen, keys, steps=held_out).select(*keys, "bucket", F.col("forecast").alias("naive"))
    fitted = sarima(seen, keys, steps=held_out).select(*keys, "bucket", F.col("forecast").alias("sarima"))
    error = lambda model: F.avg(F.abs(F.col(model) - F.col("attacks")))
    fine = F.count_if(F.abs("sarima") < float("inf")) == held_out  # false for null, NaN and infinite forecasts
    return (actual.join(naive, [*keys, "bucket"]).join(fitted, [*keys, "bucket"], "left").groupBy(*keys)
            .agg((F.max("buckets") - held_out).alias("n_train"), F.sum("attacks").cast("bigint").alias("actual_total"),
                 error("naive").alias("naive_mae"), F.when(fine, error("sarima")).alias("sarima_mae"))
            .withColumn("better", F.when(F.col("sarima_mae") < F.col("naive_mae"), "sarima").otherwise("naive")))


def attack_outlook(flows: DataFrame, min_buckets: int = 48) -> DataFrame:
    """Attacks per hour, day, week and month, with hours and days continued for seven days.

    The flows are read once, into hours.  Forecasts repeat the last day of hours
    and the last week of days; shorter series than ``min_buckets`` get none.
    """
    hourly = reliable(attacks_over_time(flows))
    ahead = {"hour": (168, 24), "day": (7, 7)}
    rows = []
    for unit in ("hour", "day", "week", "month"):
        series = (hourly.groupBy(F.lit(unit).alias("frequency"), bucket_start("bucket", f"1 {unit}").alias("bucket"))
                  .agg(F.sum("attacks").alias("attacks")))
        rows.append(series.withColumn("kind", F.lit("observed")))
        if unit in ahead:
            steps, period = ahead[unit]
            keep = forecastable_series(series, ["frequency"], min_buckets).select("frequency")
            rows.append(seasonal_naive(series.join(keep, "frequency", "left_semi"), ["frequency"], steps, period,
                                       every=f"1 {unit}")
                        .select("frequency", "bucket", F.col("forecast").cast("bigint").alias("attacks"),
                                F.lit("forecast").alias("kind")))
    return reduce(DataFrame.unionByName, rows).select("frequency", "bucket", "kind", "attacks")


# Reference SQL of the outlook over a view named network_flows.

ATTACK_OUTLOOK_SQL = f"""
WITH units AS (
  SELECT * FROM (VALUES ('hour', INTERVAL 1 HOUR, 24, 168), ('day', INTERVAL 1 DAY, 7, 7),
                        ('week', INTERVAL 7 DAY, 0, 0), ('month', INTERVAL 1 MONTH, 0, 0)) u(frequency, len, period, steps)
), counts AS (
  SELECT frequency, date_trunc(frequency, "timestamp")::TIMESTAMP AS bucket, sum({IS_ATTACK}) AS attacks
  FROM network_flows, units WHERE "timestamp" IS NOT NULL GROUP BY ALL
), spine AS (
  SELECT u.frequency, unnest(generate_series(min(bucket), max(bucket), any_value(len))) AS bucket
  FROM counts JOIN units u USING (frequency) GROUP BY u.frequency
), series AS (
  SELECT frequency, bucket, coalesce(attacks, 0) AS attacks,
         row_number() OVER (PARTITION BY frequency ORDER BY bucket DESC) AS age,
         count(*) OVER (PARTITION BY frequency) AS n
  FROM spine LEFT JOIN counts USING (frequency, bucket)
)
SELECT frequency, bucket, 'observed' AS kind, CAST(attacks AS BIGINT) AS attacks FROM series
UNION ALL
SELECT frequency, bucket + (period * k) * len, 'forecast', CAST(attacks AS BIGINT)
FROM series JOIN units USING (frequency), generate_series(1, 7) g(k)
WHERE n >= 48 AND age <= period AND k <= steps // period
"""


# Reference SQL of the closed-form seasonal forecast per attack type.

SEASONAL_NAIVE_FORECAST_SQL_TEMPLATE = """
WITH series AS ({series_sql}),
keep AS (SELECT attack_type FROM series GROUP BY attack_type HAVING count(*) >= 48),
s AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.attack_type ORDER BY bucket) AS t,
         attacks - lag(attacks, 24) OVER (PARTITION BY s.attack_type ORDER BY bucket) AS d
  FROM series s JOIN keep USING (attack_type)
), st AS (
  SELECT attack_type, count(*) AS n, max(bucket) AS last, avg(d * d) AS sigma2 FROM s GROUP BY attack_type
), lastp AS (
  SELECT s.attack_type, s.t - (st.n - 24) AS p, s.attacks AS y
  FROM s JOIN st USING (attack_type) WHERE s.t > st.n - 24
), h AS (
  SELECT attack_type, last, sigma2, unnest(generate_series(1, 168)) AS step FROM st
)
SELECT h.attack_type, CAST(h.step AS INTEGER) AS step,
       CAST(h.last + h.step * INTERVAL 1 HOUR AS TIMESTAMP) AS bucket,
       CAST(l.y AS DOUBLE) AS forecast,
       l.y - 1.2815516 * sqrt(coalesce(h.sigma2, 0)) * sqrt(floor((h.step - 1) / 24) + 1) AS lower_ci,
       l.y + 1.2815516 * sqrt(coalesce(h.sigma2, 0)) * sqrt(floor((h.step - 1) / 24) + 1) AS upper_ci,
       'ok' AS status
FROM h JOIN lastp l ON l.attack_type = h.attack_type AND l.p = (h.step - 1) % 24 + 1
"""


def _seasonal_naive_sql() -> str:
    from flowsight.operators.timeseries import ATTACKS_BY_TYPE_HOURLY_SQL
    return SEASONAL_NAIVE_FORECAST_SQL_TEMPLATE.format(series_sql=ATTACKS_BY_TYPE_HOURLY_SQL)


SEASONAL_NAIVE_FORECAST_SQL = _seasonal_naive_sql()
