"""Drift: how far the distribution of each numeric feature moved between two periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.operators.cleaning import missing_sql, numeric_feature_columns

# Evenly spaced ranks kept per feature and period, and the sketch's accuracy.
RANKS = 400
ACCURACY = 4000


def feature_drift(flows: DataFrame, split_at: str, limit: float = 0.15) -> DataFrame:
    """Kolmogorov-Smirnov distance of every numeric feature before and from ``split_at`` on.

    Null, NaN and infinite values count as lower than every number.  One pass
    keeps ``RANKS`` approximate quantiles per feature and period, which fixes each
    distribution to within 0.2% and the distance to within 0.4%.  Without rows in
    a period the distance is null.  Rows without a timestamp are ignored.
    """
    types = {f.name: f.dataType for f in flows.schema.fields}
    features = numeric_feature_columns(flows)
    ranks = ", ".join(f"{(i + 0.5) / RANKS}D" for i in range(RANKS))
    periods = {"baseline": f"timestamp < TIMESTAMP_NTZ'{split_at}'", "current": f"timestamp >= TIMESTAMP_NTZ'{split_at}'"}
    totals, stacked = [], []
    for period, inside in periods.items():
        totals.append(f"count_if({inside}) AS {period}_rows")
        for i, c in enumerate(features):
            missing = missing_sql(c, types[c])
            totals.append(f"count_if({inside} AND {missing}) AS {period}_m{i}")
            totals.append(f"percentile_approx(CASE WHEN {inside} AND NOT {missing} THEN CAST(`{c}` AS DOUBLE) END, "
                          f"array({ranks}), {ACCURACY}) AS {period}_q{i}")
    for i, c in enumerate(features):
        stacked.append(f"'{c}', baseline_m{i}, current_m{i}, baseline_q{i}, current_q{i}")
    stats = flows.selectExpr("timestamp", *[f"`{c}`" for c in features]).selectExpr(*totals).selectExpr(
        "baseline_rows", "current_rows", f"stack({len(features)}, {', '.join(stacked)}) AS "
        "(feature, baseline_missing, current_missing, baseline_q, current_q)")
    keys = ["feature", "baseline_rows", "current_rows", "baseline_missing", "current_missing"]
    # The first point stands below every number: there only missing values count.
    points = stats.selectExpr(*keys, """inline(concat(
        array(named_struct('v', CAST(NULL AS DOUBLE), 'baseline', 0, 'current', 0)),
        transform(coalesce(baseline_q, array()), x -> named_struct('v', x, 'baseline', 1, 'current', 0)),
        transform(coalesce(current_q, array()), x -> named_struct('v', x, 'baseline', 0, 'current', 1))))""")
    up_to = Window.partitionBy("feature").orderBy("v")

    def share(period: str):
        missing = F.try_divide(F.col(f"{period}_missing"), F.col(f"{period}_rows"))
        return missing + (1 - missing) * F.sum(period).over(up_to) / RANKS

    return (points.withColumn("gap", F.abs(share("baseline") - share("current")))
            .groupBy(*keys).agg(F.max("gap").alias("ks")).withColumn("drifted", F.col("ks") > limit))
