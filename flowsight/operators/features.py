"""Model inputs: per-feature scale factors and assembled feature arrays.

Scaling divides by the population standard deviation without centring, and
leaves constant features unchanged.  MLlib's ``StandardScaler`` uses the
sample deviation, so the factors are fitted here with one ``stddev_pop``
aggregation (78 partial aggregates in a single pass) and applied as a column
expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from flowsight.functions.labels import MALICIOUS, NEGATIVE, normalized_label
from flowsight.operators.cleaning import filled_sql, select_features


def fit_scale_factors(features: DataFrame) -> DataFrame:
    """Per feature column: population deviation and factor (1/deviation, 1 when 0)."""
    cols = features.columns
    wide = features.agg(*[F.expr(f"stddev_pop(CAST(`{c}` AS DOUBLE)) AS d_{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', d_{i}" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, deviation)")
    dev = F.coalesce(F.col("deviation"), F.lit(0.0))
    return long.select("feature", dev.alias("deviation"),
                       F.when(dev == 0, F.lit(1.0)).otherwise(F.lit(1.0) / dev).alias("factor"))


def factors_dict(factors: DataFrame) -> dict[str, float]:
    """Scale factors on the driver: one number per feature column."""
    return {r["feature"]: float(r["factor"]) for r in factors.collect()}


def assemble(flows: DataFrame, factors: dict[str, float], numeric: list[str], categorical: list[str],
             label: str = "label", negative: str = NEGATIVE, positive: str = MALICIOUS,
             keep=()) -> DataFrame:
    """``features`` array: scaled numerics (missing and infinite as 0), then raw categoricals.

    Categorical values enter unencoded, null as 0.  ``label`` is normalised.
    """
    types = {f.name: f.dataType for f in flows.schema.fields}
    scaled = [f"CAST({filled_sql(c, types[c])} AS DOUBLE) * {factors.get(c, 1.0)!r}D" for c in numeric]
    raw = [f"coalesce(CAST(`{c}` AS DOUBLE), 0D)" for c in categorical]
    return flows.select(F.expr(f"array({', '.join(scaled + raw)})").alias("features"),
                        normalized_label(label, negative, positive).alias("label"),
                        *[F.col(f"`{k}`") for k in keep])


def _filled(c: str, dt: T.DataType):
    """Column of the value, or 0 when it is null, NaN or infinite."""
    return F.expr(filled_sql(c, dt))


def feature_names(flows: DataFrame, categorical=("protocol",), id_columns=()) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature names of a flow frame (full-preset rule)."""
    return select_features(flows.schema, label="label", id_columns=id_columns, categorical=categorical)


# Reference SQL over a view named network_flows.

_TEXT_OR_TIME = '"timestamp", label, source_file, flow_id, src_ip, src_port, dst_ip'

SCALE_FEATURES_SQL = f"""
WITH src AS (
  SELECT CAST(COLUMNS(* EXCLUDE ({_TEXT_OR_TIME})) AS DOUBLE) FROM network_flows
), long AS (
  FROM src UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
), d AS (
  SELECT feature, coalesce(stddev_pop(CASE WHEN isfinite(v) THEN v ELSE 0 END), 0) AS deviation
  FROM long GROUP BY feature
)
SELECT feature, deviation, CASE WHEN deviation = 0 THEN 1.0 ELSE 1.0 / deviation END AS factor FROM d
"""


def _assemble_features_sql() -> str:
    from flowsight.functions.sqltext import normalized
    from flowsight.schema import FLOW_SCHEMA
    numeric = [f.name for f in FLOW_SCHEMA.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType))
               and f.name not in ("protocol",)]

    def filled(c):
        return f'(CASE WHEN isfinite(CAST("{c}" AS DOUBLE)) THEN CAST("{c}" AS DOUBLE) ELSE 0 END)'
    devs = ",\n  ".join(f"coalesce(stddev_pop({filled(c)}), 0) AS s_{i}" for i, c in enumerate(numeric))
    parts = ",\n  ".join(f"{filled(c)} * (CASE WHEN s_{i} = 0 THEN 1.0 ELSE 1.0 / s_{i} END)"
                         for i, c in enumerate(numeric))
    return f"""
WITH f AS (SELECT
  {devs}
FROM network_flows)
SELECT [
  {parts},
  coalesce(CAST(protocol AS DOUBLE), 0)
] AS features, {normalized('BENIGN', 'MALICIOUS')} AS label
FROM network_flows, f
"""


ASSEMBLE_FEATURES_SQL = _assemble_features_sql()
