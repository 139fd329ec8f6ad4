"""Row-level cleaning and feature preparation of the flow table.

All of these are narrow projections or filters that fuse into the scan's
whole-stage code, except deduplication, which is one aggregation over every
column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from flowsight.functions.labels import ATTACK, NEGATIVE, normalized_label

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def normalize_labels(flows: DataFrame, label: str = "label", negative: str = NEGATIVE,
                     positive: str = ATTACK) -> DataFrame:
    """Replace the raw label with its normalised class, keeping every column."""
    return flows.withColumn(label, normalized_label(label, negative, positive))


def drop_null_timestamps(flows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Drop rows with no timestamp; a frame without that column is returned as is."""
    if ts not in flows.columns:
        return flows
    return flows.where(F.col(ts).isNotNull())


def null_timestamp_summary(flows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Per source file: input rows and the rows ``drop_null_timestamps`` keeps.

    Both counts come from one aggregation over the input, using the same
    predicate as the filter.
    """
    return flows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col(ts).isNotNull()).alias("rows_kept"))


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (names compared exactly), in order.

    Frames built from raw headers can carry a name twice; columns are renamed
    by position first, so the repeats can be told apart and dropped.
    """
    names = df.columns
    keep, seen = [], set()
    for i, name in enumerate(names):
        if name not in seen:
            seen.add(name)
            keep.append((i, name))
    positional = df.toDF(*[f"__c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"__c{i}").alias(name) for i, name in keep])


def dedup_flows(flows: DataFrame) -> DataFrame:
    """One row per distinct row over every column (null = null, NaN = NaN)."""
    return flows.dropDuplicates()


def row_fingerprint(df: DataFrame) -> list:
    """Two 64-bit hashes that identify a row's values (128 bits together).

    Equal rows (null equal to null, NaN equal to NaN, -0.0 equal to 0.0) get
    equal fingerprints.  Null positions enter through bitmasks, because the
    hash skips null values.  Counting distinct rows by fingerprint shuffles
    16 bytes per row instead of the row; two different rows collide with
    probability about n^2 / 2^129.
    """
    values, masks = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        values.append(c)
        masks.append(F.when(F.col(f"`{f.name}`").isNull(), F.lit(1 << (i % 62))).otherwise(F.lit(0)))
    parts = [sum(masks[j:j + 62], F.lit(0)) for j in range(0, len(masks), 62)]
    return [F.xxhash64(F.lit("fingerprint-a"), *parts, *values).alias("__fa"),
            F.xxhash64(F.lit("fingerprint-b"), *parts, *values).alias("__fb")]


def dedup_summary(flows: DataFrame) -> DataFrame:
    """Per source file: input rows and distinct rows.

    Rows are reduced to (source_file, 128-bit fingerprint) and counted per
    fingerprint (map-side partial aggregation collapses local repeats), then
    per file; since repeats share their file, both counts follow.  Only the
    file name and fingerprint are shuffled, never the full row.
    """
    keyed = flows.select("source_file", *row_fingerprint(flows))
    distinct_rows = keyed.groupBy("source_file", "__fa", "__fb").agg(F.count(F.lit(1)).alias("__k"))
    return distinct_rows.groupBy("source_file").agg(
        F.sum("__k").cast("bigint").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"))


def numeric_feature_columns(df: DataFrame, exclude=("label", "timestamp")) -> list[str]:
    """Numeric columns (not boolean) other than the excluded ones, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def missing_sql(c: str, dt: T.DataType) -> str:
    """SQL text: true when a value is null, NaN or infinite (the last two for floats)."""
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return f"(`{c}` IS NULL OR isnan(`{c}`) OR `{c}` IN (double('inf'), double('-inf')))"
    return f"(`{c}` IS NULL)"


def filled_sql(c: str, dt: T.DataType) -> str:
    """SQL text: the value, or 0 when it is null, NaN or infinite."""
    return f"CASE WHEN {missing_sql(c, dt)} THEN CAST(0 AS {dt.simpleString()}) ELSE `{c}` END"


def numeric_features(flows: DataFrame, exclude=("label", "timestamp")) -> DataFrame:
    """The basic model's feature table: numeric columns, missing and infinite set to 0.

    The fill is one SQL projection (compiled with the scan), not a Python UDF.
    """
    types = {f.name: f.dataType for f in flows.schema.fields}
    cols = numeric_feature_columns(flows, exclude)
    return flows.selectExpr(*[f"{filled_sql(c, types[c])} AS `{c}`" for c in cols])


def numeric_feature_summary(flows: DataFrame, exclude=("label", "timestamp")) -> DataFrame:
    """Per feature: position, rows, values set to 0 by the fill rule and the filled sum."""
    types = {f.name: f.dataType for f in flows.schema.fields}
    cols = numeric_feature_columns(flows, exclude)
    aggs = [F.expr("count(1) AS __rows")]
    for i, c in enumerate(cols):
        aggs.append(F.expr(f"count_if({missing_sql(c, types[c])}) AS z_{i}"))
        aggs.append(F.expr(f"sum(CAST({filled_sql(c, types[c])} AS DOUBLE)) AS s_{i}"))
    wide = flows.agg(*aggs)
    stack = ", ".join(f"'{c}', {i + 1}, z_{i}, s_{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        "__rows", f"stack({len(cols)}, {stack}) AS (feature, position, zeroed, value_sum)"
    ).select("feature", F.col("position").cast("int"), F.col("__rows").cast("bigint").alias("rows"),
             F.col("zeroed").cast("bigint"), F.coalesce("value_sum", F.lit(0.0)).alias("value_sum"))


def select_features(schema: T.StructType, label: str = "label", id_columns=(),
                    categorical=("protocol",)) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature names chosen from a schema.

    Categorical features are the configured columns that exist, in configured
    order.  Numeric features are numeric or boolean columns other than the
    label, id and categorical columns, in schema order.  The lists are disjoint.
    """
    names = schema.fieldNames()
    cats = [c for c in categorical if c in names]
    skip = {label, *id_columns, *cats}
    nums = [f.name for f in schema.fields
            if isinstance(f.dataType, (*_NUMERIC, T.BooleanType)) and f.name not in skip]
    return nums, cats


def feature_list(spark, schema: T.StructType, **kwargs) -> DataFrame:
    """``select_features`` as a DataFrame: feature, kind and final position."""
    nums, cats = select_features(schema, **kwargs)
    rows = [(n, "numeric", i + 1) for i, n in enumerate(nums)]
    rows += [(c, "categorical", len(nums) + i + 1) for i, c in enumerate(cats)]
    return spark.createDataFrame(rows, "feature string, kind string, position int")


# Inputs of the ten derived measures, and the measures themselves.
DERIVED_INPUTS = ("flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts",
                  "totlen_bwd_pkts", "fwd_pkt_len_max", "fwd_pkt_len_min", "bwd_pkt_len_max",
                  "bwd_pkt_len_min", "pkt_len_std")
DERIVED_OUTPUTS = ("fwd_pkts_s", "bwd_pkts_s", "flow_pkts_s", "flow_byts_s", "fwd_pkt_len_mean",
                   "bwd_pkt_len_mean", "pkt_len_min", "pkt_len_max", "pkt_len_mean", "pkt_len_var")


def derive_flow_metrics(flows: DataFrame) -> DataFrame:
    """Recompute the ten derived measures from their inputs, keeping all columns.

    Rates divide by the duration in seconds and are null for a zero duration;
    any null input gives null.
    """
    c = F.col
    seconds = c("flow_duration").cast("double") / F.lit(1_000_000.0)

    def rate(num):
        return F.when(c("flow_duration") == 0, F.lit(None).cast("double")) \
            .otherwise(num.cast("double") / seconds)

    def both(a, b, fn):
        return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(fn(a, b))

    fwd_mean = (c("fwd_pkt_len_max") + c("fwd_pkt_len_min")).cast("double") / 2
    bwd_mean = (c("bwd_pkt_len_max") + c("bwd_pkt_len_min")).cast("double") / 2
    new = {
        "fwd_pkts_s": rate(c("tot_fwd_pkts")),
        "bwd_pkts_s": rate(c("tot_bwd_pkts")),
        "flow_pkts_s": rate(c("tot_fwd_pkts") + c("tot_bwd_pkts")),
        "flow_byts_s": rate(c("totlen_fwd_pkts") + c("totlen_bwd_pkts")),
        "fwd_pkt_len_mean": fwd_mean,
        "bwd_pkt_len_mean": bwd_mean,
        "pkt_len_min": both(c("fwd_pkt_len_min"), c("bwd_pkt_len_min"), F.least).cast("bigint"),
        "pkt_len_max": both(c("fwd_pkt_len_max"), c("bwd_pkt_len_max"), F.greatest).cast("bigint"),
        "pkt_len_mean": (fwd_mean + bwd_mean) / 2,
        "pkt_len_var": c("pkt_len_std") * c("pkt_len_std"),
    }
    return flows.withColumns(new)


# Reference SQL over a view named network_flows.

DROP_NULL_TIMESTAMPS_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows_in,
       CAST(count("timestamp") AS BIGINT) AS rows_kept
FROM network_flows GROUP BY source_file
"""

DEDUP_FLOWS_SQL = """
WITH d AS (SELECT *, count(*) AS k FROM network_flows GROUP BY ALL)
SELECT source_file, CAST(sum(k) AS BIGINT) AS rows_in, CAST(count(*) AS BIGINT) AS rows_out
FROM d GROUP BY source_file
"""

NUMERIC_FEATURES_SQL = """
WITH cols AS (
  SELECT column_name,
         CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position
  FROM duckdb_columns()
  WHERE table_name = 'network_flows' AND data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
    AND column_name NOT IN ('label', 'timestamp')
), src AS (
  SELECT CAST(COLUMNS(* EXCLUDE ("timestamp", label, source_file, flow_id, src_ip, src_port, dst_ip)) AS DOUBLE)
  FROM network_flows
), long AS (
  FROM src UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
)
SELECT c.column_name AS feature, c.position,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(v IS NULL OR NOT isfinite(v)) AS BIGINT) AS zeroed,
       CAST(coalesce(sum(CASE WHEN isfinite(v) THEN v ELSE 0 END), 0) AS DOUBLE) AS value_sum
FROM cols c JOIN long l ON l.feature = c.column_name
GROUP BY c.column_name, c.position
"""

SELECT_FEATURES_SQL = """
WITH t AS (
  SELECT column_name, ordinal, data_type FROM target_columns
), nums AS (
  SELECT column_name AS feature, 'numeric' AS kind,
         row_number() OVER (ORDER BY ordinal) AS position
  FROM t WHERE data_type IN ('integer', 'bigint', 'double precision')
    AND column_name NOT IN ('label', 'protocol')
)
SELECT feature, kind, CAST(position AS INTEGER) AS position FROM nums
UNION ALL
SELECT 'protocol', 'categorical', CAST((SELECT count(*) FROM nums) + 1 AS INTEGER)
FROM t WHERE column_name = 'protocol'
"""

DERIVE_FLOW_METRICS_SQL = """
SELECT flow_duration, tot_fwd_pkts, tot_bwd_pkts, totlen_fwd_pkts, totlen_bwd_pkts,
       fwd_pkt_len_max, fwd_pkt_len_min, bwd_pkt_len_max, bwd_pkt_len_min, pkt_len_std,
       CASE WHEN flow_duration = 0 THEN NULL ELSE tot_fwd_pkts / (flow_duration / 1000000.0) END AS fwd_pkts_s,
       CASE WHEN flow_duration = 0 THEN NULL ELSE tot_bwd_pkts / (flow_duration / 1000000.0) END AS bwd_pkts_s,
       CASE WHEN flow_duration = 0 THEN NULL
            ELSE (tot_fwd_pkts + tot_bwd_pkts) / (flow_duration / 1000000.0) END AS flow_pkts_s,
       CASE WHEN flow_duration = 0 THEN NULL
            ELSE (totlen_fwd_pkts + totlen_bwd_pkts) / (flow_duration / 1000000.0) END AS flow_byts_s,
       (fwd_pkt_len_max + fwd_pkt_len_min) / 2.0 AS fwd_pkt_len_mean,
       (bwd_pkt_len_max + bwd_pkt_len_min) / 2.0 AS bwd_pkt_len_mean,
       CASE WHEN fwd_pkt_len_min IS NULL OR bwd_pkt_len_min IS NULL THEN NULL
            ELSE least(fwd_pkt_len_min, bwd_pkt_len_min) END AS pkt_len_min,
       CASE WHEN fwd_pkt_len_max IS NULL OR bwd_pkt_len_max IS NULL THEN NULL
            ELSE greatest(fwd_pkt_len_max, bwd_pkt_len_max) END AS pkt_len_max,
       ((fwd_pkt_len_max + fwd_pkt_len_min) / 2.0 + (bwd_pkt_len_max + bwd_pkt_len_min) / 2.0) / 2.0
         AS pkt_len_mean,
       pkt_len_std * pkt_len_std AS pkt_len_var
FROM network_flows
"""
