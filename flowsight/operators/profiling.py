"""Profiling aggregations over the flow table.

Every operator here is built from hash aggregations (partial on the map
side, final after one shuffle on the grouping key), so a hot key such as a
destination that receives a tenth of all flows is pre-aggregated in every
task before it is shuffled.  Distinct-row counts shuffle a 128-bit row
fingerprint, not the row.  Distinct counts are planned by Spark as a
two-phase aggregation on (key, distinct column), which also bounds the
state of a hot key by its number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from flowsight.functions.labels import (ATTACK, MALICIOUS, NEGATIVE, attack_flag,
                                        normalized_label)
from flowsight.functions.sqltext import IS_ATTACK, normalized
from flowsight.operators.cleaning import row_fingerprint

# Port and protocol columns looked up by exact name, as different sensors name them.
PORT_COLUMNS = ("dst_port", "src_port", "destination_port", "source_port",
                "Dst Port", "Src Port", "Destination Port", "Source Port")
PROTOCOL_COLUMNS = ("protocol", "Protocol", "ProtocolName")


def row_count(flows: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return flows.agg(F.count(F.lit(1)).alias("n"))


def table_extent(flows: DataFrame, ts: str = "timestamp") -> DataFrame:
    """One row: row count, first and last non-null timestamp."""
    return flows.agg(F.count(F.lit(1)).alias("n"), F.min(ts).alias("first_ts"),
                     F.max(ts).alias("last_ts"))


def class_balance(flows: DataFrame, label: str = "label", negative: str = NEGATIVE,
                  positive: str = MALICIOUS) -> DataFrame:
    """Rows per normalised class, ordered by class."""
    return (flows.groupBy(normalized_label(label, negative, positive).alias("label"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy("label"))


def label_distribution(flows: DataFrame, label: str = "label") -> DataFrame:
    """Rows per upper-cased raw label (no trimming), largest first; null is a group."""
    return (flows.groupBy(F.upper(F.col(label)).alias("label"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "label"))


def label_normalization(flows: DataFrame, label: str = "label", negative: str = NEGATIVE,
                        positive: str = ATTACK) -> DataFrame:
    """One row per distinct raw label with its normalised class and row count.

    The label column is aggregated first, so normalisation runs once per
    distinct spelling rather than once per row.
    """
    counts = flows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "label",
        normalized_label("label", negative, positive).alias("normalized"),
        attack_flag("label").cast("int").alias("is_attack"),
        "n")


def missing_value_profile(flows: DataFrame) -> DataFrame:
    """Null, NaN, infinite and blank counts for every column, in one pass."""
    aggs, rows = [], []
    for i, field in enumerate(flows.schema.fields):
        c = f"`{field.name}`"
        aggs.append(F.expr(f"count_if({c} IS NULL) AS nul_{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.expr(f"count_if(isnan({c})) AS nan_{i}"))
            aggs.append(F.expr(f"count_if({c} IN (double('inf'), double('-inf'))) AS inf_{i}"))
            nan, inf = f"nan_{i}", f"inf_{i}"
        else:
            nan = inf = "0L"
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.expr(f"count_if(trim(BOTH ' \\t\\r\\n\\u000C\\u000B' FROM {c}) = '') AS emp_{i}"))
            emp = f"emp_{i}"
        else:
            emp = "0L"
        name = field.name.replace("'", "\\'")
        rows.append(f"'{name}', {i + 1}, nul_{i}, {nan}, {inf}, {emp}")
    wide = flows.agg(*aggs)
    return wide.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS (column_name, position, n_null, n_nan, n_infinite, n_empty)"
    ).select("column_name", F.col("position").cast("int"),
             *[F.col(c).cast("bigint") for c in ("n_null", "n_nan", "n_infinite", "n_empty")])


def source_file_summary(flows: DataFrame, ts: str = "timestamp", label: str = "label") -> DataFrame:
    """Per capture file: rows, distinct rows, attacks and time range.

    Rows are first reduced to (file, 128-bit row fingerprint) with their
    attack flag and time, and aggregated per fingerprint; a row and its
    repeats share a file, so a second, small aggregation per file gives all
    counts.  Only a few fixed-width columns are shuffled, never the row.
    """
    keyed = flows.select("source_file", attack_flag(label).alias("__a"), F.col(ts).alias("__t"),
                         *row_fingerprint(flows))
    distinct_rows = keyed.groupBy("source_file", "__fa", "__fb").agg(
        F.count(F.lit(1)).alias("__k"), F.sum("__a").alias("__a"),
        F.min("__t").alias("__lo"), F.max("__t").alias("__hi"))
    return distinct_rows.groupBy("source_file").agg(
        F.sum("__k").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum("__a").alias("n_attacks"),
        F.min("__lo").alias("first_ts"),
        F.max("__hi").alias("last_ts"),
    ).select("source_file", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
             F.col("n_attacks").cast("bigint"), "first_ts", "last_ts")


def target_host_summary(flows: DataFrame, ts: str = "timestamp", label: str = "label") -> DataFrame:
    """Per destination host: flows, attacks, distinct sources and active period."""
    return flows.groupBy("dst_ip").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.sum(attack_flag(label)).cast("bigint").alias("n_attacks"),
        F.countDistinct("src_ip").alias("n_sources"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    )


def daily_class_balance(flows: DataFrame, ts: str = "timestamp", label: str = "label",
                        negative: str = NEGATIVE, positive: str = ATTACK) -> DataFrame:
    """Rows per calendar day and normalised class; rows without time are ignored."""
    return (flows.where(F.col(ts).isNotNull())
            .groupBy(F.to_date(ts).alias("day"), normalized_label(label, negative, positive).alias("label"))
            .agg(F.count(F.lit(1)).alias("n")))


def top_attack_sources(flows: DataFrame, k: int = 20, label: str = "label") -> DataFrame:
    """The ``k`` sources sending the most attack flows, with their distinct targets."""
    per_source = (flows.where(F.col("src_ip").isNotNull() & (attack_flag(label) == 1))
                  .groupBy("src_ip")
                  .agg(F.count(F.lit(1)).alias("n_attacks"),
                       F.countDistinct("dst_ip").alias("n_targets")))
    top = per_source.orderBy(F.desc("n_attacks"), F.asc("src_ip")).limit(k)
    # The window runs over at most k rows left by the top-k.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n_attacks"), F.asc("src_ip"))).alias("rank"),
        "src_ip", "n_attacks", "n_targets")


def port_attack_profile(flows: DataFrame, label: str = "label") -> DataFrame:
    """Flows, attacks and attack share per (protocol, destination port) with attacks."""
    return (flows.groupBy("protocol", "dst_port")
            .agg(F.count(F.lit(1)).alias("n_flows"),
                 F.sum(attack_flag(label)).cast("bigint").alias("n_attacks"))
            .where(F.col("n_attacks") > 0)
            .withColumn("attack_share", F.col("n_attacks") / F.col("n_flows")))


def scan_sources(flows: DataFrame, min_ports: int = 5, every: str = "1 hour",
                 ts: str = "timestamp") -> DataFrame:
    """Sources that contact at least ``min_ports`` distinct destination ports in one bucket.

    A port scan shows as one source touching many ports in a short time.  Per
    (src_ip, bucket): flows, distinct destination ports and distinct targets.
    Rows without source or time are left out.  Grouping by bucket keeps a hot
    source's flows spread over many groups, and the distinct counts are
    pre-aggregated on the map side.
    """
    timed = flows.where(F.col("src_ip").isNotNull() & F.col(ts).isNotNull())
    return (timed.groupBy("src_ip", F.window(ts, every).start.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_flows"),
                 F.countDistinct("dst_port").alias("n_ports"),
                 F.countDistinct("dst_ip").alias("n_targets"))
            .where(F.col("n_ports") >= min_ports))


def weekly_attack_pattern(flows: DataFrame, ts: str = "timestamp", label: str = "label") -> DataFrame:
    """Flows, attacks and attack share per (ISO weekday 1-7, hour of day 0-23).

    Shows when attacks concentrate (nights, weekends).  Rows without time are
    left out; at most 168 groups, each pre-aggregated in every task.
    """
    timed = flows.where(F.col(ts).isNotNull())
    return (timed.groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_flows"), F.sum(attack_flag(label)).cast("bigint").alias("n_attacks"))
            .withColumn("attack_share", F.col("n_attacks") / F.col("n_flows")))


def top_values(flows: DataFrame, candidates, k: int = 15, keep_null: bool = False) -> DataFrame:
    """The ``k`` most frequent values of each candidate column present.

    Columns are matched by exact, case-sensitive name.  Values are compared as
    text; ties go by value ascending with null last.  All columns are counted
    in one scan: each row is unpivoted into (column, value) pairs and a single
    aggregation counts the pairs.  The per-column ranking window then sees one
    row per distinct value, and Spark limits each window group to ``k`` rows
    before sorting it.
    """
    present = [c for c in candidates if c in flows.columns]
    if not present:
        return flows.sparkSession.createDataFrame(
            [], "column_name string, value string, n bigint, rank int")
    pairs = flows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in present])).alias("p")).select("p.column_name", "p.value")
    if not keep_null:
        pairs = pairs.where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", "value", "n", F.col("rank").cast("int")))


def top_ports(flows: DataFrame, k: int = 15) -> DataFrame:
    return top_values(flows, PORT_COLUMNS, k, keep_null=False)


def top_protocols(flows: DataFrame, k: int = 15) -> DataFrame:
    return top_values(flows, PROTOCOL_COLUMNS, k, keep_null=True)


# Reference SQL, one statement per result, over a view named network_flows.

ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n FROM network_flows"

TABLE_EXTENT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM network_flows
"""

CLASS_BALANCE_SQL = f"""
SELECT {normalized('BENIGN', 'MALICIOUS')} AS label, CAST(count(*) AS BIGINT) AS n
FROM network_flows GROUP BY 1
"""

LABEL_DISTRIBUTION_SQL = """
SELECT upper(label) AS label, CAST(count(*) AS BIGINT) AS n FROM network_flows GROUP BY 1
"""

NORMALIZE_LABELS_SQL = f"""
SELECT label, {normalized('BENIGN', 'ATTACK')} AS normalized,
       CAST({IS_ATTACK} AS INTEGER) AS is_attack, CAST(count(*) AS BIGINT) AS n
FROM network_flows GROUP BY label
"""

MISSING_VALUE_PROFILE_SQL = """
WITH cols AS (
  SELECT column_name, column_index AS position, data_type
  FROM duckdb_columns() WHERE table_name = 'network_flows'
), src AS (
  SELECT CAST(COLUMNS(*) AS VARCHAR) FROM network_flows
), long AS (
  FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT c.column_name, CAST(c.position AS INTEGER) AS position,
       CAST(count_if(v IS NULL) AS BIGINT) AS n_null,
       CAST(count_if(c.data_type = 'DOUBLE' AND lower(v) = 'nan') AS BIGINT) AS n_nan,
       CAST(count_if(c.data_type = 'DOUBLE' AND lower(v) IN ('inf', '-inf', 'infinity', '-infinity')) AS BIGINT)
         AS n_infinite,
       CAST(count_if(c.data_type = 'VARCHAR' AND regexp_full_match(v, '[ \\t\\r\\n\\f\\v]*')) AS BIGINT) AS n_empty
FROM cols c JOIN long l ON l.column_name = c.column_name
GROUP BY c.column_name, c.position
"""

SOURCE_FILE_SUMMARY_SQL = f"""
WITH d AS (
  SELECT *, count(*) AS k FROM network_flows GROUP BY ALL
)
SELECT source_file, CAST(sum(k) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct,
       CAST(sum(k * {IS_ATTACK}) AS BIGINT) AS n_attacks,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM d GROUP BY source_file
"""

TARGET_HOST_SUMMARY_SQL = f"""
SELECT dst_ip, CAST(count(*) AS BIGINT) AS n_flows, CAST(sum({IS_ATTACK}) AS BIGINT) AS n_attacks,
       CAST(count(DISTINCT src_ip) AS BIGINT) AS n_sources,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM network_flows GROUP BY dst_ip
"""

DAILY_CLASS_BALANCE_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, {normalized('BENIGN', 'ATTACK')} AS label,
       CAST(count(*) AS BIGINT) AS n
FROM network_flows WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

TOP_ATTACK_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_attacks DESC, src_ip) AS INTEGER) AS rank,
       src_ip, n_attacks, n_targets
FROM (
  SELECT src_ip, CAST(count(*) AS BIGINT) AS n_attacks, CAST(count(DISTINCT dst_ip) AS BIGINT) AS n_targets
  FROM network_flows WHERE src_ip IS NOT NULL AND {IS_ATTACK} = 1 GROUP BY src_ip
) QUALIFY rank <= 20
"""

PORT_ATTACK_PROFILE_SQL = f"""
SELECT protocol, dst_port, CAST(count(*) AS BIGINT) AS n_flows,
       CAST(sum({IS_ATTACK}) AS BIGINT) AS n_attacks,
       sum({IS_ATTACK}) / count(*) AS attack_share
FROM network_flows GROUP BY protocol, dst_port HAVING sum({IS_ATTACK}) > 0
"""

PORT_SCAN_SOURCES_SQL = """
SELECT src_ip, CAST(date_trunc('hour', "timestamp") AS TIMESTAMP) AS bucket, CAST(count(*) AS BIGINT) AS n_flows,
       CAST(count(DISTINCT dst_port) AS BIGINT) AS n_ports, CAST(count(DISTINCT dst_ip) AS BIGINT) AS n_targets
FROM network_flows WHERE src_ip IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT dst_port) >= 5
"""

WEEKLY_ATTACK_PATTERN_SQL = f"""
SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_flows, CAST(sum({IS_ATTACK}) AS BIGINT) AS n_attacks,
       sum({IS_ATTACK}) / count(*) AS attack_share
FROM network_flows WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

TOP_PORTS_SQL = """
WITH v AS (
  SELECT 'dst_port' AS column_name, CAST(dst_port AS VARCHAR) AS value FROM network_flows
  UNION ALL
  SELECT 'src_port', src_port FROM network_flows
), c AS (
  SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS rank
FROM c QUALIFY rank <= 15
"""

TOP_PROTOCOLS_SQL = """
WITH c AS (
  SELECT 'protocol' AS column_name, CAST(protocol AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n
  FROM network_flows GROUP BY 2
)
SELECT column_name, value, n,
       CAST(row_number() OVER (ORDER BY n DESC, value NULLS LAST) AS INTEGER) AS rank
FROM c QUALIFY rank <= 15
"""
