"""Exact sampling and splitting with quotas per class.

Spark's ``sample``/``sampleBy``/``randomSplit`` are Bernoulli draws: sizes are
only approximately right and the chosen rows change with the partitioning.
These operators take exact quotas instead.

Every row occurrence gets a uniform 63-bit priority from a hash of a stable
row identity and a salt (a different salt per operator keeps samples and
splits independent).  Taking the ``q`` smallest priorities of a class is a
uniform draw of ``q`` rows without replacement.  To find them without
sending a class to one task:

1. count rows per (class, top 16 bits of priority): a small histogram;
2. a running sum over that histogram (at most 65,536 rows per class) finds,
   per class, the bucket where the quota is crossed and how many rows it
   still needs;
3. only the rows inside that bucket (about 1/65,536 of the class, on narrow
   columns) are ranked, which gives each class a cutoff (priority, row id);
4. a final pass keeps the rows at or below their class's cutoff, a
   comparison with a broadcast table of one row per class.

Row identity (``__rid``): a hash of the row's content plus the copy number
among identical rows, so the same rows are drawn however a table is stored or
partitioned.  It travels with sampled rows into later splits.  Tables read
with ``read_flows(..., locate=True)`` also carry each row's place in its file:
the draw then runs on places, hashes and class labels only, and the drawn
places are joined with the table.  Operators return their rows without
``__rid`` unless asked to keep it (``keep_row_id``).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window, functions as F

from flowsight.functions.labels import ATTACK, MALICIOUS, NEGATIVE, normalized_label
from flowsight.functions.sqltext import normalized as normalized_sql
from flowsight.session import reliable
from flowsight.sources.tables import PLACE

_BITS = 16
_MASK63 = 0x7FFFFFFFFFFFFFFF
PRIO = "__prio"
ROW_ID = "__rid"
_CONTENT = "__h"

# Salts that make each operator's draw independent of the others.
SALT_FRACTION = "stratified-sample"
SALT_SPLIT = "random-split"
SALT_STRATIFIED_SPLIT = "stratified-split"
SALT_PER_CLASS = "per-class-sample"
SALT_AUDIT = "audit-sample"
SALT_FOLDS = "folds"


def with_row_identity(df: DataFrame) -> DataFrame:
    """Ensure a ``__rid`` column: a stable 64-bit identity of every row occurrence.

    It is a hash of every column plus the copy number among identical rows;
    copies are numbered per (row hash, input partition) and offset by a
    running count per row hash, so even a row repeated millions of times is
    numbered by many tasks.
    """
    if ROW_ID in df.columns:
        return df
    d = (df if _CONTENT in df.columns else df.withColumn(_CONTENT, _content_hash(df))).withColumn("__pid", F.spark_partition_id())
    local = d.withColumn("__i", F.row_number().over(
        Window.partitionBy("__h", "__pid").orderBy("__h")) - 1)
    per_part = d.groupBy("__h", "__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_part.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.partitionBy("__h").orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("__n")
    return (local.join(offsets, ["__h", "__pid"])
            .withColumn(ROW_ID, F.xxhash64(F.col("__h"), F.col("__off") + F.col("__i")))
            .drop("__h", "__pid", "__i", "__off"))


def _content_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != PLACE])


def with_priority(df: DataFrame, salt: str, seed: int = 42) -> DataFrame:
    """Ensure ``__rid`` and add ``__prio``, uniform in [0, 2^63)."""
    keyed = with_row_identity(df)
    return keyed.withColumn(PRIO, F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(ROW_ID)).bitwiseAND(F.lit(_MASK63)))


def _group_key(group_cols) -> F.Column:
    if not group_cols:
        return F.lit("{}")
    return F.to_json(F.struct(*[F.col(c) for c in group_cols]))


#: Places of drawn rows that are sent to every task: about 50 MB.
FEW_PLACES = 500_000


def priority_histogram(df: DataFrame, group_cols: list[str], salt: str, seed: int = 42):
    """(keyed frame, histogram): rows per (group, top 16 bits of priority), checkpointed.

    The histogram has at most 65,536 rows per group; summed per group it is
    also the group sizes, so callers derive quotas without another scan.
    """
    d = with_priority(df, salt, seed).withColumn("__g", _group_key(group_cols)) \
        .withColumn("__b", F.shiftright(PRIO, 63 - _BITS))
    hist = reliable(d.groupBy(*group_cols, "__g", "__b").agg(F.count(F.lit(1)).alias("__c")))
    return d, hist


def group_sizes(hist: DataFrame, group_cols: list[str]) -> DataFrame:
    """Rows per group, from a priority histogram."""
    return hist.groupBy(*group_cols, "__g").agg(F.sum("__c").alias("n"))


def mark_by_quota(df: DataFrame, group_cols: list[str], quotas, salt: str,
                  flag: str = "__take", seed: int = 42, only_taken: bool = False) -> DataFrame:
    """Flag, in each group, the ``quota`` rows with the smallest (priority, row id).

    ``quotas`` is either a DataFrame with the group columns and ``quota``, or a
    function from the group sizes (group columns, ``n``) to such a
    DataFrame.  Passes over ``df``: one narrow pass for the histogram, one
    narrow pass that ranks only the rows of each group's straddling bucket,
    and the final pass, which compares each row with its group's cutoff (a
    broadcast table of one row per group).  ``only_taken`` leaves out the others.
    """
    if PLACE in df.columns:
        known = [ROW_ID] if ROW_ID in df.columns else []
        narrow = df.select(PLACE, *known, *group_cols, _content_hash(df).alias(_CONTENT))
        marked = mark_by_quota(narrow.withColumnRenamed(PLACE, "__place"), group_cols, quotas, salt, flag, seed, only_taken)
        places = marked.select(F.col("__place").alias(PLACE), ROW_ID, flag)
        if only_taken:
            places = reliable(places)
            if places.count() <= FEW_PLACES:  # the table's wide rows stay where they are read
                places = F.broadcast(places)
        return df.drop(ROW_ID).join(places, PLACE).drop(PLACE)
    d, hist = priority_histogram(df, group_cols, salt, seed)
    q = quotas(group_sizes(hist, group_cols)) if callable(quotas) else quotas
    q = q.select(_group_key(group_cols).alias("__g"), F.col("quota").cast("long").alias("__q"))
    w = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("__g", "__b", "__c").join(q, "__g").withColumn("__cum", F.sum("__c").over(w))
    straddle = (cum.where((F.col("__cum") >= F.col("__q")) & (F.col("__q") > 0))
                .groupBy("__g").agg(F.min(F.struct("__b", "__cum", "__c", "__q")).alias("s"))
                .select("__g", F.col("s.__b").alias("__sb"),
                        (F.col("s.__q") - (F.col("s.__cum") - F.col("s.__c"))).alias("__need")))
    # Rank only the straddling bucket's rows, on narrow columns, to find the cutoff.
    inside = (d.select("__g", "__b", PRIO, ROW_ID).join(F.broadcast(straddle), "__g")
              .where(F.col("__b") == F.col("__sb"))
              .withColumn("__rn", F.row_number().over(Window.partitionBy("__g").orderBy(PRIO, ROW_ID)))
              .where(F.col("__rn") == F.col("__need"))
              .select("__g", F.col(PRIO).alias("__pcut"), F.col(ROW_ID).alias("__rcut")))
    # Groups with a zero quota take nothing; groups whose quota covers them take all.
    cut = reliable(q.join(inside, "__g", "left").select(
        "__g",
        F.when(F.col("__q") <= 0, F.lit(-1)).when(F.col("__pcut").isNull(), F.lit(_MASK63))
        .otherwise(F.col("__pcut")).alias("__pcut"),
        F.when(F.col("__pcut").isNull(), F.lit(_MASK63)).otherwise(F.col("__rcut")).alias("__rcut")))
    marked = d.join(F.broadcast(cut), "__g", "left")
    taken = (F.col(PRIO) < F.col("__pcut")) | ((F.col(PRIO) == F.col("__pcut")) & (F.col(ROW_ID) <= F.col("__rcut")))
    marked = marked.withColumn(flag, F.coalesce(taken, F.lit(False))).drop("__g", "__b", "__pcut", "__rcut", PRIO)
    return marked.where(flag) if only_taken else marked


def take_by_quota(df: DataFrame, group_cols: list[str], quotas, salt: str, seed: int = 42) -> DataFrame:
    """Keep, in each group, the ``quota`` rows with the smallest priorities."""
    return mark_by_quota(df, group_cols, quotas, salt, "__take", seed, only_taken=True).drop("__take")


def _label_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def fraction(rows: int | None, total: int) -> float:
    """The sampling fraction min(1, max(0.05, rows / max(total, 1)))."""
    return min(1.0, max(0.05, rows / max(total, 1)))


def _finish(sample: DataFrame, keep_row_id: bool) -> DataFrame:
    return sample if keep_row_id else sample.drop(ROW_ID)


def stratified_fraction(flows: DataFrame, rows: int, label: str = "label", negative: str = NEGATIVE,
                        positive: str = ATTACK, seed: int = 42,
                        keep_row_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """Exactly round-half-even(frac x n_c) rows of each normalised class.

    Returns (sampled rows with the label normalised, per-class counts).
    """
    labelled = flows.withColumn(label, normalized_label(label, negative, positive))
    counts = reliable(_label_counts(labelled, label))
    total = counts.agg(F.sum("n")).first()[0] or 0
    frac = fraction(rows, total)
    quotas = counts.select(label, F.bround(F.col("n") * F.lit(frac), 0).cast("long").alias("quota"))
    sample = _finish(take_by_quota(labelled, [label], quotas, SALT_FRACTION, seed), keep_row_id)
    return sample, quotas.join(counts, label).select(
        F.col(label).alias("label"), F.col("n").alias("rows_in"), F.col("quota").alias("rows_taken"))


def stratified_cap(flows: DataFrame, rows: int, label: str = "label", ts: str = "timestamp",
                   negative: str = NEGATIVE, positive: str = ATTACK, seed: int = 42,
                   keep_row_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cap a labelled set to about ``rows``: min(n_c, ceil(rows x n_c / N)) per class."""
    labelled = flows.withColumn(label, normalized_label(label, negative, positive))
    labelled = labelled.where(F.col(ts).isNotNull())
    counts = reliable(_label_counts(labelled, label))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total <= rows:
        quota = F.col("n")
    else:
        quota = F.least(F.col("n"), F.ceil(F.lit(rows) * F.col("n") / F.lit(total)))
    quotas = counts.select(label, quota.cast("long").alias("quota"))
    sample = _finish(take_by_quota(labelled, [label], quotas, SALT_FRACTION, seed), keep_row_id)
    return sample, quotas.join(counts, label).select(
        F.col(label).alias("label"), F.col("n").alias("rows_in"), F.col("quota").alias("rows_taken"))


def read_sampled(flows: DataFrame, rows: int | None = 50_000, label: str = "label",
                 ts: str = "timestamp", negative: str = NEGATIVE, positive: str = ATTACK,
                 seed: int = 42, keep_row_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """The cleaned working sample: normalise, drop rows without time, sample, cap.

    The fraction uses the whole table's row count; quotas are
    round-half-even(frac x n_c) over the rows with a time, then, if more than
    ``rows`` remain, min(m_c, ceil(rows x m_c / M)).  Both steps take the
    smallest priorities, so they combine into one draw.  ``rows=None`` keeps
    every row with a time.
    """
    if rows is not None and rows <= 0:
        raise ValueError("rows must be positive or None")
    spark = flows.sparkSession
    labelled = flows.withColumn(label, normalized_label(label, negative, positive))
    # One aggregation gives both the table's row count and the per-class
    # counts of rows with a time; quotas follow on the driver from a few numbers.
    counts = (labelled.groupBy(label, F.col(ts).isNotNull().alias("__timed"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    total = sum(r["n"] for r in counts)
    per_class = {}
    for r in counts:
        if r["__timed"]:
            per_class[r[label]] = per_class.get(r[label], 0) + r["n"]
    if rows is None:
        quota = dict(per_class)
    else:
        frac = fraction(rows, total)
        first = {c: int(round(frac * n)) for c, n in per_class.items()}  # half to even, as bround
        kept = sum(first.values())
        quota = ({c: min(m, math.ceil(rows * m / kept)) for c, m in first.items()} if kept > rows else first)
    quotas = spark.createDataFrame(sorted(quota.items()), f"`{label}` string, quota long")
    labelled = labelled.where(F.col(ts).isNotNull())
    summary = quotas.select(F.col(label).alias("label"), F.col("quota").alias("rows_taken"))
    sample = _finish(take_by_quota(labelled, [label], quotas, SALT_FRACTION, seed), keep_row_id)
    return sample, summary


def sample_per_class(flows: DataFrame, per_group: int = 150_000, label: str = "label",
                     seed: int = 42, keep_row_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """Up to ``per_group`` random rows of benign, non-benign and null-label groups.

    Groups use the raw upper-cased label without trimming, as a database
    query would; rows keep their columns and gain ``is_benign``.
    """
    grouped = flows.withColumn("is_benign", F.upper(F.col(label)).isin("BENIGN", "NORMAL", "BENIGNO"))
    counts = reliable(grouped.groupBy("is_benign").agg(F.count(F.lit(1)).alias("rows_in")))
    quotas = counts.select("is_benign", F.least(F.col("rows_in"), F.lit(per_group)).alias("quota"))
    sample = _finish(take_by_quota(grouped, ["is_benign"], quotas, SALT_PER_CLASS, seed), keep_row_id)
    summary = counts.withColumn("rows_taken", F.least(F.col("rows_in"), F.lit(per_group)))
    return sample, summary


def random_split(flows: DataFrame, test_share: float = 0.3, seed: int = 42, keep_row_id: bool = False) -> DataFrame:
    """Every row once with ``split`` 'test' or 'train'; exactly ceil(share x N) test rows.

    N comes from the priority histogram, so the split needs no separate count.
    """
    def quota(sizes: DataFrame) -> DataFrame:
        return sizes.select(F.ceil(F.lit(test_share) * F.col("n")).cast("long").alias("quota"))
    marked = mark_by_quota(flows, [], quota, SALT_SPLIT, "__test", seed)
    return _finish(marked.withColumn("split", F.when(F.col("__test"), "test").otherwise("train"))
                   .drop("__test"), keep_row_id)


def stratified_quotas(counts: DataFrame, label: str, test_share: float) -> DataFrame:
    """Test rows per class: floor shares, remainder by largest fraction, ties by label.

    ``counts`` has one row per class (``label``, ``n``), so the windows here
    run over a handful of rows.
    """
    total = int(counts.agg(F.sum("n")).first()[0] or 0)
    n_test = math.ceil(Fraction(str(test_share)) * total)
    # Whole numbers of up to 38 digits: exact for any table.
    product = f"CAST({n_test} AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0))"
    base = counts.select(label, "n", F.expr(f"({product}) DIV {max(total, 1)}").cast("long").alias("base"),
                         F.expr(f"({product}) % {max(total, 1)}").alias("frac"))
    left = n_test - (base.agg(F.sum("base")).first()[0] or 0)
    ranked = base.withColumn("__r", F.row_number().over(Window.orderBy(F.desc("frac"), F.asc(label))))
    return ranked.select(label, "n", (F.col("base") + F.when(F.col("__r") <= left, 1).otherwise(0))
                         .alias("quota"))


def stratified_split(flows: DataFrame, test_share: float = 0.2, label: str = "label",
                     negative: str = NEGATIVE, positive: str = MALICIOUS, seed: int = 42,
                     keep_row_id: bool = False) -> DataFrame:
    """Every row once with its normalised label and ``split``, class shares kept.

    Class sizes come from the priority histogram, so no separate count is needed.
    """
    return split_by_class(flows.withColumn(label, normalized_label(label, negative, positive)), test_share, label, seed,
                          keep_row_id)


def split_by_class(labelled: DataFrame, test_share: float = 0.2, label: str = "label", seed: int = 42,
                   keep_row_id: bool = False) -> DataFrame:
    """Every row once with ``split``, the share of each value of ``label`` kept."""
    def quotas(sizes: DataFrame) -> DataFrame:
        return stratified_quotas(sizes.select(label, "n"), label, test_share)
    marked = mark_by_quota(labelled, [label], quotas, SALT_STRATIFIED_SPLIT, "__test", seed)
    return _finish(marked.withColumn("split", F.when(F.col("__test"), "test").otherwise("train"))
                   .drop("__test"), keep_row_id)


def deal_folds(rows: DataFrame, folds: int, label: str = "label", seed: int = 42, keep_row_id: bool = False) -> DataFrame:
    """Every row once with ``fold``, from 0: a class's rows per fold differ by at most one.

    Rows are numbered within slices of the priorities, after the rows of the slices
    before, so no task orders a whole class.
    """
    keyed, sizes = priority_histogram(rows, [label], SALT_FOLDS, seed)
    earlier = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__g", "__b", F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__start"))
    number = F.row_number().over(Window.partitionBy("__g", "__b").orderBy(PRIO, ROW_ID))
    dealt = (keyed.withColumn("__n", number).join(starts, ["__g", "__b"])
             .withColumn("fold", ((F.col("__start") + F.col("__n") - 1) % folds).cast("int")))
    return _finish(dealt.drop("__g", "__b", "__n", "__start", PRIO), keep_row_id)


def audit_sample(sample: DataFrame, rows: int = 50_000, seed: int = 42) -> DataFrame:
    """Up to ``rows`` rows of a sample, drawn uniformly, so classes are mixed, not grouped."""
    def quota(sizes: DataFrame) -> DataFrame:
        return sizes.select(F.least(F.col("n"), F.lit(rows)).cast("long").alias("quota"))
    return mark_by_quota(sample, [], quota, SALT_AUDIT, "__take", seed).where("__take") \
        .drop("__take", ROW_ID)


def taken_counts(sample: DataFrame, label: str = "label") -> DataFrame:
    """Rows actually taken per class, counted from the sample itself."""
    return sample.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows_taken"))


# Reference SQL for the counts that each exact draw must produce.

_N_ATTACK = normalized_sql("BENIGN", "ATTACK")
_N_MALICIOUS = normalized_sql("BENIGN", "MALICIOUS")

STRATIFIED_FRACTION_SQL = f"""
WITH n AS (
  SELECT {_N_ATTACK} AS label, count(*) AS rows_in FROM network_flows GROUP BY 1
), f AS (
  SELECT least(1.0, greatest(0.05, 50000.0 / greatest((SELECT count(*) FROM network_flows), 1))) AS frac
)
SELECT label, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(round_even(rows_in * frac, 0) AS BIGINT) AS rows_taken
FROM n, f
"""

STRATIFIED_CAP_SQL = f"""
WITH n AS (
  SELECT {_N_ATTACK} AS label, count(*) AS rows_in FROM network_flows
  WHERE "timestamp" IS NOT NULL GROUP BY 1
), t AS (SELECT sum(rows_in) AS total FROM n)
SELECT label, CAST(rows_in AS BIGINT) AS rows_in,
       CAST(CASE WHEN total <= 50000 THEN rows_in
                 ELSE least(rows_in, ceil(50000.0 * rows_in / total)) END AS BIGINT) AS rows_taken
FROM n, t
"""


def _read_sampled_sql(rows: int, positive: str) -> str:
    return f"""
WITH n AS (
  SELECT {normalized_sql("BENIGN", positive)} AS label, count(*) AS n FROM network_flows
  WHERE "timestamp" IS NOT NULL GROUP BY 1
), f AS (
  SELECT least(1.0, greatest(0.05, {rows}.0 / greatest((SELECT count(*) FROM network_flows), 1))) AS frac
), m AS (
  SELECT label, round_even(n * frac, 0) AS m FROM n, f
), t AS (SELECT sum(m) AS kept FROM m)
SELECT label, CAST(CASE WHEN kept > {rows} THEN least(m, ceil({rows}.0 * m / kept)) ELSE m END AS BIGINT)
  AS rows_taken
FROM m, t
"""


READ_SAMPLED_SQL = _read_sampled_sql(50000, "ATTACK")

STORE_SAMPLE_SQL = READ_SAMPLED_SQL.replace("AS rows_taken", "AS rows")

SAMPLE_PER_CLASS_SQL = """
SELECT upper(label) IN ('BENIGN', 'NORMAL', 'BENIGNO') AS is_benign,
       CAST(count(*) AS BIGINT) AS rows_in, CAST(least(count(*), 150000) AS BIGINT) AS rows_taken
FROM network_flows GROUP BY 1
"""

RANDOM_SPLIT_SQL = """
WITH n AS (SELECT count(*) AS n FROM network_flows)
SELECT 'train' AS split, CAST(n - ceil(0.3 * n) AS BIGINT) AS rows FROM n
UNION ALL
SELECT 'test', CAST(ceil(0.3 * n) AS BIGINT) FROM n
"""

STRATIFIED_SPLIT_SQL = f"""
WITH c AS (
  SELECT {_N_MALICIOUS} AS label, count(*) AS n FROM network_flows GROUP BY 1
), t AS (
  SELECT sum(n) AS total, CAST(ceil(0.2 * sum(n)) AS BIGINT) AS n_test FROM c
), b AS (
  SELECT label, n, floor(n_test * n / total) AS base, n_test * n / total - floor(n_test * n / total) AS frac,
         n_test
  FROM c, t
), r AS (
  SELECT *, row_number() OVER (ORDER BY frac DESC, label) AS rk,
         n_test - sum(base) OVER () AS left_over
  FROM b
), q AS (
  SELECT label, n, base + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS test_rows FROM r
)
SELECT label, 'test' AS split, CAST(test_rows AS BIGINT) AS rows FROM q
UNION ALL
SELECT label, 'train', CAST(n - test_rows AS BIGINT) FROM q
"""
