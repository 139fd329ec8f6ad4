"""Mix sources to target weights by repeating documents at random."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import hidden, table
from flowsight.session import reliable, ship_package


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weight of each source: its share of the documents to the power ``exponent``.

    1 keeps the given mixture, 0 makes all sources equal; between them large
    sources shrink and small ones grow.
    """
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)).cast("double"), F.lit(exponent)).alias("weight"))


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """The Poisson distribution function as a first value and the probabilities of at most that, one more, and so on.

    Covers twelve standard deviations on either side, beyond which a double
    can't tell the function from 0 or 1.
    """
    spread = 12 * rate**0.5 + 30
    first, last = max(0, int(rate - spread)), int(rate + spread)
    if rate <= 0:
        return 0, [1.0]
    k = np.arange(1, last + 1)
    log_p = np.r_[0.0, np.cumsum(np.log(rate / k))] - rate
    return first, np.cumsum(np.exp(log_p[first:])).tolist()


def mix_sources(docs: DataFrame, weights: DataFrame, size_factor: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat documents so that each source gets its share of ``weights`` (source, weight).

    A document's number of copies is drawn from a Poisson distribution whose
    mean is the repetition rate of its source: expected rows are ``size_factor``
    times those of ``docs``.  The draw inverts the distribution at a hash of
    seed, doc_id and text, so it is the same on every run and for any storage
    layout; rows that repeat both get equal counts.  Adds ``copy`` (from 0; an
    existing column of that name is replaced) to the columns of ``docs`` and puts all rows in random order.

    A null source is a source of its own.  Sources without a positive weight get
    no copies.  Counts of rows are taken over the whole table.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("first int, steps array<double>")
    def steps(rate: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(r) for r in rate], columns=["first", "steps"])

    own_source, draw, place = hidden("source"), hidden("draw"), hidden("place")
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    wanted = (weights.filter("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
              .withColumnRenamed("source", own_source))
    present = sizes.join(wanted, sizes["source"].eqNullSafe(wanted[own_source])).drop("source")
    totals = present.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("n").alias("all_rows")))
    rates = (present.crossJoin(F.broadcast(totals))
             .select(own_source, (F.col("weight") / F.col("all_weight") * F.col("all_rows") * size_factor / F.col("n")).alias("rate"))
             .select(own_source, steps("rate").alias(draw)))
    rates = reliable(rates)
    if rates.count() <= 20_000:  # some MB at most: texts needn't be dealt out by source first
        rates = F.broadcast(rates)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
    copies = F.col(f"{draw}.first") + F.size(F.filter(f"{draw}.steps", lambda p: p < F.col(place)))
    drawn = (docs.withColumn(place, uniform).join(rates, docs["source"].eqNullSafe(F.col(own_source)))
             .withColumn(draw, copies).filter(F.col(draw) > 0)
             .select(*[docs[c] for c in docs.columns if c != "copy"],
                     F.explode(F.sequence(F.lit(0), F.col(draw) - 1)).alias("copy")))
    return (drawn.withColumn(place, F.xxhash64(F.lit(seed + 1), "doc_id", "copy", "text"))
            .repartition(place).sortWithinPartitions(place).drop(place))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the square roots of their sources' sizes, in random order."""
    docs = table(spark, folder, "documents")
    return mix_sources(docs, tempered_weights(docs))
