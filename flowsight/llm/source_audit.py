"""Audit how the word use of sources differs within each language."""

from __future__ import annotations

from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.llm.frames import map_groups, stored, table
from flowsight.session import scratch_path, ship_package

#: By byte: A-Z become a-z, all other ASCII but a-z becomes a space, and characters beyond ASCII stay.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def marked_terms(text: str, lang: str) -> str:
    """The terms of a text, each behind its language and a zero character, between single spaces."""
    terms = text.encode("utf-8", "replace").translate(_NORMAL).split()
    mark = quote(lang, safe="").encode() + b"\0"
    return b" ".join([mark + t for t in terms]).decode()


def count_terms(docs: DataFrame, min_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """Count terms in ``docs`` (text, lang, source; no nulls): the terms kept, and their counts in each source.

    Terms are runs of letters a-z, whatever their case, and characters beyond ASCII.

    The first result has term_id, lang and term: the terms in at least ``min_docs``
    documents of a language.  The second has lang, source, term_id and n.

    Terms carry their language, so one pass of ``CountVectorizer`` gives each
    language a vocabulary of its own.  It holds the kept terms, without a limit to
    their number, on the driver and in every task.  Documents become sparse vectors, which are
    added up in whole numbers before the shuffle.
    """
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf("string")
    def terms(texts: pd.Series, langs: pd.Series) -> pd.Series:
        return pd.Series([marked_terms(*x) for x in zip(texts, langs)], dtype=object)

    marked = docs.select("lang", "source", F.array_remove(F.split(terms("text", "lang"), " "), "").alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=2**31 - 1).fit(marked)
    path = scratch_path(spark, "vocabulary")
    model.save(path)  # the vocabulary as a table, without passing it through Python
    vocabulary = (spark.read.parquet(f"{path}/data").select(F.posexplode("vocabulary").alias("term_id", "marked"))
                  .select("term_id", F.url_decode(F.expr(r"substring_index(marked, '\0', 1)")).alias("lang"),
                          F.expr(r"substring_index(marked, '\0', -1)").alias("term")))
    vectors = model.transform(marked).select("lang", "source", F.unwrap_udt("counts").alias("v"))
    counts = (vectors.select("lang", "source", F.explode(F.arrays_zip("v.indices", "v.values")).alias("x"))
              .groupBy("lang", "source", F.col("x.indices").alias("term_id"))
              .agg(F.sum(F.col("x.values").cast("long")).alias("n")))
    return vocabulary, stored(counts, "term-counts")


def _share(n: Column) -> Column:
    """Smoothed share, in billionths, of a term found ``n`` times: for rows with total (terms found) and terms (terms kept)."""
    whole = lambda x: x.cast("decimal(20,0)")  # products don't fit 64 bits
    smoothed = whole(n + 2) * F.lit(10**9).cast("decimal(10,0)")
    return 1 + F.call_function("div", smoothed, whole(F.greatest(F.col("total") + 2 * F.col("terms"), F.lit(1))))


def _gap(p: str, q: str) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _ranked(found: DataFrame, part: str, most: int | None = None) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = found.withColumn("rank", place)
    return ((ranked if most is None else ranked.filter(F.col("rank") <= most))
            .select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10, tile: int = 256, block: int = 8192) -> DataFrame:
    """Compare the word use of all sources of ``docs`` (text, lang, source) within each language.

    Terms are those of ``count_terms``.  A term's share of a source, or of the whole
    language, is smoothed by two extra finds of every kept term.  Two shares p and q
    differ by (p - q)^2 / (p + q).  Returns lang, source, part, item, value and rank:

    * part ``pair``: item is each other source of the language, value the sum of
      differences over all kept terms, greatest first;
    * part ``term``: the ``top`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty.  Sources without terms are
    compared too; a language without kept terms has pairs of value 0.  A single
    source has no pairs.  Repeated rows count as often as they come.  Other columns
    are ignored.

    Pairs are evaluated from sparse counts: a task holds ``block`` terms of at most
    two times ``tile`` sources and sends on one sum for each pair.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary, counts = count_terms(docs, min_docs)
    in_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    sources = stored(docs.select("lang", "source").distinct().join(in_source, ["lang", "source"], "left").join(kept, "lang", "left")
                     .fillna(0, ["total", "terms"]), "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n")))

    in_lang = (counts.groupBy("lang", "term_id").agg(F.sum("n").alias("n"))
               .join(sources.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
               .select("term_id", _share(F.col("n")).alias("q")).join(vocabulary.select("term_id", "term"), "term_id"))
    telling = (shares.join(in_lang, "term_id").filter("p > q")
               .select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value")))

    # Each block of a language's terms also gets every source's share of a term that the source lacks.
    blocks = vocabulary.groupBy("lang", F.expr(f"term_id div {block}").alias("block")).agg(F.count(F.lit(1)).alias("block_terms"))
    lacking = (sources.join(blocks, "lang", "left").fillna(0, ["block", "block_terms"])
               .select("lang", "source", "block", "block_terms", F.lit(-1).alias("term_id"), _share(F.lit(0)).alias("p")))
    tiles = sources.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    dealt = (shares.select("lang", "source", F.expr(f"term_id div {block}").alias("block"), F.lit(0).cast("long").alias("block_terms"), "term_id", "p")
             .unionByName(lacking).join(tiles, "lang")
             .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}).drop("tiles", "other"))
    sums = map_groups(dealt, ["lang", "block", "left", "right"], _pair_sums, "lang string, a string, b string, value long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionByName(
        sums.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value"))
    return _ranked(pairs, "pair").unionByName(_ranked(telling, "term", top))


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame | None:
    """Differences between sources summed over one block of terms."""
    lacking = rows[rows["term_id"] < 0].sort_values("source")
    names, tiles = lacking["source"].to_numpy(), lacking["tile"].to_numpy()
    found = rows[rows["term_id"] >= 0]
    column, terms = pd.factorize(found["term_id"])
    shares = np.repeat(lacking["p"].to_numpy()[:, None], len(terms) + 1, axis=1)  # the last column stands for all other terms
    shares[np.searchsorted(names, found["source"]), column] = found["p"]
    weight = np.ones(len(terms) + 1, dtype=np.int64)
    weight[-1] = lacking["block_terms"].iloc[0] - len(terms)
    across = rows["left"].iloc[0] != rows["right"].iloc[0]
    results = []
    for k in range(len(names) - 1):
        other = np.arange(k + 1, len(names))
        if across:
            other = other[tiles[other] != tiles[k]]
        p, q = shares[k], shares[other]
        results.append(pd.DataFrame({"lang": rows["lang"].iloc[0], "a": names[k], "b": names[other],
                                     "value": ((p - q)**2 // (p + q)) @ weight}))
    return pd.concat(results, ignore_index=True) if results else None


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How all sources of the documents differ in their words, language by language."""
    return audit_sources(table(spark, folder, "documents"))
