"""Language identification by multilingual mixture inference."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import held_out, hidden, table
from flowsight.session import ship_package

_MAYBE_LETTER = re.compile(r"[^\W\d_]")  # also finds signs such as \u00b2
_BUCKETS = 1 << 15
_MOST_LANGUAGES = 256


def ngram_counts(text: str) -> np.ndarray:
    """Counts of a text's lower-case three-byte sequences, hashed to a fixed number of buckets."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    codes = (raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(17), minlength=_BUCKETS)


class LanguageMixture:
    """Estimates which languages a text mixes, and in what proportions.

    ``likelihoods`` has a row of n-gram probabilities for each of ``languages``.
    """

    def __init__(self, languages: list[str], likelihoods: np.ndarray, penalty: float = 8.0, rounds: int = 30):
        self.languages, self.likelihoods, self.penalty, self.rounds = languages, likelihoods, penalty, rounds
        self.logs = np.log(likelihoods)

    def infer(self, text: str | None) -> dict[str, float]:
        """Proportion of each language in the chosen set; empty for a text without letters or without known languages.

        Starts with the likeliest single language and adds the one with the
        steepest rise of the likelihood while the penalised likelihood grows.
        Each set's proportions come from expectation-maximisation.
        """
        if not self.languages or not any(m.group().isalpha() for m in _MAYBE_LETTER.finditer(text or "")):
            return {}
        every = ngram_counts(text)
        seen = np.flatnonzero(every)
        count, chance = every[seen].astype(np.float64), self.likelihoods[:, seen]
        single = self.logs[:, seen] @ count
        chosen, share = [int(single.argmax())], np.ones(1)
        likelihood = single[chosen[0]]
        cost = self.penalty * np.log(count.sum() + 1)
        while len(chosen) < len(self.languages):
            rise = chance @ (count / (share @ chance[chosen])) - count.sum()
            rise[chosen] = -np.inf
            if rise.max() <= cost:  # the likelihood is concave: no mixture with another language gains more
                break
            more = [*chosen, int(rise.argmax())]
            new_share, new = self._maximise(count, chance[more])
            if new - likelihood <= cost:
                break
            chosen, share, likelihood = more, new_share, new
        return {self.languages[k]: float(s) for k, s in zip(chosen, share)}

    def _maximise(self, count: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.full(len(chance), 1 / len(chance))
        for _ in range(self.rounds):
            new = share * (chance @ (count / (share @ chance))) / count.sum()
            moved = np.abs(new - share).max()
            share = new
            if moved < 1e-3:
                break
        return share, float(count @ np.log(share @ chance))


def fit_languages(docs: DataFrame, per_language: int = 2000, seed: int = 5) -> LanguageMixture:
    """Learn n-gram probabilities of each language from rows of ``docs`` (doc_id, text, lang) with a language.

    Reads at most ``per_language`` documents of each language, chosen by a hash
    of doc_id, whole.  Spark counts; one row for each language and bucket comes to the
    driver, which is why more than 256 languages are refused.  Without any language
    tag every text is ``und``.
    """
    ship_package(docs.sparkSession)
    chosen = hidden("doc")
    ranked = (docs.filter("lang is not null and text is not null and doc_id is not null")
              .selectExpr("lang", "doc_id", f"xxhash64({seed}, doc_id) as place")
              # The first rows of each of 64 parts hold the first of the whole, so no task ranks a common language.
              .selectExpr("*", "row_number() over (partition by lang, pmod(place, 64) order by place, doc_id) as part_nth")
              .filter(F.col("part_nth") <= per_language)
              .selectExpr("lang", "doc_id", "row_number() over (partition by lang order by place, doc_id) as nth")
              .filter(F.col("nth") <= per_language).select(F.col("doc_id").alias(chosen)).distinct())
    languages = sorted(r[0] for r in docs.filter("lang is not null").select("lang").distinct().limit(_MOST_LANGUAGES + 1).collect())
    if len(languages) > _MOST_LANGUAGES:
        raise ValueError(f"more than {_MOST_LANGUAGES} languages")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang] = totals.get(lang, 0) + ngram_counts(text)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    sample = (docs.filter("lang is not null and text is not null")
              .join(F.broadcast(ranked), F.col("doc_id") == F.col(chosen)).select("lang", "text"))
    found = (sample.mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
             .groupBy("lang").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n")).collect())
    counts = np.zeros((len(languages), _BUCKETS))
    for row in found:
        counts[languages.index(row["lang"]), row["bucket"]] = row["n"]
    common = counts.sum(axis=0) + 0.5
    own = (counts + 0.5 * common / common.sum()) / (counts.sum(axis=1, keepdims=True) + 0.5)
    return LanguageMixture(languages, 0.95 * own + 0.05 * common / common.sum())


def identify_languages(docs: DataFrame, model: LanguageMixture, name: str = "language") -> DataFrame:
    """Add a struct ``name`` to ``docs``: lang (the largest part, ``und`` for a text without letters), share, mixture.

    ``share`` is that language's proportion, 0 for ``und``; ``mixture`` maps every
    chosen language to its proportion.  An existing column ``name`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most 256 languages of 2 x 256 kB

    @F.pandas_udf("lang string, share double, mixture map<string,double>")
    def infer(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            parts = shared.value.infer(text)
            top = max(parts, key=parts.get, default="und")
            rows.append((top, min(1.0, parts.get(top, 0.0)), parts))
        return pd.DataFrame(rows, columns=["lang", "share", "mixture"])

    return docs.withColumn(name, infer("text"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from three of four folds of the documents' own language tags."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.filter(~held_out(F.col("doc_id"))))
    done = identify_languages(docs.select("doc_id", "text"), model)
    return done.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                       F.col("language.share").alias("score"))
