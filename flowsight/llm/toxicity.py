"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import held_out, hidden, table
from flowsight.session import reliable, ship_package

_WORD = re.compile(rb"[a-z\x80-\xff]+")
_BUCKETS = 1 << 20


def word_densities(text: str | None) -> dict[int, float]:
    """How dense each hashed word of a text is, from 0 to 1: one in 80 words or more counts as 1.

    Words are runs of letters, A-Z as a-z.  Their first 5 to 10 bytes count as
    words too, for inflected and compound forms.
    """
    words = Counter(_WORD.findall(text.encode("utf-8", "replace").lower())) if text else {}
    found: dict[int, float] = {}
    step = 80 / max(80, sum(words.values()))
    for word, n in words.items():
        for form in (word, *[word[:k] + b"-" for k in range(5, min(len(word), 10) + 1)]):
            at = zlib.crc32(form) % _BUCKETS
            found[at] = min(1.0, found.get(at, 0.0) + n * step)
    return found


@dataclass
class ToxicityModel:
    """An average of logistic classifiers over the densities of ``features`` (hashed words)."""

    features: dict[int, int]
    weights: np.ndarray
    biases: np.ndarray

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a text without words gets that of one without known words."""
        return float(np.mean(1 / (1 + np.exp(-(self.biases + self.weights @ self.values(text))))))

    def values(self, text: str | None) -> np.ndarray:
        values = np.zeros(len(self.features))
        for x, density in word_densities(text).items():
            if (k := self.features.get(x)) is not None:
                values[k] = density
        return values


#: What is learned without any example.
NOTHING_TOXIC = ToxicityModel({}, np.zeros((1, 0)), np.array([-9.0]))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int,
                     steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic weights and bias from the feature rows of positive and unlabelled examples.

    Unlabelled rows hold positives with the share ``prior``.  The risk of the
    negative class is therefore estimated as the risk of calling all unlabelled
    rows negative, less ``prior`` times that of the positive ones.  It can't be
    negative in truth; where its estimate is, the step goes the other way, which
    keeps the classifier from learning single rows by heart.
    """
    rng = np.random.default_rng(seed)
    w, b = np.zeros(positive.shape[1], dtype=np.float32), 0.0
    moment, scale = np.zeros((2, len(w) + 1), dtype=np.float32)
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), min(len(positive), 1024))]
        u = unlabelled[rng.integers(0, len(unlabelled), min(len(unlabelled), 2048))]
        at_p, at_u = p @ w + b, u @ w + b
        toxic_p, toxic_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        negative_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        slope = lambda rows, error: np.r_[error @ rows, error.sum()] / len(rows)
        negative = slope(u, toxic_u) - prior * slope(p, toxic_p)
        gradient = prior * slope(p, toxic_p - 1) + negative if negative_risk >= 0 else -negative
        gradient[:-1] += decay * w
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        move = rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w.astype(np.float64), float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_positive: int = 4000, most_unlabelled: int = 8000,
                 words: int = 200, members: int = 3, seed: int = 3) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) with the confirmed cases of ``labels`` (doc_id, toxic).

    Takes at most ``most_positive`` confirmed toxic documents and
    ``most_unlabelled`` others, chosen by a hash of doc_id, whole.  The class prior is the
    share of toxic ones among all labelled documents.  The ``words`` that are
    most typical of toxic documents, against unlabelled ones, are the features.
    Without a confirmed toxic document every text gets a score near 0.
    """
    ship_package(docs.sparkSession)
    known = labels.filter("toxic is not null and doc_id is not null")
    toxic, judged = known.agg(F.sum((F.col("toxic") == 1).cast("long")), F.count(F.lit(1))).first()
    if not toxic:
        return NOTHING_TOXIC
    own = hidden("doc")
    place = F.xxhash64(F.lit(seed), "doc_id")
    positive_ids = (known.filter("toxic = 1").select(F.col("doc_id").alias(own)).distinct()
                    .orderBy(F.xxhash64(F.lit(seed), own), own).limit(most_positive))
    unlabelled_ids = (docs.filter("doc_id is not null").select(F.col("doc_id").alias(own)).distinct()
                      .orderBy(F.xxhash64(F.lit(seed + 1), own), own).limit(most_unlabelled))
    chosen = positive_ids.withColumn("kind", F.lit(1)).unionByName(unlabelled_ids.withColumn("kind", F.lit(0)))

    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([list(word_densities(x)) for x in texts])

    sample = reliable(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col(own))
                      .select("kind", place.alias("place"), "text"))
    counts = (sample.select("kind", F.explode(buckets("text")).alias("word")).groupBy("word")
              .agg(F.sum("kind").alias("p"), F.sum(1 - F.col("kind")).alias("u")))
    n_p, n_u = (sample.agg(F.sum("kind"), F.sum(1 - F.col("kind"))).first())
    if not n_p:
        return NOTHING_TOXIC
    p, u = (F.col("p") + 0.05) / (n_p + 0.1), (F.col("u") + 0.05) / ((n_u or 0) + 0.1)
    typical = (counts.filter("p > 1 or p + u > 20").withColumn("gain", p * F.log(p / u) + (1 - p) * F.log((1 - p) / (1 - u)))
               .filter(p > u).orderBy(F.desc("gain"), "word").limit(words))
    features = {r["word"]: k for k, r in enumerate(typical.select("word").collect())}
    blank = ToxicityModel(features, np.zeros((1, len(features))), np.zeros(1))

    @F.pandas_udf("array<float>")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([blank.values(x).astype(np.float32) for x in texts])

    rows = sample.select("kind", "place", values("text").alias("values")).orderBy("kind", "place").toPandas()
    matrix, kind = np.array(rows["values"].tolist(), dtype=np.float32).reshape(len(rows), -1), rows["kind"].to_numpy()
    fits = [fit_non_negative(matrix[kind == 1], matrix[kind == 0] if (kind == 0).any() else matrix[kind == 1],
                             toxic / judged, seed + k) for k in range(members)]
    return ToxicityModel(features, np.array([w for w, _ in fits]), np.array([b for _, b in fits]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the probability that each whole text is toxic; an existing column ``name`` is replaced.

    Null and empty texts get the score of a text without known words.  A task
    reads one batch of texts at a time, each from its first to its last word.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return docs.withColumn(name, score("text"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labels; toxic from a score of 0.3 on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    test = held_out(F.col("doc_id"))
    model = fit_toxicity(docs.filter(~test), table(spark, folder, "labels").filter(~test))
    return (score_toxicity(docs, model, "score")
            .select("doc_id", test.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
