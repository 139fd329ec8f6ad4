"""Label lines as content or boilerplate with a linear-chain conditional random field, and keep documents of content."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import hidden, table
from flowsight.session import ship_package

_SYMBOLS = b"#*$%&|<>"
_UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_MARKS = b"!?.,;:-_=/\\()[]{}\"'~^+@"
FEATURES = 9


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated three-word runs of a whole text.

    Words end at ASCII white space.  A repeated line has a word and equals an
    earlier one.  Null counts as empty.
    """
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    characters = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    return (len(words), characters, _share(raw, _SYMBOLS), len(lines) - len(set(lines)), _repeated(words))


def _share(raw: bytes, which: bytes) -> int:
    return len(raw) - len(raw.translate(None, which))


def _repeated(words: list[bytes], run: int = 3) -> int:
    if len(words) <= run:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    windows = ids[:len(ids) - run + 1]
    for k in range(1, run):
        windows = np.unique(windows, return_inverse=True)[1] * len(known) + ids[k:k + len(windows)]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(count[place] > 1)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + run, -1)
    return int((np.cumsum(covered) > 0).sum())


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of ``FEATURES`` values for each line that has a word, and the lines' word counts."""
    rows, sizes, earlier = [], [], set()
    for line in (text or "").encode("utf-8", "replace").split(b"\n"):
        words = len(line.split())
        if not words:
            continue
        n = len(line)
        rows.append((1.0, min(words, 60) / 30, _share(line, _SYMBOLS) / n * 5, _share(line, _UPPER) / n * 2,
                     _share(line, _DIGITS) / n * 3, _share(line, _MARKS) / n * 5, min(n / words, 20) / 10,
                     float(line.rstrip()[-1:] in b".!?:"), float(line in earlier)))
        sizes.append(words)
        earlier.add(line)
    return np.array(rows, dtype=np.float64).reshape(-1, FEATURES), np.array(sizes, dtype=np.int64)


@dataclass
class LineField:
    """A linear-chain conditional random field with the labels 0, boilerplate, and 1, content."""

    emission: np.ndarray  # features x labels
    transition: np.ndarray  # from label x to label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most probable labels of a text's lines (Viterbi)."""
        if not len(features):
            return np.zeros(0, dtype=np.int64)
        (t00, t01), (t10, t11) = self.transition.tolist()
        scores = (features @ self.emission).tolist()
        a, b = scores[0]
        back = []
        for x, y in scores[1:]:
            from_b0, from_b1 = b + t10 > a + t00, b + t11 > a + t01
            a, b = (b + t10 if from_b0 else a + t00) + x, (b + t11 if from_b1 else a + t01) + y
            back.append((from_b0, from_b1))
        label = int(b > a)
        labels = [label]
        for step in reversed(back):
            label = int(step[label])
            labels.append(label)
        return np.array(labels[::-1])


def splice(good: np.ndarray, bad: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Lines of a good and a bad text in turn, each text cut once at random, and the label of every line."""
    a, b = rng.integers(0, len(good) + 1), rng.integers(0, len(bad) + 1)
    parts = [(good[:a], 1), (bad[:b], 0), (good[a:], 1), (bad[b:], 0)]
    return np.concatenate([x for x, _ in parts]), np.concatenate([np.full(len(x), y) for x, y in parts])


def train_field(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 200, rate: float = 0.1,
                decay: float = 1e-3, run: int = 64) -> LineField:
    """Fit a field by maximum conditional likelihood to texts with a label for each line.

    Texts are cut into runs of at most ``run`` lines, so that forward and backward
    sums go over all runs at once.  Every line takes part.
    """
    runs = sorted(((x[k:k + run], y[k:k + run]) for x, y in zip(texts, labels) for k in range(0, len(x), run)),
                  key=lambda r: -len(r[0]))
    # First the first lines of all runs, then the second lines of those that have one, and so on.
    length = np.array([len(x) for x, _ in runs])
    going = [int((length > t).sum()) for t in range(length[0] + 1)]
    start = np.cumsum([0, *going])
    rows = np.concatenate([np.stack([x[t] for x, _ in runs[:n]]) for t, n in enumerate(going) if n])
    truth = np.eye(2)[np.concatenate([[y[t] for _, y in runs[:n]] for t, n in enumerate(going) if n])]
    owner = np.concatenate([np.arange(n) for n in going])
    last = start[length - 1] + np.arange(len(runs))
    here, ahead = (np.concatenate([start[t + k] + np.arange(n) for t, n in enumerate(going[1:])]) for k in (0, 1))
    truth_pairs = truth[here].T @ truth[ahead]
    w = np.zeros(FEATURES * 2 + 4)
    moment, scale = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        emission, transition = w[:-4].reshape(FEATURES, 2), w[-4:].reshape(2, 2)
        score = rows @ emission
        forward, backward = score.copy(), np.zeros_like(score)
        for t, n in enumerate(going[1:-1]):
            before = forward[start[t]:start[t] + n]
            forward[start[t + 1]:start[t + 1] + n] += np.logaddexp(before[:, :1] + transition[0], before[:, 1:] + transition[1])
        for t in range(len(going) - 3, -1, -1):
            n = going[t + 1]
            block = slice(start[t + 1], start[t + 1] + n)
            after = backward[block] + score[block]
            backward[start[t]:start[t] + n] = np.logaddexp(after[:, :1] + transition[:, 0], after[:, 1:] + transition[:, 1])
        total = np.logaddexp(forward[last, 0], forward[last, 1])[owner][:, None]
        chance = np.exp(forward + backward - total)
        pairs = np.exp(forward[here][:, :, None] + transition + (score + backward)[ahead][:, None]
                       - total[here][:, :, None]).sum(axis=0)
        gradient = np.r_[(rows.T @ (chance - truth)).ravel(), (pairs - truth_pairs).ravel()] / len(rows) + decay * w
        moment = 0.9 * moment + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        w = w - rate * (moment / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return LineField(w[:-4].reshape(FEATURES, 2), w[-4:].reshape(2, 2))


def fit_field(docs: DataFrame, labels: DataFrame, per_class: int = 1500, seed: int = 9) -> LineField:
    """Train on ``docs`` (doc_id, text) whose quality is known from ``labels`` (doc_id, quality 0 or 1).

    Uses ``per_class`` documents of either quality at most, chosen by a hash of
    doc_id, with all their lines.  Only documents have labels, so training texts
    are spliced from a good and a bad document each: there the label of every
    line is known, and the field learns where one kind of text gives way to the
    other.  The unspliced documents are trained on too.  Without documents of
    both qualities every line counts as content.
    """
    ship_package(docs.sparkSession)
    own = hidden("doc")
    known = labels.filter("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias(own), "quality").distinct()
    order = (F.xxhash64(F.lit(seed), own), F.col(own))
    chosen = (known.filter("quality = 0").orderBy(*order).limit(per_class)
              .unionByName(known.filter("quality = 1").orderBy(*order).limit(per_class)))

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([line_features(x)[0].astype(np.float32).ravel() for x in texts])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col(own))
            .select("doc_id", "quality", features("text").alias("features")).filter(F.size("features") > 0)
            .orderBy("doc_id").toPandas())
    lines = [np.asarray(x, dtype=np.float64).reshape(-1, FEATURES) for x in rows["features"]]
    bad, good = ([x for x, q in zip(lines, rows["quality"]) if q == label] for label in (0, 1))
    if not bad or not good:
        return LineField(np.eye(FEATURES, 2, 1), np.zeros((2, 2)))
    rng, most = np.random.default_rng(seed), max(len(bad), len(good))
    pairs = [(good[k % len(good)], bad[k % len(bad)]) for k in range(most)]
    texts = [splice(*pair, rng) for pair in pairs] + [(x, np.full(len(x), 1 - k)) for pair in pairs for k, x in enumerate(pair)]
    return train_field([x for x, _ in texts], [y.astype(np.int64) for _, y in texts])


def judge_lines(docs: DataFrame, field: LineField, name: str = "judged", min_words: int = 50,
                most_repeated_pct: int = 50, min_content: float = 0.5) -> DataFrame:
    """Add a struct ``name`` to ``docs`` with each text's measures, line labels and verdict.

    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words: as in
    ``text_measures``.  base_failed: fewer than ``min_words`` words, or more than
    ``most_repeated_pct`` percent of them repeated.  labels: for each line that
    has a word, 1 for content and 0 for boilerplate.  content_share: share of
    words in content lines.  kept: base checks passed and a content share of
    ``min_content`` or more.  Null and empty texts fail; an existing column
    ``name`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, labels array<int>, content_share double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            measures = text_measures(text)
            features, sizes = line_features(text)
            labels = field.decode(features)
            content = float((labels * sizes).sum() / max(1, sizes.sum()))
            failed = measures[0] < min_words or 100 * measures[4] > most_repeated_pct * measures[0]
            rows.append((*measures, failed, labels, content, not failed and content >= min_content))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "labels", "content_share", "kept"])

    return docs.withColumn(name, judge("text"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: basic length and repetition checks, then the share of content lines."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    field = fit_field(docs, table(spark, folder, "labels"))
    return judge_lines(docs, field).select("doc_id", *[F.col(f"judged.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")])
