"""Compress vectors to one byte for each part, with codebooks of whole numbers (product quantisation)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import hidden, stored, table
from flowsight.session import ship_package

#: Components are scaled by this and rounded down.
SCALE = 256
#: Components beyond this can't be compared exactly in 64-bit sums.
LARGEST = 2.0**17


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest row of ``entries`` for each row of ``points``, all whole numbers.

    Equal distances go to the lower index.  Entries are sorted by the sum of
    their components.  For each point the search starts at the point's own sum
    and takes entries outwards on both sides.  The squared gap between two sums
    over the number of components is never more than the squared distance, so a
    side ends once that strictly exceeds the best distance found.
    """
    sums = entries.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    sums, width = sums[order], entries.shape[1]
    own = points.sum(axis=1)
    start = np.searchsorted(sums, own)
    best = np.full(len(points), np.iinfo(np.int64).max)
    index = np.zeros(len(points), dtype=np.int64)
    up = down = np.arange(len(points))
    for step in range(len(entries)):
        up, down = up[start[up] + step < len(order)], down[start[down] - step > 0]
        for side, at in ((0, start[up] + step), (1, start[down] - step - 1)):
            open_rows = (up, down)[side]
            near = (sums[at] - own[open_rows])**2 <= best[open_rows] * width if step else np.ones(len(at), dtype=bool)
            open_rows, entry = open_rows[near], order[at[near]]
            distance = ((points[open_rows] - entries[entry])**2).sum(axis=1)
            better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (entry < index[open_rows]))
            best[open_rows[better]], index[open_rows[better]] = distance[better], entry[better]
            up, down = (open_rows, down) if side == 0 else (up, open_rows)
        if not len(up) and not len(down):
            break
    return index, best


@dataclass
class Codebooks:
    """Entries of each part of a vector: whole numbers, parts x entries x components of a part."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry of every part and the squared distances summed over parts, for rows of whole numbers."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [nearest_entries(parts[:, p], entries) for p, entries in enumerate(self.entries)]
        return np.stack([i for i, _ in found], axis=1), np.sum([d for _, d in found], axis=0)

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vectors(vectors: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """Rows of ``vectors`` (vec_id, embedding) that can be coded, and the length of their vectors.

    Leaves out vectors that are null, hold null or non-finite components or
    components of ``LARGEST`` or more, and those whose length isn't that of the
    usable vector with the smallest vec_id.  The length is 0 if there is none.
    """
    fine = ((F.size("embedding") > 0) & (F.size("embedding") % parts == 0)
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))
    kept = vectors.filter(fine)
    first = kept.agg(F.min(F.struct("vec_id", F.size("embedding").alias("n")))["n"]).first()[0]
    return kept.filter(F.size("embedding") == F.lit(first or 0)), first or 0


def _whole(embeddings: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack(embeddings.to_list()).astype(np.float64)).astype(np.int64)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """Learn codebooks from all usable rows of ``vectors`` (vec_id, embedding); None if there is none.

    Starts with the vectors of the ``entries`` smallest vec_ids.  Each round gives
    every part to its nearest entry, then moves each entry to the mean of its
    parts, rounded down; entries without parts stay.  Tasks add up their own
    parts, so a round sends the driver one sum for each component of an entry.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part: at most 256 entries")
    ship_package(vectors.sparkSession)
    kept, length = usable_vectors(vectors, parts)
    if not length:
        return None
    kept = kept.select("vec_id", "embedding")
    first = kept.orderBy("vec_id", "embedding").limit(entries).toPandas()
    books = Codebooks(_whole(first["embedding"]).reshape(len(first), parts, -1).transpose(1, 0, 2))
    for _ in range(rounds):
        sums = _part_sums(kept, books)
        count = sums[..., -1:]
        books = Codebooks(np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books.entries))
    return books


def _part_sums(kept: DataFrame, books: Codebooks) -> np.ndarray:
    """Sums of the components of the parts nearest to each entry, and last their number."""
    shape = (*books.entries.shape[:2], books.entries.shape[2] + 1)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            if len(batch):
                values = _whole(batch["embedding"])
                codes, _ = books.encode(values)
                values = values.reshape(len(values), shape[0], -1)
                for p in range(shape[0]):
                    np.add.at(total[p, :, :-1], codes[:, p], values[:, p])
                    total[p, :, -1] += np.bincount(codes[:, p], minlength=shape[1])
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell, "total": total.ravel()[cell]})

    sums = np.zeros(int(np.prod(shape)), dtype=np.int64)
    found = kept.select("embedding").mapInPandas(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    sums[found["cell"]] = found["total"]
    return sums.reshape(shape)


def encode_vectors(vectors: DataFrame, books: Codebooks, name: str = "coded") -> DataFrame:
    """Add a struct ``name`` to the usable rows of ``vectors`` (vec_id, embedding): code and error.

    ``code`` holds two hex digits for the entry of each part; ``error`` is the
    squared distance between the vector and its entries, in whole numbers.  An
    existing column ``name`` is replaced.  Other rows are left out.
    """
    ship_package(vectors.sparkSession)

    @F.pandas_udf("code string, error long")
    def encode(embeddings: pd.Series) -> pd.DataFrame:
        if not len(embeddings):
            return pd.DataFrame({"code": [], "error": []})
        codes, errors = books.encode(_whole(embeddings))
        return pd.DataFrame({"code": [x.tobytes().hex() for x in codes.astype(np.uint8)], "error": errors})

    parts, _, width = books.entries.shape
    kept, length = usable_vectors(vectors, parts)
    if length != parts * width:
        return vectors.limit(0).withColumn(name, encode("embedding"))
    return kept.withColumn(name, encode("embedding"))


def code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors in 16 bytes each, their errors, and the total error of each label."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    columns = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    if books is None:
        return spark.createDataFrame([], columns)
    coded = stored(encode_vectors(vectors, books).select("vec_id", "label", "coded.*"), "vector-codes")
    own = hidden("label")
    totals = coded.groupBy(F.col("label").alias(own)).agg(F.sum("error").alias("label_error"))
    if totals.count() <= 100_000:  # a few MB: the rows of a frequent label needn't meet in one task
        totals = F.broadcast(totals)
    return (coded.join(totals, F.col("label").eqNullSafe(F.col(own)))
            .select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")))
