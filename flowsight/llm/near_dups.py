"""Near-duplicate documents by SetSketch registers over word shingles.

A document is the set of its distinct word shingles.  A SetSketch register keeps
the smallest of many exponential hash values, on an exponentially spaced and
truncated scale, so that sketches can be merged and similar sets agree in many
registers.  Documents that agree in a whole band of registers meet; a joint
likelihood over all their registers estimates how similar they are; what may
reach the threshold is compared on the full sets.  Copies of one set are handled
once, and large groups are compared tile by tile.  Only spanning links leave a
tile, never all of its pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.components import connected_components, spanning_links
from flowsight.llm.frames import hidden, map_groups, stored, table, tile_pairs
from flowsight.session import ship_package

_LEVELS = 2048


@dataclass(frozen=True)
class Sketching:
    """Settings of the search.

    ``bands * rows`` registers are kept for each document.  Two sets with a
    similarity of 0.8 miss each other in all 30 bands of 5 with a probability of
    about 3 in a million.  ``slack`` standard errors below the threshold are
    still compared on the full sets.
    """

    words: int = 5
    similarity_pct: int = 80
    bands: int = 30
    rows: int = 5
    base: float = 1.02
    slack: float = 5.0
    seed: int = 11
    tile_rows: int = 512


def word_codes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """A 64-bit code for each word of a text; words end at ASCII white space, and A-Z may count as a-z."""
    raw = text.encode("utf-8", "replace") if text else b""
    words = (raw.lower() if fold_case else raw).split()
    low = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    high = np.fromiter(map(zlib.adler32, words), dtype=np.uint64, count=len(words))
    return _mix(low | (high << np.uint64(32)))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; A-Z count as a-z.

    A text of fewer words is one shingle, one without words gives none.
    """
    codes = word_codes(text, fold_case=True)
    size = min(words, len(codes))
    if not size:
        return codes
    rolled = np.zeros(len(codes) - size + 1, dtype=np.uint64)
    for k in range(size):
        rolled = _mix(rolled * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + len(rolled)] + np.uint64(size))
    return np.unique(rolled)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def registers(hashes: np.ndarray, how: Sketching) -> np.ndarray:
    """SetSketch registers of a non-empty set: one truncated logarithmic minimum for each hash function."""
    count = how.bands * how.rows
    rng = np.random.default_rng(how.seed)
    factor = rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, count, dtype=np.uint32)
    low, high = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), 1024):
        value = low[None, at:at + 1024] * factor[:, None]
        value ^= high[None, at:at + 1024] + shift[:, None]
        value *= np.uint32(0x85EBCA6B)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0xC2B2AE35)
        np.minimum(least, value.min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(how.base)), 0, _LEVELS - 1).astype(np.uint16)


def band_keys(sketch: np.ndarray, how: Sketching) -> list[int]:
    """One 64-bit key for each band: its registers and its number, side by side."""
    rows = sketch.reshape(how.bands, how.rows).astype(np.uint64)
    keys = np.arange(how.bands, dtype=np.uint64)
    for k in range(how.rows):
        keys = keys * np.uint64(_LEVELS) + rows[:, k]
    return keys.astype(np.int64).tolist()


def may_reach(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray,
              similarity: float, base: float) -> np.ndarray:
    """Whether the joint maximum-likelihood similarity of two sketches is at least ``similarity``.

    Compares all rows of ``left`` with all of ``right``.  The likelihood of the
    counts of greater, smaller and equal registers has one maximum in the
    similarity, so the sign of its slope tells on which side that maximum lies.
    """
    if len(left) > 128:  # a few rows at a time, for the sake of memory
        return np.concatenate([may_reach(left[k:k + 128], right, left_sizes[k:k + 128], right_sizes, similarity, base)
                               for k in range(0, len(left), 128)])
    above = np.zeros((len(left), len(right)), dtype=np.float32)
    below = np.zeros_like(above)
    for k in range(left.shape[1]):
        above += left[:, k][:, None] > right[:, k][None]
        below += left[:, k][:, None] < right[:, k][None]
    total = left_sizes[:, None] + right_sizes[None]
    u, v = left_sizes[:, None] / total, right_sizes[None] / total
    c, log_base = (base - 1) / base, np.log(base)
    s = np.minimum(similarity, np.minimum(u / v, v / u) - 1e-9)
    first, second = np.maximum(u - v * s, 1e-12), np.maximum(v - u * s, 1e-12)
    p, q = -np.log1p(-c * first) / log_base, -np.log1p(-c * second) / log_base
    dp, dq = -c * v / (1 - c * first) / log_base, -c * u / (1 - c * second) / log_base
    slope = above * dp / p + below * dq / q - (left.shape[1] - above - below) * (dp + dq) / np.maximum(1 - p - q, 1e-12)
    return (slope >= 0) & (np.minimum(u / v, v / u) >= similarity)


def sketches(docs: DataFrame, how: Sketching) -> DataFrame:
    """(doc_id, text_hash, set_id, n_shingles, sketch) for each row; ``set_id`` is null for a text without words."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingle_hashes(text, how.words)
                rows.append((hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), len(hashes),
                             registers(hashes, how).tobytes()) if len(hashes) else (None, 0, None))
            done = pd.DataFrame(rows, columns=["set_id", "n_shingles", "sketch"])
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), done], axis=1)

    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
            .mapInPandas(run, "doc_id long, text_hash long, set_id binary, n_shingles long, sketch binary"))


def _similar_sketches(sets: DataFrame, how: Sketching) -> DataFrame:
    """Spanning links between sets that share a band and whose sketches may reach the threshold."""
    registers_kept = how.bands * how.rows
    target = how.similarity_pct / 100
    least = target - how.slack * (target * (1 - target) / registers_kept) ** 0.5

    @F.pandas_udf("array<long>")
    def keys(sketch: pd.Series) -> pd.Series:
        return pd.Series([band_keys(np.frombuffer(x, dtype=np.uint16), how) for x in sketch])

    def compare(tile: pd.DataFrame) -> pd.DataFrame | None:
        tile = tile.sort_values("set_id")  # so that tiles choose the same centres
        ids = tile["set_id"].to_numpy()
        sketch = np.frombuffer(b"".join(tile["sketch"]), dtype=np.uint16).reshape(len(tile), registers_kept)
        sizes = tile["n_shingles"].to_numpy().astype(np.float64)
        linked = may_reach(sketch, sketch, sizes, sizes, least, how.base)
        links = spanning_links(linked)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"]) if links else None

    entries = sets.select("set_id", F.explode(keys("sketch")).alias("band"))
    met = tile_pairs(entries, "band", "set_id", how.tile_rows, once=True)
    return map_groups(met.join(sets, "set_id"), ["band", "left_tile", "right_tile"], compare, "a binary, b binary")


def _row_key(doc_id: Column, text_hash: Column, names: list[str]) -> list[Column]:
    """Three columns without nulls that tell rows apart by id and text, so that joining and deduplicating share a shuffle."""
    return [column.alias(name) for name, column in
            zip(names, (F.coalesce(doc_id.cast("long"), F.lit(0)), doc_id.isNull(), text_hash))]


def _similar_sets(docs: DataFrame, sets: DataFrame, groups: DataFrame, how: Sketching) -> DataFrame:
    """Spanning links between sets of one group whose full sets reach the threshold.

    Tiles are dealt out on narrow rows; the text, which packs better than its
    shingles, then moves to its tiles in one shuffle.
    """
    key = ["id", "unnamed", "text_hash"]

    def compare(tile: pd.DataFrame) -> pd.DataFrame | None:
        tile = tile.sort_values("set_id")
        ids = tile["set_id"].to_numpy()
        shingles = [shingle_hashes(text, how.words) for text in tile["text"]]
        sizes = np.array([len(x) for x in shingles], dtype=np.int64)
        shared = common_members(np.concatenate(shingles), sizes)
        union = sizes[:, None] + sizes[None] - shared
        links = spanning_links(100 * shared >= how.similarity_pct * union)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in links], columns=["a", "b"]) if links else None

    first = (sets.join(groups, sets["set_id"] == groups["node"])
             .select("set_id", "component", *_row_key(F.col("doc_id"), F.col("text_hash"), key)))
    places = tile_pairs(first, "component", "set_id", how.tile_rows).drop("tile", "group_rows")
    texts = (docs.select(*_row_key(F.col("doc_id"), F.xxhash64("text"), key), "text").join(places, key)
             .dropDuplicates([*key, "left_tile", "right_tile"])
             .select("component", "left_tile", "right_tile", "set_id", "text"))
    return map_groups(texts, ["component", "left_tile", "right_tile"], compare, "a binary, b binary")


def common_members(members: np.ndarray, sizes: np.ndarray, width: int = 4096) -> np.ndarray:
    """How many members each two of some sets share, given all sets' distinct members one after another.

    Members of one set only can't be shared and are left out.  The others become
    0/1 columns, and a matrix product for every ``width`` columns counts them.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(members, kind="stable")
    ranked = members[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]] if len(ranked) else np.zeros(0, dtype=bool)
    column = np.cumsum(new) - 1
    often = np.bincount(column) > 1 if len(column) else np.zeros(0, dtype=bool)
    kept = often[column] if len(column) else np.zeros(0, dtype=bool)
    column, owner = (np.cumsum(often) - 1)[column[kept]], owner[order][kept]
    shared = np.diag(sizes).astype(np.float64)
    for at in range(0, int(often.sum()), width):
        here = slice(*np.searchsorted(column, [at, at + width]))
        block = np.zeros((len(sizes), width), dtype=np.float32)
        block[owner[here], column[here] - at] = 1
        shared += block @ block.T
    np.fill_diagonal(shared, sizes)
    return shared.astype(np.int64)


def near_duplicates(docs: DataFrame, how: Sketching = Sketching()) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (doc_id, text, any other columns).

    Returns one row for each input row: doc_id, text_hash (``xxhash64`` of the
    text), n_shingles, component_id (smallest doc_id that links lead to) and
    kept (doc_id is that smallest one).  Links join documents whose distinct
    shingles have a Jaccard similarity of at least ``similarity_pct`` percent.
    Texts that are null, empty or without words link with nothing and are kept.
    A row with a null doc_id can't stand for its group: it is kept only where no
    row of the group has an id.  Repeated rows get equal results.
    """
    rows = stored(sketches(docs, how), "sketches")
    sets = stored(rows.filter("set_id is not null").groupBy("set_id")
                  .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash",
                                        "n_shingles", "sketch")).alias("first"))
                  .select("set_id", "first.*").drop("unnamed"), "sets")
    groups = connected_components(_similar_sketches(sets, how))
    linked = connected_components(_similar_sets(docs, sets, groups, how))
    roots = (sets.join(linked, sets["set_id"] == linked["node"], "left")
             .select("set_id", F.coalesce("component", "set_id").alias("component"), "doc_id"))
    lowest = roots.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    members = roots.join(lowest, "component").select("set_id", "component_id")
    return (rows.join(members, "set_id", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, how: Sketching = Sketching()) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    That is the one with the smallest doc_id.  Of rows that repeat both doc_id
    and text one stays.  Texts without words are all kept, but for such repeats.
    """
    key = [hidden("id"), hidden("unnamed"), hidden("text")]
    kept = (near_duplicates(docs, how).filter("kept")
            .select(*_row_key(F.col("doc_id"), F.col("text_hash"), key)))
    own = docs.select("*", *_row_key(F.col("doc_id"), F.xxhash64("text"), key))
    return own.join(kept, key, "left_semi").dropDuplicates(key).select(*docs.columns)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles at a similarity of 80%."""
    return (near_duplicates(table(spark, folder, "documents"), Sketching(words=2))
            .select("doc_id", "n_shingles", "component_id", "kept"))
