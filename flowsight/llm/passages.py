"""Remove passages that an earlier document already holds, word by word exact.

A passage is any run of 50 words.  Of the short word runs inside a passage, the
one with the smallest hash is its anchor, wherever the passage stands.
Neighbouring passages mostly share their anchor and move through Spark as one
stretch.  Every stretch that recurs belongs to its smallest document; only where
one anchor has several different stretches are single passages looked at.  So
copies cost a few rows for each 50 words, and a passage that a third of all
documents quote is still settled by a minimum, which Spark takes before it
shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import stored, table
from flowsight.llm.near_dups import word_codes
from flowsight.session import ship_package

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_LONGEST = 50  # passages in a stretch


def run_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` codes, from running sums of powers."""
    if len(codes) < size:
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        up = np.cumprod(np.r_[np.uint64(1), np.full(len(codes) - 1, _FACTOR, dtype=np.uint64)])
        down = np.cumprod(np.r_[np.uint64(1), np.full(len(codes) - size, _INVERSE, dtype=np.uint64)])
        sums = np.r_[np.uint64(0), np.cumsum(codes * up)]
        value = (sums[size:] - sums[:-size]) * down
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def anchors(codes: np.ndarray, words: int, run: int = 8) -> np.ndarray:
    """For each passage of ``words`` codes, the smallest hash of the runs inside it."""
    low, span = run_hashes(codes, run), 1
    inside = words - run + 1
    while span * 2 <= inside:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(low) - (inside - span)], low[inside - span:])


def stretches(codes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash, first passage and number of passages of each stretch with one anchor."""
    if len(codes) < words:
        return (np.zeros(0, dtype=np.uint64),) * 2 + (np.zeros(0, dtype=np.int64),) * 2
    low, whole = anchors(codes, words), run_hashes(codes, words)
    new = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    length = np.diff(np.r_[new, len(low)])
    parts = -(-length // _LONGEST)
    start = np.repeat(new, parts) + _LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    count = np.diff(np.r_[start, len(low)])
    with np.errstate(over="ignore"):  # first and last passage cover the stretch
        value = (whole[start] * np.uint64(3) + whole[start + count - 1]) * np.uint64(_FACTOR) + count.astype(np.uint64)
    return low[start], value ^ (value >> np.uint64(30)), start, count


def remove_known_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``words`` words that starts in a document with a smaller doc_id too.

    ``docs`` has doc_id and text.  Returns one row for each input row: doc_id,
    n_words, n_removed, removed (spans as first word * 64 + number of passages)
    and kept_text, the other words joined by single spaces.  Words end at ASCII
    white space.  All passages are judged on the input.  A null or empty text
    has no words.  Rows that repeat a doc_id are one document.  Rows with a null
    doc_id keep all their words and take none from others.
    """
    ship_package(docs.sparkSession)
    own = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
    named = own.filter("doc_id is not null")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(low, value, start * 64 + n) for low, value, start, n in
                     (stretches(word_codes(x), words) for x in batch["text"])]
            times = [len(x[0]) for x in found]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), times),
                                "row": np.repeat(batch["row"].to_numpy(), times)}
                               | {name: np.concatenate([x[k] for x in found]).astype(np.int64) if found else []
                                  for k, name in enumerate(("anchor", "stretch", "span"))})

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, spans in zip(batch["text"], batch["spans"]):
                codes = word_codes(text)
                at = np.concatenate([np.arange(x >> 6, (x >> 6) + (x & 63)) for x in spans])
                found.append((anchors(codes, words)[at] & np.uint64(0x7FFFFFFF), run_hashes(codes, words)[at], at))
            times = [len(x[0]) for x in found]
            yield pd.DataFrame({"doc_id": np.repeat(batch["doc_id"].to_numpy(), times),
                                "row": np.repeat(batch["row"].to_numpy(), times)}
                               | {name: np.concatenate([x[k] for x in found]).astype(np.int64) if found else []
                                  for k, name in enumerate(("anchor", "passage", "start"))})

    def drop(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                tokens = text.encode("utf-8", "replace").split() if text else []
                if spans is not None and len(spans):
                    spans = np.asarray(spans, dtype=np.int64)
                    depth = np.zeros(len(tokens) + 1, dtype=np.int64)
                    np.add.at(depth, spans >> 6, 1)
                    np.add.at(depth, (spans >> 6) + (spans & 63) + words - 1, -1)
                    kept = [tokens[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                else:
                    kept = tokens
                rows.append((len(tokens), len(tokens) - len(kept), b" ".join(kept).decode()))
            done = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])
            yield pd.concat([batch[["doc_id", "spans"]].rename(columns={"spans": "removed"}).reset_index(drop=True), done], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(named.mapInPandas(cut, f"doc_id {id_type}, row long, anchor long, stretch long, span long"), "stretches")
    owners = pieces.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("owner"))
    several = owners.groupBy("anchor").agg(F.min("owner").alias("a"), F.max("owner").alias("b")).filter("a < b").select("anchor")
    settled = pieces.join(owners, ["anchor", "stretch"])
    whole = settled.filter("doc_id > owner").select("doc_id", "row", "span")
    # "<=" and not "=": an equality would become a join key and shuffle all stretches once more.
    open_spans = (settled.filter("doc_id <= owner").join(several, "anchor").select("doc_id", "row", "span")
                  .groupBy("doc_id", "row").agg(F.collect_set("span").alias("spans")))
    # The last join reads the shuffle of the texts that this one writes: both take ``named``.
    passages = (named.join(open_spans, ["doc_id", "row"]).select("doc_id", "row", "text", "spans")
                .mapInPandas(single, f"doc_id {id_type}, row long, anchor int, passage long, start int"))
    first = passages.groupBy("anchor", "passage").agg(F.min("doc_id").alias("owner"))
    parts = (passages.join(first, ["anchor", "passage"]).filter("doc_id > owner")
             .select("doc_id", "row", (F.col("start").cast("long") * 64 + 1).alias("span")))
    removed = whole.unionByName(parts).groupBy("doc_id", "row").agg(F.collect_set("span").alias("spans"))
    unnamed = own.filter("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<long>").alias("spans"))
    return (named.join(removed, ["doc_id", "row"], "left").select("doc_id", "text", "spans").unionByName(unnamed)
            .mapInPandas(drop, f"doc_id {id_type}, removed array<long>, n_words long, n_removed long, kept_text string"))


def count_removed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many stand in passages of 50 words known from an earlier one, and the hash of the rest."""
    done = remove_known_passages(table(spark, folder, "documents"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
