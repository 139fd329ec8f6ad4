"""Tokenize documents and pack them into training sequences with little padding."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm.frames import table
from flowsight.session import ship_package

#: How the byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Splitting fails on some longer runs of white space.
_LONG_SPACE = 100_000
_SPACE = re.compile(r"\s+")


class TokenIds(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    White space never sits inside or at the end of a token that holds other
    characters, so text can be cut before any single space between two such
    characters.  The ids of each piece are remembered; ``most`` bounds how many.
    Texts in ``added`` become the one id given there wherever they stand.
    ``definition``, the tokenizer's JSON, serves texts with very long runs of white space.
    """

    def __init__(self, ranks: dict[bytes, int], most: int = 200_000, added: dict[str, int] | None = None, definition: str = ""):
        import tiktoken

        super().__init__()
        self.coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added or {})
        self.most, self.added, self.definition = most, tuple(added or ()), definition

    def plain(self, text: str) -> bytes:
        if len(text) > _LONG_SPACE and any(m.end() - m.start() > _LONG_SPACE for m in _SPACE.finditer(text)):
            from tokenizers import Tokenizer
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return np.array(self.coder.encode(text, allowed_special="all", disallowed_special=()), dtype="<u4").tobytes()

    def __missing__(self, piece: str) -> bytes | None:
        whole = piece and not piece[0].isspace() and not piece[-1].isspace()
        ids = self.plain(" " + piece) if whole else None
        if len(self) >= self.most:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *pieces = text.split(" ")
        if not pieces or not first or first[-1].isspace() or any(x in text for x in self.added):
            return self.plain(text)
        try:
            return self.plain(first) + b"".join(map(self.__getitem__, pieces))
        except TypeError:  # white space beside white space: this text can't be cut so
            return self.plain(text)


def cut_lengths(length: int, capacity: int, tolerance: float = 0.02) -> list[int]:
    """Cut a document so that each piece nearly fills a whole fraction of a sequence.

    Pieces of a length up to capacity / k and over capacity / (k + 1) share
    sequences by k.  A piece that would leave more than ``tolerance`` of its
    place empty gives up a piece of exactly capacity / (k + 1) and goes on with
    the rest, until that is short.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        place = capacity // k
        if place - rest <= tolerance * place or rest <= capacity // 32:
            pieces.append(rest)
            break
        pieces.append(capacity // (k + 1))
        rest -= pieces[-1]
    return pieces


class HarmonicBins:
    """Open sequences by class: each holds pieces of one class, k of them in class k."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.classes: dict[int, list[tuple[int, object]]] = {}

    def add(self, length: int, piece: object) -> Iterator[tuple[object, int, int]]:
        """Add a piece; gives (piece, sequence, offset) for a sequence that it completes."""
        k = self.capacity // length
        waiting = self.classes.setdefault(k, [])
        waiting.append((length, piece))
        if len(waiting) == k:
            yield from self._close(self.classes.pop(k))

    def _close(self, pieces: list[tuple[int, object]]) -> Iterator[tuple[object, int, int]]:
        offset = 0
        for length, piece in pieces:
            yield piece, self.next_id, offset
            offset += length
        self.next_id += 1

    def rest(self) -> list[object]:
        """The pieces of sequences that were never completed."""
        return [piece for k in sorted(self.classes) for _, piece in self.classes[k]]


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize all rows of ``docs`` (doc_id, text) and pack them into sequences of ``capacity`` tokens.

    Returns one row for each piece of a document: doc_id, start (tokens of the
    document before it), length, token_ids (little-endian unsigned 32-bit),
    doc_tokens (with the closing ``end_id``), sequence_id and offset (place in
    its sequence, without gaps from 0).  A null text counts as empty: its only
    token is ``end_id``.  Rows that repeat are packed as often as they come.
    The tokenizer's added tokens, such as <|endoftext|>, keep their single ids.

    Each task packs its own rows by length class and closes a sequence as soon
    as its class's number of pieces is there.  So a task holds a few sequences
    at a time.  Pieces left at its end are cut to fill sequences one after
    another; only the last one of a task is short.
    """
    ship_package(docs.sparkSession)
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        vocabulary = docs.sparkSession.sparkContext.broadcast(lines.read())  # about 1 MB
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # about 3 MB
    added = {x["content"]: x["id"] for x in json.loads(definition.value)["added_tokens"]}
    closing = np.array([end_id], dtype="<u4").tobytes()
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = TokenIds({base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.value.splitlines())},
                         added=added, definition=definition.value)
        bins = HarmonicBins(capacity, TaskContext.get().partitionId() << 33)
        rows: list[tuple] = []

        def placed(piece: tuple, sequence: int, offset: int) -> None:
            doc_id, start, ids, total = piece
            rows.append((doc_id, start, len(ids) // 4, ids, total, sequence, offset))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = (coder.encode(text) if text else b"") + closing
                start, total = 0, len(ids) // 4
                for length in cut_lengths(total, capacity):
                    piece = (doc_id, start, ids[4 * start:4 * (start + length)], total)
                    for done in bins.add(length, piece):
                        placed(*done)
                    start += length
                if len(rows) >= 20_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows.clear()
        sequence, offset = bins.next_id, 0
        for doc_id, start, ids, total in bins.rest():
            while ids:
                part, ids = ids[:4 * (capacity - offset)], ids[4 * (capacity - offset):]
                placed((doc_id, start, part, total), sequence, offset)
                start, offset = start + len(part) // 4, offset + len(part) // 4
                if offset == capacity:
                    sequence, offset = sequence + 1, 0
        yield pd.DataFrame(rows, columns=names)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        run, "doc_id string, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with the checksum of its token ids."""
    packed = pack_documents(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
