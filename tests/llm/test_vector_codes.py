"""Vector codes against plain searches over all entries."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flowsight.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, coded int"
whole = st.integers(-6, 6)  # few values, so that distances and sums tie


@settings(max_examples=200, deadline=None)
@given(arrays(np.int64, st.tuples(st.integers(1, 20), st.just(3)), elements=whole),
       arrays(np.int64, st.tuples(st.integers(1, 12), st.just(3)), elements=whole))
def test_search_by_sums_finds_the_first_nearest_entry(points, entries):
    distance = ((points[:, None] - entries[None])**2).sum(axis=2)
    index, best = vector_codes.nearest_entries(points, entries)
    assert index.tolist() == distance.argmin(axis=1).tolist()
    assert best.tolist() == distance.min(axis=1).tolist()


def _vectors():
    """Made-up vectors of 8 components: repeated rows, ties, zeros, and ones that can't be coded."""
    rng = random.Random(2)
    rows = [(k, [rng.choice([-1.0, -.5, 0.0, .1, .25, 1.0]) for _ in range(8)], k % 3 or None) for k in range(150)]
    rows += [rows[3], rows[3], (200, [0.0] * 8, 1)]
    rows += [(-1, None, 1), (-2, [None] * 8, 1), (-3, [math.nan] * 8, 1), (-4, [math.inf] + [0.0] * 7, 1),
             (-5, [], 1), (300, [1.0] * 4, 1), (301, [1e30] * 8, None)]
    return [(*r, "mine", 1) for r in rows]


def _plain(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows if 0 <= i < 300)
    width = 8 // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in rows[:entries]] for p in range(parts)]
    near = lambda v, book: min((sum((a - b)**2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = [[] for _ in book]
            for _, v in rows:
                mine[near(cut(v, p), book)[1]].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(mine, book)]
    found = [(i, [near(cut(v, p), books[p]) for p in range(parts)]) for i, v in rows]
    return books, sorted((i, "".join(f"{k:02x}" for _, k in x), sum(d for d, _ in x)) for i, x in found)


@pytest.mark.parametrize("entries", [5, 64, 200])
def test_codes_match_a_plain_version(spark, entries):
    frame = spark.createDataFrame(_vectors(), SCHEMA).repartition(4)
    books = vector_codes.fit_codebooks(frame, parts=4, entries=entries, rounds=2)
    want_books, want = _plain(_vectors(), 4, entries, 2)
    assert books.entries.tolist() == want_books
    found = vector_codes.encode_vectors(frame, books)
    assert found.columns == frame.columns
    assert sorted((r["vec_id"], r["coded"]["code"], r["coded"]["error"]) for r in found.collect()) == want


def test_nothing_to_code(spark):
    frame = spark.createDataFrame([r for r in _vectors() if r[0] < 0], SCHEMA)
    assert vector_codes.fit_codebooks(frame) is None
    books = vector_codes.Codebooks(np.zeros((4, 1, 2), dtype=np.int64))
    assert vector_codes.encode_vectors(frame, books).count() == 0
