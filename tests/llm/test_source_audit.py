"""The source audit against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from flowsight.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, rank string, p int"


def _docs():
    """Made-up texts: nulls, texts without terms, ties, a language without kept terms, one very long text."""
    rng = random.Random(8)
    words = ["the", "The", "of", "çé", "ÉA", "a-b", "x1y", "naïve", "😀", "zz"] + [f"w{c}" for c in "abcdefghijkl"]
    rows = []
    for k in range(200):
        lang, source = rng.choice([("en", "s1"), ("en", "s2"), ("en", None), ("en", "s4"), ("de", "s1"), ("d e+%é", "s1"), ("d e+%é", "s2"), (None, "s1"), (None, "s2")])
        rows.append((k, rng.choice([None, ""]) if k % 20 == 0 else " ".join(rng.choices(words, k=rng.randrange(1, 30))), lang, source))
    rows += [(300, "once", "fr", "s1"), (301, "", "fr", "s2"), (202, None, "fr", "s3"), (203, "12 34", "en", "empty"),
             (204, "the of " * 50_000, "en", "s1"), rows[1], rows[1]]
    return [(*r, "mine", 1) for r in rows]


def _plain(rows, min_docs, top):
    rows = [(t or "", lang or "", source or "") for _, t, lang, source, *_ in rows]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t.translate(lower)) for t, _, _ in rows]
    gap = lambda p, q: (p - q)**2 // (p + q)
    result = set()
    for lang in {x for _, x, _ in rows}:
        mine = [(s, t) for (_, x, s), t in zip(rows, terms) if x == lang]
        docs = Counter(w for _, t in mine for w in set(t))
        kept = {w for w, n in docs.items() if n >= min_docs}
        counts = {s: Counter() for s, _ in mine}
        for s, t in mine:
            counts[s].update(w for w in t if w in kept)
        every = sum(counts.values(), Counter())
        share = lambda c, w: 1 + 10**9 * (c[w] + 2) // (sum(c.values()) + 2 * len(kept))
        for s, c in counts.items():
            pairs = [(-sum(gap(share(c, w), share(d, w)) for w in kept), o) for o, d in counts.items() if o != s]
            telling = [(-gap(share(c, w), share(every, w)), w) for w in kept if c[w] and share(c, w) > share(every, w)]
            for part, found in (("pair", pairs), ("term", sorted(telling, key=lambda x: (x[0], x[1].encode()))[:top])):
                result |= {(lang, s, part, item, -v, k + 1) for k, (v, item) in enumerate(sorted(found, key=lambda x: (x[0], x[1].encode())))}
    return result


@pytest.mark.parametrize("tile, block", [(256, 8192), (2, 3)])
def test_audit_matches_a_plain_version(spark, tile, block):
    docs = spark.createDataFrame(_docs(), SCHEMA).repartition(5)
    found = source_audit.audit_sources(docs, min_docs=10, top=4, tile=tile, block=block).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _plain(_docs(), 10, 4)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
