"""Texts and tables that large collections hold: no labels, endless lines, one word over and over."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsight.llm import language, line_dedup, line_labels, mixing, packing, secret_scan, toxicity

DOCS = "doc_id long, text string, lang string, source string"


def _prose(rng):
    return " ".join(rng.choice(["the", "river", "slowly", "carries", "old", "boats", "towards", "evening"]) for _ in range(12)) + "."


def _menu(rng):
    return " | ".join(rng.choice(["HOME", "LOGIN", "$$$", "CART", "#TOP", "FAQ 24/7"]) for _ in range(6))


@pytest.fixture(scope="module")
def judged(spark):
    """A field trained on whole documents, and its verdict on texts that mix both kinds of lines."""
    rng = random.Random(1)
    docs = [(k, "\n".join((_prose if k % 2 else _menu)(rng) for _ in range(rng.randrange(1, 150))), None, None) for k in range(120)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, quality int")
    field = line_labels.fit_field(spark.createDataFrame(docs, DOCS), labels)
    kinds = {1: [0] * 3 + [1] * 40 + [0] * 4, 2: [1] * 5 + [0] * 60, 3: [1] * 9}
    mixed = [(k, "\n".join((_prose if x else _menu)(rng) for x in v), None, None) for k, v in kinds.items()]
    return kinds, {r["doc_id"]: r["judged"] for r in line_labels.judge_lines(spark.createDataFrame(mixed, DOCS), field).collect()}


def test_lines_of_one_text_get_their_own_labels(judged):
    kinds, found = judged
    assert {k: r["labels"] for k, r in found.items()} == kinds
    assert found[1]["content_share"] > 0.5 > found[2]["content_share"] > 0 and found[3]["content_share"] == 1


def test_text_measures_match_a_plain_version():
    rng = random.Random(6)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "a b", " ", "\n", "\t", "é|", "#x", "a b a b\n", "\x0b"]) for _ in range(rng.randrange(40)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert line_labels.text_measures(text) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words " * 40, None, "s"), (2, None, None, None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for rows in (docs, docs.limit(0)):
        judged = line_labels.judge_lines(rows, line_labels.fit_field(rows, none)).collect()
        assert all(r["judged"]["content_share"] == 1 for r in judged if r["text"])
        assert all(r["toxicity"] < 0.01 for r in toxicity.score_toxicity(rows, toxicity.fit_toxicity(rows, none)).collect())
        found = language.identify_languages(rows, language.fit_languages(rows)).collect()
        assert {r["language"]["lang"] for r in found} <= {"und"}


def test_signs_are_no_letters():
    model = language.LanguageMixture(["a"], np.full((1, 1 << 15), 2.0**-15))
    assert [bool(model.infer(x)) for x in ("²", "½ ⅷ 7_", "² x", "é", "中")] == [False, False, True, True, True]


def test_very_long_white_space_is_packed(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b\n" + "\n " * 200_000 + "end"
    rows = packing.pack_documents(spark.createDataFrame([(1, text, None, None)], DOCS), folder).orderBy("start").collect()
    ids = np.concatenate([np.frombuffer(r["token_ids"], dtype="<u4") for r in rows]).tolist()
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert ids == [*coder.encode(text, add_special_tokens=False).ids, 1]


def test_many_quoted_secrets_in_one_text(spark):
    # Made-up assignments: on lines of their own, and one quote that only closes after many words.
    text = 'password="two words"\n' * 100_000 + 'password="' + "far " * 5000 + '"'
    frame = spark.createDataFrame([(1, text, None, None)], DOCS)
    found = secret_scan.find_candidates(frame, []).groupBy("value").count().collect()
    assert sorted((len(r["value"]), r["count"]) for r in found) == [(9, 100_000), (20_000, 1)]


def test_line_dedup_matches_a_plain_version(spark):
    rng = random.Random(5)
    lines = ["  A line that many documents share\t", "a line that many documents share", "short", "", " ", "\x0bone more line of twenty letters"]
    docs = [(k, "\n".join(rng.choice([*lines, f"line {rng.randrange(30)} with its own number"]) for _ in range(rng.randrange(1, 9))), k, 0)
            for k in range(60)] + [(70, None, 0, 0), (71, "", 0, 0)]
    docs.append(docs[3])
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for k, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    gone = lambda k, x: len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and k != max(holders[key(x)])
    want = []
    for k, text, *_ in docs:
        kept = [x for x in (text or "").split("\n") if not gone(k, x)]
        n = len((text or "").split("\n"))
        want.append((k, n, n - len(kept), "\n".join(kept)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_lines long, kept_text int")
    found = line_dedup.drop_common_lines(frame)
    assert sorted(found.columns) == ["doc_id", "kept_text", "n_dropped", "n_lines", "text"]
    assert sorted(tuple(r) for r in found.select("doc_id", "n_lines", "n_dropped", "kept_text").collect()) == sorted(want)


def test_mixing_doesnt_deal_texts_out_by_source(spark):
    docs = spark.range(1000).selectExpr("id as doc_id", "'text' as text", "'en' as lang", "'one' as source", "7 as copy")
    mixed = mixing.mix_sources(docs, mixing.tempered_weights(docs))
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and mixed.columns == ["doc_id", "text", "lang", "source", "copy"]
    assert mixed.filter("copy = 0").count() == pytest.approx(632, abs=60)
