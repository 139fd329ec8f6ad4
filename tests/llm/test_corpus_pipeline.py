"""What each stage of the corpus pipeline keeps, drops and changes, and the run as a whole."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Two made-up languages that share few letter sequences.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["zch", "wrt", "gny", "pfl", "dsk"]}


def _text(rng: random.Random, lang: str, words: int = 60) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t)) for i, t, lang, s in rows], COLUMNS)


def _texts(frame):
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def test_language_stage_drops_only_texts_without_a_language(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, "aa" if i % 2 else "bb"), "aa" if i % 2 else "bb", "web") for i in range(40)]
    rows += [(100, _text(rng, "aa"), None, "web"), (101, "123 456 !", "aa", "web"), (102, None, "aa", None), (103, "", None, "web")]
    docs = _docs(spark, rows)
    kept = pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    langs = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert langs == {i: lang for i, _, lang, _ in rows[:40]} | {100: "aa"}


def test_line_stage_keeps_every_document_and_one_of_each_common_line(spark):
    common = "This line stands in many documents"
    rows = [(i, f"own words of {i}\n{common}", "aa", "web") for i in range(4)] + [(9, "short\nshort", None, None), (10, None, "aa", "web")]
    docs = _docs(spark, rows)
    kept = pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns and kept.filter("n_chars <> char_length(text)").isEmpty()
    assert _texts(kept) == {**{i: f"own words of {i}" for i in range(3)}, 3: f"own words of 3\n{common}", 9: "short\nshort", 10: ""}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    rng = random.Random(2)
    own = {i: _text(rng, "aa", 150) for i in (1, 2, 3)}
    near = own[2].rsplit(" ", 1)[0] + " changed"
    rows = [(i, t, "aa", "web") for i, t in own.items()] + [(4, own[1], "aa", "other"), (5, near, "aa", "web"), (6, "", "aa", "web"), (7, "", "aa", "web")]
    docs = _docs(spark, rows)
    kept = pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    ids = sorted(_texts(kept))
    # Texts without words are nobody's copies.
    assert len(ids) == 5 and 3 in ids and {6, 7} <= set(ids) and len({1, 4} & set(ids)) == len({2, 5} & set(ids)) == 1


def test_mixing_stage_moves_sources_towards_equal_weight(spark):
    rows = [(i, f"text {i}", "aa", "large" if i % 10 else "small") for i in range(4000)]
    docs = _docs(spark, rows)
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.distinct().join(docs, docs.columns, "left_anti").isEmpty()
    count = Counter(r["source"] for r in mixed.select("source").collect())
    # Weights are the roots of 0.9 and 0.1, so a quarter of the rows is from the small source.
    assert sum(count.values()) == pytest.approx(4000, rel=0.1) and count["small"] / sum(count.values()) == pytest.approx(0.25, abs=0.03)


def test_whole_run_packs_each_document_it_keeps_completely(spark, sf0001):
    packed = pipeline.run(spark, sf0001).cache()
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert not packed.isEmpty() and packed.join(documents, "doc_id", "left_anti").isEmpty()
    # A document that the mixing repeats has each of its ids once for every copy.
    per_document = packed.groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("each"))
    assert per_document.filter("ids % each <> 0").isEmpty()
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("ids"), F.max(F.expr("offset + length")).alias("end"))
    assert sequences.filter("ids > 2048 or ids <> end").isEmpty()
