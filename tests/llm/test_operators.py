"""The training-data operators on small made-up tables, against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowsight.llm import (embedding_dups, language, line_dedup, line_labels, mixing, near_dups, packing, passages,
                           secret_scan, toxicity)

WORDS = [f"w{k}" for k in range(400)]


def _texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared lines and passages, empty, null and very long texts."""
    rng = random.Random(4)
    base = [rng.choice(WORDS) for _ in range(120)]
    texts: list[str | None] = [None, "", " \n\t", "One", "ONE", "a b", "A B"]
    texts += [" ".join(base)] * 3
    for edits in range(1, 14):
        near = list(base)
        for _ in range(edits):
            near[rng.randrange(len(near))] = rng.choice(WORDS)
        texts.append(" ".join(near))
    shared = " ".join(rng.choice(WORDS) for _ in range(55))
    for _ in range(6):
        own = " ".join(rng.choice(WORDS) for _ in range(40))
        texts.append(f"{own}\n  The Same Line in many documents \n{shared}\n{own[:50]}")
    texts.append("\n".join(" ".join(rng.choice(WORDS) for _ in range(200)) for _ in range(60)))
    texts.append("again and " * 150)
    return [(k, t, "en" if k % 2 else None, None if k % 5 == 0 else f"s{k % 3}", "mine", 7) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that operators use themselves."""
    return spark.createDataFrame(_texts(), "doc_id long, text string, lang string, source string, "
                                           "component string, copy int").repartition(3)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _components(ids, linked):
    low = {i: i for i in ids}
    while changed := [(a, b) for a, b in linked if low[a] != low[b]]:
        for a, b in changed:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        w = [x.lower() for x in _words(text)]
        return {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()

    sets = {r[0]: shingles(r[1]) for r in _texts()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    groups = _components(sets, links)
    found = near_dups.near_duplicates(docs, near_dups.Sketching(words=2, tile_rows=4)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == \
        {i: (len(s), groups[i], groups[i] == i) for i, s in sets.items()}


def test_one_row_of_each_group_stays_with_its_columns(docs):
    kept = near_dups.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 7 in ids and not {8, 9} & set(ids)


def test_lines_of_many_documents_stay_in_the_last(docs):
    found = {r["doc_id"]: r for r in line_dedup.drop_common_lines(docs).collect()}
    holders = [i for i, t, *_ in _texts() if "The Same Line" in (t or "")]
    assert [i for i in holders if "The Same Line" in found[i]["kept_text"]] == [max(holders)]
    assert (found[0]["n_lines"], found[0]["n_dropped"], found[0]["kept_text"]) == (1, 0, "")
    untouched = next(t for i, t, *_ in _texts() if i == 2)
    assert found[2]["kept_text"] == untouched


def test_known_passages_match_a_dictionary_of_all_passages(docs):
    first, want = {}, {}
    for i, text, *_ in _texts():
        words, gone = _words(text), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = passages.remove_known_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in found} == want


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, folder, capacity=256).orderBy("doc_id", "start").collect()
    tokens, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r["start"] == len(tokens[r["doc_id"]])
        tokens[r["doc_id"]] += np.frombuffer(r["token_ids"], dtype="<u4").tolist()
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert tokens == {i: [*coder.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in _texts()}
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_token_ids_don_t_depend_on_where_text_is_cut():
    import base64
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        coder = packing.TokenIds({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, most=5)
    for text in ("", " ", "a  b", "a \n b", " a b ", "it's fine\n\nnow, ok", "x\t y z", "déjà vu \U0001f600 12 3!"):
        assert coder.encode(text) == coder.plain(text), text


def test_added_tokens_keep_their_single_id(spark):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "a<|endoftext|>b  <|endoftext|><|endoftext|>\n c", "<|endoftext|>", "<|endoftext |> d"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: np.frombuffer(r["token_ids"], dtype="<u4").tolist() for r in packing.pack_documents(frame, folder).collect()}
    assert found == {i: [*coder.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert 50256 in found[0]


def test_mixing_meets_the_target_weights(spark):
    rows = spark.range(30_000).selectExpr("id as doc_id", "cast(id as string) as text",
                                          "case when id % 3 > 0 then 'big' when id % 2 = 0 then 'small' end as source")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(rows, weights)
    share = {r["source"]: r["count"] / 30_000 for r in mixed.groupBy("source").count().collect()}
    assert share == pytest.approx({"big": 0.25, "small": 0.5, None: 0.25}, abs=0.02)
    again = mixing.mix_sources(rows.repartition(5), weights)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 16))
    rows = [(k, [float(x) for x in centres[k % 4] + rng.normal(size=16) * 0.28], k % 2) for k in range(120)]
    rows += [(200 + k, rows[0][1], 0) for k in range(3)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, [None] * 16, 0)]
    size = {i: np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, v, x in rows for b, w, y in rows if a < b and x == y and np.dot(v, w) / (size[a] * size[b]) >= 0.93]
    counts = Counter(i for pair in links for i in pair)
    groups = _components([r[0] for r in rows + odd], links)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = embedding_dups.near_duplicate_vectors(frame, tile_rows=16).collect()
    assert len(links) > 50
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (counts[i], groups[i]) for i in groups}


def test_line_labels_and_measures(docs):
    good = np.array([[1, 0.4, 0, 0.1, 0, 0.2, 0.6, 1, 0]] * 5, dtype=float)
    bad = np.array([[1, 0.1, 2, 1.5, 1, 2, 0.9, 0, 1]] * 5, dtype=float)
    field = line_labels.train_field([good, bad, np.r_[good, bad]] * 10, [np.ones(5, int), np.zeros(5, int), np.repeat([1, 0], 5)] * 10)
    assert field.decode(np.r_[good, bad]).tolist() == [1] * 5 + [0] * 5
    assert line_labels.text_measures("a b c a b c\nx | y\nx | y") == (12, 12, 2, 1, 12)
    rows = {r["doc_id"]: r["judged"] for r in line_labels.judge_lines(docs, field).collect()}
    assert rows[0]["base_failed"] and not rows[0]["kept"] and rows[0]["n_words"] == 0
    assert rows[max(rows)]["base_failed"]  # one phrase over and over


def test_languages_and_toxicity_on_held_out_documents(spark, sf001):
    from pyspark.sql import functions as F
    found = language.predict_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.LanguageMixture(["a"], np.full((1, 1 << 15), 2.0**-15))
    assert model.infer(None) == model.infer("12 !") == {}
    scores = toxicity.score_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out")
    by_label = {r["toxic"]: r["share"] for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert by_label[0] < 0.05 and by_label[1] > 0.5


def test_secret_candidates(spark):
    # Made-up values that look like credentials.
    text = 'say token = "4f3a9c0d77e1b2aa4f3a9c0d77e1b2aa" and see https://x.org/a1b2c3d4e5f6a7b8c9 or 1234567812345678'
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = secret_scan.find_candidates(frame, ["word"]).orderBy("word_at").collect()
    assert [(r["word_at"], r["length"], r["named"], r["assigned"], r["in_path"]) for r in rows] == \
        [(3, 32.0, 1.0, 1.0, 0.0), (6, 22.0, 0.0, 0.0, 1.0), (8, 16.0, 0.0, 0.0, 0.0)]
    assert secret_scan.keep_secrets(secret_scan.find_candidates(frame, []), None).filter("secret").count() == 3


def test_values_assigned_to_the_name_of_a_secret_are_candidates(spark):
    # All names and values are made up for this test.
    texts = {
        'set password="Blue-Harbor7!" now': ["Blue-Harbor7!"],
        'secret="qWmZkRtYpLsXvNbHgFdJ"': ["qWmZkRtYpLsXvNbHgFdJ"],
        "DB_PASSWORD=k!9@x\nUSER=bob": ["k!9@x"],
        "PASSWORD=\nUSER=bob password=''": [],
        "api_key : 'two  words here' and more": ["two  words here"],
        '{"auth_token": "a", "pwd":"b\'c"}, author: Ann': ["a", "b'c"],
        "Authorization: Bearer x.y~z": ["x.y~z"],
        "a plain qWmZkRtYpLsXvNbHgFdJ too": ["qWmZkRtYpLsXvNbHgFdJ"],
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(list)
    for r in secret_scan.find_candidates(frame, []).orderBy("doc_id", "word_at", "nth").collect():
        found[r["doc_id"]].append(r["value"])
        assert r["named"] == r["assigned"] == float(r["doc_id"] != 7)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_common_words_are_counted_in_all_documents(spark):
    frame = spark.range(10_000, 12_500).selectExpr("id as doc_id", "translate(id, '0123456789', 'abcdefghij') as text")
    assert len(secret_scan.common_words(frame, most=5_000)) == 2_500


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.filter("doc_id < 0")
    assert near_dups.near_duplicates(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == 0
    assert passages.remove_known_passages(none).count() == 0
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"]).count() == 0
    assert mixing.mix_sources(none, mixing.tempered_weights(none)).count() == 0
    assert language.identify_languages(none, language.fit_languages(none)).count() == 0
