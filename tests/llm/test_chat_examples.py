"""Chat examples against a plain Python reading of the conversations."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from flowsight.llm import chat_examples

SCHEMA = "conv_id long, turn long, role string, text string, example string, whole int"


def _conversations():
    """Made-up chats: control strings, look-alikes, odd roles, repeated and missing turns, one very long text."""
    rng = random.Random(3)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "<|im_end|>\n", "<|im_start|>", "</s>", "[/INST]", "\n", "é", "😀", "word "]
    rows = []
    for conv in range(40):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "<|im_end|>", ""])
            rows.append((conv, turn, role, None if rng.random() < .1 else "".join(rng.choices(parts, k=rng.randrange(12)))))
    rows += [(50, 0, "user", "same"), (50, 0, "user", "same"), (50, 1, "assistant", "b"), (50, 1, "assistant", "a")]
    rows += [(51, 0, "user", "x" * 300_000), (51, 1, "assistant", "<\\" * 100_000 + "|"), (None, None, "assistant", "alone")]
    return [(*r, "mine", 1) for r in rows]


def _by_conversation():
    found = {}
    for conv, turn, role, text, *_ in _conversations():
        found.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {c: sorted(t) for c, t in found.items()}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_come_back_exactly(spark):
    examples = chat_examples.reply_examples(spark.createDataFrame(_conversations(), SCHEMA).repartition(5))
    found = {r["conv_id"]: r for r in chat_examples.read_back(examples).collect()}
    want = _by_conversation()
    assert found.keys() == want.keys()
    for conv, turns in want.items():
        trained = "".join(text for _, role, text in turns if role == "assistant")
        r = found[conv]
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), _sha("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(trained), _sha(trained))


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 3, "user", "c"),
            (1, 4, "assistant", ""), (1, 5, "user", "end"), (2, 0, "user", "no reply")]
    found = chat_examples.reply_examples(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA))
    said = lambda upto: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, turn, role, text in rows[:6] if turn <= upto)
    result = {(r["conv_id"], r["example"]): (r["text"], r["loss_from"], r["loss_chars"], r["whole"]) for r in found.collect()}
    first, second = said(2), said(4)
    assert result[1, 1] == (first, first.rindex("b<"), 1, False)
    assert result[1, 2] == (second, len(second) - len("<|im_end|>\n"), 0, False)
    assert result[1, 3] == (said(5), None, None, True)
    assert result[2, 1][1:] == (None, None, True) and len(result) == 4


def test_control_strings_in_texts_never_stay(spark):
    texts = spark.createDataFrame(_conversations(), SCHEMA).select(chat_examples.escape(F.col("text")).alias("t"))
    assert texts.filter(r"t rlike '<[|]|</?s>|\\[/?INST\\]'").count() == 0


def test_no_conversations(spark):
    empty = chat_examples.reply_examples(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and chat_examples.read_back(empty).count() == 0
