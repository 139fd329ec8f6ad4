"""Turn conversations into training examples, one for each reply, as marked-up text that can be read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is START role, a line break, text, END.
START, END = "<|im_start|>", "<|im_end|>\n"
#: How control strings go on after their first character, ``<`` or ``[``: those of this template and of other common ones.
_REST = r"(?=\\*+(?:\||/?s>|/?INST\]))"


def escape(text: Column) -> Column:
    r"""Put a backslash after the first character of every control string (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``).

    Text that looks escaped already gets one more backslash, so ``unescape`` gives back every text exactly.
    """
    return F.regexp_replace(text, rf"([<\[]){_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_REST}", "$1")


def reply_examples(conversations: DataFrame, replies_by: str = "assistant") -> DataFrame:
    """One example for each turn of ``replies_by`` in ``conversations`` (conv_id, turn, role, text).

    An example's text holds all turns up to the reply; only the reply is to be
    trained on: ``loss_chars`` code points from ``loss_from`` (0-based).  Returns
    conv_id, example (from 1), text, loss_from, loss_chars and whole, which is true
    for the example that holds all turns of its conversation.  Where turns follow
    the last reply, or there is none, one more example without trainable text
    (``loss_chars`` null) holds all turns.

    Null roles and texts count as empty; an empty reply is an example of 0
    characters.  Rows that repeat are turns of their own; rows with an equal
    turn are ordered by role, then text.  Rows without a conv_id are one
    conversation.  Other columns are ignored.

    An example holds its conversation so far, so a conversation has to fit in one
    row.  Examples of one conversation are built one at a time.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    marked = lambda t: F.struct(F.concat(F.lit(START), escape(t["role"]), F.lit("\n")).alias("head"),
                                escape(t["text"]).alias("text"), (t["role"] == replies_by).alias("reply"))
    turns = (conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
             .select("conv_id", F.transform("turns", marked).alias("turns")))
    n = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), n), lambda at: F.element_at("turns", at)["reply"] | (at == n))
    last = F.element_at("turns", F.col("upto"))
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("upto") - 1),
                                      lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return (turns.select("conv_id", "turns", F.posexplode(ends).alias("nth", "upto"))
            .select("conv_id", "nth", F.concat(before, last["head"]).alias("lead"), last.alias("last"),
                    (F.col("upto") == n).alias("whole"))
            .select("conv_id", (F.col("nth") + 1).alias("example"), F.concat("lead", "last.text", F.lit(END)).alias("text"),
                    F.when(F.col("last.reply"), F.char_length("lead")).alias("loss_from"),
                    F.when(F.col("last.reply"), F.char_length("last.text")).alias("loss_chars"), "whole"))


def read_back(examples: DataFrame) -> DataFrame:
    """Read conversations back from the text of their examples.

    One row for each conv_id: n_turns and turns_sha256 (digest of role, line
    break, text, line break of every turn), loss_chars and loss_sha256 (code
    points and digest of all trainable text, in order) and formatted_chars (code
    points of all examples).
    """
    marked = F.split("text", END.replace("|", r"\|"), -1)
    said = F.transform(F.slice(marked, 1, F.size(marked) - 1),
                       lambda t: F.concat(unescape(F.substr(t, F.lit(len(START) + 1))), F.lit("\n")))
    trained = unescape(F.substr("text", F.col("loss_from") + 1, F.col("loss_chars")))
    each = examples.select(
        "conv_id", "example", F.char_length("text").alias("chars"), trained.alias("trained"),
        F.when(F.col("whole"), F.struct((F.size(marked) - 1).cast("long").alias("n"),
                                        F.sha2(F.array_join(said, ""), 256).alias("digest"))).alias("turns"))
    replies = F.array_sort(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))))
    return (each.groupBy("conv_id").agg(F.max("turns").alias("turns"), replies.alias("replies"),
                                        F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "turns", F.array_join("replies.trained", "").alias("trained"), "formatted_chars")
            .select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.digest").alias("turns_sha256"),
                    F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    "formatted_chars"))
