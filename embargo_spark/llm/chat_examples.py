"""Chat formatting: one training example per assistant turn, with all turns before it as context.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts, those of common chat vocabularies included, get a backslash
after their first character, and strings that carry backslashes there get one
more, so the original text always comes back.  Only the reply itself is
trainable; its place is given as ``loss_start`` and ``loss_chars``.  Turns after
the last reply make one more example without a trainable part, so that no turn
is lost.

An example holds its whole context, so a conversation must fit in a task.  All
work is done by built-in SQL functions.

Odd input: null roles and texts are empty strings; null turn numbers come last
and turns with one number are ordered by role and text; repeated rows are turns
of their own; a null conversation id is one conversation; an empty table gives
an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
REPLY_ROLE = "assistant"

_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]|\|))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]|\|))"


def escape(text: Column) -> Column:
    """``text`` with every control string defused."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per example: conversation, ``upto`` (its number of turns), text, loss_start (from 1, null if none), loss_chars."""
    fields = [
        F.col(turn).isNull().alias("unnumbered"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ]
    held = turns.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END)))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.element_at("turns", i)["role"] == REPLY_ROLE) | (i == last))
    rows = held.withColumn("written", written).withColumn("upto", F.explode(ends))
    reply = F.element_at("turns", F.col("upto"))
    loss = F.when(reply["role"] == REPLY_ROLE, F.length(escape(reply["text"])))
    rows = rows.select("conversation", "upto", F.array_join(F.slice("written", F.lit(1), F.col("upto")), "").alias("text"), loss.alias("loss"))
    start = F.length("text") - len(END) - F.col("loss") + 1
    return rows.select("conversation", "upto", "text", start.alias("loss_start"), F.coalesce("loss", F.lit(0)).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    parts = F.split(text, r"<\|end\|>", -1)
    parts = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda p: F.split(F.substring(p, len(TURN) + 1, 2**31 - 1), r"<\|text\|>", 2))
    return F.transform(parts, lambda p: F.struct(unescape(p[0]).alias("role"), unescape(p[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, checksums of its turns and of its trainable text as read back from the examples."""
    trained = F.when(F.col("loss_start").isNotNull(), unescape(F.substring(F.col("text"), F.col("loss_start"), F.col("loss_chars"))))
    rows = examples.withColumn("trained", F.coalesce(trained, F.lit("")))
    found = rows.groupBy("conversation").agg(
        F.max_by("text", "upto").alias("whole"), F.sum(F.length("text")).alias("formatted_chars"), F.count("*").alias("n_examples"),
        F.sort_array(F.collect_list(F.struct("upto", "trained"))).alias("trained"),
    )
    found = found.withColumn("turns", read_turns(F.col("whole"))).withColumn("trained", F.array_join("trained.trained", ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conversation", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars", "n_examples",
    )
