"""Training examples from conversations: one for each reply, with all that was said before it.

An example writes its turns one after the other, each as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  In the texts themselves ``<|`` becomes ``<\\|`` (and ``<\\|`` becomes
``<\\\\|``, and so on), so no text can open or close a turn, and ``turns_of`` gives back what was said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without control strings."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return escaped(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def reply_examples(conversations: DataFrame, replier: str = "assistant") -> DataFrame:
    """One example for each turn of ``replier``: all earlier turns as context, and that reply to learn.

    ``conversations`` has ``conv_id, turn, role, text``; further columns are not carried over.  Turns are
    read by ``turn`` (nulls first), equal ones by role and text; repeated rows are turns of their own.
    A null role or text is empty, and rows without ``conv_id`` are one conversation.

    Returns ``conv_id``, ``n_turns`` in the example, its ``text``, and where the part to learn begins
    (``loss_start``, from 1) and how long it is (``loss_length``).  Turns after the last reply come as an
    example of their own with nothing to learn, so that the examples hold every turn.

    An example repeats its context, so the output grows with the square of a conversation's length.
    """
    said = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("said"))
    said = said.withColumn("said", escaped(F.col("said")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "said")
    until_now = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    written = F.concat(F.lit(START), _role_line(F.col("role")), F.lit("\n"), "said", F.lit(END))
    reply = F.col("role") == replier
    examples = said.withColumn("written", written).select(
        "conv_id", reply.alias("reply"), F.length("said").alias("length"),
        F.lead(F.lit(False), 1, True).over(in_order).alias("last"), F.collect_list("written").over(until_now).alias("turns"))
    return examples.filter("reply or last").select(
        "conv_id", F.size("turns").alias("n_turns"), F.array_join("turns", "").alias("text"), "reply", "length").select(
        "conv_id", "n_turns", "text",
        (F.length("text") - len(END) - F.col("length") + 1).alias("loss_start"),
        F.when(F.col("reply"), F.col("length")).otherwise(0).alias("loss_length"))


def turns_of(text: Column) -> Column:
    """The turns that an example's text holds, as an array of ``role, text``."""
    turns = F.split(F.substring(text, F.lit(len(START) + 1), F.length(text) - len(START) - len(END)),
                    r"<\|im_end\|>\n<\|im_start\|>")
    return F.transform(turns, lambda turn: F.struct(
        _role_of(F.substring_index(turn, "\n", 1)).alias("role"),
        unescaped(F.substring(turn, F.locate("\n", turn) + 1, F.length(turn))).alias("text")))


def learned_text() -> Column:
    """What an example teaches, as it was said."""
    return unescaped(F.substring("text", F.col("loss_start"), F.col("loss_length")))
