"""Chat transcripts as training examples: one per assistant reply, with all turns before it.

A turn is written as `### role: text</turn>` and a line break. Marks that occur inside a role
or text are broken up with a backslash, so nobody can forge a turn, and `read_turns` gives back
exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, END = "### ", "</turn>"


def escape(text: Column) -> Column:
    """Double backslashes, then break up every mark with one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(END), F.lit("<\\/turn>"))
    return F.replace(text, F.lit(HEAD), F.lit("##\\# "))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def reply_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Expand conversations (conv_id, turn, role, text) into one example per assistant turn.

    Returns conv_id, example (the number of turns in it), text, and loss_start and loss_length:
    the characters of `text` to train on, which are that reply alone. Turns after the last
    reply, or a conversation without any, come as one more example with nothing to train on.
    Turns are ordered by number, null last, ties by role and text; repeated rows are turns of
    their own. Null roles and texts count as empty. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(HEAD), F.replace(escape(role), F.lit(":"), F.lit("\\:")), F.lit(": "))
    rows = turns.select("conv_id", F.struct(
        F.col("turn").isNull().alias("last"), "turn", role.alias("role"), text.alias("text"),
        head.alias("head"), escape(text).alias("body")).alias("turn"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    written = talks.select(
        "conv_id", F.transform("turns", lambda t: t["role"] == target_role).alias("is_reply"),
        F.transform("turns", lambda t: F.length(t["head"])).alias("head_length"),
        F.transform("turns", lambda t: F.length(t["body"])).alias("body_length"),
        F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))).alias("lines"))
    ends = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.element_at("is_reply", i)
                    | (i == F.size("lines")))
    example = F.col("example")
    body, is_reply = F.element_at("body_length", example), F.element_at("is_reply", example)
    end = F.length("text") - F.lit(len(END) + 1)
    return (written.withColumn("example", F.explode(ends))
            .withColumn("text", F.array_join(F.slice("lines", F.lit(1), example), ""))
            .select("conv_id", "example", "text",
                    F.when(is_reply, end - body).otherwise(F.length("text")).alias("loss_start"),
                    F.when(is_reply, body).otherwise(F.lit(0)).alias("loss_length")))


def read_turns(text: str) -> Column:
    """The turns of an example, as an array of (role, text)."""
    lines = F.split(F.col(text), END + "\n", -1)
    pattern = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line: F.struct(
        unescape(F.regexp_extract(line, pattern, 1)).alias("role"),
        unescape(F.regexp_extract(line, pattern, 2)).alias("text")))


def trained_text() -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    return unescape(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
