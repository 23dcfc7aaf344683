"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trainable. A turn is written
``<|role|>text<|end|>``. Inside texts ``<|`` is written ``<||``, and inside
roles ``%``, ``<`` and ``>`` are percent-encoded, so nothing that is said can
open or close a turn, and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
_ROLE_CODES = (("%", "%25"), ("<", "%3C"), (">", "%3E"))


def escape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape_text(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def escape_role(role: Column) -> Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def format_conversations(turns: DataFrame) -> DataFrame:
    """Training examples of conversations given as conv_id, turn, role and text.

    Returns conv_id, example (from 1), text, loss_start and loss_chars: the span
    of code points that training learns from, which is exactly the escaped
    reply. Turns are ordered by number, then role and text; repeated rows stay.
    Null roles and texts are empty. Turns after the last reply form a last
    example with nothing to learn (loss_chars 0), so no turn is lost. Other
    columns are ignored; an empty table gives an empty one.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))
    head = lambda t: F.concat(F.lit("<|"), escape_role(t["role"]), F.lit("|>"))
    written = F.transform(
        "turns",
        lambda t: F.struct(head(t).alias("head"), escape_text(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")),
    )
    talks = talks.select("conv_id", written.alias("turns"))
    shown = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: F.element_at("turns", k)["learn"] | (k == F.size("turns")),
    )
    examples = talks.select("conv_id", "turns", F.posexplode(shown).alias("at", "last"))
    before = F.concat_ws("", F.transform(F.slice("turns", 1, F.col("last") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END))))
    now = F.element_at("turns", F.col("last"))
    examples = examples.select("conv_id", (F.col("at") + 1).alias("example"), F.concat(before, now["head"]).alias("context"), now.alias("now"))
    return examples.select(
        "conv_id",
        "example",
        F.concat("context", "now.body", F.lit(END)).alias("text"),
        F.length("context").alias("loss_start"),
        F.when(F.col("now.learn"), F.length("now.body")).otherwise(0).alias("loss_chars"),
    )


def read_conversations(examples: DataFrame) -> DataFrame:
    """Turns and learned texts as they stand in formatted examples: (conv_id, turns, learned, formatted_chars).

    The last example of a conversation holds all its turns. ``learned`` lists
    the text under the loss mask of each example in order.
    """
    learned = F.struct("example", unescape_text(F.expr("substring(text, loss_start + 1, loss_chars)")).alias("text"))
    talks = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"),
        F.array_sort(F.collect_list(learned)).alias("learned"),
        F.sum(F.length("text").cast("long")).alias("formatted_chars"),
    )
    parts = F.filter(F.split("text", r"<\|end\|>", -1), lambda p: p != "")
    turn = lambda p: F.struct(
        unescape_role(F.substring_index(F.substr(p, F.lit(3)), "|>", 1)).alias("role"),
        unescape_text(F.substr(p, F.instr(p, "|>") + 2)).alias("text"),
    )
    return talks.select("conv_id", F.transform(parts, turn).alias("turns"), F.col("learned.text").alias("learned"), "formatted_chars")


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, digests of what its examples say and teach, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line
    feed per turn), loss_chars, loss_sha256 (over all learned texts, nothing
    between) and formatted_chars (of all examples).
    """
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return read_conversations(examples).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
