"""Chat formatting: conversations become marked-up segments with loss flags.

Everything is DataFrame expressions.  A template declares how a turn is
opened and closed, which roles train the model, and which role may follow
which; a finite-state machine over the roles checks the order of turns.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks of a turn and the machine over roles.

    All marks start with ``<|`` and a letter.  Inside texts every run of bars
    after ``<`` is made one bar longer, so no text can hold a mark, and
    shortening the runs again restores it.
    """
    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    line_break: str = "<|nl|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", r"<$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, valid_order, segments array<struct<text, loss>>)`` per conversation.

    ``turns`` has one row per turn: ``conv_id, turn, role, text``.  Rows are
    ordered by turn (nulls first), ties by role and text, and repeated rows
    are turns of their own.  Null roles and texts are empty strings; rows
    without ``conv_id`` form one conversation with a null id.  Every
    conversation is formatted, and ``valid_order`` tells whether the machine
    accepts its roles.  Other columns are ignored.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", role.alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text")))).alias("turns"))
    moves = F.create_map(*[F.lit(x) for a, nexts in template.follows.items() for b in nexts
                           for x in (f"{a}>{b}", b)])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(
        F.try_element_at(moves, F.concat(s, F.lit(">"), t["role"])), F.lit("invalid")))

    def segments(t: Column) -> Column:
        name = F.replace(escape(t["role"]), F.lit("\n"), F.lit(template.line_break))
        return F.array(
            F.struct(F.concat(F.lit(template.start), name, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))

    return rows.select("conv_id", (state != "invalid").alias("valid_order"),
                       F.flatten(F.transform("turns", segments)).alias("segments"))


def joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns ``array<struct<role, text>>`` back from a formatted string."""
    parts = F.filter(F.split(formatted, template.start.replace("|", r"\|")), lambda p, i: i > 0)

    def turn(part: Column) -> Column:
        at = F.locate("\n", part)
        name = F.replace(F.substring(part, F.lit(1), at - 1), F.lit(template.line_break), F.lit("\n"))
        body = F.substring(part, at + 1, F.length(part) - at - len(template.end))
        return F.struct(unescape(name).alias("role"), unescape(body).alias("text"))

    return F.transform(parts, turn)


def chat_digest(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of the formatted conversations, read back from the output:
    turns and their hash, trained text and its hash, and total length."""
    formatted = format_chats(turns, template).select(
        "conv_id", "valid_order", joined(F.col("segments")).alias("formatted"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("trained"))
    back = formatted.withColumn("back", read_turns(F.col("formatted"), template))
    spoken = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("back").cast("bigint").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2(F.col("trained"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid_order")
