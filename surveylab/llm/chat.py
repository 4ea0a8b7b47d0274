"""Format conversations for training: turn order, control marks and the parts that count for the loss."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which roles may follow each other.

    ``follows`` is the state machine: the state is the last role, and the empty
    state is the start of a conversation. ``reserved`` lists further control
    strings that no text may contain. A backslash after its first character
    breaks a control string inside a text; backslashes of the text are doubled
    where they could be mistaken for that.
    """

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant",),
        }
    )

    def __post_init__(self):
        marks = (self.turn, self.body, self.end)
        for control in (*marks, *self.reserved):
            if len(control) < 2 or "\\" in control:
                raise ValueError(f"control string {control!r} needs two characters or more and no backslash")
            tails = [control[i:] for i in range(1, len(control))]
            if any(mark.startswith(tail) or tail.startswith(mark) for mark in marks for tail in tails):
                raise ValueError(f"a text's end and a mark could together read as {control!r}")

    def escape(self, text: Column) -> Column:
        controls = (self.turn, self.body, self.end, *self.reserved)
        starts = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)
        return F.regexp_replace(text, rf"(\\|{starts})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        starts = "".join(sorted({re.escape(c[0]) for c in (self.turn, self.body, self.end, *self.reserved)}))
        return F.regexp_replace(text, rf"([\\{starts}])\\", "$1")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: its text segments, each with a loss flag, and its first turn out of order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by number, null numbers last, equal numbers by role
    and text. Null roles and texts count as empty. A conversation that breaks
    the turn order is formatted all the same: ``bad_turn`` is the position of
    the first turn that may not stand there, null when all may. One
    conversation is one text, so its turns meet in one row.
    """
    row = F.struct(
        F.col("turn").isNull().alias("no_turn"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    allowed = F.array(*[F.lit(f"{last}>{role}") for last, roles in template.follows.items() for role in roles])
    steps = F.transform(
        "turns",
        lambda t, i: F.concat(F.when(i == 0, "").otherwise(F.get("turns", i - 1)["role"]), F.lit(">"), t["role"]),
    )
    wrong = F.array_position(F.transform(steps, lambda s: F.array_contains(allowed, s)), False) - 1

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.body))
        return F.array(
            segment(head, F.lit(False)),
            segment(template.escape(t["text"]), t["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.when(wrong >= 0, wrong).alias("bad_turn"),
    )


def read_chats(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back: the whole text, its turns (role, text) and the learned text."""
    whole = F.array_join("segments.text", "")
    pieces = F.split(whole, re.escape(template.end))
    pieces = F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))
    parts = F.transform(pieces, lambda p: F.split(F.substring(p, len(template.turn) + 1, 2**31 - 1), re.escape(template.body)))
    turns = F.transform(
        parts, lambda p: F.struct(template.unescape(p[0]).alias("role"), template.unescape(p[1]).alias("text"))
    )
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return formatted.select(
        "conv_id", "bad_turn", whole.alias("formatted"), turns.alias("turns"), F.array_join(learned, "").alias("learned")
    )


def chat_digest(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and return lengths and digests of what was read."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(format_chats(turns, template), template).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "bad_turn",
    )
