"""Conversations as training text, with the parts that a model should learn marked.

A template is data: the strings before, inside and after a turn, and the roles
whose text is learned. A finite-state machine over the roles says whether turns
come in a valid order. Control strings inside a text are escaped, so that a user
who types one cannot forge a turn; reading the result back gives the exact texts.
All of it is column expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open role middle text close`` for each turn.

    ``reserved`` are further control strings of the tokenizer that texts must not
    hold. Each control string's first character must not occur later in any of them.
    ``moves`` maps a state and a role to the next state.
    """

    open: str = "<|start|>"
    middle: str = "<|message|>"
    close: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "told",
            ("start", "user"): "asked",
            ("told", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    final: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        if any(firsts & set(c[1:]) for c in self.controls) or "\\" in "".join(self.controls):
            raise ValueError("the first character of a control string must not occur later in one, nor a backslash at all")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open, self.middle, self.close, *self.reserved)

    def _rest(self) -> str:
        """Finds the place after the first character of a control string that may hold backslashes there."""
        by_first: dict[str, list[str]] = {}
        for c in self.controls:
            by_first.setdefault(c[0], []).append(_quoted(c[1:]))
        return "|".join(f"(?<={_quoted(a)}){{}}(?=\\\\*+(?:{'|'.join(rest)}))" for a, rest in by_first.items())

    def escaped(self, text: Column) -> Column:
        """One more backslash after the first character of each control string."""
        return F.regexp_replace(text, self._rest().replace("{}", ""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._rest().replace("{}", r"\\"), "")


def _quoted(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, segments, valid)`` from rows ``(conv_id, turn, role, text)``.

    ``segments`` holds ``text`` and ``loss`` parts whose texts make the training
    text when joined. ``valid`` tells whether the roles follow the template's
    order; other conversations are formatted too. Null roles and texts are empty.
    Rows of equal turn come by role and text, null turns first, and repeated rows
    are repeated turns. A conversation is one training text and so one row.
    """
    text = lambda c: F.coalesce(c, F.lit(""))
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns")
    )
    moves = F.create_map(*(F.lit(x) for (a, role), b in template.moves.items() for x in (f"{a} {role}", b)))
    state = F.aggregate(
        "turns",
        F.lit(template.start),
        lambda at, turn: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", at, turn.role)), F.lit("invalid")),
    )
    part = lambda content, loss: F.struct(content.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda turn: F.array(
                part(F.concat(F.lit(template.open), template.escaped(turn.role), F.lit(template.middle)), no),
                part(template.escaped(turn.text), turn.role.isin(*template.learned)),
                part(F.lit(template.close), no),
            ),
        )
    )
    return grouped.select("conv_id", segments.alias("segments"), state.isin(*template.final).alias("valid"))


def parse_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Turns (``role``, ``text``) read back from a training text."""
    pattern = f"(?s){_quoted(template.open)}(.*?){_quoted(template.middle)}(.*?){_quoted(template.close)}"
    found = lambda group: F.regexp_extract_all(formatted, F.lit(pattern), F.lit(group))
    return F.zip_with(
        found(1),
        found(2),
        lambda role, text: F.struct(template.unescaped(role).alias("role"), template.unescaped(text).alias("text")),
    )


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: number and digest of the turns read back, length and digest of the learned text, total length."""
    parts = format_chats(turns, template).select(
        "conv_id",
        "valid",
        F.array_join("segments.text", "").alias("formatted"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s.loss), lambda s: template.unescaped(s.text)), ""
        ).alias("learned"),
    )
    read = parts.select("*", parse_chat(F.col("formatted"), template).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
