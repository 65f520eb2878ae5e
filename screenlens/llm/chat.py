"""Chat formatting from a declarative template.

A template names, for each role, the control strings around a turn, whether its
text is learned, and which roles may follow it.  These transitions form a
finite-state machine that checks the turn order of a conversation.  Control
strings inside texts are escaped so that they can't act as markup, and reading
the result back gives the texts exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """How turns of a role are written; ``after`` lists the roles before it, '' for the start."""

    opening: str
    closing: str
    learned: bool
    after: tuple[str, ...]


@dataclass(frozen=True)
class Template:
    """Roles by name.  Turns of any other role stand in ``other``, their role on a line before the text."""

    roles: dict[str, Role] = field(
        default_factory=lambda: {
            "system": Role("<<SYS>>", "<</SYS>>", False, ("",)),
            "user": Role("[INST]", "[/INST]", False, ("", "system", "assistant")),
            "assistant": Role("<s>", "</s>", True, ("user",)),
        }
    )
    other: Role = Role("<turn>", "</turn>", False, ())
    last: tuple[str, ...] = ("assistant",)

    def controls(self) -> list[str]:
        """Every string that has a meaning in the formatted text."""
        return [part for role in [*self.roles.values(), self.other] for part in (role.opening, role.closing)]


def escape(text: Column, template: Template) -> Column:
    r"""The text with every control string broken up: ``\.`` is put after its first character.

    A backslash becomes ``\-``, so ``\.`` can only come from here.  Control
    strings must not hold a backslash.
    """
    text = F.replace(text, F.lit("\\"), F.lit("\\-"))
    for control in template.controls():
        text = F.replace(text, F.lit(control), F.lit(f"{control[0]}\\.{control[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """The text behind ``escape``."""
    return F.replace(F.replace(text, F.lit("\\."), F.lit("")), F.lit("\\-"), F.lit("\\"))


def _segments(turn: Column, template: Template) -> Column:
    def three(role: Role, text: Column) -> Column:
        parts = ((F.lit(role.opening), False), (text, role.learned), (F.lit(role.closing), False))
        return F.array(*[F.struct(part.alias("text"), F.lit(loss).alias("loss")) for part, loss in parts])

    text = turn["text"]
    out = three(template.other, F.concat(escape(turn["role"], template), F.lit("\n"), text))
    for name, role in template.roles.items():
        out = F.when(turn["role"] == name, three(role, text)).otherwise(out)
    return out


def _in_order(turns: Column, template: Template) -> Column:
    """Whether the roles lead from the start to an allowed last turn; '!' is the state after a wrong turn."""

    def step(state: Column, turn: Column) -> Column:
        out = F.lit("!")
        for name, role in template.roles.items():
            out = F.when((turn["role"] == name) & state.isin(*role.after), name).otherwise(out)
        return out

    return F.aggregate(turns, F.lit(""), step).isin(*template.last)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``in_order``, and ``segments``, each with ``text`` and ``loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  The segments one after another are the formatted conversation, and
    ``loss`` marks what a model learns to write.  NULL texts and roles count as
    empty.  Turns with the same number are ordered by role and text, repeated
    rows are repeated turns, and turns without a ``conv_id`` form one conversation.
    Conversations that aren't ``in_order`` are formatted all the same.
    """
    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    own = turns.select("conv_id", "turn", *filled).withColumn("text", escape(F.col("text"), template))
    ordered = own.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda turn: _segments(turn, template)))
    return ordered.select("conv_id", _in_order(F.col("turns"), template).alias("in_order"), segments.alias("segments"))


def formatted(segments: Column | str) -> Column:
    """The formatted conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(conversation: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    openings = "|".join(re.escape(role.opening) for role in [*template.roles.values(), template.other])

    def read(turn: Column) -> Column:
        def inner(role: Role) -> Column:
            return F.substring(turn, F.lit(len(role.opening) + 1), F.length(turn) - len(role.opening + role.closing))

        own = inner(template.other)
        name, text = F.substring_index(own, "\n", 1), F.substring(own, F.instr(own, "\n") + 1, F.length(own))
        for key, role in template.roles.items():
            mine = F.startswith(turn, F.lit(role.opening))
            name, text = F.when(mine, key).otherwise(name), F.when(mine, inner(role)).otherwise(text)
        return F.struct(unescape(name).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(conversation, f"(?={openings})"), lambda turn: turn != ""), read)


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Checksums of what formatted conversations hold, read back from them, to compare with their sources.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` over each turn's role and
    text (a line end after both), ``loss_chars`` and ``loss_sha256`` of the
    learned text, ``formatted_chars`` and ``in_order``.
    """
    done = format_conversations(turns, template).withColumn("formatted", formatted("segments"))
    done = done.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn("learned", learned_text("segments"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "in_order",
    )
