"""Chat formatting: turns to training text with loss flags, from a declarative template.

A finite-state machine over the roles checks the order of turns.  Every turn
becomes text segments, each flagged as learnt from or not.  Control strings of
the template inside a text are escaped, so the formatted text can be read back
exactly.  Everything is built-in Spark functions over one row per conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class RoleFormat:
    """What stands before and after a role's text, and whether its text is learnt."""

    before: str
    after: str
    learn: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Roles, the turn order and the markers of a chat format.

    `follows` maps a state (``start`` or the last role) to the roles that may
    come next.  A role without a format of its own is written by name between
    the three `other` markers.  `controls` are the strings that only markers
    may spell out: every role's `after` must end in one of its own.
    """

    roles: dict[str, RoleFormat]
    follows: dict[str, tuple[str, ...]]
    controls: tuple[str, ...]
    other: tuple[str, str, str]
    start: str = field(default="start")

    def __post_init__(self) -> None:
        firsts = {c[0] for c in self.controls}
        for control in self.controls:
            if len(control) < 2 or firsts & set(control[1:]) or ESCAPE in control or re.search(r"\s", control):
                raise ValueError(f"control string {control!r} can't be escaped safely")
        endings = [r.after.strip() for r in self.roles.values()] + [self.other[2].strip()]
        if len(set(endings)) < len(endings) or not {*endings, self.other[0], self.other[1]} <= set(self.controls):
            raise ValueError("every role needs an ending of its own among the control strings")


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS] ", " [/SYS]"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat(" ", "</s>", learn=True),
    },
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    controls=("[SYS]", "[/SYS]", "[INST]", "[/INST]", "</s>", "[ROLE]", "[:]", "[/ROLE]"),
    other=("[ROLE]", "[:]", "[/ROLE]"),
)


def _control_sites(template: ChatTemplate, at: str) -> str:
    """A pattern for `at` where it stands behind the first character of a control string."""
    quoted = re.escape(ESCAPE)
    return "|".join(f"(?<={re.escape(c[0])}){at}(?={quoted}*{re.escape(c[1:])})" for c in template.controls)


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash behind the first character of every control string."""
    return F.regexp_replace(text, _control_sites(template, ""), re.escape(ESCAPE))


def unescape(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, _control_sites(template, re.escape(ESCAPE)), "")


def _segment(text: Column, learn: Column) -> Column:
    return F.struct(text.alias("text"), learn.alias("loss"))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Marker, text, marker."""
    role, text = turn["role"], escape(turn["text"], template)
    opening, middle, closing = template.other
    before = F.concat(F.lit(opening), escape(role, template), F.lit(middle))
    after, learn = F.lit(closing), F.lit(False)
    for name, fmt in template.roles.items():
        before = F.when(role == name, F.lit(fmt.before)).otherwise(before)
        after = F.when(role == name, F.lit(fmt.after)).otherwise(after)
        learn = F.when(role == name, F.lit(fmt.learn)).otherwise(learn)
    return F.array(_segment(before, F.lit(False)), _segment(text, learn), _segment(after, F.lit(False)))


def _order_is_valid(turns: Column, template: ChatTemplate) -> Column:
    """Run the machine over the roles; an unexpected role leads to a state that nothing leaves."""

    def step(state: Column, turn: Column) -> Column:
        allowed = F.lit(False)
        for last, following in template.follows.items():
            allowed = allowed | ((state == last) & turn["role"].isin(*following))
        return F.when(allowed, turn["role"]).otherwise(F.lit(None).cast("string"))

    return F.aggregate(turns, F.lit(template.start), step).isNotNull()


def format_conversations(turns: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """One row per conversation: conv_id, valid_order, segments (text, loss) and the formatted text.

    `turns` holds conv_id, turn, role, text; other columns are ignored.  Turns
    are put in order of `turn`, unnumbered ones first, equal numbers by role and
    text; repeated rows are turns of their own.  A null role or text counts as
    empty.  Conversations in a wrong order are formatted too, with valid_order
    false.  A conversation is one row, so it must fit in Spark's 2 GB for one.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    formatted = grouped.select(
        "conv_id",
        _order_is_valid(F.col("turns"), template).alias("valid_order"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
    )
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """The turns (role, text) of a formatted text, with control strings restored."""
    endings = [f.after for f in template.roles.values()] + [template.other[2]]
    pieces = F.filter(F.split(formatted, "|".join(f"(?<={re.escape(e)})" for e in endings)), lambda p: p != "")

    def between(piece: Column, before: str, after: str) -> Column:
        inner = F.substring(piece, F.lit(len(before) + 1), F.length(piece) - len(before) - len(after))
        return inner

    def turn(piece: Column) -> Column:
        opening, middle, closing = template.other
        named = F.split(between(piece, opening, closing), re.escape(middle), 2)
        role, text = unescape(named[0], template), F.get(named, F.lit(1))
        for name, fmt in template.roles.items():
            ends = F.endswith(piece, F.lit(fmt.after))
            role = F.when(ends, F.lit(name)).otherwise(role)
            text = F.when(ends, between(piece, fmt.before, fmt.after)).otherwise(text)
        return F.struct(role.alias("role"), unescape(text, template).alias("text"))

    return F.transform(pieces, turn)


def learnt_text(segments: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """All text under the loss mask, with control strings restored."""
    learnt = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learnt, lambda s: unescape(s["text"], template)), "")
