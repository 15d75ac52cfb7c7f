r"""Chat formatting: a state machine checks turn order, a template gives text segments with loss flags.

The template declares its markers, the roles that a model learns to write, and
which role may follow which.  A conversation becomes segments: markers without
loss, and texts with loss if the role is learned.  The joined segments are the
training text.  Inside texts ``<|`` becomes ``<\|`` (one more backslash if some
are there already), so no text can forge a marker, and ``unescaped`` restores it.
All steps are Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` maps a state to the roles accepted next; a role is the state after it."""

    before: str = "<|im_start|>"
    between: str = "\n"
    after: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)


CHAT_TEMPLATE = ChatTemplate()


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _accepted(turns: Column, template: ChatTemplate) -> Column:
    """The state after all turns, and how many turns were accepted before the first wrong one."""
    moves = [F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles]
    kind = "struct<state:string,n:int>"

    def move(acc: Column, turn: Column) -> Column:
        ok = F.concat(acc["state"], F.lit(">"), turn["role"]).isin(*moves)
        return F.when(ok, F.struct(turn["role"].alias("state"), (acc["n"] + 1).alias("n")).cast(kind)).otherwise(
            F.struct(F.lit("error").alias("state"), acc["n"].alias("n")).cast(kind))
    return F.aggregate(turns, F.struct(F.lit("start").alias("state"), F.lit(0).alias("n")).cast(kind), move)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", template: ChatTemplate = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: segments (text, loss), formatted, n_turns, n_accepted and valid.

    Turns are ordered by turn number, null first, then role and text.  Null
    roles and texts count as empty.  Repeated rows are repeated turns.
    Conversations out of order are formatted too, with valid false and
    n_accepted telling where the order broke.  An empty table gives an empty
    result.  Other columns are ignored."""
    rows = turns.select(F.col(conv_id), F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).alias("_turn"))
    grouped = rows.groupBy(conv_id).agg(F.array_sort(F.collect_list("_turn")).alias("_turns"))
    segments = F.flatten(F.transform("_turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.before), F.url_encode(t["role"]), F.lit(template.between)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(escaped(t["text"]).alias("text"), t["role"].isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.after).alias("text"), F.lit(False).alias("loss")))))
    end = _accepted(F.col("_turns"), template)
    return (grouped.select(F.col(conv_id), F.size("_turns").cast("long").alias("n_turns"),
                           segments.alias("segments"), end.alias("_end"))
            .select(F.col(conv_id), "n_turns", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    F.col("_end.n").alias("n_accepted"),
                    F.col("_end.state").isin(*template.final).alias("valid")))


def read_turns(formatted: Column, template: ChatTemplate = CHAT_TEMPLATE) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.between, 1)
        start = F.char_length(role) + len(template.between)
        text = F.substr(part, start + 1, F.char_length(part) - start - len(template.after))
        return F.struct(F.url_decode(role).alias("role"), unescaped(text).alias("text"))
    parts = F.split(formatted, rf"\Q{template.before}\E", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
