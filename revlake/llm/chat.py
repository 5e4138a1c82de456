"""Chat conversations as training text with a loss flag for each segment.

A template declares the marks around a turn, the roles that are learned from, and
the moves of a finite-state machine that says which role may follow which.
Marks that occur inside a role or text are escaped, so the output can be parsed
back into exactly the turns that went in.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks must start with `<|`, the string that is escaped inside texts."""

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    start: str = "start"
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "system",
        ("start", "user"): "user",
        ("system", "user"): "user",
        ("user", "assistant"): "assistant",
        ("assistant", "user"): "user",
    })
    complete: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    r"""`<|` becomes `<\|`, and `<\|` gets one more backslash, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: `conv_id`, `in_order`, `segments` (text, loss), `formatted`.

    Rows are ordered by `turn`; turns with the same number are ordered by role and text,
    and repeated rows are all kept. A null role or text is an empty one. Rows without a
    `conv_id` form one conversation. Conversations that break the turn order are formatted
    too, with `in_order` false.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("row"))
    turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    moves = F.create_map(*[F.lit(x) for (state, role), then in template.moves.items()
                           for x in (f"{state} {role}", then)])
    last = F.aggregate("turns", F.lit(template.start), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat_ws(" ", state, turn.role)), F.lit("")))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        segment(F.concat(F.lit(template.turn), escape(turn.role), F.lit(template.text)),
                F.lit(False)),
        segment(escape(turn.text), turn.role.isin(*template.learned)),
        segment(F.lit(template.end), F.lit(False)))))
    return turns.select(
        "conv_id", last.isin(*template.complete).alias("in_order"), segments.alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    parts = F.split(formatted, rf"\Q{template.turn}\E")

    def turn(part: Column) -> Column:
        at = F.instr(part, template.text)
        size = F.length(part) - at - len(template.text) - len(template.end) + 1
        return F.struct(
            unescape(F.substr(part, F.lit(1), at - 1)).alias("role"),
            unescape(F.substr(part, at + len(template.text), size)).alias("text"))

    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def read_learned(segments: Column) -> Column:
    """The texts under the loss flag, as they were before formatting."""
    return F.transform(F.filter(segments, lambda s: s.loss), lambda s: unescape(s.text))


def summarize(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: turns, lengths and digests, all read back from the formatted output."""
    read = chats.select("conv_id", "in_order", "formatted",
                        read_turns(F.col("formatted"), template).alias("turns"),
                        F.array_join(read_learned(F.col("segments")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
