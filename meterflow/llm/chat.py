"""Chat transcripts for training, rebuilt from event logs with built-in functions alone.

An event has a `conv_id`, the `turn` and `message_id` of the message that it concerns, a `seq` that orders it, a
`kind`, a `role` and a `text`. A `delta` appends its text to the message. A `message`, an `edit` or a `regenerate`
starts the message anew with its text, and a `delete` takes it away until it is started again.

The log is shuffled once, by conversation. If a conversation is hot, each step shuffles on its own finer key instead.
No step gathers a whole conversation: events are folded in stretches, and transcripts come in parts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.skew import colocated

DELTA, DELETE = "delta", "delete"
RESET_EVENT_TYPES = ("message", "edit", "regenerate", DELETE)
MESSAGE_KEY = ("conv_id", "turn", "message_id")
EVENTS_PER_CHUNK = 4096
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, the role, `separator`, the text and `closing`.

    Where a role or a text holds one of these control strings, or a `reserved` one, a backslash goes behind its first
    character. Strings that already look escaped get one more, so unescaping always restores the original.
    """

    opening: str = "<s>"
    separator: str = "<|message|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        leads = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or leads & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and no first character further in."
            )
        if any(
            one != other and one.startswith(other)
            for one in self.controls
            for other in self.controls
        ):
            raise ValueError("No control string may start with another.")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._lead(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._lead() + r"\\", "$1")

    def _lead(self) -> str:
        """Matches the first character of a control string, whatever backslashes follow it."""
        rests: dict[str, list[str]] = {}
        for control in self.controls:
            rests.setdefault(re.escape(control[0]), []).append(re.escape(control[1:]))
        return (
            "("
            + "|".join(
                rf"{lead}(?=\\*+(?:{'|'.join(rest)}))" for lead, rest in rests.items()
            )
            + ")"
        )

    def turns(self, transcript: Column) -> Column:
        """Read a transcript back, as an array of `role` and `text`."""

        def turn(marked: Column) -> Column:
            fields = F.split(
                F.substr(marked, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return F.struct(
                self.unescape(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(transcript, re.escape(self.closing)), ""), turn
        )

    def masked_text(self, transcript: Column, spans: Column) -> Column:
        """All the text under a loss mask, unescaped and with nothing between the spans."""
        texts = F.transform(
            spans,
            lambda span: self.unescape(
                F.substring(transcript, span.start + 1, span.length)
            ),
        )
        return F.array_join(texts, "")


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """The transcripts of an event log; see `final_messages` and `render`."""
    return render(reconstruct_messages(events), template, part_turns)


def turns_to_events(turns: DataFrame) -> DataFrame:
    """A log with one event for each finished row of `conv_id`, `turn`, `role` and `text`.

    Rows that share a turn, repeated ones too, are separate messages in order of role and text.
    """
    tied = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    message_id = F.row_number().over(tied)
    seq = F.lit(0).cast("long")
    kind = F.lit("message")
    return turns.select("conv_id", "turn", "role", "text").withColumns(
        dict(message_id=message_id, seq=seq, kind=kind)
    )


def reconstruct_messages(
    events: DataFrame, stretch_events: int = EVENTS_PER_CHUNK
) -> DataFrame:
    """Fold the events of each message, in order of `seq`, into its last `role` and `text`.

    Repeated events count once. At one `seq`, restarts come before deltas, and each go in order of kind and text. A
    null `seq` comes first, a null text is empty, a null role keeps the earlier one or else is empty, and a null key
    is a key like any other. An event of a null or unknown kind changes no text.
    """
    log = events.select(
        *MESSAGE_KEY,
        F.coalesce(F.col("seq").cast("long"), F.lit(-(2**63))).alias("seq"),
        "kind",
        F.col("role").cast("string"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).filter(F.col("kind").isin(DELTA, *RESET_EVENT_TYPES))
    stretches = colocated(log, ["conv_id"]).withColumn(
        "stretch", F.floor(F.col("seq") / stretch_events)
    )
    folded = _fold(_fold(stretches, *MESSAGE_KEY, "stretch"), *MESSAGE_KEY)
    role = F.coalesce("role", F.lit("")).alias("role")
    return folded.filter(F.col("kind") != DELETE).select(*MESSAGE_KEY, role, "text")


def _fold(events: DataFrame, *keys: str) -> DataFrame:
    """Replace the events of each group by a single event with the same effect."""
    is_delta = F.col("kind") == DELTA
    gathered = events.groupBy(*keys).agg(
        F.max("seq").alias("seq"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias(
            "role"
        ),
        F.max(F.when(~is_delta, F.struct("seq", "kind", "text"))).alias("restart"),
        F.sort_array(F.collect_set(F.when(is_delta, F.struct("seq", "text")))).alias(
            "deltas"
        ),
    )
    since = F.filter(
        "deltas",
        lambda delta: F.col("restart").isNull() | (delta.seq >= F.col("restart.seq")),
    )
    kind = F.coalesce("restart.kind", F.lit(DELTA))
    text = F.concat_ws("", "restart.text", since["text"])
    return gathered.select(*keys, "seq", kind.alias("kind"), "role", text.alias("text"))


def render(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
    loss_role: str = "assistant",
) -> DataFrame:
    """`conv_id`, `part`, `transcript` and `loss_spans` for every `part_turns` turn numbers of a conversation.

    Messages go in order of `turn` and `message_id`; those without a turn form a last part. The parts, joined in
    order, are the whole transcript. A span has the `start`, from 0, and the `length` of one text of `loss_role`,
    in code points of its part.
    """
    role, text = (
        template.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
    )
    turns = messages.select(
        *MESSAGE_KEY,
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1)).alias("part"),
        (F.col("role") == loss_role).alias("learned"),
        F.concat(F.lit(template.opening), role, F.lit(template.separator)).alias(
            "head"
        ),
        text.alias("body"),
    )
    marked = F.concat("head", "body", F.lit(template.closing))
    in_order = Window.partitionBy("conv_id", "part").orderBy("turn", "message_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = (
        F.sum(F.length(marked)).over(so_far) - len(template.closing) - F.length("body")
    )
    placed = turns.withColumns(
        {"marked": marked, "start": start.cast("int"), "length": F.length("body")}
    )
    return placed.groupBy("conv_id", "part").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "marked")))["marked"], ""
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(F.when(F.col("learned"), F.struct("start", "length")))
        ).alias("loss_spans"),
    )
