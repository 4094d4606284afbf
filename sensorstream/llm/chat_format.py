"""Training texts from logs of chat events.

A log holds what happened to the messages of conversations, in order: text that
streamed in, edits and regenerations.  Folding it gives each message its final text,
and a template turns a conversation into one training text with a loss mask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of events: text to append, text that replaces all so far, and a fresh start.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around each turn: ``speaker`` role ``text`` text ``end``.

    Control strings inside roles and texts are escaped with a backslash.  Every
    control string of the template follows a blank or the string's start, so a
    backslash that ends a text is not read as an escape.
    """

    speaker: str = "[INST]"
    text: str = "[/INST]"
    end: str = "</s>"
    trained_role: str = "assistant"

    def _controls(self) -> str:
        return "|".join(rf"\Q{control}\E" for control in (self.speaker, self.text, self.end))

    def escape(self, text: Column) -> Column:
        """Put one more backslash before every control string."""
        return F.regexp_replace(text, F.lit(rf"({self._controls()})"), F.lit(r"\\$1"))

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.regexp_replace(text, F.lit(rf"\\({self._controls()})"), F.lit("$1"))


def fold_events(events: DataFrame) -> DataFrame:
    """Reconstruct final messages from a log.

    ``events`` has ``conv_id``, ``message`` (its place in the conversation),
    ``copy`` (tells apart messages at one place), ``seq`` (order of the events of a
    message), ``kind``, ``role`` and ``text``.  A ``delta`` appends to the message,
    an ``edit`` replaces its text and ``regenerate`` empties it and starts again
    with its own text.  Null texts are empty; events of other kinds change nothing.
    Events equal in ``seq`` apply in order of kind and text.  The role is that of
    the last event that has one.

    Returns ``conv_id, message, copy, role, text``.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message", "copy").agg(F.array_sort(F.collect_list(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e.kind.isin(EDIT, REGENERATE), i))
    log = log.withColumn("restart", F.coalesce(F.array_max(restarts), F.lit(0)))
    live = F.filter("log", lambda e, i: (i >= F.col("restart")) & e.kind.isin(DELTA, EDIT, REGENERATE))
    roles = F.filter(F.transform("log", lambda e: e.role), lambda role: role.isNotNull())
    return log.select(
        "conv_id",
        "message",
        "copy",
        F.try_element_at(roles, F.lit(-1)).alias("role"),
        F.array_join(F.transform(live, lambda e: e.text), "").alias("text"),
    )


def render(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render each conversation as one text.

    ``messages`` has ``conv_id``, ``message``, ``copy``, ``role`` and ``text``;
    null roles and texts are empty.  Messages follow in order of ``message``, then
    role, text and ``copy``, nulls first.

    Returns ``conv_id`` and ``segments``, the text cut where the loss mask changes:
    an array of ``text`` and ``trained``.  Joined, the segments are the training
    text (``formatted``); those with ``trained`` are what the model learns to say.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    opening = F.concat(F.lit(f"{template.speaker} "), template.escape(role), F.lit(f" {template.text} "))
    segments = F.array(
        F.struct(opening.alias("text"), F.lit(False).alias("trained")),
        F.struct(template.escape(text).alias("text"), (role == template.trained_role).alias("trained")),
        F.struct(F.lit(f" {template.end}").alias("text"), F.lit(False).alias("trained")),
    )
    turn = F.struct("message", role.alias("role"), text.alias("text"), "copy", segments.alias("segments"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: t.segments)).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The whole training text."""
    return F.array_join(F.transform(segments, lambda s: s.text), "")


def read_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a training text back into an array of ``role`` and ``text``."""
    mark = lambda control: rf" \Q{control}\E"
    turns = F.filter(F.split(text, mark(template.end)), lambda turn: turn != "")

    def parse(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(template.speaker) + 2)), mark(template.text) + " ", 2)
        return F.struct(template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text"))

    return F.transform(turns, parse)


def read_trained(template: ChatTemplate = ChatTemplate(), segments: str = "segments") -> Column:
    """All text under the loss mask, as the assistant said it."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.trained), lambda s: template.unescape(s.text)), "")
