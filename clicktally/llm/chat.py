"""Chat transcripts rebuilt from an event log and rendered for training.

An event log holds what a chat service streamed, one row per event:
``conv_id``, ``seq`` (order within the conversation), ``message`` (the
message's place in it), ``kind``, ``role`` and ``text``.

- ``open`` begins a message, with its role and perhaps a first text;
- ``delta`` adds text to it;
- ``edit`` replaces all its text;
- ``regenerate`` discards its text, which then streams anew.

``fold`` gives the final messages and ``render`` one row per conversation.
Every message reads ``### Role:``, its text and ``</turn>``, on lines of
their own.  Both marks and the backslash are escaped by a backslash inside
texts, so ``turns`` gets every role and text back exactly.

Defined cases: an event delivered twice counts once; a null text is empty;
a message without an ``open`` event has an empty role; null conversation ids
form one conversation.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESETS = ("open", "edit", "regenerate")
TRAINED_ROLE = "assistant"
HEAD, TAIL = "### ", "</turn>"
LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}


def fold(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, message, role, text."""
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.sort_array(F.collect_set(event)).alias("log"))
    last_reset = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin(*RESETS), i)))
    first = F.coalesce(last_reset, F.lit(0)) + 1
    opened = F.filter("log", lambda e: e["kind"] == "open")
    return logs.select(
        "conv_id",
        "message",
        F.coalesce(F.get(opened, F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.slice("log", first, F.size("log"))["text"], "").alias("text"),
    )


def escape(text: Column) -> Column:
    """The text with backslashes and the template's marks escaped."""
    for mark in ("\\", HEAD, TAIL):
        text = F.replace(text, F.lit(mark), F.lit("\\" + mark))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _label(role: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    return F.coalesce(F.try_element_at(known, role), F.concat(F.lit("@"), F.url_encode(role)))


def _role(label: Column) -> Column:
    return F.when(label.startswith("@"), F.url_decode(F.regexp_replace(label, "^@", ""))).otherwise(F.lower(label))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments.

    ``segments`` is an array of (text, loss) whose texts joined in order are
    the rendered conversation; ``loss`` marks what a model is trained to
    write: the assistant's texts, without the template around them.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("message", "role", "text"))).alias("turns"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    parts = F.transform(
        "turns",
        lambda t: F.array(
            part(F.concat(F.lit(HEAD), _label(t["role"]), F.lit(":\n")), F.lit(False)),
            part(escape(t["text"]), t["role"] == TRAINED_ROLE),
            part(F.lit(f"\n{TAIL}\n"), F.lit(False)),
        ),
    )
    return turns.select("conv_id", F.flatten(parts).alias("segments"))


def formatted(segments: Column) -> Column:
    """The rendered conversation as one text."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return unescape(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def turns(text: Column) -> Column:
    """Array of (role, text) read back from a rendered conversation."""
    pieces = F.split(text, rf"\n{TAIL}\n", -1)
    line_end = lambda piece: F.locate("\n", piece)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            _role(F.substring(p, F.lit(len(HEAD) + 1), line_end(p) - len(HEAD) - 2)).alias("role"),
            unescape(F.substring(p, line_end(p) + 1, F.length(p))).alias("text"),
        ),
    )


def transcript_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of every rendered conversation, read back from it.

    ``turns_sha256`` covers role, line break, text and line break of each
    turn, ``loss_sha256`` the text under the loss mask; two exports with
    equal digests train a model on the same text.
    """
    rendered = render(fold(events)).select("conv_id", formatted(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    read = rendered.select("*", turns(F.col("text")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
