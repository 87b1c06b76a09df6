"""Rebuild conversations from their event logs and render them as training text.

A log holds events in sequence: a ``message`` opens with its role and first text, a ``delta``
appends streamed text, an ``edit`` replaces the text so far, and a ``regenerate`` discards it so
that later deltas start anew. Rendering marks each turn as ``[INST]role[/INST]text</s>``. A control
string inside a role or text gets a backslash after its first character (one more if it has some),
so it cannot be mistaken for a mark and can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.llm.text import or_empty

OPEN, MIDDLE, CLOSE = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def turns_as_events(turns: DataFrame) -> DataFrame:
    """Each row of (conv_id, turn, role, text) as the ``message`` event that opens and completes it.

    Rows of one turn number are turns of their own, in the order of role and text; null turn
    numbers come first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).cast("long").alias("seq"), "role", "text")
    return numbered.select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold (conv_id, seq, message, kind, role, text) into conv_id and ``messages`` (role, text) in order.

    ``message`` tells which message an event belongs to, so an old one can be edited later. An
    event delivered twice counts once; null texts and roles count as empty; a message has the
    role of its first event that has one and its place from its first event.
    """
    event = F.struct("seq", "kind", "role", or_empty(F.col("text")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    resets = F.filter("log", lambda e: e["kind"].isin("edit", "regenerate"))
    last_reset = F.array_max(F.transform(resets, lambda e: e["seq"]))
    kept = F.filter("log", lambda e: last_reset.isNull() | (e["seq"] >= last_reset))
    texts = F.transform(kept, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    message = F.struct(
        F.col("log")[0]["seq"].alias("seq"),
        "message",
        or_empty(F.get(roles, F.lit(0))).alias("role"),
        F.array_join(texts, "").alias("text"),
    )
    return (
        log.select("conv_id", message.alias("m"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("m")).alias("m"))
        .select("conv_id", F.transform("m", lambda m: F.struct(m["role"], m["text"])).alias("messages"))
    )


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments): the training text, and the same text cut where the loss mask changes.

    ``segments`` holds (text, loss); the loss covers what assistants said, without any mark.
    """
    segments = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                F.struct(F.concat(F.lit(OPEN), escape(m["role"]), F.lit(MIDDLE)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(m["text"]).alias("text"), (m["role"] == "assistant").alias("loss")),
                F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return conversations.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"
    )


def read_back(formatted: Column) -> Column:
    """The (role, text) turns of a rendered conversation."""
    turns = F.split(formatted, CLOSE)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, MIDDLE, 1).substr(F.lit(len(OPEN) + 1), F.length(turn))).alias("role"),
            unescape(F.substring_index(turn, MIDDLE, -1)).alias("text"),
        ),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what the output gives back.

    One row per conversation: conv_id, n_turns, turns_sha256 (role and text of each turn, each
    followed by a line feed), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars. An empty table gives no rows; other columns are ignored.
    """
    rendered = render(final_messages(turns_as_events(turns)))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    parsed = rendered.select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss")
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
