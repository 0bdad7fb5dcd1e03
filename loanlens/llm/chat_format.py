"""Rebuild chat conversations from their event log and render them for training.

A log holds events of each conversation in sequence: a `message` starts a
message, `delta` appends streamed text, `edit` replaces the text, `regenerate`
discards it and starts over. Events are folded per message, so even one huge
conversation is spread over many tasks.

A rendered turn is

    ### role: text</turn>

with a line break after it. Inside role and text, each backslash, number sign,
less-than sign and colon is preceded by a backslash. Neither `### ` nor
`</turn>` can then occur unescaped, and removing the backslashes restores the
original exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Events that set a message's text anew; `delta` adds to it.
RESETS = ("message", "edit", "regenerate")
LOSS_ROLE = "assistant"


def fold(events: DataFrame) -> DataFrame:
    """Final messages of an event log: conv_id, message_id, position, role, text.

    `events` has conv_id, message_id, seq, event, role and text. Position is the
    message's first seq; its role is the first one given. An event delivered
    twice counts once. Events of equal seq apply in the order of event and
    text. Null texts are empty, a null seq comes first.
    """
    reset = F.col("event").isin(*RESETS)
    log = (events.select("conv_id", "message_id", F.struct(F.coalesce("seq", F.lit(-(1 << 63))).alias("seq"), reset.alias("reset"), "event",
                                                           F.coalesce("text", F.lit("")).alias("text")).alias("e"), "role", "seq")
           .groupBy("conv_id", "message_id")
           .agg(F.array_sort(F.collect_set("e")).alias("log"), F.min("seq").alias("position"), F.min_by("role", F.struct("seq", "role")).alias("role")))
    start = "coalesce(array_max(transform(log, (e, k) -> if(e.reset, k, -1))), 0)"
    last = F.expr(f"array_join(transform(slice(log, greatest({start}, 0) + 1, size(log)), e -> e.text), '')")
    return log.select("conv_id", "message_id", "position", F.coalesce("role", F.lit("")).alias("role"), last.alias("text"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\#<:])", r"\\$1")


def render(messages: DataFrame) -> DataFrame:
    """`messages` with each turn's rendered text, and where in it the loss applies.

    loss_start and loss_chars (code points) cover an assistant's text; other
    turns have zero loss_chars. A conversation is its turns in order.
    """
    head = F.concat(F.lit("### "), escaped(F.col("role")), F.lit(": "))
    text = escaped(F.col("text"))
    return messages.withColumns({
        "formatted": F.concat(head, text, F.lit("</turn>\n")), "loss_start": F.length(head),
        "loss_chars": F.when(F.col("role") == LOSS_ROLE, F.length(text)).otherwise(0)})


TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.)*+)</turn>\n", re.S)
ESCAPE = re.compile(r"\\(.)", re.S)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse rendered turns, sorted by conversation, holding one turn and running digests."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, done = None, []
    for batch in batches:
        for conv, formatted, start, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or now[0] != conv:
                if now:
                    done.append(now)
                now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            now[5] += len(formatted)
            loss = ESCAPE.sub(r"\1", formatted[start:start + chars])
            now[3] += len(loss)
            now[4].update(loss.encode())
            at = 0
            while at < len(formatted):
                turn = TURN.match(formatted, at)
                role, text = (ESCAPE.sub(r"\1", part) for part in turn.groups())
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                at = turn.end()
        yield _batch(done, names)
        done = []
    yield _batch([now] if now else [], names)


def _batch(done: list, names: list[str]) -> pa.RecordBatch:
    rows = [[c, n, t.hexdigest(), k, h.hexdigest(), f] for c, n, t, k, h, f in done]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def read_back(rendered: DataFrame) -> DataFrame:
    """Digest per conversation, read back from the rendered text.

    conv_id, n_turns, turns_sha256 (role, line break, text, line break per
    turn), loss_chars and loss_sha256 (all unescaped text under the loss mask),
    formatted_chars. Turns of equal position are ordered by role and text. A
    task streams through its conversations and holds one turn at a time.
    """
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "position", "role", "text")
    return ordered.select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_chars").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
