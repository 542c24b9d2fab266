"""Render conversations as training text that can be read back exactly.

Grammar of the rendered text, one segment per turn::

    ### <role>: <text>\\n</turn>\\n

``### `` and ``</turn>`` are control strings. Inside a text each of them gets
one more backslash in front, which reading removes again, so no text can pass
for a turn of another role. A conversation is the
concatenation of its segments in turn order, and a segment is complete in
itself, so rendering and reading work turn by turn whatever the length of
the conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(### |</turn>)")
_SEGMENT = re.compile(r"### ((?:[^\\:\n]|\\.)*): (.*?)\n</turn>\n", re.DOTALL)
_ROLE_CODES = {"\\": "\\\\", ":": "\\:", "\n": "\\n"}

SEGMENTS = "segment string, loss_start long, loss_end long"


def _role_out(role: str) -> str:
    return _CONTROL.sub(r"\1\\\2", re.sub(r"[\\:\n]", lambda m: _ROLE_CODES[m[0]], role))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], _ESCAPED.sub(r"\1\2", role))


def read_segments(rendered: str) -> list[tuple[str, str]]:
    """Parse rendered text into (role, text) turns; ``ValueError`` if it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        found = _SEGMENT.match(rendered, at)
        if not found:
            raise ValueError(f"no turn starts at character {at}")
        turns.append((_role_in(found[1]), _ESCAPED.sub(r"\1\2", found[2])))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn's segment and where its text lies in it.

    The segment is read back, and a turn that comes back changed is an error.
    """
    head, body = f"{OPEN}{_role_out(role)}: ", _CONTROL.sub(r"\\\1\2", text)
    segment = f"{head}{body}\n{CLOSE}\n"
    if read_segments(segment) != [(role, text)]:
        raise ValueError(f"a turn of role {role!r} cannot be rendered reversibly")
    return segment, len(head), len(head) + len(body)


def format_turns(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Render each row of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, turn, ``segment`` and the code points ``loss_start`` to
    ``loss_end`` of the segment that a model should learn to write: the text
    of ``learn_from`` turns, an empty range elsewhere. A null role or text
    counts as empty. Repeated rows stay; other columns are left out.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                segment, start, end = render_turn(role or "", text or "")
                rows.append((segment, start, end if role == learn_from else start))
            segments, starts, ends = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch([batch["conv_id"], batch["turn"], pa.array(segments, pa.string()),
                                   pa.array(starts, pa.int64()), pa.array(ends, pa.int64())],
                                  names=["conv_id", "turn", "segment", "loss_start", "loss_end"])

    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return turns.mapInArrow(render, f"conv_id long, turn long, {SEGMENTS}")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read rendered conversations back and sum each one up in a row.

    ``turns_sha256`` covers role and text of every turn (each followed by a
    line feed), ``loss_sha256`` the text a model learns from. A conversation's
    turns pass through one task in order, one batch at a time, so its length
    does not matter for memory. A null conv_id forms a conversation of its own.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.string() if "string" in part else pa.int64() for part in schema.split(", ")]
        current, state = object(), None

        def closed(conv_id, s):
            return (conv_id, s["turns"], s["all"].hexdigest(), s["loss_chars"], s["loss"].hexdigest(), s["chars"])

        def batch_of(rows):
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                   names=names)

        for batch in batches:
            done = []
            for conv_id, segment, start, end in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "segment", "loss_start", "loss_end")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(closed(current, state))
                    current = conv_id
                    state = {"turns": 0, "all": hashlib.sha256(), "loss": hashlib.sha256(),
                             "loss_chars": 0, "chars": 0}
                for role, text in read_segments(segment):
                    state["turns"] += 1
                    state["all"].update(f"{role}\n{text}\n".encode())
                learned = _ESCAPED.sub(r"\1\2", segment[start:end])
                state["loss"].update(learned.encode())
                state["loss_chars"] += len(learned)
                state["chars"] += len(segment)
            if done:
                yield batch_of(done)
        if state is not None:
            yield batch_of([closed(current, state)])

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(digest, schema)
