r"""Conversations rendered to training text, with a mask of the text to learn.

Every turn becomes ``### role: text </turn>`` and a line break, after the
template of this module.  Inside roles and texts, backslashes and the first
character of each control string are escaped, so texts can hold anything and
the conversation can be read back exactly.

Rendering is columnar.  Headers, texts and footers of a batch of turns are
measured, the cumulative lengths give every part its place, and one
preallocated buffer takes them all; it becomes the text column of the result
as it is.  Rows are ordered by conversation and turn and pass in batches, so
memory does not depend on the length of a conversation: a long one comes out
as several parts.
"""

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.arrays import text_buffer, text_slices

OPEN, ROLE_END, CLOSE = "### ", ": ", " </turn>\n"
LEARNED_ROLE = "assistant"
PART_SCHEMA = "conv long, part long, n_turns long, formatted string, learned array<struct<start:long,end:long>>"

_TURN = re.compile(r"### ([^\\:]*(?:\\.[^\\:]*)*): ([^\\<]*(?:\\.[^\\<]*)*) </turn>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escape(texts: pa.Array) -> pa.Array:
    """Put a backslash before backslashes and the characters that begin control strings."""
    return pc.replace_substring_regex(texts, r"([\\#<:])", r"\\\1")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a rendered conversation or part of one."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _scatter(parts: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Join the parts of every row in one buffer; also return each part's begin, by row."""
    buffers = [text_buffer(part) for part in parts]
    sizes = np.array([np.diff(offsets) for _, offsets in buffers]).T
    starts = np.concatenate([[0], np.cumsum(sizes.ravel())])
    out = np.empty(starts[-1], np.uint8)
    for k, (data, offsets) in enumerate(buffers):
        out[np.repeat(starts[:-1].reshape(sizes.shape)[:, k] - offsets[:-1], sizes[:, k]) + np.arange(len(data))] = data
    return out, starts


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The rendered parts of every conversation: see ``PART_SCHEMA``.

    ``part`` counts from 0 in each conversation; joined in that order, the
    parts are its whole text.  ``learned`` holds the byte ranges of the text a
    model should learn: what the assistant said, in its escaped form.  Turns
    with equal numbers are ordered by role and text, null turns come first and
    null roles and texts are empty.  Rows without a conversation are left out.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part = None, 0
        for batch in batches:
            for rows in text_slices(batch, "text"):
                count = rows.num_rows
                constant = lambda value: pa.array([value]).take(pa.array(np.zeros(count, np.int64)))
                data, starts = _scatter([constant(OPEN), escape(rows["role"]), constant(ROLE_END), escape(rows["text"]), constant(CLOSE)])
                conv = rows["conv"].to_numpy()
                first = np.concatenate([[0], np.flatnonzero(np.diff(conv)) + 1])
                bounds = np.append(first, count)
                ends = starts[bounds * 5]
                formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))
                learned = np.flatnonzero(pc.equal(rows["role"], LEARNED_ROLE).to_numpy(zero_copy_only=False))
                own = np.searchsorted(bounds, learned, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(starts[learned * 5 + 3] - ends[own]), pa.array(starts[learned * 5 + 4] - ends[own])], ["start", "end"])
                parts = np.zeros(len(first), np.int64)
                parts[0] = part + 1 if conv[0] == last else 0
                last, part = conv[-1], int(parts[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(conv[first]), pa.array(parts), pa.array(np.diff(bounds)), formatted,
                     pa.ListArray.from_arrays(np.searchsorted(learned, bounds).astype(np.int32), spans)],
                    ["conv", "part", "n_turns", "formatted", "learned"])

    return (rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
                .select("conv", "role", "text").mapInArrow(render, PART_SCHEMA))


def conversation_digests(parts: DataFrame) -> DataFrame:
    """One row per conversation, read back from its rendered parts.

    ``parts`` is the result of ``format_conversations``, whose order of rows is
    used.  Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line
    break, text and line break of every turn, ``loss_chars`` and
    ``loss_sha256`` over all text to learn, and ``formatted_chars``.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        finished = []

        def close():
            conv, turns, said, chars, loss, formatted = state
            finished.append((conv, turns, said.hexdigest(), chars, loss.hexdigest(), formatted))

        for batch in batches:
            for conv, formatted, learned in zip(*(batch[c].to_pylist() for c in ("conv", "formatted", "learned"))):
                if conv != current:
                    if state:
                        close()
                    current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = parse_turns(formatted)
                state[1] += len(turns)
                state[2].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                data = formatted.encode()
                text = "".join(unescape(data[span["start"]:span["end"]].decode()) for span in learned)
                state[3] += len(text)
                state[4].update(text.encode())
                state[5] += len(formatted)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*finished)], names) if finished else _NO_DIGESTS
            finished = []
        if state:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*finished)], names)

    return parts.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


_NO_DIGESTS = pa.RecordBatch.from_arrays(
    [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())],
    ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
