"""Conversations as training text with marked turns, assembled column by column.

A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and another line break.
In roles and texts every ``<`` that stands before ``|`` gets a backslash after it, and one
more if there are some already; so no text can pass for a mark, and the change can be
undone exactly.  Lengths and offsets of all segments are worked out first; then each
column's bytes are copied to their places in one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

START, END = "<|im_start|>", "<|im_end|>\n"
#: Turn numbers to a section; a longer conversation has several rows, made by different tasks.
SECTION_TURNS = 4096
#: Text formatted at a time, which bounds the memory for offsets.
BLOCK_BYTES = 1 << 22

_ESCAPED = re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPED = re.compile(r"\\(\\|n)")


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles end at a line break, so their own become ``\\n``."""
    doubled = pc.replace_substring(roles.fill_null(""), "\\", "\\\\")
    return escape(pc.replace_substring(doubled, "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return _ROLE_ESCAPED.sub(lambda m: "\n" if m[1] == "n" else "\\", unescape(role))


def assemble(roles: pa.Array, texts: pa.Array, groups: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Format turns; ``groups`` has the first turn of each conversation and then the number of turns.

    Returns the conversations, and the start and length in characters of every turn's text.
    """
    columns = [START, _escape_roles(roles), "\n", escape(texts), END]
    sources, lengths = [], np.empty((len(roles), len(columns)), np.int64)
    for k, column in enumerate(columns):
        if isinstance(column, str):
            source = np.frombuffer(column.encode(), np.uint8)
            lengths[:, k] = len(source)
        else:
            binary = column.cast(pa.large_binary())
            offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset:binary.offset + len(binary) + 1]
            lengths[:, k] = np.diff(offsets)
            source = np.frombuffer(binary.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        sources.append(source)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for k, source in enumerate(sources):
        if isinstance(columns[k], str):
            out[starts[:, k, None] + np.arange(len(source))] = source
        else:
            shift = starts[:, k] - np.concatenate([[0], np.cumsum(lengths[:-1, k])])
            out[np.repeat(shift, lengths[:, k]) + np.arange(len(source))] = source
    bounds = np.append(starts[:, 0], len(out))[groups]
    characters = np.concatenate([[0], np.cumsum(out & 0xC0 != 0x80)])
    first = np.repeat(characters[bounds[:-1]], np.diff(groups))
    formatted = pa.LargeStringArray.from_buffers(len(groups) - 1, pa.py_buffer(bounds), pa.py_buffer(out))
    return formatted, characters[starts[:, 3]] - first, characters[ends[:, 3]] - characters[starts[:, 3]]


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learn: str = "assistant") -> DataFrame:
    """``conv_id``, ``section``, ``formatted`` and ``loss``: the places of the texts to learn from.

    Turns go by number, then role and text, so repeated rows stay as separate turns.  Null
    roles and texts are empty; a null turn number comes first.  ``loss`` has start and length in
    characters of each text of the role ``learn``.  Nearly every conversation is one
    row; one with thousands of turns or very much text has more, in order of ``section``.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.floor(F.coalesce(F.col(turn), F.lit(0)) / SECTION_TURNS).alias("part"),
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    loss = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def write(rows: pa.Table, section: int) -> pa.RecordBatch:
        """Format whole conversations, or further turns of one; ``section`` counts within the first one's part."""
        ids, parts = rows["conv_id"].combine_chunks(), rows["part"].to_numpy()
        groups = np.append(np.flatnonzero(_changes(rows)), len(rows))
        roles = rows["role"].combine_chunks()
        formatted, start, length = assemble(roles, rows["text"].combine_chunks(), groups)
        learned = pc.equal(roles, learn).fill_null(False).to_numpy(zero_copy_only=False)
        places = pa.StructArray.from_arrays([pa.array(start[learned]), pa.array(length[learned])], fields=list(loss.value_type))
        bounds = np.concatenate([[0], np.cumsum(learned)])[groups]
        sections = parts[groups[:-1]] << 32
        sections[0] += section
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(groups[:-1])), pa.array(sections), formatted.cast(pa.string()),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), places)], names=["conv_id", "section", "formatted", "loss"])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, section, written = None, 0, None
        for rows in _pieces(batches):
            held = rows if held is None else pa.concat_tables([held, rows])
            last = int(np.flatnonzero(_changes(held))[-1])  # the last conversation may go on
            ready = last or (len(held) if held.nbytes > BLOCK_BYTES else 0)
            if ready:
                section = section + 1 if _key(held, 0) == written else 0
                yield write(held.slice(0, ready), section)
                written, section = _key(held, ready - 1), section if last == 0 else 0
                held = held.slice(ready) if ready < len(held) else None
        if held is not None:
            yield write(held, section + 1 if _key(held, 0) == written else 0)

    return (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(form, f"conv_id {kind}, section long, formatted string, loss array<struct<start: long, length: long>>"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches' rows in tables of about ``BLOCK_BYTES`` at most."""
    for batch in batches:
        step = max(1, len(batch) * BLOCK_BYTES // max(1, batch.nbytes))
        for at in range(0, len(batch), step):
            yield pa.Table.from_batches([batch.slice(at, step)])


def _key(rows: pa.Table, row: int) -> tuple:
    return rows["conv_id"][row].as_py(), rows["part"][row].as_py()


def _changes(rows: pa.Table) -> np.ndarray:
    """Whether each row begins another conversation, or another part of one, than the row before."""
    ids = rows["conv_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    return (np.diff(ids, prepend=-1) != 0) | (np.diff(rows["part"].to_numpy(), prepend=-1) != 0)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns, exactly as they were."""
    heads = (turn.split("\n", 1) for turn in formatted.split(START)[1:])
    return [(_unescape_role(role), unescape(text[:-len(END)])) for role, text in heads]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Checksums per conversation, read back from its formatted text.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and
    ``loss_sha256`` the unescaped text under the loss places, whose characters ``loss_chars``
    counts.  Sections are hashed one after another, so a long conversation is never held whole.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, started = None, False
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss")), strict=True):
                if not started or conv != current[0]:
                    if started:
                        done.append(current)
                    current, started = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], True
                for role, said in read_turns(text):
                    current[1] += 1
                    current[2].update(f"{role}\n{said}\n".encode())
                for place in loss:
                    learned = unescape(text[place["start"]:place["start"] + place["length"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
            yield rows(done)
        if started:
            yield rows([current])

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*done)] or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    types = [to_arrow_type(formatted.schema["conv_id"].dataType), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
