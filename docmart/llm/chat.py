"""Chat formatting that can always be read back.

Template of a turn:

    <turn:ROLE>
    TEXT</turn>

A backslash before ``<`` or another backslash escapes it; any other backslash stands
for itself.  Each turn is rendered as it is and read back by a deterministic parser.
Only where that does not give the same role and text is the turn's content escaped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BODY, END = "<turn:", ">\n", "</turn>"
CLOSE = END + "\n"
TOKEN = re.compile(r"\\[\\<>]|<turn:|</turn>|>\n")
SPECIAL = re.compile(r"[\\<>]")


def escape(text: str) -> str:
    return SPECIAL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\<>])", r"\1", text)


def parse(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """Turns as role, text and the span of the rendered text; None if it does not follow the template."""
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(OPEN, at):
            return None
        role = body = None
        for m in TOKEN.finditer(rendered, at + len(OPEN)):
            if m[0][0] == "\\":
                continue
            if m[0] == BODY and body is None:
                role, body = rendered[at + len(OPEN) : m.start()], m.end()
            elif m[0] == END and body is not None and rendered.startswith(CLOSE, m.start()):
                turns.append((unescape(role), unescape(rendered[body : m.start()]), body, m.start()))
                at = m.start() + len(CLOSE)
                break
            elif m[0] != BODY:
                return None
        else:
            return None
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn in the template, and the span of its text there."""
    for r, t in ((role, text), (escape(role), escape(text))):
        rendered = f"{OPEN}{r}{BODY}{t}{CLOSE}"
        start = len(OPEN) + len(r) + len(BODY)
        if parse(rendered) == [(role, text, start, start + len(t))]:
            return rendered, start, start + len(t)
    raise AssertionError("an escaped turn always reads back")


def format_turns(chats: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end`` of every row.

    Concatenating a conversation's ``formatted`` in order of ``turn`` gives its
    training text.  The loss mask covers the text of ``assistant`` turns (code points
    within the row's part; an empty span for other roles).  Null roles and texts count
    as empty.  Conversations may be of any length, as no row holds a whole one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for role, text in zip(b.column(2), b.column(3), strict=True):
                part, start, end = render(role.as_py() or "", text.as_py() or "")
                rows.append((part, start, end if role.as_py() == "assistant" else start))
            cols = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), *(pa.array(c, t) for c, t in zip(cols, kinds, strict=True))],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"],
            )

    return chats.select("conv_id", "turn", "role", "text").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start int, loss_end int"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation, computed from its formatted text alone.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` the unescaped text under the loss mask.  Turns follow ``turn``,
    nulls last and ties by their formatted text.  Turns stream through one after
    another, so a conversation's length does not matter for memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, open_ = None, False
        n = loss = chars = 0
        turns = masked = None

        def result() -> pa.RecordBatch:
            row = (conv, n, turns.hexdigest(), loss, masked.hexdigest(), chars)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for b in batches:
            for key, part, start, end in zip(*(b.column(i).to_pylist() for i in range(4)), strict=True):
                if not open_ or key != conv:
                    if open_:
                        yield result()
                    conv, open_, n, loss, chars, turns, masked = key, True, 0, 0, 0, sha256(), sha256()
                for role, text, _, _ in parse(part):
                    turns.update(f"{role}\n{text}\n".encode())
                    n += 1
                under = unescape(part[start:end])
                masked.update(under.encode())
                loss, chars = loss + len(under), chars + len(part)
        if open_:
            yield result()

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted")
        .select("conv_id", "formatted", "loss_start", "loss_end")
        .mapInArrow(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
