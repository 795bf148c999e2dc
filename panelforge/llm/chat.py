"""Chat training examples by prefix-target expansion.

Each assistant turn becomes an example of its own: all turns before it are
context, and only its text is trained on.  Turns after the last reply, or a
conversation without one, form a last example with nothing to train on, so
that the examples hold every turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|start|>", "\n", "<|end|>\n"

#: Strings that chat templates and tokenizers read as control marks, here with a backslash or more inside.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|start\|>(.*?)\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """Put a backslash into each control string; other text stays as it is."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


def _role(role: str | None) -> str:
    return escape(role or "").replace("\\", "\\\\").replace("\n", "\\n")


def _read_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def expand(turns: list[tuple[str | None, str | None]]) -> Iterator[tuple[str, int, int]]:
    """Examples of a conversation: text, and start and end of what is trained on."""
    text, open_ = "", True
    for role, said in turns:
        said = escape(said or "")
        start = len(text) + len(START) + len(_role(role)) + len(MIDDLE)
        text += START + _role(role) + MIDDLE + said + END
        open_ = role != "assistant"
        if not open_:
            yield text, start, start + len(said)
    if open_ and text:
        yield text, len(text), len(text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns in an example."""
    return [(_read_role(role), unescape(said)) for role, said in _TURN.findall(text)]


_EXAMPLES = pa.schema([("conv_id", pa.int64()), ("example", pa.int32()), ("text", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32())])


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
            for i, (text, start, end) in enumerate(expand([(t["role"], t["text"]) for t in turns])):
                rows.append((conv_id, i, text, start, end))
                size += len(text)
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _EXAMPLES.types)], schema=_EXAMPLES)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _EXAMPLES.types)], schema=_EXAMPLES)


def examples(conversations: DataFrame) -> DataFrame:
    """Training examples of all conversations.

    ``conversations`` has a row per turn: ``conv_id``, ``turn``, ``role``,
    ``text``.  Returns ``conv_id``, ``example`` (from 0), ``text``,
    ``loss_start`` and ``loss_end`` (code points of the trained part).  Turns
    are ordered by number; missing numbers come first, and equal ones are
    ordered by role and text.  Repeated rows are turns of their own.  A
    missing role or text is empty; rows without a ``conv_id`` are one
    conversation without an id.
    """
    turns = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(_expand, "conv_id long, example int, text string, loss_start int, loss_end int")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [read_turns(t) for t in batch.column("text").to_pylist()]
        losses = [unescape(t[a:b]) for t, a, b in zip(*(batch.column(c).to_pylist() for c in ("text", "loss_start", "loss_end")))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("example"), pa.array([len(t) for t in turns], pa.int64()),
             pa.array(["".join(f"{role}\n{said}\n" for role, said in t) for t in turns], pa.string()),
             pa.array(losses, pa.string()), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64())],
            names=["conv_id", "example", "n_turns", "said", "loss", "chars"])


def read_back(found: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read from their text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed per turn), ``loss_chars`` and ``loss_sha256`` of the trained
    texts in order, and ``formatted_chars`` over all examples.
    """
    own = found.mapInArrow(_digest, "conv_id long, example int, n_turns long, said string, loss string, chars long")
    own = own.withColumn("said", F.sha2("said", 256))
    last = F.max(F.struct("example", "n_turns", "said"))
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    return (own.groupBy("conv_id").agg(last.alias("last"), loss.alias("loss"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "last.n_turns", F.col("last.said").alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
