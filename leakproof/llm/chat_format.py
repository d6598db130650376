"""Conversations as training text, with the spans that count for the loss.

The template is a black box that turns a list of turns into one string. Successive prefixes of
a conversation are rendered, and what each output adds to the one before is that turn's span.
A template whose output for a longer prefix doesn't start with the shorter one's rewrites
history: its spans can't be trusted, so such a conversation is flagged and gets no loss.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]
_BATCH = 500


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, so that no text can hold a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between start and end marks, its role on the first line."""
    line = lambda role: escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"<|im_start|>{line(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that ``marked_turns`` made."""
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(x))
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.DOTALL)
    return [(role(r), unescape(t)) for r, t in found]


def _frame(template: Template, turns: list[Turn], role: str, done: int) -> tuple[int, int]:
    """Characters that the template puts before and after the text of a next turn of this role, after
    the ``done`` characters of ``turns``. They can depend on the turn's place, so each turn is measured."""
    a, b = template([*turns, (role, "a")]), template([*turns, (role, "b")])
    before = len(os.path.commonprefix([a, b]))
    return before - done, len(a) - before - 1


def render(turns: list[Turn], template: Template, trained: str = "assistant") -> tuple[str, list[tuple[int, int]], bool]:
    """The formatted text, the spans of trained texts in it, and whether history was rewritten."""
    done, spans = template([]), []
    for k, (role, text) in enumerate(turns):
        longer = template(turns[: k + 1])
        if not longer.startswith(done):
            return template(turns), [], True
        if role == trained:
            before, after = _frame(template, turns[:k], role, len(done))
            spans.append((len(done) + before, len(longer) - after))
        done = longer
    return done, spans, False


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(k).to_pylist() for k in range(batch.num_columns)))


def format_conversations(rows: DataFrame, template: Template = marked_turns) -> DataFrame:
    """One row a conversation: conv_id, formatted, loss (array of start, end) and rewrites.

    ``rows`` holds conv_id, turn, role and text; other columns are left out. Turns are taken by
    turn, then role, then text, missing values first; a missing role or text is empty, repeated
    rows are turns of their own, and rows without conv_id form one conversation. A conversation
    becomes one string, so it has to fit in a task; the rows of many never meet there.
    """

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "conv_id": pa.int64(),
                "formatted": pa.string(),
                "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
                "rewrites": pa.bool_(),
            }
        )
        out: list[dict] = []
        size = 0
        for conv_id, own in groupby(_rows(batches), itemgetter(0)):
            text, spans, rewrites = render([(role or "", text or "") for _, role, text in own], template)
            loss = [{"start": a, "end": b} for a, b in spans]
            out.append({"conv_id": conv_id, "formatted": text, "loss": loss, "rewrites": rewrites})
            size += len(text)
            if len(out) == _BATCH or size > 4_000_000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    order = ["conv_id", "turn", "role", "text"]
    turns = rows.select(*order).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "role", "text")
    return turns.mapInArrow(
        form, "conv_id long, formatted string, loss array<struct<start: long, end: long>>, rewrites boolean"
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say when read back: turn count and digests of turns and loss."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for conv_id, text, loss in _rows([batch]):
                turns = read_turns(text)
                trained = "".join(unescape(text[x["start"] : x["end"]]) for x in loss)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv_id, len(turns), sha(said), len(trained), sha(trained), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
