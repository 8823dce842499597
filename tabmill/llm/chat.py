"""Format conversations for training and find out which characters to learn from.

A template is a black box that turns a list of turns into one string.  It is called on
each successive prefix of a conversation; what a call adds to the output before it is the
span of the newest turn.  A template that changes earlier output when a turn is added
(some drop or rewrite history) is detected, and such a conversation gets no loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.batches import keyed

Turn = tuple[str, str]


@dataclass(frozen=True)
class MarkedTemplate:
    """Writes each turn as ``[INST]role[/INST]text</s>``.

    Where a role or text itself holds one of the marks, a backslash goes behind the mark's
    first character, also if backslashes already stand there; :meth:`read` takes exactly
    that one out again, so every text comes back unchanged.
    """

    begin: str = "[INST]"
    middle: str = "[/INST]"
    end: str = "</s>"

    def escape(self, text: str) -> str:
        return _marks(self.begin, self.middle, self.end).sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return _escaped_marks(self.begin, self.middle, self.end).sub("", text)

    def __call__(self, turns: list[Turn], next_role: str | None = None) -> str:
        """The turns as one string; with ``next_role`` also the head of a turn to come."""
        text = "".join(f"{self.begin}{_escaped(self, role)}{self.middle}{_escaped(self, text)}{self.end}"
                       for role, text in turns)
        return text if next_role is None else f"{text}{self.begin}{_escaped(self, next_role)}{self.middle}"

    def read(self, formatted: str) -> list[Turn]:
        """The turns that a formatted string was made of."""
        turns = (t.partition(self.middle) for t in formatted.split(self.end)[:-1])
        return [(self.unescape(head.removeprefix(self.begin)), self.unescape(text)) for head, _, text in turns]


@lru_cache
def _marks(*marks: str) -> re.Pattern:
    """The places behind the first character of each mark, with or without backslashes there."""
    return re.compile("|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in marks))


@lru_cache
def _escaped_marks(*marks: str) -> re.Pattern:
    """The first of the backslashes behind a mark's first character."""
    return re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in marks))


@lru_cache(maxsize=4096)
def _escaped(template: MarkedTemplate, text: str) -> str:
    return template.escape(text)


@dataclass
class Layout:
    """``spans[k]``: where turn ``k`` stands in ``text``; ``learned``: the texts of the
    turns to learn from."""

    text: str
    spans: list[tuple[int, int]]
    learned: list[tuple[int, int]]
    rewrites_history: bool


def lay_out(template: Callable[..., str], turns: list[Turn], learn_from: str = "assistant") -> Layout:
    """Render the prefixes of a conversation and locate its turns by comparing them."""
    done, spans, learned = "", [], []
    for k, (role, _) in enumerate(turns):
        text = template(turns[:k + 1])
        if not text.startswith(done):
            return Layout(template(turns), [], [], True)
        spans.append((len(done), len(text)))
        if role == learn_from:
            head = template(turns[:k], next_role=role)
            tail = len(template([*turns[:k], (role, "")])) - len(head)
            if not text.startswith(head) or tail < 0:
                return Layout(template(turns), [], [], True)
            learned.append((len(head), len(text) - tail))
        done = text
    return Layout(done, spans, learned, False)


def conversations(rows: DataFrame, key: str = "conv_id") -> DataFrame:
    """Gather the rows of each conversation by ``turn``; equal turns go by role and text.

    Every row is a turn, repeated ones included; null roles and texts are empty, null turn
    numbers come first.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def format_conversations(rows: DataFrame, template: Callable[..., str] = MarkedTemplate(), key: str = "conv_id",
                         learn_from: str = "assistant") -> DataFrame:
    """``(key, formatted, turn_spans, loss_spans, rewrites_history)`` of each conversation.

    Spans are half-open ranges of code points of ``formatted``.  A conversation is one row
    of the result and has to fit into memory, as any value of a row has.
    """
    spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
    as_structs = lambda found: [{"begin": a, "end": b} for a, b in found]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                laid = [lay_out(template, [(t["role"], t["text"]) for t in turns.as_py()], learn_from)
                        for turns in part.column("turns")]
                yield pa.RecordBatch.from_arrays([
                    part.column(key), pa.array([x.text for x in laid], pa.string()),
                    pa.array([as_structs(x.spans) for x in laid], spans),
                    pa.array([as_structs(x.learned) for x in laid], spans),
                    pa.array([x.rewrites_history for x in laid], pa.bool_()),
                ], [key, "formatted", "turn_spans", "loss_spans", "rewrites_history"])

    span = "array<struct<begin: long, end: long>>"
    return conversations(rows, key).mapInArrow(
        run, keyed(rows, key, f"formatted string, turn_spans {span}, loss_spans {span}, rewrites_history boolean"))


def read_back(formatted: DataFrame, template: MarkedTemplate = MarkedTemplate(), key: str = "conv_id") -> DataFrame:
    """``(key, turns, loss_text)`` as a formatted string and its loss spans hold them."""
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, loss = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column(key),
                pa.array([[{"role": r, "text": t} for r, t in template.read(x)] for x in texts], turns),
                pa.array(["".join(template.unescape(x[s["begin"]:s["end"]]) for s in found)
                          for x, found in zip(texts, loss)], pa.string()),
            ], [key, "turns", "loss_text"])

    return formatted.select(key, "formatted", "loss_spans").mapInArrow(
        run, keyed(formatted, key, "turns array<struct<role: string, text: string>>, loss_text string"))
