"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Texts are cut into words by the vocabulary's pattern, and the new distinct words of
a partition are merged together: an index maps each mergeable pair to all places
where it stands, the active pairs are applied by ascending rank, and each merge
updates the entries of its two neighbours.  A word is merged once per partition
however often it occurs.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tabmill.llm.batches import keyed, pieces, ranges

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Distinct words that a partition remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: visible
    Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """What a byte-level BPE tokenizer file holds, by token id."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer JSON file on the driver; its size is that of the vocabulary."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        byte_of = _printable_bytes()
        ids = model["model"]["vocab"]
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for text, i in ids.items():
            tokens[i] = bytes(byte_of[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)


class Encoder:
    """Encodes texts; keeps the words it has merged."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        single = {t[0]: i for i, t in enumerate(vocabulary.tokens) if len(t) == 1}
        self.byte_ids = np.array([single[b] for b in range(256)])
        #: A pair's key is ``left * width + right``; ends of words are symbols that no key holds.
        self.width = len(vocabulary.tokens) + 1
        self.rank = {a * self.width + b: r for r, (a, b, _) in reversed([*enumerate(vocabulary.merges)])}
        self.find_words = regex.compile(WORD_PATTERN).findall
        special = sorted(vocabulary.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split if special else None
        self._forget()

    def _forget(self) -> None:
        self.known = {text: k for k, text in enumerate(self.vocabulary.special)}
        self.ids = np.array([*self.vocabulary.special.values()], dtype=np.uint32)
        self.first = np.arange(len(self.ids))
        self.lengths = np.ones(len(self.ids), dtype=np.int64)

    def words(self, text: str) -> list[str]:
        if self.split_special and any(s in text for s in self.vocabulary.special):
            parts = self.split_special(text)
            return [w for p in parts for w in ([p] if p in self.vocabulary.special else self.find_words(p))]
        return self.find_words(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and where each text's ids begin and end."""
        words, ends = [], [0]
        for text in texts:
            words += self.words(text)
            ends.append(len(words))
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn(list(set(words).difference(self.known)))
        at = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
        lengths = self.lengths[at]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.first[at], lengths)], total[ends]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        ids, lengths = self.merge([w.encode() for w in words])
        self.known.update(zip(words, range(len(self.first), len(self.first) + len(words))))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all ``words`` at once; returns their ids in a row and how many each has."""
        raw = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8)
        stops = np.cumsum([len(w) + 1 for w in words]) - 1
        start = self.byte_ids[raw]
        edge, width = self.width - 1, self.width
        start[stops] = edge
        symbols, size = [*start.tolist(), edge], len(start)
        after, before = list(range(1, size + 2)), list(range(-1, size))
        rank_of, merges = self.rank.get, self.vocabulary.merges

        # The occurrence index, at first from the pairs of neighbouring bytes.
        keys = start[:-1] * width + start[1:]
        order = np.argsort(keys, kind="stable")
        distinct, begin = np.unique(keys[order], return_index=True)
        places: dict[int, list[int]] = {}
        for key, group in zip(distinct.tolist(), np.split(order, begin[1:])):
            if (r := rank_of(key)) is not None:
                places[r] = group.tolist()
        active = list(places)
        heapq.heapify(active)
        while active:
            r = heapq.heappop(active)
            left, right, merged = merges[r]
            found = places.pop(r)
            if left == right:
                found.sort()  # in a run of equal symbols the leftmost pair goes first
            scaled = merged * width
            for p in found:
                if symbols[p] != left or symbols[q := after[p]] != right:
                    continue
                symbols[p], symbols[q] = merged, -1
                after[p] = n = after[q]
                before[n] = p
                b = before[p]
                if (new := rank_of(symbols[b] * width + merged)) is not None:
                    if new in places:
                        places[new].append(b)
                    else:
                        places[new] = [b]
                        heapq.heappush(active, new)
                if (new := rank_of(scaled + symbols[n])) is not None:
                    if new in places:
                        places[new].append(p)
                    else:
                        places[new] = [p]
                        heapq.heappush(active, new)
        result = np.array(symbols[:-1])
        alive = (result >= 0) & (result != edge)
        until = np.cumsum(alive)[stops]
        return result[alive].astype(np.uint32), np.diff(until, prepend=0)


def encode(rows: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, as ``(key, token_ids)``.

    ``token_ids`` is binary: the ids as little-endian unsigned 32-bit integers, the
    packed form that training data is stored in.  Strings of special tokens become
    those tokens; nothing is added, cut or padded.  A null or empty text has no ids.
    Rows map one to one, repeated and null keys included; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for piece in pieces(batch, text):
                ids, ends = encoder.encode([t or "" for t in piece.column(text).to_pylist()])
                data = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [
                    None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([piece.column(key), data.cast(pa.binary())], [key, "token_ids"])

    return rows.select(key, text).mapInArrow(run, keyed(rows, key, "token_ids binary"))


def decode(rows: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """The text of packed token ids, as ``(key, text)``; special tokens are written out.

    Bytes that form no valid UTF-8 become U+FFFD.  Null ids give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(t) for t in vocabulary.tokens])
        first, data = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(vocabulary.tokens), dtype=np.uint8)
        for batch in batches:
            texts = []
            for packed in batch.column(token_ids):
                ids = np.frombuffer(packed.as_buffer() or b"", dtype="<u4")
                texts.append(data[ranges(first[ids], lengths[ids])].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], [key, "text"])

    return rows.select(key, token_ids).mapInArrow(run, keyed(rows, key, "text string"))
