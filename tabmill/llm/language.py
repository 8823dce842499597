"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit, one binary classifier over
hashed byte n-grams tells the languages with a 1 from those with a 0.  A text gets the
language whose codeword loses least against all classifiers, each weighted by how well
it separated the training texts; the runner-up's loss tells how clear the case is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.batches import keyed, map_texts, pieces
from tabmill.llm.tables import summed_tables
from tabmill.llm.words import text_buffer

NGRAM_SIZES = (1, 2, 3, 4)
TABLE_BITS = 14
#: Most languages that one model learns, so that its tables have a fixed largest size.
MOST_LANGUAGES = 256
UNDETERMINED = "und"

_HAS_LETTER = regex.compile(r"\p{L}").search
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[0x41:0x5B] += 0x20
_FOLD[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20  # digits and marks say nothing


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and where each text's n-grams begin and end.  Behind its
    end a text counts as blank, whatever follows it in the batch."""
    buffer, offsets = text_buffer(texts)
    size = len(buffer)
    folded = np.full(size + max(NGRAM_SIZES), 0x20, dtype=np.uint32)
    folded[:size] = _FOLD[buffer]
    found = np.zeros((size, len(NGRAM_SIZES)), dtype=np.uint16)
    run = np.zeros(size, dtype=np.uint32)
    for k in range(max(NGRAM_SIZES)):
        letters = folded[k:k + size].copy()
        for back in range(1, k + 1):
            last = offsets[1:] - back
            letters[last[last >= offsets[:-1]]] = 0x20
        run = (run << np.uint32(8)) | letters
        if k + 1 in NGRAM_SIZES:
            mixed = (run ^ np.uint32(k * 0x9E3779B1 % (1 << 32))) * np.uint32(0x85EBCA6B)
            mixed ^= mixed >> np.uint32(15)
            found[:, NGRAM_SIZES.index(k + 1)] = (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - TABLE_BITS)
    return found.reshape(-1), offsets * len(NGRAM_SIZES)


def codewords(languages: int) -> np.ndarray:
    """One row of bits per language.  Few languages get every way to part them in two;
    many get random columns, enough to keep all rows far apart."""
    if languages <= 1:
        return np.ones((languages, 1), dtype=np.int8)
    if languages <= 6:
        others = range(1, languages)
        sides = [set(c) | {0} for n in range(languages - 1) for c in combinations(others, n)]
        return np.array([[i in side for side in sides] for i in range(languages)], dtype=np.int8)
    bits = 8 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(7).permuted(
        np.tile(np.arange(languages) % 2, (bits, 1)), axis=1).T.astype(np.int8)


@dataclass
class LanguageModel:
    """``weights[f, b]``: what n-gram ``f`` says about bit ``b``; ``trust[b]``: the
    weight of that bit's loss."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Weighted loss of each text against each language's codeword, 0 to 1."""
        grams, edges = features(texts)
        margins = np.zeros((len(texts), self.codes.shape[1]))
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b > a:
                counts = np.bincount(grams[a:b], minlength=1 << TABLE_BITS)
                # Repeats add little, so that one repeated line doesn't decide a text.
                margins[i] = np.sqrt(counts) @ self.weights / np.sqrt(b - a)
        signs = 2.0 * self.codes - 1
        loss = 1 / (1 + np.exp(np.clip(margins[:, None, :] * signs[None], -50, 50)))
        return loss @ self.trust


def train(rows: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all ``rows`` with a text and a language.

    One pass counts n-grams by language, and only these tables of fixed size (a row of
    ``2 ** TABLE_BITS`` counts for each of at most ``MOST_LANGUAGES`` languages) reach
    the driver.  Without a usable row the model knows no language.
    """
    known = rows.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in pieces(batch, "text"):
                grams, edges = features(piece.column("text"))
                for name, a, b in zip(piece.column("language").to_pylist(), edges[:-1], edges[1:]):
                    table = tables.setdefault(name, np.zeros(1 << TABLE_BITS, dtype=np.int64))
                    table += np.bincount(grams[a:b], minlength=1 << TABLE_BITS)
        return tables

    counts = summed_tables(known, count, MOST_LANGUAGES)
    return fit([*counts], np.array([*counts.values()]).reshape(len(counts), 1 << TABLE_BITS))


def fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
    """Binary classifiers for all bits from n-gram counts by language."""
    codes = codewords(len(languages))
    # Each language counts alike, however many texts it has.
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    weights = np.zeros((1 << TABLE_BITS, codes.shape[1]))
    separation = np.ones(codes.shape[1])
    for b, bits in enumerate(codes.T.astype(bool)):
        if bits.all() or not bits.any():
            continue
        one, zero = shares[bits].mean(axis=0), shares[~bits].mean(axis=0)
        weights[:, b] = np.log(one / zero)
        separation[b] = ((one - zero) * weights[:, b]).sum()
    return LanguageModel(languages, codes, weights, separation / separation.sum())


def identify(rows: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
             clear_margin: float = 0.1) -> DataFrame:
    """``(key, language, score, ambiguous)`` of every whole text.

    ``score`` is 1 less the loss against the chosen codeword.  ``ambiguous`` is true
    where the runner-up's loss is within ``clear_margin``.  A null text, or one
    without a letter, is ``und`` with score 0, as is every text when the model knows no
    language.  Ties go to the language that sorts first.  Rows map one to one.
    """

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = piece.column(text)
        lettered = np.array([bool(t and _HAS_LETTER(t)) for t in texts.to_pylist()], dtype=bool)
        if not model.languages:
            lettered[:] = False
        names = np.full(len(texts), UNDETERMINED, dtype=object)
        score, ambiguous = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        if lettered.any():
            losses = model.losses(texts)
            best = losses.argmin(axis=1)
            ordered = np.sort(losses, axis=1)
            names[lettered] = np.array(model.languages, dtype=object)[best[lettered]]
            score[lettered] = np.clip(1 - ordered[lettered, 0], 0, 1)
            if losses.shape[1] > 1:
                ambiguous = lettered & (ordered[:, 1] - ordered[:, 0] < clear_margin)
        return pa.RecordBatch.from_arrays(
            [piece.column(key), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
            [key, "language", "score", "ambiguous"])

    return map_texts(rows.select(key, text), text, work,
                     keyed(rows, key, "language string, score double, ambiguous boolean"))
