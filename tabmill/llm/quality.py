"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a text when one of its signals is above a cutoff.  Labelled texts decide
the cutoffs.  For each stratum and signal they are tried from lenient to strict, as long as
an exact binomial test shows that the share of good texts they reject is within the limit.
The first failure ends the sequence, so one error level serves a whole sequence; it is
divided by the number of sequences.  Of the cutoffs that passed, the most lenient one that
rejects as many labelled poor texts as the strictest is taken, so that no good text is
risked for nothing.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.batches import keyed, map_texts
from tabmill.llm.words import Words, mix, ngram_codes, split_words, whole_ngrams

WINDOW = 5
#: Different words are counted among so many neighbouring ones, as their share falls with length.
SPAN = 100
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
#: Cutoffs are tried at multiples of 1 / STEPS of a signal's range from 0 to 1.
STEPS = 64
#: Signals from 0 to 1, higher for worse texts; undefined ones count as 0.
SIGNALS = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
    "word_length": "try_divide(word_chars, n_words) / 64",
    "few_distinct_words":
        f"1 - try_divide(n_span_distinct, least(n_words, {SPAN}) * (n_words + 1 - least(n_words, {SPAN})))",
}

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
_BLANKS = " \t\n\x0b\x0c\r"


def _line_counts(text: str | None) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def _span_distinct(words: Words, codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The different words in every run of ``SPAN`` words, added up for each text; a shorter
    text is one run."""
    begin, place = words.first[owner], np.arange(len(codes))
    last = begin - 1  # where the same word stood last
    own = codes ^ mix(owner.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    again = own[order[1:]] == own[order[:-1]]
    last[order[1:][again]] = order[:-1][again]
    # Each run counts a word where it has it first: such runs begin behind the last place.
    span = np.minimum(words.counts, SPAN)[owner]
    runs = np.minimum(place, words.first[owner + 1] - span) - np.maximum(last, place - span)
    return np.bincount(owner, weights=np.maximum(runs, 0), minlength=len(words.counts))


def measure(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts that the rules use, one row per text: ``(key, n_words, word_chars,
    n_symbols, n_lines, n_dup_lines, n_repeat_words, n_span_distinct)``.

    A word is in ``n_repeat_words`` if a run of five words that covers it occurs twice or
    more in the text.  ``n_span_distinct`` adds up the different words in each run of
    ``SPAN`` words.  A null or empty text has only zeros.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_span_distinct"]

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = piece.column(text)
        words = split_words(texts)
        owner, codes, size = words.owner(), words.codes(), len(texts)
        per_text = lambda places: np.diff(np.searchsorted(places, words.offsets))
        inside = np.zeros(len(words.buffer) + 1, dtype=np.int8)
        inside[words.start] += 1
        np.subtract.at(inside, words.end, 1)
        leads = (words.buffer & 0xC0) != 0x80
        chars = np.flatnonzero(np.cumsum(inside[:-1]).astype(bool) & leads)

        at = whole_ngrams(words, WINDOW)
        windows = ngram_codes(codes, WINDOW)[at] ^ mix(owner[at].astype(np.uint64))
        _, group, count = np.unique(windows, return_inverse=True, return_counts=True)
        covered = np.zeros(len(codes), dtype=bool)
        for k in range(WINDOW):
            covered[at[count[group] > 1] + k] = True
        lines = np.array([_line_counts(t) for t in texts.to_pylist()], dtype=np.int64).reshape(size, 2)
        columns = [words.counts, per_text(chars), per_text(np.flatnonzero(_IS_SYMBOL[words.buffer])),
                   lines[:, 0], lines[:, 1], np.bincount(owner[covered], minlength=size),
                   _span_distinct(words, codes, owner)]
        return pa.RecordBatch.from_arrays(
            [piece.column(key), *(pa.array(c.astype(np.int64)) for c in columns)], [key, *names])

    return map_texts(rows.select(key, text), text, work,
                     keyed(rows, key, ", ".join(f"{n} long" for n in names)))


def _step(expression: str) -> F.Column:
    """A signal as a whole number of steps: the smallest cutoff that doesn't reject it."""
    share = F.coalesce(F.expr(expression), F.lit(0.0))
    return F.ceil(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int")


def tail(successes: int, trials: int, share: float) -> float:
    """Probability of at most ``successes`` in ``trials`` at the given ``share``, exactly summed."""
    if successes >= trials:
        return 1.0
    logs = np.cumsum([trials * math.log1p(-share),
                      *(math.log((trials - i) / (i + 1)) + math.log(share) - math.log1p(-share)
                        for i in range(successes))])
    return float(min(1.0, np.exp(logs).sum()))


def choose_cutoff(good: np.ndarray, poor: np.ndarray, limit: float, error: float) -> int:
    """The step above which a signal rejects a text.

    ``good[s]`` and ``poor[s]`` count labelled texts whose signal is at step ``s``.  With
    probability ``1 - error`` at most a share ``limit`` of good texts lies above the
    answer.  Without enough labels it is the last step, which rejects nothing.
    """
    last = cutoff = len(good) - 1
    rejected = int(good.sum()) - np.cumsum(good)
    while cutoff and tail(int(rejected[cutoff - 1]), int(good.sum()), limit) <= error:
        cutoff -= 1
    caught = np.flatnonzero(poor[cutoff + 1:])
    return cutoff + int(caught[0]) if len(caught) else last


def choose_cutoffs(measured: DataFrame, labels: DataFrame, key: str, stratum: str, limit: float,
                   error: float) -> DataFrame:
    """``(stratum, cutoffs)``: one cutoff for each signal, in the order of ``SIGNALS``.

    All rules together reject at most a share ``limit`` of a stratum's good texts, in all
    strata at once, with probability ``1 - error``.  Labels are ``(key, quality)`` with 1
    for good and 0 for poor texts; others are left out, repeated ones count once.
    """
    labelled = labels.where("quality IN (0, 1)").select(key, "quality").distinct()
    steps = measured.join(labelled, key).select(
        stratum, "quality", F.posexplode(F.array(*map(_step, SIGNALS.values()))).alias("signal", "step"))
    counts = steps.groupBy(stratum, "quality", "signal", "step").count()
    strata = max(1, measured.select(stratum).distinct().count())

    def choose(found: pd.DataFrame) -> pd.DataFrame:
        by_step = np.zeros((len(SIGNALS), 2, STEPS + 1), dtype=np.int64)
        by_step[found["signal"], found["quality"], found["step"]] = found["count"]
        cutoffs = [choose_cutoff(good, poor, limit / len(SIGNALS), error / len(SIGNALS) / strata)
                   for poor, good in by_step]
        return pd.DataFrame({stratum: [found[stratum].iloc[0]], "cutoffs": [cutoffs]})

    return counts.groupBy(stratum).applyInPandas(choose, f"`{stratum}` string, cutoffs array<int>")


def judge(measured: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "stratum",
          limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules`` to measured texts.

    The base rule fails texts of fewer than ten words and those with more than 20 % of
    their words in repeated runs.  Other texts are kept unless a signal is above its
    stratum's cutoff; ``broken_rules`` names those signals.  A stratum without enough
    labelled good texts has no cutoffs and keeps its texts.  Rows with a null stratum
    form a stratum of their own.
    """
    measured = measured.withColumn(stratum, F.coalesce(stratum, F.lit("")))
    cutoffs = choose_cutoffs(measured, labels, key, stratum, limit, error)
    broken = F.filter(F.array(*(
        F.when(_step(expression) > F.col("cutoffs")[i], F.lit(name))
        for i, (name, expression) in enumerate(SIGNALS.items()))), lambda name: name.isNotNull())
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (measured.join(cutoffs, stratum, "left")
            .withColumn("base_failed", failed)
            .withColumn("broken_rules", F.when(F.col("cutoffs").isNull(), F.array().cast("array<string>")).otherwise(broken))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .drop("cutoffs"))
