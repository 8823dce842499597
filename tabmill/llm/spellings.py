"""Group spelling variants: find the words that differ by one letter, and each one's usual form.

If one edit turns a word into another, at least one of two bigrams that share no letter
survives it.  Bigrams are ordered from rare to frequent over the whole vocabulary.  A word
offers its few rarest ones (its prefix) and among them two disjoint ones, the pivots.  Of
two near words, the one whose prefix ends earlier in that order has a pivot that the other
offers too.

The position of a surviving bigram is known exactly: the edit lies either behind it, and
then the words agree from their start up to the bigram's end, or before it, and then they
agree from there to their end.  Of the letters on the edit's side, the first or the second
half agrees as well.  Words are looked up by all these letters together, so that even a very
frequent bigram has few candidates, and the candidates are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
#: A word's prefix: the bigrams that one edit can touch, and one more.
PREFIX = 3
#: Different words that a task counts before it passes them on.
COUNTED = 1 << 17
#: Characters of a text that are searched at once.
STRETCH = 1 << 20


def letter_runs(text: str, least: int) -> Iterator[list[str]]:
    """The runs of at least ``least`` letters in a text, in lists of bounded length."""
    runs, other = re.compile(f"[{LETTERS}]{{{least},}}"), re.compile(f"[^{LETTERS}]")
    start = 0
    while start < len(text):
        border = other.search(text, min(start + STRETCH, len(text)))
        stop = border.start() if border else len(text)
        yield runs.findall(text, start, stop)
        start = stop


def count_words(texts: DataFrame, text: str = "text", least: int = 7) -> DataFrame:
    """``(word, n)``: the runs of at least ``least`` letters of all texts, A-Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                # Of bytes, lower() changes A-Z only.
                for words in letter_runs((value.as_py() or b"").lower().decode(), least):
                    counts.update(words)
                    if len(counts) >= COUNTED:
                        yield _counted(counts)
                        counts.clear()
        yield _counted(counts)

    partial = texts.select(F.col(text).cast("binary")).mapInArrow(run, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                      ["word", "n"])


def prefix_positions(word: str, frequency: dict[str, int]) -> list[int]:
    """Where the rarest bigrams of a word stand; equal bigrams are taken together."""
    ranked = sorted((frequency[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    return sorted(i for *gram, i in ranked if gram <= list(ranked[min(PREFIX, len(ranked)) - 1][:2]))


def pivot_positions(word: str, frequency: dict[str, int]) -> list[int]:
    """The two bigrams of the prefix that share no letter and are rarest together.

    From left to right, the best pair that ends at a bigram is that bigram and the rarest
    one that ended before it.
    """
    positions = prefix_positions(word, frequency)
    best, rarest, waiting = None, None, []
    for i in positions:
        while waiting and waiting[0] <= i - 2:
            rarest = min(x for x in (rarest, (frequency[word[waiting[0]:waiting[0] + 2]], waiting.pop(0))) if x)
        if rarest:
            pair = (rarest[0] + frequency[word[i:i + 2]], rarest[1], i)
            best = min(best or pair, pair)
        waiting.append(i)
    return list(best[1:])


def _letters_to_share(word: str, positions: Sequence[int], lengths: Sequence[int]) -> set[str]:
    """What a word shares with words of ``lengths`` letters that differ in one place only
    and have one of its bigrams at ``positions``."""
    found = set()
    for side, letters, ends in (("<", word, [i + 2 for i in positions]),
                                (">", word[::-1], [len(word) - i for i in positions])):
        for end in ends:
            for length in lengths:
                near, far = (length - end) // 2, (length - end + 1) // 2
                if near >= 0:
                    found.add(f"{side}{letters[:end + near]}")
                    if end + far <= len(word):
                        found.add(f"{side}{letters[:end]}|{letters[len(word) - far:]}")
    return found


def _looked_up(words: DataFrame, letters: Callable[[str], set[str]]) -> DataFrame:
    """``(word, n, key)``, with the key as a number: an equal one by chance is no harm."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.array([list(letters(word)) for word in batch.column("word").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), keys], ["word", "n", "keys"])

    keyed = words.mapInArrow(run, "word string, n long, keys array<string>")
    return keyed.select("word", "n", F.explode("keys").alias("key")).select("word", "n", F.xxhash64("key").alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of words that differ by exactly one inserted,
    deleted or replaced letter, in both directions.

    ``words`` has ``word``, each once and with at least five letters, and ``n``.  The
    frequencies of bigrams reach the driver: as many as there are pairs of letters.
    """
    places = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))
    frequency = dict(map(tuple, words.select(F.explode(places).alias("gram")).groupBy("gram").count().collect()))
    pivots = _looked_up(words, lambda w: _letters_to_share(w, pivot_positions(w, frequency), [len(w)]))
    prefixes = _looked_up(words, lambda w: _letters_to_share(
        w, prefix_positions(w, frequency), range(len(w) - 1, len(w) + 2)))
    a, b = pivots.alias("a"), prefixes.alias("b")
    found = a.join(b, F.col("a.key") == F.col("b.key")).where(
        (F.abs(F.length("a.word") - F.length("b.word")) <= 1) & (F.col("a.word") != F.col("b.word"))
        & (F.levenshtein("a.word", "b.word", 1) == 1))
    one, other = F.struct("a.word", "a.n"), F.struct("b.word", "b.n")
    both = found.select(F.explode(F.array(F.struct(one.alias("x"), other.alias("y")),
                                          F.struct(other.alias("x"), one.alias("y")))).alias("pair"))
    return both.select(F.col("pair.x.word").alias("word"), F.col("pair.y.word").alias("near"),
                       F.col("pair.y.n").alias("near_n")).distinct()


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, n, n_near, form, form_n, root)`` for each row of ``words`` (``word, n``).

    ``n_near`` counts the near words.  ``form`` is the most frequent of them (of equal ones
    the first in the alphabet) if it occurs at least ``ratio`` times as often, else null;
    ``root`` is where following the forms ends, or the word itself.  Words without near ones
    stay, with 0.  Words have at least five letters and no nulls; there may be none.
    """
    words = saved(words.select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    usual = -F.col("best.rank") >= ratio * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.rank")).alias("form_n")))
    # A form is ratio times as frequent as its variant, so these chains have few steps.
    step = formed.where("form IS NOT NULL").select(F.col("word").alias("via"), F.col("form").alias("next"))
    reached = step.select(F.col("via").alias("word"), F.col("next").alias("root"), F.lit(1).alias("steps"))
    all_reached = reached
    while not reached.isEmpty():
        reached = saved(reached.join(step, F.col("root") == F.col("via")).select(
            "word", F.col("next").alias("root"), (F.col("steps") + 1).alias("steps")))
        all_reached = all_reached.unionByName(reached)
    roots = all_reached.groupBy("word").agg(F.max(F.struct("steps", "root")).alias("last"))
    return formed.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("last.root", "word").alias("root"))
