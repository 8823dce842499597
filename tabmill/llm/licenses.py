"""Find licence notices in texts.

Two ways work side by side.  Fixed phrases are looked up word by word.  Whole notices are
found by an exact set-similarity join of blocks of a text with licence templates.  Blocks
are the lines, and all runs of about as many words as a template has, wherever their lines
break.  The words of all templates are ordered by how many texts hold them, rarest first; a
block that shares enough of a template must hold one of its first few (prefix filter), and
both must have enough words from there on in that order (positional filter).  Only blocks
that pass are compared in full.  All of it is SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases and the licence that each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words of usual notices, by the licence that they stand for.
TEMPLATES = {
    "all-rights-reserved": "all rights reserved",
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-release": "released under the mit license",
}
#: Share of a template's words that a run of words has to hold.
CONTAINMENT = 0.9

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: A word of a template's prefix, and what a block with it is compared by.
_PREFIX = "word string, label string, at int, needed int, run int, template array<string>"


def words(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters, digits and characters beyond ASCII.  A
    text that begins or ends with other characters has an empty string there."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS, -1)


def _places(phrases: dict[str, str]) -> str:
    """Where phrases begin in the array ``words``, as ``(at, label)``; empty for most texts."""
    cases = " ".join(
        "WHEN " + " AND ".join([f"w = '{first}'", *(f"get(words, i + {k}) = '{word}'" for k, word in enumerate(rest, 1))])
        + f" THEN '{label}'" for phrase, label in phrases.items() for first, *rest in [phrase.split()])
    starts = ", ".join(sorted({f"'{phrase.split()[0]}'" for phrase in phrases}))
    at = "CAST(i - IF(words[0] = '', 1, 0) AS bigint)"
    return (f"CASE WHEN arrays_overlap(words, array({starts})) THEN filter(transform(words, (w, i) -> "
            f"struct({at} AS at, CASE {cases} END AS label)), p -> p.label IS NOT NULL) "
            "ELSE CAST(array() AS array<struct<at: bigint, label: string>>) END")


def find_phrases(texts: DataFrame, key: str = "doc_id", text: str = "text",
                 phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(key, n_words, places)``: the words of each whole text and where phrases begin,
    as an array of ``(at, label)`` with words counted from 0."""
    n_words = "size(words) - IF(words[0] = '', 1, 0) - IF(size(words) > 1 AND element_at(words, -1) = '', 1, 0)"
    # The words are the argument of a lambda function, so that each text is split only once.
    found = F.expr(f"transform(own, words -> struct(CAST({n_words} AS bigint) AS n_words, {_places(phrases)} AS places))[0]")
    return (texts.select(key, F.array(words(F.col(text))).alias("own")).select(key, found.alias("found"))
            .select(key, "found.n_words", "found.places"))


def rarest_first(texts: DataFrame, text: str = "text", templates: dict[str, str] = TEMPLATES) -> list[str]:
    """The distinct words of all templates, those in the fewest texts first.

    All texts are counted; what reaches the driver is one count for each template word.
    """
    known = sorted({w for template in templates.values() for w in template.split()})
    found = texts.select(F.explode(F.array_intersect(words(F.col(text)), F.array(*map(F.lit, known)))).alias("word"))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def candidates(blocks: DataFrame, order: list[str], prefixes: list[tuple]) -> DataFrame:
    """Pairs of a block and a template that may share enough words.

    ``words`` of a block becomes those of its words that any template has, in ``order``.
    ``prefixes`` are rows of :data:`_PREFIX`, which are added.
    """
    index = blocks.sparkSession.createDataFrame(prefixes, _PREFIX)
    first = F.array(*map(F.lit, sorted({row[0] for row in prefixes})))
    known = blocks.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), "words"))
    left = F.size("words") - F.array_position("words", F.col("word")) + 1
    return (known.withColumn("word", F.explode(F.array_intersect("words", first)))
            .join(F.broadcast(index), "word")  # as long as the templates' prefixes
            .where(F.least(F.size("template") - F.col("at"), left) >= F.col("needed")))


def _surroundings(text: Column, first: list[str], reach: int) -> Column:
    """For each place of a word in ``first`` the ``(line, word)`` of that word and its
    neighbours: every run of ``reach`` words that covers it."""
    in_line = lambda content, line: F.transform(
        F.filter(words(content), lambda w: w != ""), lambda w: F.struct(line.alias("line"), w.alias("word")))
    places = lambda own: F.filter(
        F.transform(own, lambda w, i: F.when(w["word"].isin(first), i)), lambda i: i.isNotNull())
    around = lambda own: F.transform(
        places(own), lambda i: F.slice(own, F.greatest(i - reach + 2, F.lit(1)), 2 * reach - 1))
    # The words are the argument of a lambda function, so that each text is split only once.
    return F.flatten(F.transform(F.array(F.flatten(F.transform(F.split(text, "\n", -1), in_line))), around))


def find_notices(texts: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, str] = TEMPLATES,
                 containment: float = CONTAINMENT) -> DataFrame:
    """``(key, line, label, containment)`` of each notice: at least the share ``containment``
    of a template's distinct words, in a run of words that may cross lines.

    A run is longer than its template by as much as the template may lack.  ``line`` is where
    the notice begins, counted from 0.
    """
    order, prefixes = rarest_first(texts, text, templates), []
    for label, template in templates.items():
        own = [w for w in order if w in template.split()]
        needed = math.ceil(containment * len(own) - 1e-9)
        run = math.ceil(len(template.split()) / containment - 1e-9)
        prefixes += [(word, label, at, needed, run, own) for at, word in enumerate(own[:len(own) - needed + 1])]
    # Texts without any prefix word are left out before their runs are looked at.
    first = sorted({row[0] for row in prefixes})
    near = texts.where(F.arrays_overlap(words(F.col(text)), F.array(*map(F.lit, first))))
    shared = lambda block: F.size(F.array_intersect("template", block))

    # Of equally good runs the last one begins with the notice itself.
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("around")), lambda begin: F.struct(
        shared(F.slice("around", begin, F.col("run"))["word"]).alias("shared"), begin.alias("begin"))))
    around = (near.select(key, F.explode(_surroundings(F.col(text), first, max(row[4] for row in prefixes))).alias("around"))
              .select(key, "around", F.col("around.word").alias("words")))
    found = (candidates(around, order, prefixes).where(shared("words") >= F.col("needed"))
             .select(key, "label", "needed", F.size("template").alias("size"), "around", best.alias("best"))
             .select(key, F.element_at("around", F.col("best.begin"))["line"].alias("line"), "label", "needed", "size",
                     "best.shared"))
    return found.where("shared >= needed").groupBy(key, "line", "label").agg(
        F.max(F.col("shared") / F.col("size")).alias("containment"))


def scan(texts: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
         templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """``(key, n_words, places, notices, score)``, one row per text.

    ``notices`` are the labels of templates found, sorted; ``score`` is 1 where a phrase
    stands, else the best containment found, else 0.  A null text is empty.  Keys have to
    be distinct.
    """
    notices = (find_notices(texts, key, text, templates, containment).groupBy(key)
               .agg(F.sort_array(F.collect_set("label")).alias("notices"), F.max("containment").alias("best")))
    return (find_phrases(texts, key, text, phrases).join(notices, key, "left")
            .select(key, "n_words", "places", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
