"""Fingerprints of texts that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch of a text's distinct paragraphs: each
paragraph's digest is XORed into one cell of each of three tables, which also count their
digests.  Subtracting two sketches cell by cell leaves only the differing paragraphs.  A
cell left with one digest gives it away; taking it out of its other cells uncovers more
("peeling").  If that gets stuck, the digests are dealt over more sketches and peeled
again.  Everything is SQL on one row, without Python on the executors and without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Three tables of 16 cells.
CELLS = 48
ROUNDS = 10
#: How often a stuck sketch is dealt over 16 new ones.
SPLITS = 4

#: The low 16 bits of a digest follow from the others, so that a digest proves itself.
_CHECK = "CAST(hash(shiftrightunsigned({x}, 16)) & 65535 AS bigint)"
#: Cell ``i`` is number ``i & 15`` of table ``i >> 4``; each table uses four bits of a digest.
_STANDS_IN = "(shiftrightunsigned({x}, 16 + 4 * shiftright(i, 4)) & 15) = (i & 15)"


def _digests(text: str) -> str:
    hashed = "(xxhash64(p) & -65536L)"
    return (f"array_distinct(transform(filter(split(coalesce({text}, ''), '\\n', -1), p -> trim(p) <> ''), "
            f"p -> {hashed} | ({_CHECK.format(x=hashed)})))")


def _once(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` for a value that is computed once, however often a loop in it uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sketch(digests: str) -> str:
    own = f"filter(digests, x -> {_STANDS_IN.format(x='x')})"
    cell = _once(own, "own", "struct(size(own) AS n, aggregate(own, 0L, (a, x) -> a ^ x) AS x)")
    return _once(digests, "digests", f"transform(sequence(0, {CELLS - 1}), i -> {cell})")


def _subtract(one: str, other: str) -> str:
    return f"zip_with({one}, {other}, (a, b) -> struct(a.n - b.n AS n, a.x ^ b.x AS x))"


def _peel(cells: str) -> str:
    """The digests left in subtracted cells, or null if peeling gets stuck."""
    single = (f"array_distinct(filter(transform(s.cells, (c, i) -> IF(abs(c.n) = 1 AND (c.x & 65535) = "
              f"({_CHECK.format(x='c.x')}) AND {_STANDS_IN.format(x='c.x')}, c, NULL)), c -> c IS NOT NULL))")
    removed = (f"transform(s.cells, (c, i) -> aggregate(filter(single, d -> {_STANDS_IN.format(x='d.x')}), c, "
               "(a, d) -> struct(a.n - d.n AS n, a.x ^ d.x AS x)))")
    step = _once(single, "single", f"IF(size(single) = 0, s, struct({removed} AS cells, "
                 "concat(s.found, transform(single, d -> d.x)) AS found))")
    start = f"struct({cells} AS cells, CAST(array() AS array<bigint>) AS found)"
    return (f"aggregate(sequence(1, {ROUNDS}), {start}, (s, r) -> {step}, "
            "s -> IF(exists(s.cells, c -> c.n <> 0 OR c.x <> 0), NULL, s.found))")


def _differing(one: str, other: str, split: int = 0) -> str:
    """Digests in one set but not in the other, by sketches of both."""
    return f"coalesce({_peel(_subtract(_sketch(one), _sketch(other)))}, {_dealt(one, other, split)})"


def _dealt(one: str, other: str, split: int) -> str:
    """The same with the digests dealt over 16 sketches by four more of their bits.  What is
    stuck after the last split holds few digests, which are compared as they are."""
    if split == SPLITS:
        return f"concat(array_except({one}, {other}), array_except({other}, {one}))"
    a, b, k = f"one{split}", f"other{split}", f"k{split}"
    part = f"x -> (shiftrightunsigned(x, {28 + 4 * split}) & 15) = {k}"
    both = f"struct(filter({one}, {part}) AS a, filter({other}, {part}) AS b)"
    return (f"flatten(transform(transform(sequence(0, 15), {k} -> {both}), p{split} -> "
            f"{_differing(f'p{split}.a', f'p{split}.b', split + 1)}))")


def add_fingerprint(rows: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """Add the sketch of each whole text as a string, and for :func:`likeness` its
    paragraph digests and cells as ``<to>_digests`` and ``<to>_cells``.

    Paragraphs are lines that hold more than blanks; each counts once.  Equal texts have
    equal fingerprints; a null text has that of an empty one.  Columns of these names are
    replaced.
    """
    return (rows.withColumn(f"{to}_digests", F.expr(_digests(f"`{text}`")))
            .withColumn(f"{to}_cells", F.expr(_sketch(f"`{to}_digests`")))
            .withColumn(to, F.expr(f"array_join(transform(`{to}_cells`, c -> concat(hex(c.n), ':', hex(c.x))), ' ')")))


def differing_paragraphs(one: str, other: str) -> Column:
    """Digests of the paragraphs that only one of two fingerprinted texts has.  Both
    arguments name columns that :func:`add_fingerprint` added."""
    both = f"struct(`{one}_digests` AS a, `{other}_digests` AS b)"
    return F.expr(f"coalesce({_peel(_subtract(f'`{one}_cells`', f'`{other}_cells`'))}, "
                  f"{_once(both, 'p', _dealt('p.a', 'p.b', 0))})")


def likeness(one: str, other: str) -> Column:
    """Shared paragraphs of two fingerprinted texts as a share of all, 0 to 1; two texts
    without paragraphs are alike."""
    total = F.size(f"{one}_digests") + F.size(f"{other}_digests")
    differing = F.size(differing_paragraphs(one, other))
    return F.when(total == 0, 1.0).otherwise((total - differing) / (total + differing))
