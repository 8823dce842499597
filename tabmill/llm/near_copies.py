"""Group texts whose word n-grams are nearly the same: an exact set-similarity join.

A text is the set of its n-grams (shingles).  Two texts link when their sets' Jaccard
similarity is high enough.  With the shingles in one global order, rarest first, linked
texts share some of their first shingles, so only such texts have to be compared:

1. Each text takes a prefix of its ordered shingles.  Where the prefix would meet many
   other texts, it is lengthened, and in return a partner has to share more of it.
2. Texts that share a prefix shingle are gathered in families.  Families are compared in
   blocks of bounded size; a large family is dealt into blocks twice, in different ways, so
   that links run through all of it.
3. Texts that are still in different groups and share enough of a prefix are compared as
   well: that of the smaller group visits the other's block.  So the number of rows grows
   with texts times blocks, not with pairs of texts, even where a large family hardly links.

Equal sets count as one text throughout, so copies never multiply.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.batches import map_texts, pieces
from tabmill.llm.components import components
from tabmill.llm.storage import saved
from tabmill.llm.tables import summed_tables
from tabmill.llm.words import mix, ngram_codes, split_words, whole_ngrams

#: How often shingles occur is counted in a table of fixed size, by part of their code.
COUNT_BITS = 19
#: Most shingles that a partner may be asked to share.
MOST_SHARED = 4
#: Texts that are compared with each other in one task.
BLOCK_TEXTS = 256
#: Texts from elsewhere that are compared with those of a block in one task.
VISITORS = 128


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle codes of all texts in a row, and where each text's begin and
    end.  A text with fewer words than ``size`` has one shingle of all its words; without
    words it has none."""
    words = split_words(texts, lower=True)
    codes, counts = words.codes(), words.counts
    at = whole_ngrams(words, size)
    found, owner = ngram_codes(codes, size)[at], words.owner()[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([ngram_codes(codes[words.first[i]:words.first[i + 1]], int(counts[i]))[0] for i in short], np.uint64)
        order = np.argsort(np.concatenate([owner, short]), kind="stable")
        found, owner = np.concatenate([found, whole])[order], np.concatenate([owner, short])[order]
    edges = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.concatenate([[0], np.cumsum(new)])[edges]


def needed(n: int, percent: int) -> int:
    """Shingles that any linked partner shares with a set of ``n``."""
    return -(-n * percent // 100)


def choose_prefix(counts: np.ndarray, percent: int, noise: float) -> tuple[int, int]:
    """How long a text's prefix is, and how much of it a partner has to share.

    ``counts`` estimates for each of its shingles, rarest first, how many texts hold it.  A
    prefix for ``k`` shared shingles has ``k - 1`` more of them than the shortest.  It meets
    as many texts as its counts add up to, and at most a ``k``-th of these can share ``k``
    shingles and need a comparison; the cheapest ``k`` wins.
    """
    n = len(counts)
    least = needed(n, percent)
    shortest = n - least + 1
    met = np.cumsum(np.maximum(counts[:shortest + MOST_SHARED - 1] - noise, 0))
    options = range(1, min(MOST_SHARED, least) + 1)
    # A comparison costs about as much as meeting ten texts.
    share = min(options, key=lambda k: (met[shortest + k - 2] * (1 + 10 / k), k))
    return shortest + share - 1, share


def describe(rows: DataFrame, key: str, text: str, percent: int, size: int) -> DataFrame:
    """``(key, n, set_1, set_2, share, prefix)`` of each text; ``set_1`` and ``set_2`` are
    equal for equal sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        table = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, text):
                found, _ = shingle_sets(piece.column(text), size)
                table += np.bincount((found >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=1 << COUNT_BITS)
        return {"shingles": table}

    table = summed_tables(rows.select(text), count, 1).get("shingles", np.zeros(1 << COUNT_BITS, dtype=np.int64))
    noise = float(np.median(table))

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        found, edges = shingle_sets(piece.column(text), size)
        often = table[(found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found, seed), dtype=np.uint64)]) for seed in (1, 2)]
        prefixes, shares = [], []
        for a, b in zip(edges[:-1], edges[1:]):
            if a == b:
                prefixes.append(found[:0])
                shares.append(0)
                continue
            order = np.argsort(often[a:b], kind="stable")  # equal counts stay in the order of codes
            length, share = choose_prefix(often[a:b][order], percent, noise)
            prefixes.append(found[a:b][order[:length]])
            shares.append(share)
        ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])])
        tokens = np.concatenate(prefixes).astype(np.uint64).view(np.int64)
        return pa.RecordBatch.from_arrays([
            piece.column(key), pa.array(np.diff(edges).astype(np.int64)),
            *(pa.array((s[edges[1:]] - s[edges[:-1]]).view(np.int64)) for s in sums),
            pa.array(np.array(shares, dtype=np.int32)),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens)),
        ], [key, "n", "set_1", "set_2", "share", "prefix"])

    return map_texts(rows.select(key, text), text, work,
                     f"`{key}` long, n long, set_1 long, set_2 long, share int, prefix array<long>")


def block_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of some sets the first one that it is connected to by links among them."""
    count, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(often > 1) - 1  # only shingles of several sets matter
    mask = often[column] > 1
    owner, column = owner[mask], number[column[mask]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((count, count), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        holds = np.zeros((count, 4096), dtype=np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        shared += holds @ holds.T
    close = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    first = np.full(count, -1)
    for i in range(count):
        if first[i] < 0:
            group = new = np.arange(count) == i
            while new.any():
                new = close[new].any(axis=0) & ~group
                group = group | new
            first[group] = i
    return first


def unpacked_sets(packed: pa.ChunkedArray | pa.Array, size: int) -> list[np.ndarray]:
    """The shingle sets of compressed texts, which are smaller than their sets."""
    found, edges = shingle_sets(pa.array([zlib.decompress(t.as_buffer()).decode() for t in packed], pa.string()), size)
    return [found[a:b] for a, b in zip(edges[:-1], edges[1:])]


def deal(family: DataFrame, turn: int) -> DataFrame:
    """``(id, family, block)``: the texts of each family in blocks, other ones each ``turn``.
    Families that fit into one block are dealt only in turn 0."""
    sizes = family.groupBy("family").count()
    place = F.pmod(F.xxhash64("id", F.lit(turn)), F.ceil(F.col("count") / BLOCK_TEXTS)).alias("block")
    return family.join(sizes if turn == 0 else sizes.where(F.col("count") > BLOCK_TEXTS), "family").select("id", "family", place)


def links_in_blocks(texts: DataFrame, blocks: DataFrame, percent: int, size: int) -> DataFrame:
    """Compare the texts of each ``(family, block, part)``; links connect those that belong together."""

    def compare(rows):
        rows = rows.sort_by("id")
        ids = rows["id"].to_numpy()
        first = block_links(unpacked_sets(rows["packed"], size), percent)
        other = first != np.arange(len(first))
        return pa.table({"a": ids[other], "b": ids[first[other]]})

    return texts.join(blocks, "id").groupBy("family", "block", "part").applyInArrow(compare, "a long, b long")


def visits(postings: DataFrame, texts: DataFrame, blocks: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(id, family, block, part)``: blocks that texts of smaller groups have to visit, and
    the texts that they meet there.

    Of two texts in different groups the one of the smaller group visits the other's block,
    if it shares enough prefix shingles with the texts there.  The visitors of a block come
    in parts of bounded size.
    """
    placed = (blocks.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id")))
    ranks = placed.groupBy("group").agg(F.struct(F.count("*"), "group").alias("rank"))
    placed = placed.join(ranks, "group").join(texts.select("id", "n", "share"), "id")
    tokens = postings.select("token", "id").join(placed, "id")
    there = tokens.groupBy("token", "family", "block").agg(
        F.max("rank").alias("most"), F.min("n").alias("shortest"), F.max("n").alias("longest"), F.min("share").alias("least"))
    largest = there.groupBy("token").agg(F.max("most").alias("largest"))
    visitors = tokens.join(largest, "token").where("rank < largest")
    reaches = F.expr(f"""
        x.token = y.token AND x.rank < y.most AND NOT (x.family = y.family AND x.block = y.block)
        AND 100 * x.n >= {percent} * y.shortest AND 100 * y.longest >= {percent} * x.n""")
    found = saved(visitors.alias("x").join(there.alias("y"), reaches)
                  .groupBy("x.id", "y.family", "y.block")
                  .agg(F.count("*").alias("shared"), F.min(F.least("x.share", "y.least")).alias("share"))
                  .where("shared >= share").select("id", "family", "block"))
    parts = found.groupBy("family", "block").agg(F.ceil(F.count("*") / VISITORS).alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit("part")), "parts").alias("part")
    hosts = blocks.join(parts, ["family", "block"]).select(
        "id", "family", "block", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"))
    return found.join(parts, ["family", "block"]).select("id", "family", "block", part).unionByName(hosts)


def group_near_copies(rows: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85,
                      size: int = 4) -> DataFrame:
    """``(key, n_shingles, component_id)`` of every whole text.

    Two texts link when ``100 * shared >= percent * all`` of their distinct shingles of
    ``size`` words, with A-Z in lower case.  ``component_id`` is the smallest key that links
    lead to, the text's own included.  A null text, or one without words, links with none.
    Keys are distinct whole numbers.
    """
    texts = saved(describe(rows, key, text, percent, size).withColumnRenamed(key, "id"))
    classes = texts.where("n > 0").groupBy("set_1", "set_2", "n").agg(F.min("id").alias("class"))
    own = texts.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    postings = own.select("id", F.explode("prefix").alias("token"))
    met = postings.groupBy("token").agg(F.count("*").alias("count"), F.min("id").alias("first")).where("count > 1")
    postings = saved(postings.join(met, "token").select("token", "id", "first"))

    family = saved(postings.groupBy("id").agg(F.min("first").alias("family")))

    def pack(piece: pa.RecordBatch) -> pa.RecordBatch:
        packed = [zlib.compress((t or "").encode(), 4) for t in piece.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([piece.column("id"), pa.array(packed, pa.binary())], ["id", "packed"])

    whole = rows.select(F.col(key).alias("id"), F.col(text).alias("text"))
    candidates = saved(map_texts(whole, "text", pack, "id long, packed binary").join(family.select("id"), "id"))

    blocks = deal(family, 0)
    dealt = blocks.withColumn("part", F.lit(0)).unionByName(deal(family, 1).withColumn("part", F.lit(1)))
    groups = components(links_in_blocks(candidates, dealt, percent, size))
    more = links_in_blocks(candidates, visits(postings, own, blocks, groups, percent), percent, size)
    final = components(groups.unionByName(more)).toDF("class", "component_id")
    return (texts.join(classes, ["set_1", "set_2", "n"], "left").join(final, "class", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "class", "id").alias("component_id")))
