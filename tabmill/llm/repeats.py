"""Cut passages out of texts that an earlier text already has.

A passage repeats if 13 words in a row also stand in a text with a smaller key.  Such runs
are the deep nodes of a suffix tree over the words of all texts.  The tree is never built
whole:

1. Suffixes are split into groups by a few words that all suffixes of a repeat share: the
   run of 7 words with the least code among their first 13.  Groups that occur only once
   hold no repeat and are left out; groups that are very common are split by all 13 words.
2. Each remaining group gets its suffixes' words, and the trees of a number of groups that
   fits into memory grow together, one word at a time.  A branch with one leaf stops.
3. The nodes at depth 13 go back to the texts with the smallest key below them.

Texts travel in packed blocks, and a block reports each group and suffix once, so that a
passage in very many texts is no burden to the task that gets its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabmill.llm.batches import map_texts, ranges
from tabmill.llm.storage import written
from tabmill.llm.words import Words, ngram_codes, split_words, whole_ngrams

#: Words that have to repeat in a row.
DEPTH = 13
#: Words that name a group.
PREFIX = 7
#: Blocks that a group may occur in before it is split.
COMMON = 5000
#: Text that one task's groups stem from, on average.
GROUP_BYTES = 8 << 20


class Suffixes:
    """The suffixes of a batch of texts that have at least ``DEPTH`` words, by where they start."""

    def __init__(self, texts: pa.Array):
        self.words: Words = split_words(texts)
        codes = self.words.codes()
        self.start = whole_ngrams(self.words, DEPTH)
        runs = ngram_codes(codes, PREFIX)
        # The least of seven neighbouring runs, by the least of two, then of four.
        for step in (1, 2, 3):
            runs = np.minimum(runs[:-step], runs[step:]) if len(runs) > step else runs[:0]
        self.group = runs[self.start] if len(self.start) else runs[:0]
        self.codes = codes & np.uint64(0xFFFFFFFF)
        self.owner = self.words.owner()[self.start]


def _buckets(codes: np.ndarray, count: int) -> np.ndarray:
    return ((codes >> np.uint64(20)) % np.uint64(count)).astype(np.int32)


def _by_bucket(bucket: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places that belong to each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(count + 1))
    return ((b, order[edges[b]:edges[b + 1]]) for b in range(count) if edges[b] < edges[b + 1])


def _array(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of several rows as one, with the length of each."""
    parts = [np.frombuffer(x.as_buffer(), dtype=kind) for x in column]
    return np.concatenate([*parts, np.zeros(0, dtype=kind)]), np.array([len(p) for p in parts], dtype=np.int64)


def _report_groups(blocks: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, block, groups, several)``: the groups in each block, and whether more than
    one of its texts has them."""
    schema = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("groups", pa.binary()), ("several", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts in _unpack(batches):
            suffixes = Suffixes(texts)
            order = np.argsort(suffixes.group, kind="stable")
            group, owner = suffixes.group[order], suffixes.owner[order]
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]][:len(group)])
            several = (np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first)) if len(first) else first
            group = group[first]
            found = [(b, group[at].tobytes(), several[at].astype(bool).tobytes())
                     for b, at in _by_bucket(_buckets(group, buckets), buckets)]
            yield pa.RecordBatch.from_pydict(
                {"bucket": [b for b, *_ in found], "block": [block] * len(found), "groups": [g for _, g, _ in found],
                 "several": [s for *_, s in found]}, schema=schema)

    return blocks.mapInArrow(run, "bucket int, block long, groups binary, several binary")


def _repeated_groups(reports: DataFrame, common: int) -> DataFrame:
    """``(block, groups, common)``: the groups of each block that several texts have."""

    def find(rows):
        groups, lengths = _array(rows["groups"], np.uint64)
        several, _ = _array(rows["several"], bool)
        _, number, count = np.unique(groups, return_inverse=True, return_counts=True)
        again = (count > 1) | (np.bincount(number, weights=several) > 0)
        ends = np.cumsum(lengths)
        kept = [np.flatnonzero(again[number[a:b]]) + a for a, b in zip(ends - lengths, ends)]
        return pa.table({"block": rows["block"], "groups": pa.array([groups[k].tobytes() for k in kept], pa.binary()),
                         "common": pa.array([(count[number[k]] > common).tobytes() for k in kept], pa.binary())})

    return reports.groupBy("bucket").applyInArrow(find, "block long, groups binary, common binary")


def _pack(rows: DataFrame) -> DataFrame:
    """Blocks of texts: ``(block, ids, texts, size)`` with the texts as one compressed column."""

    def work(piece: pa.RecordBatch) -> pa.RecordBatch:
        sink, codec = pa.BufferOutputStream(), pa.Codec("zstd", compression_level=5)
        texts = pa.record_batch([piece.column("text").cast(pa.large_string())], ["text"])
        with pa.ipc.new_stream(sink, texts.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as writer:
            writer.write_batch(texts)
        ids = piece.column("id").to_numpy()
        return pa.RecordBatch.from_pydict({"block": [ids[0]], "ids": [ids.tobytes()], "texts": [sink.getvalue().to_pybytes()]},
                                          schema=pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("texts", pa.binary())]))

    return map_texts(rows, "text", work, "block long, ids binary, texts binary")


def _unpack(batches: Iterator[pa.RecordBatch], *extra: str) -> Iterator[tuple]:
    """Each block's id, keys and texts, and the arrays gathered for it as lists of bytes."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts = pa.ipc.open_stream(batch.column("texts")[i].as_buffer()).read_all()["text"].combine_chunks()
            ids = np.frombuffer(batch.column("ids")[i].as_buffer(), dtype=np.int64)
            yield batch.column("block")[i].as_py(), ids, texts, *(batch.column(c)[i].as_py() or [] for c in extra)
    # A worker that waits for its next task would keep the memory.
    pa.default_memory_pool().release_unused()


def _lookup(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each code is among the sorted ones, and where."""
    if not len(sorted_codes):
        return np.zeros(len(codes), dtype=bool), np.zeros(len(codes), dtype=np.int64)
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return sorted_codes[at] == codes, at


def _send_suffixes(blocks: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, block, words, lengths, least, most)``: word codes of the spans that repeated
    groups cover, with the smallest and largest key of the block's texts that hold a span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, texts, groups, common in _unpack(batches, "groups", "common"):
            codes = np.frombuffer(b"".join(groups), dtype=np.uint64)
            order = np.argsort(codes)
            codes, very = codes[order], np.frombuffer(b"".join(common), dtype=bool)[order]
            suffixes = Suffixes(texts)
            repeated, at = _lookup(codes, suffixes.group)
            start, group, owner = suffixes.start[repeated], suffixes.group[repeated], suffixes.owner[repeated]
            if not len(start):
                continue
            alone = very[at[repeated]]
            # Neighbouring suffixes of one group make a span; those of common groups stay alone.
            new = np.r_[True, (group[1:] != group[:-1]) | (start[1:] != start[:-1] + 1) | alone[1:]]
            first = np.flatnonzero(new)
            lengths = np.diff(np.r_[first, len(start)]) + DEPTH - 1
            begin, bucket = start[first], _buckets(group[first], buckets)
            whole = ngram_codes(suffixes.codes, DEPTH)[begin]
            bucket[alone[first]] = _buckets(whole[alone[first]], buckets)
            # Equal spans of a block go once.
            last = ngram_codes(suffixes.codes, DEPTH)[begin + lengths - DEPTH]
            same = np.lexsort((last, whole, lengths))
            fresh = np.flatnonzero(np.r_[True, np.any([x[same][1:] != x[same][:-1] for x in (last, whole, lengths)], axis=0)])
            keys = ids[owner[first]][same]
            least, most = np.minimum.reduceat(keys, fresh), np.maximum.reduceat(keys, fresh)
            chosen = same[fresh]
            rows = []
            for b, own in _by_bucket(bucket[chosen], buckets):
                spans = chosen[own]
                words = suffixes.codes[ranges(begin[spans], lengths[spans])].astype(np.uint32)
                rows.append((b, block, words.tobytes(), lengths[spans].astype(np.int32).tobytes(), least[own].tobytes(),
                             most[own].tobytes()))
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["bucket", "block", "words", "lengths", "least", "most"])

    return blocks.mapInArrow(run, "bucket int, block long, words binary, lengths binary, least binary, most binary")


def grow_trees(words: np.ndarray, suffixes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The node at ``depth`` that each suffix of ``words`` reaches, or -1 where its branch has
    no other leaf.  All nodes of a level grow by one word at a time."""
    node, alive = np.zeros(len(suffixes), dtype=np.uint64), np.arange(len(suffixes))
    for level in range(depth):
        branch = (node[alive] << np.uint64(32)) | words[suffixes[alive] + level]
        _, number, leaves = np.unique(branch, return_inverse=True, return_counts=True)
        node[alive] = number
        alive = alive[leaves[number] > 1]
    result = np.full(len(suffixes), -1, dtype=np.int64)
    result[alive] = node[alive].astype(np.int64)
    return result


def _find_repeats(spans: DataFrame) -> DataFrame:
    """``(block, repeats, firsts)``: codes of repeated suffixes for the blocks that have them in
    a text after the first, and the smallest key that has each."""

    def find(rows):
        words, _ = _array(rows["words"], np.uint32)
        lengths, spans_in_row = _array(rows["lengths"], np.int32)
        least, most = _array(rows["least"], np.int64)[0], _array(rows["most"], np.int64)[0]
        count = lengths.astype(np.int64) - DEPTH + 1
        begin = np.cumsum(lengths, dtype=np.int64) - lengths
        suffixes, span = ranges(begin, count), np.repeat(np.arange(len(lengths)), count)
        node = grow_trees(words.astype(np.uint64), suffixes)
        # A span that several texts of its block share is one leaf but no less a repeat.
        lonely = node < 0
        node[lonely] = np.arange(lonely.sum()) + len(node)
        _, number = np.unique(node, return_inverse=True)
        firsts = np.full(len(node), np.iinfo(np.int64).max)
        np.minimum.at(firsts, number, least[span])
        firsts = firsts[number]
        later = firsts < most[span]
        codes = ngram_codes(words.astype(np.uint64), DEPTH)[suffixes]
        row = np.repeat(np.arange(len(spans_in_row)), spans_in_row)[span]
        kept = [np.flatnonzero(later[a:b]) + a for a, b in zip(*(
            np.searchsorted(row, np.arange(len(spans_in_row)) + k) for k in (0, 1)))]
        return pa.table({"block": rows["block"], "repeats": pa.array([codes[k].tobytes() for k in kept], pa.binary()),
                         "firsts": pa.array([firsts[k].tobytes() for k in kept], pa.binary())})

    return spans.groupBy("bucket").applyInArrow(find, "block long, repeats binary, firsts binary")


def cut_words(words: Words, removed: np.ndarray) -> list[str]:
    """The texts without the marked words and the white space behind them."""
    keep = np.zeros(len(words.buffer) + 1, dtype=np.int64)
    begin = words.start[removed]
    until = np.r_[words.start[1:], len(words.buffer)]
    last = words.first[1:][words.counts > 0] - 1  # a text's last word ends with the text
    until[last] = words.offsets[1:][words.counts > 0]
    np.add.at(keep, begin, 1)
    np.subtract.at(keep, until[removed], 1)
    kept = np.cumsum(keep[:-1]) == 0
    edges = np.concatenate([[0], np.cumsum(kept)])[words.offsets]
    data = words.buffer[kept].tobytes()
    return [data[a:b].decode() for a, b in zip(edges[:-1], edges[1:])]


def remove_repeats(rows: DataFrame, key: str = "doc_id", text: str = "text", common: int = COMMON) -> DataFrame:
    """``(key, n_words, n_removed, text)`` of every whole text.

    Each word in a run of 13 words that also stands in a text with a smaller key is removed
    with the white space behind it; runs are judged on the input, not on what is left.  A
    text without repeats comes back unchanged, a null text is empty.  Keys are distinct
    whole numbers.
    """
    texts = rows.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // GROUP_BYTES
    # Blocks go by their first text.  All steps read one stored copy, as the rows may come in
    # another order when they are computed again; dealt out once, it serves both joins.
    blocks = written(_pack(texts))[0].repartition("block")
    repeated = _repeated_groups(_report_groups(blocks, buckets), common).groupBy("block").agg(
        F.collect_list("groups").alias("groups"), F.collect_list("common").alias("common"))
    repeats = _find_repeats(_send_suffixes(blocks.join(repeated, "block"), buckets)).groupBy("block").agg(
        F.collect_list("repeats").alias("repeats"), F.collect_list("firsts").alias("firsts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, texts, codes, firsts in _unpack(batches, "repeats", "firsts"):
            codes, firsts = np.frombuffer(b"".join(codes), np.uint64), np.frombuffer(b"".join(firsts), np.int64)
            order = np.argsort(codes)
            codes, firsts = codes[order], firsts[order]
            words = split_words(texts)
            start = whole_ngrams(words, DEPTH)
            found, at = _lookup(codes, ngram_codes(words.codes() & np.uint64(0xFFFFFFFF), DEPTH)[start])
            start, at = start[found], at[found]
            start = start[firsts[at] < ids[words.owner()[start]]]
            marks = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(marks, start, 1)
            np.subtract.at(marks, start + DEPTH, 1)
            removed = np.cumsum(marks[:-1]) > 0
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(words.counts.astype(np.int64)),
                pa.array(np.bincount(words.owner()[removed], minlength=len(ids)).astype(np.int64)),
                pa.array(cut_words(words, removed), pa.string())], [key, "n_words", "n_removed", "text"])

    return blocks.join(repeats, "block", "left").mapInArrow(
        cut, f"`{key}` long, n_words long, n_removed long, text string")
