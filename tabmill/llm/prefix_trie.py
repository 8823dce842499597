"""The tree of all conversation beginnings, with what sharing them would save.

Every distinct sequence of first turns is a node.  The turns' ids stand in positional
columns, and one ``GROUP BY ... ROLLUP`` over them adds up the conversations behind every
node at once.  A conversation with more turns than columns goes on in further rows: each
holds the next block of turns and the id of the node that the block before ended in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmill.llm.storage import saved

#: Turns in one block of positional columns.
WIDTH = 8
#: Conversations whose ids become one piece of text before a node's digest is made.
ID_RANGE = 512


def _root() -> Column:
    return F.expr("X''")


def _turn_id(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))


def _node_id(above: Column, turns: Column) -> Column:
    """The id of the node that the turn ids ``turns`` lead to from the node ``above``."""
    joined = F.aggregate(turns, above, lambda a, t: F.concat(a, t))
    return F.when(F.size(turns) == 0, above).otherwise(F.unhex(F.md5(joined)))


def _blocks(conversations: DataFrame, key: str, width: int) -> DataFrame:
    """One row for each block of ``width`` turns: the node above it, ids and bytes by position."""
    turns = F.coalesce("turns", F.array())
    paths = conversations.select(
        F.col(key).alias("conversation"), F.size(turns).alias("length"),
        F.transform(turns, _turn_id).alias("ids"),
        F.transform(turns, lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0)).cast("long")).alias("bytes"))
    last = F.greatest(F.ceil(F.col("length") / width).cast("int"), F.lit(1)) - 1
    parts = paths.withColumn("parts", F.transform(F.sequence(F.lit(0), last),
                                                  lambda b: F.slice("ids", b * width + 1, F.lit(width))))
    above = F.aggregate("parts", F.array(_root()), lambda found, part: F.array_append(
        found, _node_id(F.element_at(found, -1), part)))
    split = parts.withColumn("above", above).select(
        "conversation", "length", "bytes", "above", F.posexplode("parts").alias("block", "part"))
    return split.select(
        "conversation", "length", "block", F.col("above")[F.col("block")].alias("above"),
        F.when(F.col("block") == F.size("above") - 2, F.element_at("above", -1)).alias("end"),
        *[F.get("part", F.lit(i)).alias(f"turn_{i}") for i in range(width)],
        *[F.get("bytes", F.col("block") * width + i).alias(f"bytes_{i}") for i in range(width)])


def _rollup(blocks: DataFrame, width: int, sums: str = "") -> DataFrame:
    """All nodes with their members' count and least id; ``sums`` adds further totals."""
    turns = [f"turn_{i}" for i in range(width)]
    level = f"{width} - bit_count(grouping_id())"
    sizes = ", ".join(f"min(bytes_{i})" for i in range(width))
    given = blocks.sparkSession.sql(f"""
        SELECT block, above, {', '.join(turns)}, {level} AS level, min(conversation) AS conversation,
               count(*) AS members, max(length) AS longest, array({sizes}) AS sizes {sums}
        FROM {{blocks}} GROUP BY block, above, ROLLUP ({', '.join(turns)})""", blocks=blocks)
    # Where a conversation has ended, further columns are null and make no node.  The node
    # above a later block belongs to the block before.
    ends = F.array(_root(), *turns)[F.col("level")].isNotNull()
    path = F.array_compact(F.array(*turns))
    return given.where(ends & ((F.col("level") > 0) | (F.col("block") == 0))).select(
        "conversation", (F.col("block") * width + F.col("level")).cast("long").alias("depth"), "members", "longest",
        _node_id(F.col("above"), path).alias("node"),
        _node_id(F.col("above"), F.slice(path, F.lit(1), F.greatest(F.col("level") - 1, F.lit(0)))).alias("parent"),
        F.when(F.col("level") > 0, (F.col("members") - 1) * F.get("sizes", F.col("level") - 1)).otherwise(0).alias("saving"),
        *([F.col("below"), F.col("leaves")] if sums else []))


def _end_digests(blocks: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the ids of the conversations that end in a node.

    The ids are joined within ranges first.  The ranges of a node then pass through one
    task in order, a few at a time, so a node may have any number of them.
    """
    ends = blocks.where("end IS NOT NULL").select(F.col("end").alias("node"), "conversation")
    ranges = ends.groupBy("node", F.expr(f"conversation div {ID_RANGE}").alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conversation")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for after, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if after == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = after, hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(node, state.hexdigest())])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(digest, "node binary, ends_sha256 string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                       pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame, key: str = "conv_id", width: int = WIDTH) -> DataFrame:
    """One row for each node of the tree of conversation beginnings.

    ``conversations`` has a whole-number ``key``, unique and not null, and ``turns``, an
    array of ``role`` and ``text``; null roles, texts and arrays are empty.  Columns:

    * ``conversation``, ``depth``: the least conversation that starts with the node's turns,
      and their number; together they name the node.  ``parent`` is its parent's conversation,
      null for the root, which has no turns.
    * ``members``, ``children``, ``leaves``: conversations that start with the turns, nodes
      one turn longer, and nodes without children from here on.
    * ``saving``: bytes that sharing would save here and further down, each node's last text
      once for all its members.
    * ``ends_sha256``: digest of the ids of the conversations that end here, ascending and
      joined by commas; that of an empty text if none does.

    Without conversations there are no nodes.  A node's totals need its whole subtree.  They
    come from a second rollup over the conversations: each carries the savings of the nodes
    that are named after it, all of which lie on its own path.
    """
    blocks = saved(_blocks(conversations, key, width))
    nodes = _rollup(blocks, width)
    own = nodes.groupBy("conversation").agg(
        F.sum("saving").alias("below"), F.max((F.col("depth") == F.col("longest")).cast("long")).alias("leaves"))
    loaded = blocks.join(own, "conversation", "left").na.fill(0, ["below", "leaves"])
    nodes = _rollup(loaded, width, ", sum(below) AS below, sum(leaves) AS leaves")
    same = Window.partitionBy("conversation")
    before = same.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    # What was added up includes the nodes above that are named after the same conversation.
    nodes = saved(nodes.select("*", F.min("depth").over(same).alias("top"),
                               (F.col("below") - F.coalesce(F.sum("saving").over(before), F.lit(0))).alias("total")))
    inner = nodes.where((F.col("depth") > F.col("top")) | (F.col("depth") == 0)).select(
        "node", F.when(F.col("depth") > 0, F.col("conversation")).alias("parent_conversation"))
    root = nodes.where("depth = 0").select(F.col("conversation").alias("parent_conversation"))
    first = nodes.where("depth = 1 AND top = 1").select("node").join(F.broadcast(root))
    names = nodes.select(F.col("node").alias("parent"), F.col("conversation").alias("parent_conversation"))
    branches = nodes.where("depth = top AND depth > 1").select("node", "parent").join(names, "parent").drop("parent")
    parents = inner.unionByName(first).unionByName(branches)
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    return (nodes.join(parents, "node").join(children, "node", "left").join(_end_digests(blocks), "node", "left")
            .select("conversation", "depth", F.col("parent_conversation").alias("parent"), "members",
                    F.coalesce("children", F.lit(0)).alias("children"), "leaves", F.col("total").alias("saving"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
