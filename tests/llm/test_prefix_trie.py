"""The tree of conversation beginnings against one that is built turn by turn."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabmill.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def built_by_hand(conversations):
    paths = {c: [(r or "", t or "") for r, t in turns or []] for c, turns in conversations}
    members, ends, children, leaves, saving = defaultdict(list), defaultdict(list), Counter(), Counter(), Counter()
    for c, turns in paths.items():
        ends[tuple(turns)].append(c)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children.update(p[:-1] for p in members if p)
    for path, found in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saving[path[:depth]] += (len(found) - 1) * len(path[-1][1].encode()) if path else 0
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saving[p],
                               hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
            for p, m in members.items()}


def conversations(seed, n):
    """Made up for the test: few different turns, so that conversations share beginnings."""
    rng = random.Random(seed)
    turns = [("user", "a"), ("assistant", "a"), ("user", "é\n"), (None, None), ("", ""), ("user", "b" * 70_000)]
    made = [(c, [rng.choice(turns[:rng.randint(1, 6)]) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 9, 17]))])
            for c in rng.sample(range(-n, 3 * n), n)]
    return made + [(10_000 + i, made[0][1]) for i in range(1_200)] + [(9_999, None)]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_equals_a_tree_built_turn_by_turn(spark, width):
    given = conversations(width, 60)
    rows = spark.createDataFrame(given, SCHEMA).withColumn("node", F.lit(1)).withColumn("depth", F.lit("x"))
    found = prefix_trie(rows.repartition(5), width=width).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == built_by_hand(given)
    assert len(found) == len(built_by_hand(given))


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
