"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from tabmill.llm.spellings import count_words, group_spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or (len(a) == len(b) and a[at + 1:] == b[at + 1:]))


def expected(counts, ratio=10):
    near = {w: sorted((-n, x) for x, n in counts.items() if one_edit(w, x)) for w in counts}
    form = {w: x[0][1] for w, x in near.items() if x and -x[0][0] >= ratio * counts[w]}
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, n, len(near[word]), form.get(word), counts.get(form.get(word)), root))
    return rows


def vocabulary(seed, letters, n=250):
    """Made up for the test: words and misspelt versions of them, down to three edits."""
    rng = random.Random(seed)
    words = {}
    for _ in range(n):
        word, count = "".join(rng.choices(letters, k=rng.randint(7, 12))), 10 ** rng.randint(0, 6)
        for _ in range(4):
            words[word] = max(count, 1)
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1:]
            count = count // rng.choice([1, 10, 20])
            if len(word) < 7:
                break
    return words


def test_equals_comparing_all_pairs(spark):
    # Two letters make all bigrams frequent and repeat them within words.
    for seed, letters in enumerate(["ab", "abcé", "abcdefghijklmnop"]):
        counts = vocabulary(seed, letters)
        rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
        found = group_spellings(rows.repartition(5)).collect()
        assert len(found) == len(counts)
        assert {tuple(r) for r in found} == expected(counts)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_counts_runs_of_letters(spark):
    texts = [None, "", "Grammar grammar-GRAMMAR 7grammars7", "ÀÉÎÕÜÝÞ àéîõüýþ × short", "×÷×÷×÷×", "x" * 3_000_000, "word_again " * 200_000]
    found = count_words(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert dict(map(tuple, found.collect())) == Counter(
        {"grammar": 3, "grammars": 1, "ÀÉÎÕÜÝÞ": 1, "àéîõüýþ": 1, "×÷×÷×÷×": 1, "x" * 3_000_000: 1})
