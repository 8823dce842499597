import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabmill.llm import (bpe, chat, components, extraction, fingerprints, jobs, language, licenses, near_copies,
                         packing, page_tree, quality, repeats)
from tabmill.llm.labelled_pages import labelled_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "a", "x" * 30_000, "é ß ñ 12 \U0001F389", "one two three one two three " * 40]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that passages repeat, with copies and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    found = ODD * 2
    for i in range(60):
        own = " ".join(rng.choices(vocabulary, k=rng.randrange(0, 120)))
        found.append(own + (" " + passage if i % 3 == 0 else "") + ("\n" + own if i % 7 == 0 else ""))
    for text in found[-20:]:
        words = text.split(" ")
        found += [text, " ".join(words[:-1] + ["changed"])]
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns beyond those needed bear the names of results.
    rows = [(i, t, "en" if i % 2 else None, "s", "extra", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_words string, count int").repartition(3)


def by_id(rows):
    return {row[0]: row for row in rows.collect()}


def test_tokens_equal_the_tokenizer(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, tokenizer = bpe.Vocabulary.load(path), Tokenizer.from_file(path)
    encoded = bpe.encode(documents, vocabulary)
    found, decoded = by_id(encoded), by_id(bpe.decode(encoded, vocabulary))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].token_ids, "<u4").tolist() == expected
        assert decoded[i].text == (text or "")
    encoder = bpe.Encoder(vocabulary)
    special = " <|endoftext|>x<|endoftext|> aaaaaaa"
    assert encoder.encode([special])[0].tolist() == tokenizer.encode(special, add_special_tokens=False).ids


def test_sequences_hold_every_text_once(documents, texts):
    found = packing.pack(documents.withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 5)), capacity=500).collect()
    whole = {}
    for row in found:
        assert row.n_chars == sum(len(p.text) for p in row.pieces) <= 500
        sources = [p.doc_id % 5 for p in row.pieces]
        assert len(set(sources)) == len(sources)
        assert len({texts[p.doc_id] or "" for p in row.pieces}) == len(row.pieces)
        for piece in row.pieces:
            whole.setdefault(piece.doc_id, {})[piece.begin] = piece.text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in whole.items()} == {
        i: t or "" for i, t in enumerate(texts)}


def test_near_copies_are_in_different_sequences(spark, tmp_path):
    # Made-up versions of one text, each from its own source, and empty texts.
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*words, f"end{i}"]), f"s{i}") for i in range(5)] + [(5, "", "s5"), (6, None, "s6")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = [{p.doc_id for p in row.pieces} for row in jobs.pack_documents(spark, str(tmp_path)).collect()]
    assert sorted(i for own in found for i in own) == list(range(7))
    assert all(len(own & set(range(5))) <= 1 and len(own & {5, 6}) <= 1 for own in found)


def test_clusters_meet_texts_without_a_join(documents):
    rows = documents.withColumn("source", F.concat(F.lit("s"), F.col("doc_id")))
    # Made-up clusters; some texts have none, and one cluster has no text.
    known = rows.where("doc_id % 4 > 0").selectExpr("doc_id", "doc_id % 3 AS cluster").union(
        rows.sparkSession.createDataFrame([(-1, 0)], "doc_id long, cluster long"))
    found = packing.pack(rows, capacity=500, cluster="cluster", clusters=known)
    joined = packing.pack(rows.join(known, "doc_id", "left"), capacity=500, cluster="cluster")
    assert sorted(found.collect()) == sorted(joined.collect())
    twice = packing.pack(rows, capacity=500, cluster="cluster", clusters=known.union(known))
    again = packing.pack(rows.join(known.union(known), "doc_id", "left"), capacity=500, cluster="cluster")
    assert twice.agg(F.sum(F.size("pieces"))).first() == again.agg(F.sum(F.size("pieces"))).first()
    assert "Join" not in found._jdf.queryExecution().toString()


def test_best_fit_takes_the_fullest_bin_with_room():
    none = np.zeros(5, dtype=np.uint64)
    assert packing.best_fit(np.array([7, 6, 3, 4, 0]), none, none, 10).tolist() == [0, 1, 0, 1, 0]
    apart = np.array([1, 2, 1, 2, 4], dtype=np.uint64)
    assert packing.best_fit(np.array([7, 6, 3, 4, 0]), apart, none, 10).tolist() == [0, 1, 1, 2, 1]


def test_main_text_of_pages(spark):
    model = extraction.train(labelled_pages())
    # Pages made up for the test.
    pages = {
        "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>  two<p>Three <b>four</article><footer>f":
            "A & B\nOne two\nThree four",
        "<main><p>x</p><div class='cookie notice'>c</div><form><button>go</button></form><p>y</p></main>": "x\ny",
        "<script>var a = '<p>no</p>'</script>": "", "": "", None: "", "<<<>": "", "</div></p>": "",
    }
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id long, html string")
    found = by_id(extraction.extract(rows, model))
    assert [found[i].text for i in range(len(pages))][:5] == list(pages.values())[:5]
    assert len(found) == len(pages)


@pytest.mark.parametrize("page, text", {
    "<article><ul><li><a href=/x>linked item</a></li><li>two</li></ul></article>": "linked item\ntwo",
    "<article><h2><a href=/x>Linked heading</a></h2><p>And a paragraph after it.</p></article>":
        "Linked heading\nAnd a paragraph after it.",
    "<body><h1>Title</h1><p>Some text here.</p></body>": "Title\nSome text here.",
    "<h1>Title</h1><p>Some text here.</p>": "Title\nSome text here.",
    "<body><nav><a href=/>Home</a></nav><h1>Title</h1><p>Some text here.</p><footer>Imprint</footer>": "Title\nSome text here.",
    "<article><p>Cut off." + "<img" + " a='b'" * 2000: "Cut off.",
}.items())
def test_links_bare_pages_and_truncated_tags(page, text):
    # Pages made up for the test.
    found = extraction.main_text(page, extraction.train(labelled_pages()))
    assert found == text or ("<img" in page and found.startswith(text))


def test_formulas_are_text_and_drawings_end_where_they_close():
    page = "<p>a <math><mi>x</mi></math> b<svg width='9'/> c</p><svg><text>no</text></svg><p>d"
    assert [node.text for node in page_tree.parse(page) if node.tag == "#text"] == ["a x b c", "d"]


@pytest.mark.parametrize("common", [0, 5000])
def test_repeats_equal_a_plain_search(documents, texts, common):
    first, split = {}, [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    found = by_id(repeats.remove_repeats(documents, common=common))
    for i, words in enumerate(split):
        cut = {k + j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(13)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(cut))
        assert WORD.findall(found[i].text) == [w for k, w in enumerate(words) if k not in cut]
        if not cut:
            assert found[i].text == (texts[i] or "")


def test_repeats_do_not_depend_on_the_order_of_rows(documents):
    rows = documents.select("doc_id", "text")
    shuffled = rows.mapInPandas(lambda parts: (part.sample(frac=1) for part in parts), rows.schema)
    assert by_id(repeats.remove_repeats(shuffled)) == by_id(repeats.remove_repeats(documents))


@pytest.mark.parametrize("block", [256, 3])
def test_near_copies_equal_a_plain_search(spark, documents, texts, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
    monkeypatch.setattr(near_copies, "VISITORS", block)
    # Made-up versions of one text, most of which are too different from most others.
    rng, base = random.Random(1), [f"v{i}" for i in range(100)]
    versions = [" ".join(f"{w}x{i}" if rng.random() < 0.025 else w for w in base) for i in range(80)]
    documents = documents.select("doc_id", "text").unionByName(
        spark.createDataFrame([(len(texts) + i, t) for i, t in enumerate(versions)], "doc_id long, text string"))
    texts = texts + versions
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= 85 * (len(one) + len(sets[j]) - both):
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    found = by_id(near_copies.group_near_copies(documents))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [
        (len(s), g) for s, g in zip(sets, group)]


def test_components_of_a_long_path(spark):
    path = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components.components(path).collect()} == {(i, 0) for i in range(1, 40)}


def test_languages_of_held_out_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(rows.where(~held_out))
    right = language.identify(rows.where(held_out), model).join(rows.select("doc_id", "lang"), "doc_id")
    assert right.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !")], "doc_id long, text string")
    assert {(r.language, r.score) for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    nothing = language.train(odd.withColumn("lang", F.lit(None).cast("string")))
    assert language.identify(rows, nothing).where("language <> 'und'").count() == 0


def test_language_depends_on_the_text_alone(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", F.substring_index("text", " ", 2).alias("text"))
    model = language.train(documents)
    one_by_one = by_id(language.identify(documents.repartition(40), model))
    assert by_id(language.identify(documents.orderBy(F.desc("text")).coalesce(1), model)) == one_by_one


def test_quality_counts_and_cutoffs(documents, texts):
    found = by_id(quality.measure(documents))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)} if len(runs) < 500 else None
        assert (found[i].n_words, found[i].word_chars) == (len(words), sum(map(len, words)))
        assert covered is None or found[i].n_repeat_words == len(covered)
        assert found[i].n_span_distinct == sum(
            len(set(words[k:k + quality.SPAN])) for k in range(max(len(words) - quality.SPAN, 0) + 1))
    good, poor = np.array([5000, 0, 0, 3, 0]), np.array([0, 0, 9, 0, 1])
    assert quality.choose_cutoff(good, poor, 0.01, 0.05) == 1
    assert quality.choose_cutoff(good // 1000, poor, 0.01, 0.05) == 4
    assert quality.tail(0, 10, 0.5) == pytest.approx(0.5 ** 10)


def test_share_of_distinct_words_does_not_depend_on_length(spark):
    rng = random.Random(3)  # made-up texts, all of the same words
    rows = [(n, " ".join(f"w{rng.randrange(1000)}" for _ in range(n))) for n in (100, 300, 10_000)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string"))
    found = [row[0] for row in measured.select(F.expr(quality.SIGNALS["few_distinct_words"])).collect()]
    assert max(found) - min(found) < 0.05


def test_licences(spark):
    # Texts made up for the test.
    rows = [(0, "Released under the MIT License."), (1, "x CC-BY y\nsee the Apache  License"), (2, "mit licenses, gnu"),
            (3, None), (4, ""), (5, "all rights\nreserved"), (6, "All rights reserved!")]
    found = by_id(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(p.at, p.label) for p in found[0].places] == [(3, "mit")] and found[0].notices == ["mit-release"]
    assert [(p.at, p.label) for p in found[1].places] == [(1, "cc-by"), (6, "apache")] and found[1].n_words == 8
    assert [found[i].score for i in range(2, 7)] == [0, 0, 0, 1, 1]
    assert found[5].notices == found[6].notices == ["all-rights-reserved"]
    assert (found[3].n_words, found[4].n_words, found[2].n_words) == (0, 0, 3)


def test_licence_notices_across_lines(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files (the \"Software\"), to deal\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n")
    # The other texts are made up for the test.
    framed = "/*\n * Some program\n *\n * " + mit.replace("\n", "\n *\n * ")
    apart = "all of it " + "and more " * 9 + "\nof these rights " + "and more " * 9 + "\nare reserved"
    one_line = "all of it " + "and more " * 9 + "of these rights are reserved"
    prose = "The mit student was released under the care of a nurse who had no license."
    rows = enumerate([mit, "Copyright\n\n" + bsd, framed, apart, one_line, mit.replace(" ", "\n"), prose])
    found = licenses.find_notices(spark.createDataFrame(list(rows), "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [
        (0, 0, "mit-notice", 1.0), (1, 2, "bsd", 1.0), (2, 3, "mit-notice", 1.0),
        (5, 0, "mit-notice", 1.0)]


def test_blocks_with_too_few_template_words_are_no_candidates(spark):
    order, prefix = ["a", "b", "c", "d"], [("a", "x", 0, 3, 4, ["a", "b", "c"])]
    blocks = spark.createDataFrame([(0, ["c", "a", "z", "b"]), (1, ["a", "z", "y", "c"])], "id int, words array<string>")
    assert [(r.id, r.words) for r in licenses.candidates(blocks, order, prefix).collect()] == [(0, ["a", "b", "c"])]


def test_fingerprints_find_all_differences(spark):
    lines = lambda n, changed: "\n".join(f"{'q' if i < changed else 'p'}{i}" for i in range(n))
    cases = [(n, c) for n in (0, 1, 9, 40, 700) for c in {0, 1, n // 2, n} if c <= n]
    rows = spark.createDataFrame([(n, c, lines(n, 0), lines(n, c)) for n, c in cases] + [(0, 0, None, "")],
                                 "n int, changed int, one string, other string")
    rows = fingerprints.add_fingerprint(fingerprints.add_fingerprint(rows, "one", "a"), "other", "b")
    for row in rows.select("*", F.size(fingerprints.differing_paragraphs("a", "b")).alias("found"),
                           fingerprints.likeness("a", "b").alias("likeness")).collect():
        assert row.found == 2 * row.changed
        assert (row.a == row.b) == (row.changed == 0) == (row.likeness == 1)


def test_chat_round_trip_and_rewriting(spark):
    template = chat.MarkedTemplate()
    # Turns made up for the test; some hold the template's own marks.
    turns = [("system", ""), ("user", "</s>[INST] ok [/INST]"), ("assistant", "[\\INST] <\\\\/s>"), ("assistant", "")]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)] + [(2, None, None, None)] * 2,
                                 "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(rows)
    found = by_id(chat.read_back(formatted))
    assert [tuple(t) for t in found[1].turns] == turns and found[1].loss_text == turns[2][1]
    assert [tuple(t) for t in found[2].turns] == [("", "")] * 2
    forgets = lambda turns, next_role=None: template(turns[-2:], next_role)
    assert chat.lay_out(forgets, turns).rewrites_history and not chat.lay_out(template, turns).rewrites_history


def test_empty_tables(documents, spark):
    nothing = documents.where("false")
    model = language.LanguageModel([], np.ones((0, 1)), np.zeros((1 << language.TABLE_BITS, 1)), np.ones(1))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    measured = quality.measure(nothing).withColumn("stratum", F.lit("x"))
    for result in (repeats.remove_repeats(nothing), near_copies.group_near_copies(nothing), packing.pack(nothing),
                   language.identify(nothing, model), licenses.scan(nothing), quality.judge(measured, labels)):
        assert result.count() == 0
