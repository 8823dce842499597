"""Jobs over the text tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmill.llm import (bpe, chat, extraction, fingerprints, language, licenses, near_copies, packing, prefix_trie,
                         quality, repeats, spellings, url_rules)
from tabmill.llm.labelled_pages import labelled_pages
from tabmill.llm.storage import saved
from tabmill.sources.tables import read_table


def text_digest(text: str) -> Column:
    """SHA-256 of a text column's UTF-8 bytes in lower-case hexadecimal."""
    return F.sha2(F.col(text).cast("binary"), 256)


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests show that nothing was lost.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = bpe.Vocabulary.load(path)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    described = encoded.select(
        F.struct("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                 F.sha2("token_ids", 256).alias("ids_sha256")).alias("document"), "token_ids")
    return bpe.decode(described, vocabulary, key="document").select(
        "document.*", text_digest("text").alias("decoded_sha256"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    texts = extraction.extract(pages, extraction.train(labelled_pages()), key="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "ambiguous")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs set by labelled documents."""
    return judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "broken_rules")


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure documents once and judge them by language."""
    keyed = documents.select(F.struct("doc_id", F.col("lang").alias("stratum")).alias("document"), "text")
    measured = saved(quality.measure(keyed, key="document").select("document.*", "*").drop("document"))
    return quality.judge(measured, labels)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    labels = F.array_distinct(F.transform("places", lambda p: p["label"]))
    joined = lambda names: F.array_join(F.array_sort(names), ",")
    at = F.transform("places", lambda p: p["at"])
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), joined(labels).alias("base_labels"),
        joined(F.array_union(labels, "notices")).alias("labels"), "score")


def format_for_training(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    formatted = chat.format_conversations(conversations)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    described = formatted.select(F.struct("conv_id", F.length("formatted").cast("long").alias("formatted_chars"))
                                 .alias("conversation"), "formatted", "loss_spans")
    return chat.read_back(described, key="conversation").select(
        "conversation.conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"), F.length("loss_text").cast("long").alias("loss_chars"),
        text_digest("loss_text").alias("loss_sha256"), "conversation.formatted_chars")


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint the columns ``text``, ``edited`` and ``next`` of each row and say how
    alike the first is to the others."""
    found = versions
    for column, name in (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next", "next_fingerprint")):
        found = fingerprints.add_fingerprint(found, column, name)
    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), text_digest("edited").alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other."""
    return near_copies.group_near_copies(read_table(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences from all documents; copies and near copies are kept apart."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    groups = saved(near_copies.group_near_copies(documents, percent=80, size=5))
    clusters = groups.where("n_shingles > 0").select("doc_id", F.col("component_id").alias("cluster"))
    return packing.pack(documents, cluster="cluster", clusters=clusters)


#: Which hosts and paths to take or to leave out: verdict, host, path.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Which web pages may be used, going by their URLs alone."""
    listed = spark.createDataFrame(URL_RULES if rules is None else rules, "verdict string, host string, path string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), listed)


def describe_prefixes(conversations: DataFrame) -> DataFrame:
    """The tree of conversation beginnings, and the bytes of text that sharing them would save."""
    return prefix_trie.prefix_trie(conversations).select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saving").alias("saved_tokens"), "ends_sha256")


def group_words(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Spelling variants among the longer words that occur repeatedly, with their usual form."""
    words = spellings.count_words(documents, least=least_letters).where(F.col("n") >= least_count)
    return spellings.group_spellings(words).select("word", "form", "root", "n", "n_near", "form_n")
