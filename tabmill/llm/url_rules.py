"""Judge URLs by a list of rules for hosts and paths.

A rule such as ``example.com/en/`` holds for a host, all its subdomains and every path
that starts with the rule's.  A URL is therefore expanded into the host endings and path
beginnings that a rule could consist of, and these are looked up: first the leading bytes
of their digests, which make a small table even of a long list, then, for the few hits,
the whole digests.  Of several rules that fit a URL the longest one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the first look-up compares.
SHORT = 8
#: Rule lists up to this length are sent to every executor: 100 MB at most.
BROADCAST_RULES = 500_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host behind the first ``://`` of a URL, A-Z in lower case, and its path up to
    ``?`` or ``#``.  Both are empty for a null URL and for one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for each row of ``pages``, repeated ones included.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``; nulls in it are empty.  A
    URL that no rule fits gets the verdict ``otherwise`` and no rule.  Rules of equal length
    go by the longer host; if a list holds the same rule with two verdicts, the greater word
    (``block`` before ``allow``) counts.
    """
    host, path = host_and_path(url)
    urls = pages.select(key, host.alias("host"), path.alias("path"))
    text = F.concat("host", "path")
    listed = (rules.select("verdict", F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("host"),
                           F.coalesce("path", F.lit("")).alias("path"))
              .select("verdict", "host", "path", text.alias("rule"), F.sha2(text, 256).alias("digest")))
    # How many labels and how long a path the rules have: far fewer pairs than rules.
    shapes = sorted(map(tuple, listed.select(_labels("host"), F.length("path")).distinct().collect()))
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    fits = [F.when((_labels("host") >= labels) & (F.length("path") >= length),
                   F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length))))
            for labels, length in shapes]
    expressions = (urls.select(key, "host", "path", F.explode(F.array_compact(F.array(*fits))).alias("expression"))
                   .select(key, "host", "path", F.sha2("expression", 256).alias("digest")))
    short = F.left("digest", F.lit(SHORT)).alias("short")
    shorts = listed.select(short).distinct()
    full = listed.select("digest", F.struct(F.length("rule").alias("length"), F.length("host").alias("host_length"),
                                            "verdict", "rule").alias("found"))
    if listed.limit(BROADCAST_RULES + 1).count() <= BROADCAST_RULES:
        shorts, full = F.broadcast(shorts), F.broadcast(full)
    hits = expressions.select("*", short).join(shorts, "short", "left_semi").drop("short")
    best = hits.join(full, "digest").groupBy(key, "host", "path").agg(F.max("found").alias("found"))
    a, b = urls.alias("a"), best.alias("b")
    same = (F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) & (F.col("a.host") == F.col("b.host"))
            & (F.col("a.path") == F.col("b.path")))
    return a.join(b, same, "left").select(
        "a.*", F.col("b.found.rule").alias("rule"), F.coalesce("b.found.verdict", F.lit(otherwise)).alias("verdict"))
