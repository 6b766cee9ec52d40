"""URL filter: a weighted vocabulary, over which rules for hosts and paths take precedence.

One strict term in a URL blocks it, and so do several different soft ones, each
harmless by itself. A term counts only as a whole word: ``sex`` is not found in
``essex``.
"""

from __future__ import annotations

import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT_TERMS = """
    porn porno xxx hentai sex sexcam camgirls escort escorts bdsm milf hardcore
    casino casinos viagra cialis warez keygen darknet
""".split()

SOFT_TERMS = """
    adult nude naked erotic erotik teen hot dating singles webcam lingerie
    bet bets betting poker slots jackpot bonus gamble gambling lottery
    pills pharmacy cheap free download crack torrent loan loans credit payday
""".split()

# (verdict, host, start of the path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

_WORD = frozenset(string.ascii_lowercase + string.digits)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters in lower case) and the path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, group), F.lit("")) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct of ``rule`` and ``verdict``: the longest rule for the host or a parent domain and the path's start, or null."""
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, name, start in sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def term_hits(url: Column, strict: list[str], soft: list[str]) -> Column:
    """How many different strict and soft terms a URL holds as whole words; none in a null URL."""
    @F.arrow_udf("struct<strict: int, soft: int>")
    def count_terms(urls: pa.Array) -> pa.Array:
        terms = ahocorasick.Automaton()
        for kind, words in enumerate((soft, strict)):
            for word in words:
                terms.add_word(word, (word, kind))
        terms.make_automaton()
        found = []
        for url in urls.to_pylist():
            text = (url or "").lower()
            hits = {(word, kind) for end, (word, kind) in terms.iter(text)
                    if text[end + 1:end + 2] not in _WORD and (end < len(word) or text[end - len(word)] not in _WORD)}
            found.append({"strict": sum(kind for _, kind in hits), "soft": sum(1 - kind for _, kind in hits)})
        return pa.array(found, pa.struct([("strict", pa.int32()), ("soft", pa.int32())]))

    return count_terms.asNondeterministic()(url)


def judged_urls(spark: SparkSession, source_dir: str, least_soft: int = 2) -> DataFrame:
    """Allow or block every page by its URL: by the longest rule that fits, else by the vocabulary.

    A page without a URL has an empty host and path, meets no rule or term and is allowed.
    """
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"),
                          term_hits(F.col("url"), STRICT_TERMS, SOFT_TERMS).alias("hits"))
    by_terms = F.when((F.col("hits.strict") > 0) | (F.col("hits.soft") >= least_soft), "block").otherwise("allow")
    return judged.withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), RULES)).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", by_terms).alias("verdict"),
        F.col("hits.strict").alias("n_strict_terms"), F.col("hits.soft").alias("n_soft_terms"))
