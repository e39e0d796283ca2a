"""Filtering URLs by a list of hosts and paths.

A rule is a canonical URL without scheme, such as ``example.org/blog``. It
fits its host and all subdomains where the path starts with the rule's. A
URL's possible rules are looked up in a blocked Bloom filter of the list; only
possible hits go on to a hash join with the list itself, which removes false
positives. Of several rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.bloom import BlockedBloomFilter
from storelens.llm.storage import saved

#: Lists of at most so many rules are copied to every executor; longer ones are shuffled.
BROADCAST_RULES = 100_000


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _possible_rules(lengths: list[int]) -> Column:
    """Every rule that could fit: the host and its parent domains with each start of the path.

    ``lengths`` are the lengths that the listed rules' paths have.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length("path"))
    starts = F.transform(fitting, lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with host, path, rule and verdict; columns of the same name are replaced.

    ``rules`` has ``rule`` (host, a slash, and the start of the path) and
    ``verdict``. Where no rule fits, ``rule`` is NULL and the verdict is
    ``default``. A rule listed twice counts once, with the smaller verdict.
    URLs that are NULL or lack ``://`` have an empty host and path and fit no
    rule. Repeated rows stay; an empty list or table is fine.
    """
    given = F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("row")
    rows = urls.select(given, host(F.col(f"`{url}`")).alias("host"), path(F.col(f"`{url}`")).alias("path"))
    rules = saved(rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict")), "rules")
    n_rules = rules.count()
    # Few values: no more than the longest path has characters.
    lengths = sorted(r[0] for r in rules.select((F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect())
    distinct = rows.select("host", "path").where("host != ''").distinct()
    possible = distinct.select("host", "path", F.explode(_possible_rules(lengths)).alias("rule"))
    hits = BlockedBloomFilter.of(rules, "rule", n_rules).possible(possible, F.col("rule"))
    listed = F.broadcast(rules) if n_rules <= BROADCAST_RULES else rules.hint("shuffle_hash")
    best = F.max(F.struct(F.length("rule").alias("n"), F.length(F.substring_index("rule", "/", 1)).alias("host_n"), "rule", "verdict"))
    judged = hits.join(listed, "rule").groupBy("host", "path").agg(best.alias("best"))
    # Stored first, so that the join can be split where one URL has very many rows. Rows without a URL don't take part.
    found = saved(judged.select("host", "path", "best.rule", "best.verdict"), "judged")
    decided = rows.where("host != ''").join(found, ["host", "path"], "left").unionByName(rows.where("host = ''"), allowMissingColumns=True)
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return decided.select(*kept, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
