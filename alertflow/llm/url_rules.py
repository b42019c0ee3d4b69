"""Judging pages by their address: listed rules first, then rules learnt from what the lists decide.

A listed rule names a host and the beginning of a path.  It decides only the addresses that it fits.  Frequent-pattern mining
looks for combinations of host and path tokens that go with a verdict among all addresses, the undecided ones
included, and confident combinations judge the rest.  So a host that is blocked in one folder stays open elsewhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: (host and path, verdict) of the listed rules.
LISTED = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

#: What addresses are labelled with that no listed rule decides.
OPEN = "open"
#: Tasks that pages with the same tokens are dealt to.
SHARES = 16


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits the host or a domain above it, and the path's beginning; else null."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda x: len(x[0])):
        domain, _, start = rule.partition("/")
        fit = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def tokens(host: Column, path: Column) -> Column:
    """The parts of a host and a path, each told apart by its kind; numbers are one token."""
    names = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    folders = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"\d+", "0")))
    return F.array_distinct(F.filter(F.concat(names, folders), lambda x: ~x.endswith(":")))


def learn(judged: DataFrame, least_support: float, least_confidence: float) -> DataFrame:
    """(antecedent, verdict, confidence, support) of token combinations in ``judged`` (tokens, verdict) that go with a verdict."""
    verdict = F.concat(F.lit("verdict:"), "verdict")
    baskets = judged.select(F.concat("tokens", F.array(verdict)).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=least_support, minConfidence=least_confidence).fit(baskets)
    rules = mined.associationRules.withColumn("verdict", F.get("consequent", F.lit(0)))
    decided = F.col("verdict").startswith("verdict:") & (F.col("verdict") != f"verdict:{OPEN}")
    return rules.where(decided & ~F.exists("antecedent", lambda x: x.startswith("verdict:"))).select(
        "antecedent", F.substring_index("verdict", ":", -1).alias("verdict"), "confidence", "support"
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]] = LISTED,
    least_support: float = 0.01,
    least_confidence: float = 0.9,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict, learnt) of every row.

    ``rule`` is the listed rule that decided, if any.  Otherwise ``learnt`` is the most confident learnt combination that
    the address has, longer ones first among equals, and an address without one is allowed.
    Null addresses and those without ``://`` have an empty host and path.  Repeated rows and null ids stay; other
    columns aren't read.  ``rules`` is a short list, which becomes part of the query.
    """
    split = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    judged = split.withColumn("listed", listed(F.col("host"), F.col("path"), rules)).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    labelled = judged.select("tokens", F.coalesce("listed.verdict", F.lit(OPEN)).alias("verdict"))
    learnt = materialize(learn(labelled, least_support, least_confidence))

    # Each rule is indexed under its rarest token among the rules, and addresses look up their tokens.
    entries = learnt.withColumn("token", F.explode("antecedent"))
    uses = entries.groupBy("token").count()
    index = entries.join(uses, "token").groupBy("antecedent", "verdict", "confidence", "support")
    index = index.agg(F.min_by("token", F.struct("count", "token")).alias("token"))
    open_hosts = judged.where(F.col("listed").isNull()).select("tokens").distinct()
    rank = F.struct("confidence", F.size("antecedent"), "support", "antecedent", index["verdict"])
    best = (
        open_hosts.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("antecedent", "tokens")) == 0)
        .groupBy("tokens")
        .agg(F.max_by(F.struct("antecedent", "verdict"), rank).alias("learnt"))
    )
    verdict = F.coalesce("listed.verdict", "learnt.verdict", F.lit("allow"))
    # Very many pages may have the same tokens, so each verdict goes to several tasks that share them.
    copies = best.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    found = judged.withColumn("share", F.pmod(F.xxhash64(id_col, "path"), F.lit(SHARES)).cast("int")).join(copies, ["tokens", "share"], "left")
    combination = F.when(F.col("listed").isNull(), F.array_join("learnt.antecedent", " "))
    return found.select(id_col, "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), combination.alias("learnt"))
