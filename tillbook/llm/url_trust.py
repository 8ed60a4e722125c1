"""URL verdicts from rules and from trust that spreads over links between hosts.

Rules name a host and a path; the longest rule that fits a URL decides.  For
the rest, pages that a rule allows give their host trust and blocked pages
give it distrust.  Personalised PageRank carries trust along links, and
distrust against them: who links to a blocked host is itself doubtful.  A host
is blocked where distrust outweighs trust.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.ranking import materialize

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"))
ROUNDS = 12
DAMPING = 0.85
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def ruling(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """struct(rule, verdict) of the longest fitting rule, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's.  ``rules`` is a short list: it becomes part of the query plan.
    """
    chosen = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*chosen)


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) for every pair of different hosts that a page links."""
    named = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("to"))
    named = named.select(F.col("host").alias("source"), F.translate("to", _UPPER, _LOWER).alias("target"))
    return named.where("source <> target and source <> ''").groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("links"))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) after ``rounds`` of personalised PageRank from ``seeds`` (host, trust, distrust).

    Trust runs along the links and distrust against them.  Both are carried in
    one graph whose nodes are (kind, host).
    """
    kinds = F.array(F.struct(F.lit("trust").alias("kind"), F.col("source").alias("a"), F.col("target").alias("b")),
                    F.struct(F.lit("distrust").alias("kind"), F.col("target").alias("a"), F.col("source").alias("b")))
    edges = links.select(F.explode(kinds).alias("e"), "links").select("e.*", "links")
    given = edges.groupBy("kind", "a").agg(F.sum("links").alias("all"))
    edges = materialize(edges.join(given, ["kind", "a"]).select("kind", "a", "b", (F.col("links") / F.col("all")).alias("share")))
    start = materialize(seeds.select("host", F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("trust").cast("double").alias("mass")),
        F.struct(F.lit("distrust").alias("kind"), F.col("distrust").cast("double").alias("mass")))).alias("s"))
        .select("host", "s.*").where("mass > 0"))
    mass = start
    if edges.take(1):
        base = start.withColumn("mass", F.col("mass") * (1 - damping))
        for _ in range(rounds):
            moved = mass.join(edges, (mass["host"] == edges["a"]) & (mass["kind"] == edges["kind"])).select(
                F.col("b").alias("host"), edges["kind"], (F.col("mass") * F.col("share") * damping).alias("mass"))
            mass = materialize(base.unionByName(moved).groupBy("host", "kind").agg(F.sum("mass").alias("mass")))
    amount = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return mass.groupBy("host").agg(amount("trust"), amount("distrust"))


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of every row of ``pages`` (page_id, url, html).

    Without a fitting rule a page is blocked if its host's distrust is more
    than ``threshold`` of its trust and distrust together; a host of which
    nothing is known is allowed.  A null url, or one without ://, has an empty
    host and path, which no rule fits.  Null html has no links.
    """
    cut = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = cut.withColumn("ruling", ruling(F.col("host"), F.col("path"), rules))
    count = lambda verdict: F.count_if(F.col("ruling.verdict") == verdict)
    seeds = ruled.where("ruling is not null").groupBy("host").agg(count("allow").alias("trust"),
                                                                  count("block").alias("distrust"))
    known = spread(host_links(cut), seeds)
    doubtful = F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))
    return ruled.drop("html").join(known, "host", "left").select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", F.when(doubtful, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every stored page."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"))
