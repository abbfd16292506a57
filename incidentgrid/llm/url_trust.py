"""Filtering of pages by URL: rules first, then trust and distrust over the link graph.

Trust flows from trusted hosts along links (personalised PageRank). Distrust flows from
blocked hosts against the links, to those that link to them: each host takes over the
mean distrust of what it links to, so it does not matter how many others link there. A
host and its parent domain count as linked both ways. Each host that no rule decides is
judged by the two.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.decontamination import fold_case
from incidentgrid.llm.tables import checked_broadcast, saved
from incidentgrid.sources.landed import read_table

DAMPING, ROUNDS, ROUNDS_PER_TABLE = 0.85, 12, 4
LEAST_DISTRUST = 0.05  # a blocked seed has at least 0.15
MAX_BROADCAST_HOSTS = 500_000


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
         UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return fold_case(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _by_rule(rules: tuple[UrlRule, ...], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(fits & F.col("path").startswith(rule.path), getattr(rule, value)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight`` between different hosts, from ``pages`` (host, html)."""
    href = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
    link = F.explode(F.regexp_extract_all("html", F.lit(href), 1))
    links = (pages.where("host <> ''").select(F.col("host").alias("source"), link.alias("url"))
             .select("source", host_of(F.concat(F.lit("x:"), F.regexp_replace("url", "^[^/]*", ""))).alias("target"))
             .where("target <> '' and source <> target"))
    hosts = pages.where("host <> ''").select("host").distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    up = hosts.select("host", parent.alias("parent")).where("parent <> ''")
    return (links.union(up).union(up.select("parent", "host"))
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``links`` (source, target, weight) and ``seeds``
    (host, verdict ``allow`` or ``block``), for all hosts that either reaches."""
    ways = links.select(F.lit("allow").alias("way"), F.col("source").alias("host"), "target", "weight").union(
        links.select(F.lit("block"), "target", "source", "weight"))
    # Trust is divided among the targets of a host; distrust is a mean over them.
    ways = ways.withColumn("linking", F.when(F.col("way") == "allow", F.col("host")).otherwise(F.col("target")))
    total = ways.groupBy("way", "linking").agg(F.sum("weight").alias("total"))
    steps = saved(ways.join(total, ["way", "linking"]).select(
        "way", "host", "target", (DAMPING * F.col("weight") / F.col("total")).alias("share")), "link-shares")
    start = saved(seeds.select(F.col("verdict").alias("way"), "host", F.lit(1 - DAMPING).alias("score")), "seeds")
    scores = start
    for i in range(1, ROUNDS + 1):
        moved = scores.join(steps, ["way", "host"]).select(
            "way", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = start.union(moved).groupBy("way", "host").agg(F.sum("score").alias("score"))
        if i % ROUNDS_PER_TABLE == 0:
            scores = saved(scores, "host-scores")
    score = lambda way: F.coalesce(F.sum(F.when(F.col("way") == way, F.col("score"))), F.lit(0.0))
    return scores.groupBy("host").agg(score("allow").alias("trust"), score("block").alias("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): ``page_id, host, path, rule, verdict,
    trust, distrust``.

    The longest rule that fits decides. Other pages are blocked if their host has more
    distrust than trust, and at least ``LEAST_DISTRUST``. The seeds are the hosts most of
    whose pages the rules allow, or block. A NULL url or one without ``://`` has an empty
    host, which no rule fits and which is allowed. NULL html has no links. Rows that repeat
    a page_id are judged each by its own url. An empty table gives an empty result.
    """
    placed = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = placed.select("page_id", "host", "path", _by_rule(rules, "name").alias("rule"),
                          _by_rule(rules, "verdict").alias("ruled"))
    share = lambda verdict: F.count_if(F.col("ruled") == verdict) / F.count("*")
    seeds = (ruled.where("host <> ''").groupBy("host")
             .agg(F.when(share("allow") > 0.5, "allow").when(share("block") > 0.5, "block").alias("verdict"))
             .where("verdict is not null"))
    scores = propagate(host_links(placed), seeds)
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= LEAST_DISTRUST)
    return (ruled.join(checked_broadcast(scores, MAX_BROADCAST_HOSTS), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"),
                    F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_pages(read_table(spark, folder, "pages"))
