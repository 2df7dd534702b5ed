"""Judging urls by rules and, where no rule fits, by the host's place in the link graph.

Trust flows along links from trusted hosts (a trusted site links to good ones); distrust flows
against them from blocked hosts (who links to bad sites is suspect). Both are personalised
PageRanks over the same loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

DAMPING = 0.85
TOLERANCE = 1e-3
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty if there is no ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, n): pages of a host that link to another host, from ``pages`` (host, html)."""
    urls = F.regexp_extract_all("html", F.lit(LINK), F.lit(1))
    hosts = F.array_distinct(F.transform(urls, lambda u: url_host(F.when(F.startswith(u, F.lit("//")), F.concat(F.lit("http:"), u)).otherwise(u))))
    return pages.select(F.col("host").alias("source"), F.explode(hosts).alias("target")).where(
        "source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def host_ranks(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) from ``links`` (source, target, n) and ``seeds`` (host, trusted boolean).

    Each kind of seed shares a weight of 1. Passes go on until no rank changes by more than
    ``tolerance`` of itself, so also while one reaches a new host, however far from any seed.
    """
    sizes = seeds.groupBy("trusted").agg(F.count("*").alias("seeds"))
    start = stored(seeds.join(F.broadcast(sizes), "trusted").select("trusted", "host", (1 / F.col("seeds")).alias("seed")), "ranks")
    both = links.select(F.lit(True).alias("trusted"), "source", "target", "n").unionByName(
        links.select(F.lit(False).alias("trusted"), F.col("target").alias("source"), F.col("source").alias("target"), "n"))
    out = both.groupBy("trusted", "source").agg(F.sum("n").alias("all"))
    edges = stored(both.join(out, ["trusted", "source"]).select("trusted", F.col("source").alias("host"), "target", (F.col("n") / F.col("all")).alias("share")), "ranks")
    ranks = start.select("trusted", "host", F.col("seed").alias("rank"))
    while True:
        moved = edges.join(ranks, ["trusted", "host"]).select("trusted", F.col("target").alias("host"), (damping * F.col("share") * F.col("rank")).alias("rank"))
        given = start.select("trusted", "host", ((1 - damping) * F.col("seed")).alias("rank"))
        new = given.unionByName(moved).groupBy("trusted", "host").agg(F.sum("rank").alias("rank"))
        new = stored(new, "ranks")
        both_passes = new.withColumn("before", F.lit(0.0)).unionByName(ranks.select("trusted", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("before")))
        change = both_passes.groupBy("trusted", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")).agg(
            F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
        ranks = new
        if change is None or change <= tolerance:
            break
    return ranks.groupBy("host").agg(F.coalesce(F.sum(F.when(F.col("trusted"), F.col("rank"))), F.lit(0.0)).alias("trust"),
                                     F.coalesce(F.sum(F.when(~F.col("trusted"), F.col("rank"))), F.lit(0.0)).alias("distrust"))


def fitting_rules(rules: list[tuple[str, str, str]], host: Column, path: Column | None = None) -> Column:
    """The ``rules`` (verdict, host, path) that fit, longest first; without a path, those for any part of the host."""
    known = F.array(*(F.struct(F.lit(-len(h + p)).alias("order"), F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules))
    fits = lambda r: (host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))
    return F.array_sort(F.filter(known, lambda r: fits(r) if path is None else fits(r) & F.startswith(path, r["path"])))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html).

    ``rules`` are (allow or block, host, path); a rule fits its host and all subdomains if the
    path starts with the rule's, and the longest wins. Other urls are blocked if the distrust
    of their host exceeds its trust. Hosts blocked as a whole are seeds of distrust, hosts with
    an allowed part seeds of trust. ``links`` (source, target, n) default to the links in the
    pages. Hosts that no seed reaches, and urls without host (NULL too), are allowed.
    """
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    links = host_links(pages.select(url_host(F.col("url")).alias("host"), "html")) if links is None else links
    links = stored(links, "links")
    hosts = named.select("host").unionByName(links.select(F.col("target").alias("host"))).distinct()
    whole, part = fitting_rules(rules, F.col("host"), F.lit("/")), fitting_rules(rules, F.col("host"))
    seeds = hosts.select("host", F.when(F.try_element_at(whole, F.lit(1))["verdict"] == "block", False).when(
        F.exists(part, lambda r: r["verdict"] == "allow"), True).alias("trusted")).where("trusted is not null")
    ranks = host_ranks(links, seeds)
    first = F.try_element_at(fitting_rules(rules, F.col("host"), F.col("path")), F.lit(1))
    judged = named.withColumn("_rule", first).join(ranks, "host", "left")
    return judged.select("page_id", "host", "path", F.concat("_rule.host", "_rule.path").alias("rule"),
                         F.coalesce("_rule.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
                         F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
