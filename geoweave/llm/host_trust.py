"""Verdicts on urls: listed rules first, trust that spreads over links for the rest.

Hosts are nodes; a link from one host to another is an edge, and so is the tie
between a host and the domain above it.  A random walk from a host along its
links ends where the rules decide: the chance that they block there is the
host's distrust.  A walk against the links, to those who link to it, gives its
trust in the same way.  So what counts is which part of a host's own links
lead to blocked hosts, however many others link there too.  All of it is
DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.tables import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<(?:a|link|area)\b[^>]*?\shref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
# (host and path, verdict)
Rule = tuple[str, str]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(rules: list[Rule], at: Column) -> Column:
    """struct<rule, verdict>: the longest rule that fits column host and the path ``at``, else null.

    A rule fits its host and all hosts below it, for paths that start with its own.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith(at, F.lit(slash + path))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def link_edges(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts: how many pages link there, and ties to the domain above.

    ``pages`` holds host and html.  Links are counted before they are shuffled.
    """
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target"))
    links = linked.withColumn("target", F.translate("target", UPPER, LOWER)).groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    # Each host with all domains above it that have a dot: a.b.c is tied to b.c.
    named = links.select(F.explode(F.array("source", "target")).alias("host")).union(pages.select("host").distinct()).distinct()
    above = F.expr("transform(sequence(1, greatest(size(labels) - 1, 1)), i -> array_join(slice(labels, i, size(labels)), '.'))")
    chains = named.select(F.split("host", "[.]").alias("labels")).where(F.size("labels") > 2).select(above.alias("chain"))
    ties = chains.select(F.explode(F.expr("transform(slice(chain, 1, size(chain) - 1), (h, i) -> struct(h as low, chain[i + 1] as high))")).alias("t")).distinct()
    both = ties.select(F.explode(F.array(F.struct(F.col("t.low").alias("source"), F.col("t.high").alias("target")),
                                         F.struct(F.col("t.high").alias("source"), F.col("t.low").alias("target")))).alias("e")).select("e.source", "e.target", F.lit(1.0).alias("weight"))
    return links.union(both).where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, rounds: int = 12, follow: float = 0.85) -> DataFrame:
    """(host, trust, distrust): the chances that walks from the host end at an allowed or at a blocked one.

    ``seeds`` holds host, allowed and blocked (0 to 1): how likely a walk that
    comes by ends there, one way or the other.  Else it goes on with
    probability ``follow``, for at most so many rounds.
    """
    # Walks for trust go against the links, walks for distrust along them.
    ways = edges.select(F.explode(F.array(F.struct(F.lit(True).alias("trusts"), F.col("target").alias("host"), F.col("source").alias("next"), "weight"),
                                          F.struct(F.lit(False).alias("trusts"), F.col("source").alias("host"), F.col("target").alias("next"), "weight"))).alias("e")).select("e.*")
    total = ways.groupBy("trusts", "host").agg(F.sum("weight").alias("total"))
    ways = store(ways.join(total, ["trusts", "host"]).select("trusts", "host", "next", (F.col("weight") / F.col("total")).alias("share")), "host-links")
    hosts = seeds.select("host").union(ways.select("next")).distinct()
    seeded = hosts.join(seeds, "host", "left").select("host", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("allowed", "blocked")))
    start = store(seeded.select(F.explode(F.array(F.lit(True), F.lit(False))).alias("trusts"), "*")
                  .select("trusts", "host", F.when(F.col("trusts"), F.col("allowed")).otherwise(F.col("blocked")).alias("ends"),
                          (follow * (1 - F.col("allowed") - F.col("blocked"))).alias("goes_on")), "host-seeds")
    reached = start.select("trusts", "host", F.col("ends").alias("chance"))
    for done in range(1, rounds + 1):
        moved = ways.join(reached.withColumnRenamed("host", "next"), ["trusts", "next"]).select(
            "trusts", "host", F.lit(0.0).alias("ends"), F.lit(0.0).alias("goes_on"), (F.col("share") * F.col("chance")).alias("later"))
        reached = (moved.unionByName(start.withColumn("later", F.lit(0.0))).groupBy("trusts", "host")
                   .agg((F.sum("ends") + F.sum("goes_on") * F.sum("later")).alias("chance")))
        if done % 3 == 0:
            reached = store(reached, "host-walks")
    return reached.groupBy("host").agg(F.max(F.when(F.col("trusts"), F.col("chance"))).alias("trust"), F.max(F.when(~F.col("trusts"), F.col("chance"))).alias("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule], threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) of every page.

    Where no rule fits, a host is blocked if its distrust exceeds its trust by
    more than ``threshold``, else allowed; so are urls without a host and hosts
    that nothing links to a seed.
    """
    split = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.select("page_id", "host", "path", matching_rule(rules, F.col("path")).alias("match"))
    edges = store(link_edges(split), "host-edges")
    # Hosts that are only linked to have no page; for them, as for pages under no rule of their own, the rules for whole hosts count.
    linked = edges.select(F.explode(F.array("source", "target")).alias("host")).distinct().join(ruled.select("host").distinct(), "host", "left_anti")
    known = ruled.where("host <> ''").select("host", "match.verdict").unionByName(linked.withColumn("verdict", F.lit(None).cast("string")))
    known = known.groupBy("host", "verdict").count().withColumn("verdict", F.coalesce("verdict", matching_rule(rules, F.lit("/"))["verdict"]))
    of = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("count")).otherwise(0)) / F.sum("count")
    seeds = known.groupBy("host").agg(of("allow").alias("allowed"), of("block").alias("blocked"))
    hosts = spread(edges, seeds)
    spreads = F.coalesce(F.col("distrust") - F.col("trust"), F.lit(0.0)) > threshold
    return (ruled.join(hosts, "host", "left")
            .select("page_id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", F.when(spreads, "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))
