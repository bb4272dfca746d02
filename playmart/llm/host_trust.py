"""URL filtering by rules, and by the company a host keeps where no rule fits.

Rules allow or block parts of the web.  Hosts they say nothing about are judged by links:
trust flows from allowed hosts to those they link to, distrust flows back from blocked
hosts to those that link to them.  Both are personalised PageRanks over host-to-host
links; a host is blocked if distrust makes up more than a given part of the two.
Everything here is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.workspace import ensure_checkpoint_dir

ROUNDS, DAMPING, THRESHOLD = 10, 0.85, 0.5
ROUNDS_PER_JOB = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; null without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null or a URL without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty for null or a URL without ``://``."""
    return F.coalesce(F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as (verdict, rule), or null; of equally long ones, a blocking one."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from the links in ``html`` of ``pages`` (url, html).

    A host is also linked both ways with its parent domain (blog.example.org and example.org), as
    one owner answers for both; bare top-level domains are left out.
    """
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.select(host_of(F.col("url")).alias("source"), target.alias("link"))
    links = links.select("source", host_of(F.regexp_replace("link", r"^//", "http://")).alias("target"))
    hosts = pages.select(host_of(F.col("url")).alias("host")).distinct()
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = hosts.select("host", parent.alias("parent"))
    links = links.union(owned).union(owned.select("parent", "host"))
    return links.where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def host_scores(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """(host, trust, distrust) spread from ``seeds`` (host, allowed, blocked page counts) over ``links``."""
    ensure_checkpoint_dir(links.sparkSession)
    flows = links.select(F.lit("trust").alias("kind"), F.col("source").alias("start"), F.col("target").alias("end"), "links")
    flows = flows.union(links.select(F.lit("distrust"), "target", "source", "links"))
    leaving = flows.groupBy("kind", "start").agg(F.sum("links").alias("leaving"))
    flows = flows.join(leaving, ["kind", "start"]).select("kind", "start", "end", (F.col("links") / F.col("leaving")).alias("share")).checkpoint()
    start = seeds.select(F.lit("trust").alias("kind"), "host", F.col("allowed").alias("weight")).union(seeds.select(F.lit("distrust"), "host", "blocked")).where("weight > 0")
    total = start.agg(F.sum("weight").alias("total"))  # of both kinds, so that an allowed page weighs as much as a blocked one
    start = start.join(F.broadcast(total)).select("kind", "host", (F.col("weight") / F.col("total")).alias("score")).checkpoint()
    back = start.select("kind", "host", F.col("score") * (1 - damping))
    scores = start
    for i in range(1, rounds + 1):
        moved = scores.withColumnRenamed("host", "start").join(flows, ["kind", "start"]).select("kind", F.col("end").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        scores = moved.union(back).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % ROUNDS_PER_JOB == 0:
            scores = scores.checkpoint()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], threshold: float = THRESHOLD) -> DataFrame:
    """Allow or block every page (page_id, url, html).

    Returns page_id, host, path, rule (the longest that fits, such as ``example.org/en/``, else
    null), verdict (the rule's, else the host's by its links), trust and distrust of the host.
    Hosts that neither trust nor distrust reaches are allowed.  A null or malformed URL has an
    empty host and path and is allowed.  Repeated rows are each judged; an empty table gives an
    empty result.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parsed.withColumn("found", fitting_rule(rules, F.col("host"), F.col("path")))
    count = lambda verdict: F.count_if(F.col("found.verdict") == verdict)
    seeds = judged.groupBy("host").agg(count("allow").alias("allowed"), count("block").alias("blocked"))
    scores = host_scores(seeds, host_links(pages))
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    linked = F.when(distrust > threshold * (trust + distrust), "block").otherwise("allow")
    return judged.join(scores, "host", "left").select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", linked).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"))
