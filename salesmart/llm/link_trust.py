"""URL filters: rules first, then trust and distrust spread over host links.

A rule names a host and a path and holds for the host's subdomains too; the
longest rule that fits a URL decides.  Hosts without a rule are judged by
their neighbours.  Trust starts at hosts with allowed pages and follows links
(personalised PageRank).  Distrust starts at hosts with blocked pages and
follows links backwards, since a site that links to a blocked one is suspect.

Besides hyperlinks between hosts, a host is linked with the nearest domain
above it that is itself a known host, as such sites are run by the same people.
A shared suffix such as ``co.uk`` is no host, so it links nobody.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.line_dedup import LOWER, UPPER
from salesmart.llm.tables import join_statistics, stored

LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'>\s]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, F.lit("://")) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (host, then path from the first slash) that fits, or null."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        result = F.when(fits, F.lit(rule)).otherwise(result)
    return result


def _edges(pages: DataFrame) -> DataFrame:
    """``a``, ``b`` and number of links between different hosts, known domains above them included."""
    links = pages.select(F.col("_host").alias("a"), F.explode(F.regexp_extract_all("_html", F.lit(LINK), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", UPPER, LOWER).alias("b")).filter("a <> '' and a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    hosts = pages.select("_host").union(links.select("b")).distinct()
    labels = F.split("_host", r"\.")
    level = F.explode(F.sequence(F.lit(2), F.size(labels) - 1)).alias("level")
    above = hosts.filter(F.size(labels) > 2).select(F.col("_host").alias("a"), level, labels.alias("labels"))
    above = above.select("a", "level", F.array_join(F.slice("labels", F.col("level"), F.size("labels")), ".").alias("_host"))
    nearest = join_statistics(above, hosts, ["_host"], "inner").groupBy("a").agg(F.min_by("_host", "level").alias("b"))
    site = nearest.select("a", "b")
    both = site.union(site.select("b", "a")).withColumn("n", F.lit(1).cast("long"))
    return links.union(both).groupBy("a", "b").agg(F.sum("n").alias("n"))


def spread_trust(edges: DataFrame, seeds: DataFrame, steps: int = 60, follow: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` once they have settled.

    Follows the links until a step moves less than ``tolerance`` of the weight
    that the seeds start with; every fourth step is measured.  At most
    ``steps`` are taken, after which less than a thousandth can still move.

    ``edges`` has ``a``, ``b`` and ``n``; ``seeds`` has ``host`` and the shares
    ``trust`` and ``distrust`` it starts with.  Hosts that nothing reaches are
    missing.
    """
    out = edges.groupBy("a").agg(F.sum("n").alias("all")).withColumnRenamed("a", "host")
    into = edges.groupBy("b").agg(F.sum("n").alias("all")).withColumnRenamed("b", "host")
    none = F.lit(0.0)
    ahead = join_statistics(edges.select(F.col("a").alias("host"), F.col("b").alias("to"), "n"), out, ["host"], "inner")
    back = join_statistics(edges.select(F.col("b").alias("host"), F.col("a").alias("to"), "n"), into, ["host"], "inner")
    ways = ahead.select("host", "to", (F.col("n") / F.col("all")).alias("t"), none.alias("d"))
    ways = stored(ways.union(back.select("host", "to", none, F.col("n") / F.col("all"))), "host-links")
    weight = seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 0.0
    ranks = seeds
    for step in range(steps):
        before = ranks
        moved = join_statistics(ways, ranks, ["host"], "inner").select(
            F.col("to").alias("host"), (F.col("t") * F.col("trust") * follow).alias("trust"), (F.col("d") * F.col("distrust") * follow).alias("distrust")
        )
        start = seeds.select("host", F.col("trust") * (1 - follow), F.col("distrust") * (1 - follow))
        ranks = moved.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % 4 == 3:  # cut the lineage, so a lost executor does not repeat all steps
            ranks = stored(ranks, "host-trust")
            old = before.select("host", F.col("trust").alias("old_trust"), F.col("distrust").alias("old_distrust"))
            change = [F.abs(F.coalesce(n, F.lit(0.0)) - F.coalesce(f"old_{n}", F.lit(0.0))) for n in ("trust", "distrust")]
            if (ranks.join(old, "host", "full").agg(F.sum(change[0] + change[1])).first()[0] or 0.0) <= tolerance * weight:
                break
    return ranks


def judge_urls(pages: DataFrame, allow: Iterable[str], block: Iterable[str], least_share: float = 0.5, least_distrust: float = 0.05) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each page.

    Without a fitting rule, a page is allowed when trust makes up at least
    ``least_share`` of what has reached its host, or when less distrust than
    ``least_distrust`` has; a host whose pages are all blocked starts with 1.  A URL
    that is null or has no ``://`` has no host and is allowed for want of
    evidence.  Repeated pages are judged alike.
    """
    allow, block = list(allow), list(block)
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("_host"), path.alias("_path"), F.coalesce("html", F.lit("")).alias("_html"))
    judged = rows.select("page_id", "_host", "_path", fitting_rule(F.col("_host"), F.col("_path"), [*allow, *block]).alias("rule"))
    allowed, blocked = F.col("rule").isin(allow), F.col("rule").isin(block)
    shares = [F.avg(F.coalesce(c, F.lit(False)).cast("double")).alias(n) for c, n in ((allowed, "trust"), (blocked, "distrust"))]
    seeds = judged.filter("_host <> ''").groupBy(F.col("_host").alias("host")).agg(*shares).filter("trust > 0 or distrust > 0")
    ranks = spread_trust(stored(_edges(rows), "host-edges"), stored(seeds, "host-seeds"))
    known = join_statistics(judged.withColumnRenamed("_host", "host"), ranks, ["host"])
    enough = F.col("trust") >= least_share * (F.col("trust") + F.col("distrust"))
    trusted = F.coalesce(enough | (F.col("distrust") < least_distrust), F.lit(True))
    verdict = F.when(blocked, "block").when(allowed | trusted, "allow").otherwise("block")
    return known.select("page_id", "host", F.col("_path").alias("path"), "rule", verdict.alias("verdict"), "trust", "distrust")
