"""URL filtering by rules, and by trust that spreads over links where no rule fits.

Hosts are the nodes of a graph whose edges are the links between their pages.
Trust spreads from the hosts of allowed pages along the links (whom a trusted
host links to is likely fine), distrust from the hosts of blocked pages against
them (who links to a bad host is likely bad). Both are personalised PageRank. A
host is blocked where its distrust outweighs its trust by ``MARGIN``; a host
that neither reaches is allowed.

Defined results: a url that is null or has no ``://`` has an empty host and path
and fits no rule; repeated pages are judged one by one; a null page text has no
links. Input columns named like an added column are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesight.session import cut_lineage

MARGIN = 2.0
DAMPING = 0.85
#: The largest part of any host's score that the last round may add.
TOLERANCE = 1e-4
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Quoted or bare link targets that name a host.
LINKS = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""

Rule = tuple[str, str, str]


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), CAPITALS, SMALL)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest of the rules (host, path, verdict) that fits ``host`` and ``path``, as a struct, or null."""
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = (F.concat(F.lit("."), "host").endswith("." + name)) & F.col("path").startswith(prefix)
        choice = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def link_edges(pages: DataFrame, html_col: str) -> DataFrame:
    """``source, target, share``: the part of a host's outgoing links that leads to another host."""
    links = pages.select("host", F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINKS), F.lit(1))).alias("target"))
    links = links.select(F.col("host").alias("source"), F.translate("target", CAPITALS, SMALL).alias("target"))
    return links.filter("source <> target and source <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def _shares(links: DataFrame, kind: str, start: str, end: str) -> DataFrame:
    out = links.groupBy(start).agg(F.sum("links").alias("all_links"))
    return links.join(out, start).select(F.lit(kind).alias("kind"), F.col(start).alias("host"), F.col(end).alias("next"),
                                         (F.col("links") / F.col("all_links")).alias("share"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` by personalised PageRank from ``seeds`` (``kind``, ``host``, ``seed``).

    A round adds what arrives over paths of one more link (``fresh``). The rounds end when
    that is a small part of every single host's score, so each host that links reach is
    scored, and no host's score depends on how many others there are."""
    edges = cut_lineage(_shares(links, "trust", "source", "target").unionByName(
        _shares(links, "distrust", "target", "source")))
    score = (1 - DAMPING) * F.col("seed")
    now = cut_lineage(seeds.select("kind", "host", score.alias("score"), score.alias("fresh")))
    change = 1.0
    while change > TOLERANCE:
        fresh = DAMPING * F.col("fresh") * F.col("share")
        moved = now.filter("fresh > 0").join(edges, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), fresh.alias("score"), fresh.alias("fresh"))
        now = cut_lineage(now.withColumn("fresh", F.lit(0.0)).unionByName(moved).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.sum("fresh").alias("fresh")))
        change = now.filter("fresh > 0").agg(F.max(F.col("fresh") / F.col("score"))).first()[0] or 0.0
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return now.groupBy("host").agg(score("trust"), score("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """``id_col, host, path, rule, verdict`` (allow or block), and the host's ``trust`` and ``distrust``."""
    pages = pages.select(id_col, url_col, html_col).withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    judged = cut_lineage(pages.select(id_col, "host", "path", longest_rule(rules).alias("own")))
    share = lambda verdict: F.count(F.when(F.col("own.verdict") == verdict, 1)) / F.count(F.lit(1))
    hosts = judged.filter("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust"))
    seeds = hosts.unpivot("host", ["trust", "distrust"], "kind", "seed").filter("seed > 0")
    total = seeds.groupBy("kind").agg(F.sum("seed").alias("total"))
    seeds = cut_lineage(seeds.join(F.broadcast(total), "kind").withColumn("seed", F.col("seed") / F.col("total")))
    spreading = spread(cut_lineage(link_edges(pages, html_col)), seeds)
    bad = F.coalesce(F.col("distrust") > MARGIN * F.col("trust"), F.lit(False))
    return judged.join(spreading, "host", "left").select(
        id_col, "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")
