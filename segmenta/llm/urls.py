"""URL filter: listed rules first, then trust and distrust spread over the graph of hosts.

Hosts with pages that a rule allows are trusted, hosts with pages that one blocks are
distrusted, each by the share of those pages. Trust runs along links, as personalised
PageRank: whom a trusted host links to earns some. Distrust runs against them: who links
to a distrusted host earns some. Every host also counts as linked with the host that it
is a subdomain of, if that has pages. Both are taken as shares of what the host would earn if all pages of
all hosts were listed, since hosts with many links earn more than others whatever they hold.
All steps are DataFrame operations; tables hold one row per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from segmenta.sources.tables import materialize

DAMPING = 0.85
ROUNDS = 10
LIMIT = 0.4  # net share of distrust; a host that only links to a blocked one has DAMPING / (1 + DAMPING) = 0.46
ABSOLUTE_LINK = r"""(?i)href\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowered; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, or null.

    Rules are pairs such as ``("block", "example.com/de/")``. One fits its host and all
    subdomains if the path starts with the rule's. Of equally long ones, the first counts.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(reversed(rules), key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``(host, score)``: seeds' weight carried along ``edges(a, b, share)``, damped at each step.

    A host's score is its part, from 0 to 1, of what it would have if every seed weighed 1.
    """
    seeds = seeds.withColumn("most", F.lit(1.0))
    scores = seeds
    for step in range(ROUNDS):
        moved = edges.join(scores, edges.a == scores.host).select(
            F.col("b").alias("host"), *[(F.col("share") * F.col(c) * DAMPING).alias(c) for c in ("score", "most")])
        own = seeds.select("host", *[(F.col(c) * (1 - DAMPING)).alias(c) for c in ("score", "most")])
        scores = moved.union(own).groupBy("host").agg(F.sum("score").alias("score"), F.sum("most").alias("most"))
        if step % 5 == 4:
            scores = materialize(scores)
    return scores.select("host", (F.col("score") / F.col("most")).alias("score"))


def _shares(edges: DataFrame) -> DataFrame:
    """Each edge's part of all that leave its host."""
    total = edges.groupBy("a").agg(F.sum("n").alias("total"))
    return materialize(edges.join(total, "a").select("a", "b", (F.col("n") / F.col("total")).alias("share")))


def judge(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page; ``rule`` is null where none fits.

    A page without a fitting rule is blocked if its host's distrust exceeds its trust by
    more than ``LIMIT``. A null url, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows stay. Other columns are not used.
    """
    rows = pages.select(pages[id_col].alias("page_id"), host_of(pages[url_col]).alias("host"),
                        path_of(pages[url_col]).alias("path"), pages[html_col].alias("html"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = materialize(rows.where("host != ''").groupBy("host").agg(
        F.avg(F.expr("if(found.verdict = 'allow', 1, 0)")).alias("trusted"),
        F.avg(F.expr("if(found.verdict = 'block', 1, 0)")).alias("blocked")))
    links = rows.select("host", F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1))).alias("url")).select(
        F.col("host").alias("a"), host_of(F.col("url")).alias("b"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    # Only with a parent that has pages itself: unrelated hosts share names like "co.uk" that belong to no one.
    family = (hosts.select(F.col("host").alias("a"), parent.alias("b"))
              .join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b"))
    edges = materialize(links.union(family).union(family.select("b", "a")).where("a != b and a != '' and b != ''")
                        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    trust = _spread(hosts.select("host", F.col("trusted").alias("score")), _shares(edges))
    against = edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")
    distrust = _spread(hosts.select("host", F.col("blocked").alias("score")), _shares(against))
    bad = (distrust.withColumnRenamed("score", "distrust").join(trust.withColumnRenamed("score", "trust"), "host", "left")
           .where(F.col("distrust") - F.coalesce("trust", F.lit(0.0)) > LIMIT)
           .select("host", F.lit(True).alias("bad")))
    return rows.drop("html").join(materialize(bad), "host", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", F.when(F.col("bad"), "block").otherwise("allow")).alias("verdict"))
