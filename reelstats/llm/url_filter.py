"""URL filtering by rules and, where no rule fits, by trust spread over links between hosts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Links to a host by name; links without one stay on their own host.
LINKED_HOST = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
DAMPING = 0.85
SETTLED = 1e-6  # rounds end once all scores together change by less


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, lower-cased."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(
        F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit("")
    )


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (host == rule.host) | host.endswith(f".{rule.host}")
        answer = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits & path.startswith(rule.path), answer).otherwise(found)
    return found


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Personalised PageRank of each ``kind`` of seed along the links of that kind.

    ``seeds`` are (kind, host, score) with scores that sum to 1 for each kind; ``links``
    are (kind, host, target, share), where the shares of a host's links sum to 1.
    """
    scores = seeds
    while True:  # each round changes the scores by at most DAMPING times the change before
        moved = scores.join(links, ["kind", "host"]).select(
            "kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")
        )
        kept = seeds.withColumn("score", (1 - DAMPING) * F.col("score"))
        following = (
            moved.unionByName(kept).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        ).checkpoint()
        change = (
            following.unionByName(scores.withColumn("score", -F.col("score")))
            .groupBy("kind", "host")
            .agg(F.abs(F.sum("score")).alias("change"))
            .agg(F.sum("change"))
            .first()[0]
        )
        scores = following
        if (change or 0) < SETTLED:
            return scores


def judge(
    pages: DataFrame,
    rules: list[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``id_col``, ``host``, ``path``, the ``rule`` that fits and a ``verdict`` for each page.

    The longest fitting rule decides.  Elsewhere hosts are judged: trust spreads from hosts
    most of whose pages are allowed to the hosts they link to, distrust from hosts most of
    whose pages are blocked to the hosts that link to them, and a host with more distrust
    than trust is blocked.  A host that neither reaches is allowed.  A null URL, or one
    without ``://``, has an empty host and path.
    """
    placed = pages.select(
        F.col(id_col).alias("id"),
        host_of(F.col(url_col)).alias("host"),
        path_of(F.col(url_col)).alias("path"),
        F.regexp_extract_all(html_col, F.lit(LINKED_HOST), 1).alias("links"),
    ).withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    placed = placed.checkpoint()  # much smaller than the pages, and read three times

    hosts = placed.where("host <> ''").groupBy("host").agg(
        F.expr("avg(if(found.verdict = 'allow', 1, 0))").alias("allow"),
        F.expr("avg(if(found.verdict = 'block', 1, 0))").alias("block"),
        F.count("*").alias("pages"),
    )
    sided = hosts.select("host", "pages", F.expr("if(allow > 0.5, 'trust', if(block > 0.5, 'distrust', null))").alias("kind"))
    seeds = sided.where("kind is not null").checkpoint()
    totals = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = seeds.join(F.broadcast(totals), "kind").select(
        "kind", "host", (F.col("pages") / F.col("total")).alias("score")
    )

    forward = (
        placed.select("host", F.explode("links").alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .where("host <> '' and host <> target")
        .groupBy("host", "target")
        .count()
    )
    both = forward.withColumn("kind", F.lit("trust")).unionByName(
        forward.select(
            F.col("target").alias("host"),
            F.col("host").alias("target"),
            "count",
            F.lit("distrust").alias("kind"),
        )
    ).checkpoint()
    out = both.groupBy("kind", "host").agg(F.sum("count").alias("all"))
    links = both.join(out, ["kind", "host"]).select(
        "kind", "host", "target", (F.col("count") / F.col("all")).alias("share")
    ).checkpoint()

    scores = spread(seeds, links)
    blocked = (
        scores.groupBy("host")
        .agg(F.sum(F.expr("if(kind = 'trust', score, -score)")).alias("balance"))
        .where("balance < 0")
        .select("host", F.lit("block").alias("by_links"))
    )
    return placed.join(blocked, "host", "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )
