"""Judge web pages by URL rules, and hosts without a rule by trust over the link graph.

Personalised PageRank spreads trust from hosts with allowed pages along links, and distrust
from hosts with blocked pages against them, until no verdict can change. A host is blocked where
distrust outweighs trust.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.work_tables import WorkTables

DAMPING = 0.85
# So many steps make up one written table. Less moving mass than this is left where it is; each kind
# has a mass of 1.
STEPS_PER_TABLE, TOLERANCE = 3, 1e-4
# A host is blocked when distrust makes up more than this share of its trust and distrust.
BLOCKED_SHARE = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def with_address(pages: DataFrame) -> DataFrame:
    """``page_id``, ``host`` and ``path`` of every URL; both empty for one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
    )


def with_rule(addresses: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the name and verdict of the longest rule that fits; both null where none does."""
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    nothing = F.lit(None).cast("string")

    def first_fit(field: str) -> Column:
        chosen = nothing
        for rule in reversed(ranked):
            chosen = F.when(rule.fits(), getattr(rule, field)).otherwise(chosen)
        return chosen

    return addresses.withColumns({"rule": first_fit("name"), "rule_verdict": first_fit("verdict")})


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` between different hosts.

    Links in the HTML count, and so does the tie between a host and the domain above it, which
    runs both ways. Links within a host carry no trust and are left out.
    """
    address = with_address(pages.select(F.lit(0).alias("page_id"), "url"))
    link = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/"'?#>\s]+)"""
    found = pages.where(F.col("html").rlike(link)).select(
        F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1).alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(link), F.lit(1))).alias("target"),
    )
    linked = found.select(
        *[F.translate(c, _UPPER, _LOWER).alias(c) for c in ("source", "target")]
    )
    above = (
        address.select(F.col("host").alias("source"))
        .distinct()
        .select("source", F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1).alias("target"))
    )
    below = above.select(F.col("target").alias("source"), F.col("source").alias("target"))
    links = linked.unionByName(above).unionByName(below)
    return links.where("source != '' and target != '' and source != target").distinct()


def _by_kind(column: str, name: str) -> list[Column]:
    """The sums of ``column`` for trust and distrust, as ``trust_name`` and ``distrust_name``."""
    return [
        F.sum(F.when(F.col("kind") == kind, F.col(column)).otherwise(0.0)).alias(f"{kind}{name}")
        for kind in ("trust", "distrust")
    ]


def _blocked(trust: Column, distrust: Column) -> Column:
    return distrust > BLOCKED_SHARE * (trust + distrust)


def propagate(links: DataFrame, seeds: DataFrame, judged: DataFrame) -> DataFrame:
    """``host, trust, distrust`` after personalised PageRank from ``seeds`` (``kind, host, score``).

    Kind ``trust`` follows the links and kind ``distrust`` runs against them. The seeds of a
    kind share a mass of 1. In each step a host keeps a part of the mass that arrived and sends the
    rest on; mass that reaches a host without further links ends there.

    It ends as soon as the mass still moving can't change whether a host of ``judged`` is blocked,
    or is below ``TOLERANCE``. Mass can only go where some has arrived before once a few steps have
    reached no new host.
    """
    tables = WorkTables(links.sparkSession, "trust")
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target")
    backward = links.select(
        F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target")
    )
    edges = forward.unionByName(backward)
    out = edges.groupBy("kind", "host").agg((DAMPING / F.count(F.lit(1))).alias("share"))
    edges = tables.write(edges.join(out, ["kind", "host"]), "edges")
    total = seeds.groupBy("kind").agg(F.sum("score").alias("total"))
    state = seeds.join(F.broadcast(total), "kind").select(
        "kind", "host", F.lit(0.0).alias("score"), (F.col("score") / F.col("total")).alias("moving")
    )
    state, reached, turn = tables.write(state, "state-0"), None, 0
    while True:
        for _ in range(STEPS_PER_TABLE):
            kept = state.select(
                "kind", "host", (F.col("score") + F.col("moving") * (1 - DAMPING)).alias("score"), F.lit(0.0).alias("moving")
            )
            sent = state.where("moving > 0").join(edges, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), F.lit(0.0).alias("score"), (F.col("moving") * F.col("share")).alias("moving")
            )
            state = kept.unionByName(sent).groupBy("kind", "host").agg(
                F.sum("score").alias("score"), F.sum("moving").alias("moving")
            )
        turn += 1
        state = tables.write(state, f"state-{turn}")
        tables.remove(f"state-{turn - 1}")
        now = state.agg(F.count(F.lit(1)).alias("reached"), *_by_kind("moving", "")).first()
        before, reached = reached, now["reached"]
        hosts = state.groupBy("host").agg(*_by_kind("score", ""), *[
            F.max(F.when(F.col("kind") == kind, now[kind])).alias(f"{kind}_left") for kind in ("trust", "distrust")
        ])
        if max(now["trust"] or 0.0, now["distrust"] or 0.0) < TOLERANCE:
            return hosts.select("host", "trust", "distrust")
        if reached == before:
            most_trust = F.col("trust") + F.coalesce("trust_left", F.lit(0.0))
            most_distrust = F.col("distrust") + F.coalesce("distrust_left", F.lit(0.0))
            open_hosts = hosts.where(_blocked(F.col("trust"), most_distrust) != _blocked(most_trust, F.col("distrust")))
            if open_hosts.join(judged, "host", "left_semi").isEmpty():
                return hosts.select("host", "trust", "distrust")


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust``.

    One row per page. A page with a rule gets its verdict, whatever its host's score. A host
    that neither trust nor distrust reaches, and a page without a host, is allowed.
    """
    judged = with_rule(with_address(pages), rules)
    seeds = (
        judged.where("rule is not null and host != ''")
        .groupBy(F.when(F.col("rule_verdict") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
        .agg(F.count(F.lit(1)).cast("double").alias("score"))
    )
    hosts = propagate(host_links(pages), seeds, judged.where("rule is null").select("host").distinct())
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", F.when(_blocked(trust, distrust), "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
