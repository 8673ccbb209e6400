"""Filter web pages using URL rules and link-based host reputation.

Trust propagates along links as in Gyongyi et al., "Combating Web Spam with TrustRank" (2004), and
distrust in reverse as in Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank" (2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burbuja.llm.expressions import lower_ascii
from burbuja.operators.joins import lookup_join, unique_column_name
from burbuja.sources.scratch import materialize, replace_materialized

# Hostname keywords that indicate gambling, pills, pornography, advertising or spam.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_CHECKPOINT = 6


def filter_pages(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = 0.02,
    known_links: DataFrame | None = None,
) -> DataFrame:
    """Add a ``verdict`` of allow or block to each page, given its ``url`` and ``html``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches pages on its host or
    any subdomain whose path starts with the rule's path. The longest match wins, and block rules
    win ties. Rules containing a null are ignored.

    Unmatched pages inherit their host's verdict. Hosts allowed by a host-wide rule are the trust
    seeds for `rank_hosts`. Hosts blocked by a host-wide rule, or whose name contains one of the
    ``blocked_words``, are distrust seeds instead. A host is blocked if it is a distrust seed, or if
    its distrust is at least ``min_distrust`` and exceeds its trust. Links are extracted from the
    HTML and combined with ``known_links``, an external host graph (e.g. from an earlier crawl) with
    ``source`` and ``target`` columns.

    Also adds ``host`` (ASCII-lowercased), ``path``, the winning ``rule`` or null, ``trust`` and
    ``distrust``. A null URL, or one without ``://``, has an empty host and path and is allowed.
    Null or empty HTML yields no links, and long HTML is not truncated. Links are deduplicated, and
    those with a null or empty host are dropped.
    """
    links = materialize(_build_host_graph(pages, known_links))
    hosts = links.select(
        F.explode(F.array("source", "target")).alias("host")
    ).distinct()
    seeded = materialize(_with_seeds(_with_rules(hosts, rules), blocked_words))
    ranks = rank_hosts(links, seeded.filter("trusted"), seeded.filter("blocked"))
    ranked = seeded.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"])
    is_suspect = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )

    temp_col = unique_column_name("_standing", pages)
    host_info = F.struct(
        "rules", "trust", "distrust", (F.col("blocked") | is_suspect).alias("blocked")
    )
    reputations = materialize(ranked.select("host", host_info.alias(temp_col)))
    parsed_pages = pages.withColumns({"host": url_host(), "path": _url_part(2)})
    reputation = F.col(temp_col)
    rule = _first_matching_rule(reputation["rules"], F.col("path"))
    host_verdict = F.when(reputation["blocked"], "block").otherwise("allow")
    output_cols = {
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], host_verdict),
        "trust": F.coalesce(reputation["trust"], F.lit(0.0)),
        "distrust": F.coalesce(reputation["distrust"], F.lit(0.0)),
    }
    return (
        lookup_join(parsed_pages, reputations, "host", "left")
        .withColumns(output_cols)
        .drop(temp_col)
    )


def rank_hosts(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed.

    ``links`` holds edges from a ``source`` host to a ``target``; duplicates, nulls and self-loops
    are ignored. Trust is personalized PageRank seeded with the ``trusted`` hosts. Distrust is the
    same on the reversed graph, seeded with the ``blocked`` hosts. Random walks terminate at
    dangling nodes. Each seed starts with one unit of mass, so ranks do not shrink as the graph
    grows.

    Power iteration stops once a step adds no more than ``tolerance`` to any rank. Steps run in
    batches that share one shuffle of the links. Each batch is checkpointed, which limits
    recomputation after an executor failure.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    edges = links.filter("source != target").select("source", "target").distinct()
    walk_edges = edges.selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (walk, host, next)"
    )
    edge_weights = walk_edges.groupBy("walk", "host").agg(
        (damping / F.count("*")).alias("share")
    )
    transitions = materialize(lookup_join(walk_edges, edge_weights, ["walk", "host"]))

    seeds = trusted.selectExpr("'trust' AS walk", "host").union(
        blocked.selectExpr("'distrust'", "host")
    )
    restarts = materialize(
        seeds.distinct().withColumns({"rank": F.lit(1 - damping), "added": F.lit(0.0)})
    )
    state = restarts.withColumn("added", F.col("rank"))
    has_links = not transitions.isEmpty()
    while has_links and not state.filter(F.col("added") > tolerance).isEmpty():
        next_state = state
        for _ in range(_STEPS_PER_CHECKPOINT):
            next_state = _pagerank_step(next_state, transitions, restarts)
        state = replace_materialized(state, next_state)
    ranks = state.groupBy("host").pivot("walk", ["trust", "distrust"]).sum("rank")
    return ranks.fillna(0.0, ["trust", "distrust"])


def url_host() -> Column:
    """Return the ASCII-lowercased host of the ``url`` column, or an empty string if it has none."""
    return lower_ascii(_url_part(1))


def _pagerank_step(
    state: DataFrame, transitions: DataFrame, restarts: DataFrame
) -> DataFrame:
    """Run one iteration. ``state`` is referenced once, so the plan grows by one join per step."""
    contributions = lookup_join(transitions, state, ["walk", "host"]).selectExpr(
        "walk", "next AS host", "rank * share AS rank", "added * share AS added"
    )
    sums = (F.sum(name).alias(name) for name in ("rank", "added"))
    return contributions.unionByName(restarts).groupBy("walk", "host").agg(*sums)


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _build_host_graph(pages: DataFrame, known_links: DataFrame | None) -> DataFrame:
    """Return distinct host-to-host edges, with a self-loop per page host to keep isolated hosts."""
    linked_hosts = F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(_LINK_HOST_PATTERN), 1
    )
    outlinks = pages.select(url_host().alias("source"), linked_hosts.alias("linked"))
    links = outlinks.selectExpr(
        "source", "explode(array_append(linked, source)) AS target"
    )
    if known_links is not None:
        links = links.union(known_links.select("source", "target"))
    normalized = links.select(
        *(lower_ascii(F.col(name)).alias(name) for name in links.columns)
    )
    return normalized.filter("source != '' AND target != ''").distinct()


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` for each host and its parent domains, highest precedence first."""
    domain = lower_ascii(F.col("host"))
    name = F.concat(domain, "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("name"), "path"
    )
    valid_rules = rules.dropna(subset=["host", "path", "verdict"])
    domain_rules = valid_rules.select(
        domain.alias("domain"), rule.alias("rule")
    ).distinct()
    max_depth = domain_rules.agg(F.max(_n_labels("domain"))).first()[0] or 1

    levels = F.explode(
        F.sequence(F.lit(1), F.least(_n_labels("host"), F.lit(max_depth)))
    )
    domains = hosts.select("host", levels.alias("level")).selectExpr(
        "host", "substring_index(host, '.', -level) AS domain"
    )
    rules_by_host = lookup_join(domains, domain_rules, "domain", "left").groupBy("host")
    return rules_by_host.agg(
        F.sort_array(F.collect_list("rule"), asc=False).alias("rules")
    )


def _with_seeds(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    host_verdict = _first_matching_rule(F.col("rules"), F.lit("/"))["verdict"]
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    blocked = host_verdict.eqNullSafe("block") | F.arrays_overlap(
        F.split("host", "[^a-z]+"), blocklist
    )
    trusted = host_verdict.eqNullSafe("allow") & ~blocked
    return hosts.withColumns({"trusted": trusted, "blocked": blocked})


def _first_matching_rule(rules: Column, path: Column) -> Column:
    return F.get(F.filter(rules, lambda rule: path.startswith(rule["path"])), 0)


def _n_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
