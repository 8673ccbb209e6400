"""Tests for URL rules and trust propagation over the link graph. Hosts and pages are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from burbuja.llm.documents import create_local_dataframe
from burbuja.llm.queries import URL_RULES, url_verdicts
from burbuja.llm.url_filter import BLOCKED_WORDS, filter_pages, rank_hosts
from tests.comparing import assert_same_rows
from tests.llm.brute_force import page_ranks, match_url_rule


def run_url_filter(spark, pages, **options):
    rules = [*URL_RULES, (None, "/", "block")]
    rules_df = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    pages_df = create_local_dataframe(spark, pages, "url string, html string")
    name_collision_df = pages_df.withColumns(
        dict.fromkeys(["host", "rules", "_standing"], F.lit("own"))
    )
    return filter_pages(name_collision_df, rules_df, **options)


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org/",
        "http://x.org",
        "http://x.org?a=/b",
        "HTTP://A.Example.ORG/es/1#top",
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://badexample.org/es/",
        "http://x.com/FR/",
        "http://x.com/de/?u=http://y.org/",
        "http://x.org:80/",
        "http://É.com/fr/\n",
        "http://x.com/de/",
        "http://x.com/de/",
        "http://" + "a." * 20_000 + "org/",
    ]
    expected = [match_url_rule(url, URL_RULES) for url in urls]
    result_df = run_url_filter(spark, [(url, None) for url in urls]).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(result_df, [(*row[:3], row[3] or "allow") for row in expected])


def test_host_linking_to_blocked_host_is_blocked_unless_trust_outweighs_distrust(spark):
    def make_page(host, *targets):
        links = "".join(f"<A class=x HREF='//{target}/a'>x</a>" for target in targets)
        return f"http://{host}/", "<p>filler</p>" * 20_000 + links + '<a href="/local">'

    trusted_pages = [make_page(f"friend{i}.org", "news.net") for i in range(3)]
    pages = [
        make_page("casino.net"),
        make_page("farm.net", "Casino.net"),
        make_page("news.net", "casino.net"),
    ]
    result_df = run_url_filter(
        spark,
        [
            *trusted_pages,
            *pages,
            make_page("feeder.net", "farm.net"),
            make_page("quiet.net"),
        ],
    )
    blocked_hosts = {row.host for row in result_df.collect() if row.verdict == "block"}
    assert blocked_hosts == {"casino.net", "farm.net", "feeder.net"}


def test_known_links_are_merged_with_extracted_links(spark):
    pages = [
        ("http://feeder.net/", '<a href="//farm.net">'),
        ("http://quiet.net/", None),
    ]
    links = [("Farm.net", "casino.net"), ("farm.net", "CASINO.net")]
    links += [(None, "casino.net"), ("", "casino.net"), ("quiet.net", None)]
    known_links_df = create_local_dataframe(
        spark, links, "source string, target string"
    )
    result_df = run_url_filter(
        spark, [*pages, (None, None)], known_links=known_links_df
    )
    expected = [("feeder.net", "block", 0.15 * 0.85**2), ("quiet.net", "allow", 0.0)]
    assert_same_rows(
        result_df.select("host", "verdict", "distrust"), [*expected, ("", "allow", 0.0)]
    )


def test_ranks_match_power_iteration_on_skewed_graph(spark, no_broadcast):
    rng = random.Random(3)
    hosts = [f"h{i}" for i in range(40)]
    links = [
        (rng.choice(hosts), rng.choice([hosts[0], *rng.sample(hosts, 2)]))
        for _ in range(120)
    ]
    edges = {(a, b) for a, b in links if a != b}
    trust = page_ranks(edges, {"h1", "h2"}, 0.4)
    distrust = page_ranks({(b, a) for a, b in edges}, {"h0"}, 0.4)
    seed_dfs = [
        create_local_dataframe(spark, zip(names), "host string")
        for names in (["h1", "h2"], ["h0"])
    ]
    links_df = create_local_dataframe(
        spark, [*links, (None, "h1")], "source string, target string"
    )
    actual = rank_hosts(links_df, *seed_dfs, damping=0.4).collect()
    assert {row.host for row in actual} == set(+trust + distrust)
    for host, *ranks in actual:
        assert ranks == pytest.approx([trust[host], distrust[host]], abs=3e-4)


def test_url_verdicts_blocks_unlinked_hosts_only_by_rule_or_keyword(spark, small):
    expected = []
    for page_id, url in spark.read.parquet(f"{small}/pages.parquet")[
        "page_id", "url"
    ].collect():
        host, path, rule, verdict = match_url_rule(url, URL_RULES)
        keyword_verdict = (
            "block" if set(re.findall("[a-z]+", host)) & set(BLOCKED_WORDS) else "allow"
        )
        expected.append((page_id, host, path, rule, verdict or keyword_verdict))
    assert_same_rows(url_verdicts(spark, small).drop("trust", "distrust"), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []
