"""Test URL rules on hand-written cases and trust/distrust propagation against dense matrices."""

import numpy as np
import pytest

from deskgauge.llm import queries, url_filter
from tests.llm.corpus import table
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_SCHEMA = "source string, target string, weight long"
SEED_SCHEMA = "host string, seed string"

# URL -> expected (host, path, rule, verdict). All sites are made up for the test.
URL_RULE_CASES = {
    "HTTP://WWW.Example.ORG/es/1?x=/en/": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "x://É.com/de/\nhttp://b.org/": (
        "É.com",
        "/de/\nhttp://b.org/",
        "com/de/",
        "block",
    ),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "http://casino.com/en/": ("casino.com", "/en/", None, "block"),
    "example.org/es/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
# Host -> (outbound link targets, expected verdict).
LINK_GRAPH_CASES = {
    "shill.net": (["CASINO.com"], "block"),
    "www.shill.net": ([], "block"),
    "victim.net": ([], "allow"),
    "poker.net": (["victim.net"], "block"),
    "library.org": (["reporter.net"], "allow"),
    "reporter.net": (["casino.com"], "allow"),
}


def test_url_rules_take_precedence_over_link_scores(spark):
    cases = [(url, None, *expected) for url, expected in URL_RULE_CASES.items()]
    for host, (targets, verdict) in LINK_GRAPH_CASES.items():
        anchors = "".join(f"<A class=x\nHREF='//{target}/a'>" for target in targets)
        rule = "org/" if host.endswith("org") else None
        html = '<a href="/own">' + "text " * 50_000 + anchors
        cases.append((f"https://{host}/", html, host, "/", rule, verdict))
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages_df = table(
        spark, [(page_id, *case[:2]) for page_id, case in cases_with_ids], PAGE_SCHEMA
    )
    assert_same_rows(
        url_filter.classify_urls(pages_df, queries.URL_RULES).drop("trust", "distrust"),
        [(page_id, *case[2:]) for page_id, case in cases_with_ids],
    )


def test_scores_match_forward_and_reverse_personalized_pagerank(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (30, 30)) * (rng.random((30, 30)) < 0.06)
    weights[1::3, 0] = 1
    edges = [
        (str(src), str(dst), int(weights[src, dst]))
        for src, dst in zip(*np.nonzero(weights))
    ]
    seeds = [
        ("1", "allow"),
        ("2", "allow"),
        ("0", "allow"),
        ("0", "block"),
        ("9", "block"),
    ]

    def compute_pagerank(adjacency, seed_hosts):
        seed_vector = np.isin(np.arange(30), seed_hosts).astype(float)
        transition = 0.3 * (adjacency / adjacency.sum(axis=1, keepdims=True).clip(1)).T
        return np.linalg.solve(np.eye(30) - transition, seed_vector).round(13).tolist()

    scores_df = url_filter.propagate_trust(
        table(spark, edges, EDGE_SCHEMA).select("source", "target", "weight"),
        table(spark, seeds, SEED_SCHEMA),
        damping=0.3,
        tolerance=1e-8,
    )
    expected = zip(
        map(str, range(30)),
        compute_pagerank(weights, [1, 2]),
        compute_pagerank(weights.T, [0, 9]),
    )
    assert_same_rows(
        scores_df.filter("trust + distrust > 0").drop("seed"),
        [row for row in expected if any(row[1:])],
    )


def test_strong_distrust_propagates_to_end_of_long_chain(spark):
    seeds = [(f"seed{i}", "block") for i in range(10)]
    edges = [
        *(("0", host, 1) for host, _ in seeds),
        *((str(n + 1), str(n), 1) for n in range(15)),
    ]
    scores_df = url_filter.propagate_trust(
        table(spark, edges, EDGE_SCHEMA).select("source", "target", "weight"),
        table(spark, seeds, SEED_SCHEMA),
    )
    assert scores_df.filter("host = '15'").first().distrust == pytest.approx(
        10 * 0.85**16
    )


def test_rejects_non_convergent_settings(spark):
    with pytest.raises(ValueError, match="settle"):
        url_filter.propagate_trust(
            table(spark, [], EDGE_SCHEMA), table(spark, [], SEED_SCHEMA), damping=1
        )


def test_empty_input_returns_no_rows(spark):
    assert url_filter.classify_urls(table(spark, [], PAGE_SCHEMA)).count() == 0
