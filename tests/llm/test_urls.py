"""Test URL rules against hand-computed cases, and host reputation against the data-generating process.

All hosts are synthetic.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientela.llm.jobs import URL_RULES, page_verdicts
from clientela.llm.urls import (
    ReputationSettings,
    UrlRule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)

PAGE_SCHEMA = "url string, bad boolean"


def make_host_pages(host, bad=0, good=0, unlabelled=0):
    return [
        (f"https://{host}/", label)
        for label in [True] * bad + [False] * good + [None] * unlabelled
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    expected = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://example.com/de/#://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://Ünet/": ("Ünet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = frame(
        [(url, None, "x", "y") for url in expected] * 2,
        f"{PAGE_SCHEMA}, host string, site string",
    )
    classified = classify_urls(
        pages, compute_host_reputation(pages), URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == expected
    assert [row.site for row in classified] == ["y"] * 2 * len(expected)


def test_hosts_with_few_labels_shrink_toward_parent_domain(frame):
    rows = [
        page
        for n in range(8)
        for page in make_host_pages(f"s{n}.spam.test", bad=18 + n % 3, good=1)
    ]
    rows += [
        page
        for n in range(24)
        for page in make_host_pages(f"s{n}.fine{n % 8}.test", bad=n % 3, good=19)
    ]
    rows += make_host_pages("new.spam.test", unlabelled=1) + make_host_pages(
        "unlucky.fine0.test", bad=1
    )
    rows += make_host_pages("huge.test", bad=20_000) + make_host_pages(
        "unknown.test", unlabelled=1
    )
    pages = frame(rows, PAGE_SCHEMA)
    classified = classify_urls(
        pages.union(frame(make_host_pages("unseen.test", good=1), PAGE_SCHEMA)),
        compute_host_reputation(pages),
    )
    blocked_hosts = {
        row.host
        for row in classified.filter("verdict = 'block'")
        .select("host")
        .distinct()
        .collect()
    }
    assert blocked_hosts == {
        "huge.test",
        "new.spam.test",
        *(f"s{n}.spam.test" for n in range(8)),
    }


def test_shrinkage_recovers_prior_and_outperforms_raw_rates(frame):
    rng = np.random.default_rng(0)
    true_rates = {f"h{i}.one.test": rate for i, rate in enumerate(rng.beta(3, 7, 600))}
    rows = [
        (f"http://{host}", bool(rng.random() < rate))
        for host, rate in true_rates.items()
        for _ in range(10)
    ]
    reputation = compute_host_reputation(frame(rows, PAGE_SCHEMA)).collect()
    assert reputation[0].alpha + reputation[0].beta - reputation[
        0
    ].labelled == pytest.approx(10, rel=0.35)
    shrinkage_mse = np.mean(
        [(row.bad_share - true_rates[row.site]) ** 2 for row in reputation]
    )
    assert shrinkage_mse < 0.7 * np.mean(
        [(row.bad / row.labelled - true_rates[row.site]) ** 2 for row in reputation]
    )
    assert np.mean(
        [row.bad_share_bound <= true_rates[row.site] for row in reputation]
    ) == pytest.approx(0.95, abs=0.03)


def test_extracts_domain_and_public_suffix(frame):
    hosts = [
        "me@a.b.test.:80",
        "www.shop.co.zz",
        "blog.me.pages.test",
        "192.0.2.1",
        "localhost",
    ]
    pages = frame(
        [page for host in hosts for page in make_host_pages(host, good=1)], PAGE_SCHEMA
    )
    actual = compute_host_reputation(
        pages, ReputationSettings(suffixes=("pages.test",))
    ).select("site", "domain", "suffix")
    assert set(map(tuple, actual.collect())) == {
        ("a.b.test", "b.test", "test"),
        ("www.shop.co.zz", "shop.co.zz", "co.zz"),
        ("blog.me.pages.test", "me.pages.test", "pages.test"),
        ("192.0.2.1", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
    }


def test_beta_lower_bound_conservatively_approximates_true_quantile(frame):
    shapes = [
        (alpha, beta)
        for alpha in (0.01, 0.3, 2.0, 9.0, 500.0)
        for beta in (0.01, 0.3, 2.0, 9.0, 500.0)
    ]
    bounds = frame(shapes, "a double, b double").select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    for alpha, beta, bound in bounds.collect():
        true_quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05
        )
        assert 0 <= bound <= true_quantile + 0.01
        assert min(alpha, beta) < 1 or bound >= true_quantile - 0.01


def test_empty_input_and_page_verdicts_job(spark, frame, corpus_dir):
    assert (
        classify_urls(
            frame([], PAGE_SCHEMA), compute_host_reputation(frame([], PAGE_SCHEMA))
        ).count()
        == 0
    )
    classified = page_verdicts(spark, corpus_dir).collect()
    assert len(classified) == spark.read.parquet(f"{corpus_dir}/pages.parquet").count()
    assert {row.verdict for row in classified} == {"allow", "block"}


def test_block_takes_precedence_among_equal_length_rules(frame):
    pages = frame([("http://a.test/ab", None)], PAGE_SCHEMA)
    rules = [
        UrlRule("allow", "a.test", "/"),
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "test", "/ab"),
    ]
    assert (
        classify_urls(pages, compute_host_reputation(pages), rules).first().verdict
        == "block"
    )


def test_unseen_host_inherits_parent_prior_from_stored_reputation(frame):
    host_counts = {
        "a.spam.test": (300, 300),
        "b.spam.test": (300, 300),
        "c.spam.test": (9, 9),
        "a.fine.test": (5, 200),
    }
    host_counts |= {"b.fine.test": (0, 3), "a.good.example": (1, 90)}
    pages = [
        page
        for host, (bad, total) in host_counts.items()
        for page in make_host_pages(host, bad, total - bad)
    ]
    fixed_prior = ReputationSettings(
        weakest_prior=10, default_prior=10, strongest_prior=10
    )

    def compute_effective_counts(domain):
        depth = domain.count(".") + 2 if domain else 1
        children = {
            ".".join(host.split(".")[-depth:])
            for host in host_counts
            if not domain or host.endswith(f".{domain}")
        }
        counts = sum(
            (
                child * 11 / (10 + child[1])
                for child in map(compute_effective_counts, children)
            ),
            np.zeros(2),
        )
        return counts + host_counts.get(domain, 0)

    def compute_bad_share(domain):
        bad, labelled = compute_effective_counts(domain)
        return (
            (10 * compute_bad_share(domain.partition(".")[2]) + bad) / (10 + labelled)
            if domain
            else (bad + 0.5) / (labelled + 1)
        )

    hosts = [
        *host_counts,
        "new.spam.test",
        "new.fine.test",
        "a.new.test",
        "a.new.invalid",
    ]
    new_pages = frame(
        [page for host in hosts for page in make_host_pages(host, unlabelled=1)],
        PAGE_SCHEMA,
    )
    classified = classify_urls(
        new_pages,
        compute_host_reputation(frame(pages, PAGE_SCHEMA), fixed_prior),
        settings=fixed_prior,
    ).collect()
    assert {row.host: row.bad_share for row in classified} == pytest.approx(
        {host: compute_bad_share(host) for host in hosts}
    )
    assert {row.host for row in classified if row.verdict == "block"} == {
        host for host in hosts if "spam" in host
    }
