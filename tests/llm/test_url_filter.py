"""Tests for URL rules and host reputation. All URLs are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest

from shelfward.llm.beta import beta_quantile
from shelfward.llm.queries import URL_RULES
from shelfward.llm.url_filter import Rule, classify_urls
from tests.builders import values
from tests.llm.corpus import with_clashing_columns
from tests.plans import count_shuffles_with_column


def make_urls_df(spark, *urls):
    return with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )


def make_labelled_pages_df(spark, counts):
    """Build a DataFrame of labelled pages from per-host (bad, good) page counts."""
    rows = [
        (f"http://{host}/", is_bad)
        for host, (bad_count, good_count) in counts.items()
        for is_bad in [True] * bad_count + [False] * good_count + [None]
    ]
    return spark.createDataFrame([*rows, (None, True)], "url string, bad boolean")


def test_beta_quantiles_match_closed_forms_and_sampling():
    ones = np.ones(5)
    powers = np.array([1e-9, 0.3, 1, 40, 1e6])
    assert beta_quantile(powers, ones, 0.05) == pytest.approx(
        0.05 ** (1 / powers), abs=1e-8
    )
    assert beta_quantile(ones, powers, 0.05) == pytest.approx(
        1 - 0.95 ** (1 / powers), abs=1e-8
    )
    a, b = np.array(
        [(0.8, 0.004), (1.3, 0.6), (3, 50), (900, 40), (1e11, 3e11), (2, 1e12)]
    ).T
    sampled = np.quantile(
        np.random.default_rng(0).beta(a, b, (200_000, 6)), 0.05, axis=0
    )
    assert beta_quantile(a, b, 0.05) == pytest.approx(sampled, abs=0.003)


def test_beta_quantiles_are_continuous_at_expansion_threshold():
    a = np.array([1e5 - 1e-4, 1e5 + 1e-4, 1e9])
    b = np.array([3e5, 3e5, 3e9])
    below, above, far_above = beta_quantile(a, b, 0.05)
    assert above == pytest.approx(below, abs=1e-8)
    assert 0.25 - far_above == pytest.approx((0.25 - above) / 100, rel=0.01)


def reference_prior_strength(examples, depth):
    """Estimate prior strength at one hierarchy level by ANOVA of groups nested in their parents."""
    group_labels = defaultdict(list)
    parent_labels = defaultdict(list)
    for levels, is_bad in examples:
        group_labels[levels[: depth + 1]].append(is_bad)
        parent_labels[levels[:depth]].append(is_bad)
    ss_within = ss_between = effective_size = 0
    for key, labels in group_labels.items():
        ss_within += len(labels) * np.var(labels)
        ss_between += (
            len(labels) * (np.mean(labels) - np.mean(parent_labels[key[:-1]])) ** 2
        )
        effective_size += len(labels) - len(labels) ** 2 / len(parent_labels[key[:-1]])
    ms_within = ss_within / (len(examples) - len(group_labels))
    return (
        ms_within
        * effective_size
        / (ss_between - (len(group_labels) - len(parent_labels)) * ms_within)
    )


def reference_posterior(levels, examples, strengths):
    alpha = beta = 0.5
    for depth, strength in enumerate(strengths):
        sibling_labels = [
            is_bad for other, is_bad in examples if other[depth] != levels[depth]
        ]
        examples = [
            (other, is_bad)
            for other, is_bad in examples
            if other[depth] == levels[depth]
        ]
        alpha = alpha + sum(sibling_labels)
        beta = beta + len(sibling_labels) - sum(sibling_labels)
        shrinkage = strength / (strength + alpha + beta + 1)
        alpha, beta = alpha * shrinkage, beta * shrinkage
    host_labels = [is_bad for _, is_bad in examples]
    return alpha + sum(host_labels), beta + len(host_labels) - sum(host_labels)


def test_verdicts_and_posteriors_match_python_reference(spark):
    rng = random.Random(0)
    np_rng = np.random.default_rng(0)
    rate_offsets = dict(
        zip(
            ["org", "net", "co.uk", "a", "b", "ab", "x", "y", "z"], [-0.14, 0, 0.14] * 3
        )
    )
    sites = [
        (s, d, h)
        for s in ("org", "net", "co.uk")
        for d in ("a", "b", "ab")
        for h in "xyz"
    ]
    examples = [
        (site, rng.random() < 0.45 + sum(map(rate_offsets.get, site)))
        for site in rng.choices(sites[:-4], k=900)
    ]
    # The first two rules tie on length.
    rules = [Rule("block", "b.org", "/p"), Rule("allow", "org", "/p/q")]
    rules.append(Rule("allow", "x.b.org", "/p"))
    strengths = [reference_prior_strength(examples, depth) for depth in range(3)]
    expected = {}
    for site in sites:
        host, (alpha, beta) = ".".join(site[::-1]), reference_posterior(
            site, examples, strengths
        )
        lower_bound = np.quantile(np_rng.beta(alpha, beta, 100_000), 0.05)
        for path in ("", "/p", "/p/q"):
            host_rules = [
                rule for rule in rules if f".{host}".endswith(f".{rule.host}")
            ]
            matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
            rule = max(
                matching_rules,
                key=lambda rule: len(rule.host + rule.path),
                default=None,
            )
            expected[f"http://{host}{path}"] = rule, alpha / (alpha + beta), lower_bound

    rows = [(f"http://{'.'.join(site[::-1])}/", is_bad) for site, is_bad in examples]
    labels_df = spark.createDataFrame(rows, "url string, bad boolean")
    results = classify_urls(
        make_urls_df(spark, *expected), labels_df, rules, prior_pages=(1e-6, 1e12)
    ).collect()
    assert {row.verdict for row in results if not row.rule} == {"allow", "block"}
    for row in results:
        rule, mean, lower_bound = expected.pop(row.url)
        assert row.bad_rate == pytest.approx(mean)
        assert row.bad_rate_low == pytest.approx(lower_bound, abs=0.005)
        reputation_result = None, "block" if row.bad_rate_low > 0.3 else "allow"
        assert (row.rule, row.verdict) == (
            (str(rule), rule.verdict) if rule else reputation_result
        )
    assert not expected


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://a.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/://b.com/": ("É.net", "/fr/://b.com/", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "://" + "a." * 5000: ("a." * 5000, "", None, "allow"),
    }
    classified_df = classify_urls(
        make_urls_df(spark, *cases, None), make_labelled_pages_df(spark, {}), URL_RULES
    )
    actual = values(classified_df, "url", "host", "path", "rule", "verdict")
    assert {url: tuple(rest) for url, *rest in actual} == cases and len(actual) == len(
        cases
    ) + 1
    assert classify_urls(
        make_urls_df(spark), make_labelled_pages_df(spark, {})
    ).isEmpty()


def test_hosts_inherit_priors_from_domain_and_suffix(spark):
    counts = {f"www.site{n}.org": (n % 3, 40) for n in range(30)}
    counts |= {f"h{n}.farm.co.uk": (18, 2) for n in range(5)} | {
        "www.shop.co.uk": (0, 400)
    }
    counts |= {f"d{n}.bad": (10, 0) for n in range(20)} | {
        "10.0.0.1": (30, 0),
        "10.0.0.2": (0, 300),
    }
    counts |= {
        "unlucky.site0.org": (1, 0),
        "hacked.site3.org": (60, 0),
        "ok.farm.co.uk": (0, 30),
    }
    expected = {
        "user@h1.farm.co.uk.:8080": "block",
        "new.farm.co.uk": "block",
        "ok.farm.co.uk": "allow",
        "new.shop.co.uk": "allow",
        "unknown.bad": "block",
        "unknown.example": "allow",
        "unlucky.site0.org": "allow",
        "hacked.site3.org": "block",
        "10.0.0.1": "block",
        "99.9.0.1": "allow",
    }
    pages_df = make_urls_df(spark, *(f"https://{host}/page" for host in expected))
    classified_df = classify_urls(
        pages_df, make_labelled_pages_df(spark, counts), max_bad_rate=0.1
    )
    assert dict(values(classified_df, "host", "verdict")) == expected


def test_estimates_outperform_raw_rates_and_bounds_have_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(4, 6, 1500)
    bad_counts = rng.binomial(6, true_rates)
    counts = {
        f"h{n:04}.example.com": (int(k), 6 - int(k)) for n, k in enumerate(bad_counts)
    }
    classified_df = classify_urls(
        make_urls_df(spark, *(f"http://{host}" for host in counts)),
        make_labelled_pages_df(spark, counts),
    )
    _, means, lower_bounds = map(
        np.array, zip(*values(classified_df, "host", "bad_rate", "bad_rate_low"))
    )
    assert np.mean((means - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / 6 - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) == pytest.approx(0.95, abs=0.02)


def test_pages_are_shuffled_once(spark, spark_settings):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark_settings({"spark.sql.adaptive.enabled": "false"})
    pages_df = spark.createDataFrame(
        [("http://a.com/", "made up")], "url string, html string"
    )
    classified_df = classify_urls(
        pages_df, make_labelled_pages_df(spark, {"a.com": (1, 2)}), URL_RULES
    )
    assert count_shuffles_with_column(classified_df, "path") == 1


def test_output_column_replaces_existing_column_case_insensitively(spark):
    pages_df = make_urls_df(spark, "http://a.com/").selectExpr(
        "url", "1 AS Verdict", "2 AS Other"
    )
    classified_df = classify_urls(pages_df, make_labelled_pages_df(spark, {}))
    assert classified_df.columns[:3] == ["url", "verdict", "Other"]
    assert values(classified_df, "verdict", "Other") == [("allow", 2)]
