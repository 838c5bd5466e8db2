"""Test URL classification: matching rules take precedence, with host and domain reputation as the fallback."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_reputation import (
    PRIOR_BAD_RATE,
    Rule,
    is_junk_page,
    classify_urls,
)
from tests.llm.samples import make_df, stored, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, bad boolean"


def reference_url_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


def test_rules_match_reference_on_edge_case_long_and_duplicate_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://a.com?x=/en/",
        "HTTP://WWW.Example.COM/en/A#b?c",
        "http://m.www.example.com/en/",
        "http://awww.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com:80/en/",
        "http://É.net/fr/\n",
        "http://internet/es/",
        "x?u=ftp://a.net/es/://b.com/",
        "http://[::1]:80/",
        "http://" + "a." * 50_000 + "net/es/" + "p" * 100_000,
    ]
    rows = [*enumerate(urls), (None, urls[6]), (None, urls[6])]
    classified_df = classify_urls(
        with_conflicting_columns(
            make_df(spark, rows, PAGE_SCHEMA), "host", "rule", "site"
        ),
        F.col("bad"),
        URL_RULES,
    )
    assert sorted((row[:5] for row in classified_df.collect()), key=str) == sorted(
        ((row[0], *reference_url_verdict(row[1])) for row in rows), key=str
    )
    assert classify_urls(make_df(spark, [], PAGE_SCHEMA), F.col("bad")).collect() == []
    with pytest.raises(ValueError):
        classify_urls(
            make_df(spark, [], PAGE_SCHEMA), F.col("bad"), [Rule("maybe", "com")]
        )


def test_classifies_hosts_by_page_labels_and_parent_domain_reputation(spark):
    labels_by_host = {
        f"h{host}.good{domain}.org": [True] + [False] * 29
        for host in range(5)
        for domain in range(8)
    }
    labels_by_host |= {
        f"h{host}.spam.co.uk": [True] * 27 + [False] * 3 for host in range(5)
    }
    labels_by_host |= {f"fine{domain}.co.uk": [False] * 60 for domain in range(8)}
    labels_by_host |= {f"junk{domain}.test": [True] * 20 for domain in range(8)}
    cases = {
        "unlucky.good0.org": ([True], "allow"),
        "rotten.good1.org": ([True] * 150, "block"),
        "user@rotten.good1.org.:8080": ([None], "block"),
        "new.good2.org": ([None], "allow"),
        "new.spam.co.uk": ([None], "block"),
        "pardoned.spam.co.uk": ([True] * 9, "allow"),
        "new.other.co.uk": ([None], "allow"),
        "new.test": ([None], "block"),
    }
    labels_by_host |= {host: labels for host, (labels, _) in cases.items()}
    pages = [
        (f"https://{host}/", is_bad)
        for host, labels in labels_by_host.items()
        for is_bad in labels
    ]
    pages = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    verdicts = {
        row.host: row.verdict
        for row in classify_urls(
            pages, F.col("bad"), [Rule("allow", "pardoned.spam.co.uk")]
        ).collect()
    }
    assert {host: verdicts[host] for host in cases} == {
        host: verdict for host, (_, verdict) in cases.items()
    }


def test_shrinkage_reduces_mse_and_lower_bound_covers_true_rate(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, rate in enumerate(rng.beta(2, 6, 60)):
        true_rates |= {
            f"h{host}.d{domain}.org": rng.beta(30 * rate, 30 * (1 - rate))
            for host in range(12)
        }
    labels_by_host = {
        host: (rng.random(rng.integers(1, 12)) < rate).tolist()
        for host, rate in true_rates.items()
    }
    pages_df = make_df(
        spark,
        [
            (0, f"http://{host}/", is_bad)
            for host in labels_by_host
            for is_bad in labels_by_host[host]
        ],
        PAGE_SCHEMA,
    )
    rows_by_host = {
        row.host: row for row in classify_urls(pages_df, F.col("bad")).collect()
    }
    shrinkage_mse = np.mean(
        [(rows_by_host[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()]
    )
    raw_mse = np.mean(
        [
            (np.mean(labels_by_host[host]) - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert (
        shrinkage_mse < raw_mse / 4
        and np.mean(
            [
                rows_by_host[host].bad_rate_bound <= rate
                for host, rate in true_rates.items()
            ]
        )
        > 0.85
    )


def test_lower_bound_equals_posterior_quantile_for_host_with_few_pages(spark):
    pages_df = make_df(
        spark,
        [(page_id, "http://only.test/", True) for page_id in range(3)],
        PAGE_SCHEMA,
    )
    result = classify_urls(pages_df, F.col("bad"), confidence=0.99).first()
    # With a single host, the rate is just the prior updated with three bad pages, so solve for the prior's weight.
    weight = 3 * (1 - PRIOR_BAD_RATE) / (result.bad_rate - PRIOR_BAD_RATE)
    posterior_samples = np.random.default_rng(0).beta(
        result.bad_rate * weight, (1 - result.bad_rate) * weight, 1_000_000
    )
    assert np.mean(posterior_samples < result.bad_rate_bound) == pytest.approx(
        0.01, abs=0.0005
    )


def test_detects_junk_pages_from_visible_text(spark):
    text = "<p>A plain sentence of some length, with fish &amp; chips in it.</p>"
    pages = [
        (f"<script>{'a<b||!c;' * 50}</script>{text}",),
        (text + "WIN$$$ &amp;&amp;&amp;",),
        ("<p>Empty</p>",),
        (None,),
    ]
    actual = (
        make_df(spark, pages, "html string")
        .select(is_junk_page(F.col("html")))
        .collect()
    )
    assert [row[0] for row in actual] == [False, True, True, None]


def test_verdicts_match_reference_on_sample_pages(spark, medium_data):
    expected = {
        row["page_id"]: reference_url_verdict(row["url"])
        for row in stored(medium_data, "pages")
    }
    assert {
        row[0]: row[1:5] for row in url_verdicts(spark, medium_data).collect()
    } == expected
