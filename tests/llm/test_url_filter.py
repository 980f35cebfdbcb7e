"""Tests for URL rules and the n-gram model. All URLs are synthetic."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.support import sort_rows, create_df_with_conflicting_columns, words
from tests.support import create_df
from triplescape.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
)

LABELLED_URLS_SCHEMA = "url string, blocked int"
URLS_SCHEMA = "page_id bigint, url string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    rules = [UrlRule(BLOCK, "net", "/"), UrlRule(ALLOW, "example.net", "/en/")]
    rules += [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "test", "/x")]
    cases = {
        "HTTP://A.Example.NET/en/X?q=/#f": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://b.net/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "x\n://\u00c9.Org/a\nb#c": ("\u00c9.org", "/a\nb", None, ALLOW),
        "://a.test/x": ("a.test", "/x", "test/x", BLOCK),
        f"://net/{'long/' * 50_000}": ("net", f"/{'long/' * 50_000}", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [(id, url) for url in cases for id in (1, 1, None)]
    classified_df = classify_urls(
        create_df_with_conflicting_columns(spark, URLS_SCHEMA, pages),
        fit_url_model(create_df(spark, LABELLED_URLS_SCHEMA, [])),
        rules,
    )
    assert sort_rows(classified_df.collect()) == sort_rows(
        (id, *cases[url], 0.5) for id, url in pages
    )


def test_model_blocks_unseen_urls_by_host_or_path(spark):
    def make_url(id):
        site, page = (word.strip(".,") for word in words(2, id))
        return f"https://{site}{'casino' * (id % 4 == 1)}.example.com/{'cheap-pills-' * (id % 4 == 3)}{page}"

    training_rows = [(make_url(id), id % 2) for id in range(400)] + [
        (None, 1),
        (make_url(0), None),
        (make_url(1), 1),
    ]
    model = fit_url_model(
        create_df_with_conflicting_columns(spark, LABELLED_URLS_SCHEMA, training_rows),
        max_training_rows=300,
    )
    predictions = classify_urls(
        create_df(spark, URLS_SCHEMA, [(id, make_url(id)) for id in range(400, 600)]),
        model,
    ).collect()
    assert all(
        row.verdict == (BLOCK if row.page_id % 2 else ALLOW) and row.rule is None
        for row in predictions
    )
    assert classify_urls(create_df(spark, URLS_SCHEMA, []), model).collect() == []


def test_scores_match_dense_model_on_unhashed_ngrams(spark):
    names = ("bet", "book", "news", "betting")
    tlds = ("io", "net", "org")
    sites = [
        (f"{name}.{tld}", f"/{name[:prefix_length]}")
        for name in names
        for prefix_length, tld in enumerate(tlds)
    ]
    urls = [f"http://{host}{path}" for host, path in sites]
    labels = np.array([1, 1, 0, 0, 0, 0, 0, 1, 0])
    ngram_counts = [brute_force.url_ngrams(*site) for site in sites]
    features = np.array(
        [
            [counts[ngram] for ngram in set().union(*ngram_counts)]
            for counts in ngram_counts
        ]
    )
    *weights, bias = brute_force.logistic_regression(features[:9], labels, penalty=0.1)
    model = fit_url_model(
        create_df(
            spark, LABELLED_URLS_SCHEMA, zip(urls, labels.tolist(), strict=False)
        ),
        dimensions=2**20,
    )
    scores = [
        row.block_score
        for row in sorted(
            classify_urls(
                create_df(spark, URLS_SCHEMA, enumerate(urls)), model
            ).collect()
        )
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-features @ weights - bias)), abs=1e-3
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "net")
