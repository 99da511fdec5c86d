"""Tests for URL rules and for the classifier on held-out URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from storefront.llm.recipe import URL_RULES
from storefront.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.helpers import make_df, get_physical_plan, collect_rows
from tests.llm.helpers import WORDS, with_clashing_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed):
    rng, rows = random.Random(seed), []
    for i in range(600):
        parts = rng.sample(WORDS, 3)
        if blocked := i % 3 == 0:
            parts[rng.randrange(3)] += rng.choice(["casino", "-pills", "jackpot"])
        rows.append(
            ("https://{}.{}.test/{}/{}".format(*parts, rng.randrange(999)), blocked)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(
        make_df(
            spark,
            LABELLED_URLS_SCHEMA,
            [*generate_labelled_urls(0) * 2, (None, True), ("x", None)],
        )
    )


def test_classifies_unseen_urls_by_host_and_path_without_shuffle(spark, model):
    classified_df = classify_urls(
        make_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1)), model
    )
    assert "Exchange" not in get_physical_plan(classified_df)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 600


def test_longest_matching_rule_overrides_classifier(spark, model):
    expected = [
        (
            "x://A.Example.NET/en/pills?x",
            "a.example.net",
            "/en/pills",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("x://net/a://org/fr/", "net", "/a://org/fr/", "net/", "block"),
        (
            "http://example.com/de/\n1",
            "example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        (
            "http://casinojackpot.org/fr/",
            "casinojackpot.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://casinojackpot.org/fr", "casinojackpot.org", "/fr", None, "block"),
        ("http://\u00c9.net?/", "\u00c9.net", "", None, "allow"),
        ("http://ka.net:80/", "ka.net:80", "/", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "url string", [row[:1] for row in expected])
    )
    stale_columns = dict.fromkeys(["host", "path", "rule", "verdict"], lit(1))
    classified_df = classify_urls(pages_df.withColumns(stale_columns), model, URL_RULES)
    assert collect_rows(classified_df, "url", *stale_columns) == expected
    assert collect_rows(classified_df, *pages_df.columns) == collect_rows(pages_df)


def test_block_rule_wins_ties_and_long_urls_are_not_truncated(spark, model):
    urls = [("http://a.test/",), (f"http://b.test/{'ka/' * 5000}{'casino' * 200_000}",)]
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "a.test")]
    classified_df = classify_urls(make_df(spark, "url string", urls), model, rules)
    assert collect_rows(classified_df, "rule", "verdict") == [
        ("a.test/", "block"),
        (None, "block"),
    ]


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert (
        classify_urls(make_df(spark, LABELLED_URLS_SCHEMA, []), model).collect() == []
    )
    untrained_model = fit_url_model(make_df(spark, LABELLED_URLS_SCHEMA, []))
    classified_df = classify_urls(
        make_df(spark, "url string", [("http://casino.test/",)]), untrained_model
    )
    assert collect_rows(classified_df, "block_probability", "verdict") == [
        (0.5, "allow")
    ]
