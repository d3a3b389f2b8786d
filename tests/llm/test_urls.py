"""Tests for URL classification. All URLs are synthetic."""

import pytest

from linewright.llm.recipe import URL_RULES
from linewright.llm.starter.urls import generate_labelled_urls
from linewright.llm.urls import UrlModel, classify_urls
from tests.llm.support import preserves_colliding_columns, with_colliding_columns
from tests.support import collect_dicts, table


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(generate_labelled_urls(spark))


def test_parses_urls_and_assigns_rules_and_verdicts(spark, model):
    long_path = "/de/" + "x" * 300_000
    cases = {
        "https://A.Example.NET/en/1?x=/y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://news.example.net": ("news.example.net", "", None, "allow"),
        "http://news.planet/": ("news.planet", "/", None, "allow"),
        "http://casino.example.org/fr/#a": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
        "http://wiki.Éxample.com?u=a://b.net/": ("wiki.Éxample.com", "", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_colliding_columns(
        table(spark, "url string, host int", [(url, 0) for url in cases] * 2)
    )
    rows = collect_dicts(classify_urls(pages, model, URL_RULES))
    assert {
        r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows
    } == cases
    assert len(rows) == 2 * len(cases) and preserves_colliding_columns(rows)


def test_classifies_unseen_urls_accurately_without_python_udfs_or_shuffle(
    spark, model, capsys
):
    classified_df = classify_urls(generate_labelled_urls(spark, 600, seed=9), model)
    assert (
        sum(
            row["blocked"] == (row["verdict"] == "block")
            for row in collect_dicts(classified_df)
        )
        > 0.96 * 600
    )
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Exchange", "RDD", "parseJson")
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([True, None], "block")]
)
def test_training_without_both_classes_gives_constant_verdict(spark, labels, verdict):
    labelled_df = table(
        spark, "url string, blocked boolean", [("a://b/", label) for label in labels]
    )
    pages = table(spark, "url string", [("http://c.example/",)])
    assert classify_urls(pages, UrlModel.fit(labelled_df)).first().verdict == verdict
