"""Test URL filters with synthetic URLs and rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fundkeel.llm import queries
from fundkeel.llm.statements import URL_VERDICTS_SQL
from fundkeel.llm.url_filters import apply_url_rules
from tests.comparison import assert_same_rows
from tests.llm.samples import ascii_lower, with_clashing_columns

RULE_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, rest = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + rest
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return url, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def run_url_filter(
    spark, urls: list[str | None], rules: list[tuple], **options
) -> Counter:
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )
    assert result_df.select("page.*").columns == pages_df.columns
    return Counter(
        result_df.select("page.url", "host", "path", "rule", "verdict").collect()
    )


def test_url_verdicts_match_reference_sql(spark, corpus, duck):
    assert_same_rows(
        queries.url_verdicts(spark, corpus), duck.sql(URL_VERDICTS_SQL).to_arrow_table()
    )


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_large_rule_set_matches_reference_despite_prefix_collisions(
    nothing_is_small, prefix_bytes
):
    rng = random.Random(0)

    def make_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return host, "/" + "".join(rng.choices("ab/", k=rng.randint(0, max_path_chars)))

    rules = [
        (*make_host_and_path(3, 4), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["https://" + "".join(make_host_and_path(5, 6)) for _ in range(600)] + [
        "http://a.b/a"
    ] * 2_500
    expected_verdicts = Counter(reference_verdict(url, rules) for url in urls)
    assert (
        run_url_filter(nothing_is_small, urls, rules, prefix_bytes=prefix_bytes)
        == expected_verdicts
    )


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?/es/",
            "x://ORG/",
        ),
        *(
            "http://WWW.Example.ORG/en/123#/es/",
            "http://example.org/EN/1",
            "http://badexample.org/es/",
        ),
        *(
            "a://b://com/de/",
            "http://example.org:80/es/",
            "http://ÄB.com/de/\n?q",
            "http://.com/de/",
        ),
        "http://com./de/",
        "http://" + "a." * 20_000 + "example.org/es/" + "x/" * 50_000,
    ]
    assert run_url_filter(spark, urls, queries.URL_RULES) == Counter(
        reference_verdict(url, queries.URL_RULES) for url in urls
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("Example.NET", None, "block"),
        (None, "/", "block"),
        ("org", "/", None),
        ("exam", "ple.org", "block"),
    ]
    verdicts = run_url_filter(
        spark,
        ["http://example.net", "http://example.org/", None],
        rules,
        default="review",
    )
    assert {row[-2:]: n for row, n in verdicts.items() if row.rule} == {
        ("example.net", "block"): 1
    }
    assert {row.verdict for row in verdicts if not row.rule} == {"review"}
    assert list(run_url_filter(spark, ["http://a/b"], [])) == [
        ("http://a/b", "a", "/b", None, "allow")
    ]
    assert not run_url_filter(spark, [], rules)
