"""Tests for indexed URL rule matching against a brute-force baseline. All URLs are synthetic."""

import random
import re
from collections import Counter

from lapsewatch.llm import queries
from lapsewatch.llm.url_rules import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import assert_native_query_plan, make_dataframe, write_corpus

URL_CASES = {
    "http://example.net/en/1": ("example.net", "/en/1", "example.net/en/", "allow"),
    "https://A.b.EXAMPLE.Net/en/?q=/de/": (
        "a.b.example.net",
        "/en/",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?a=/b": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://example.com/de/x#y://z": (
        "example.com",
        "/de/x",
        "example.com/de/",
        "block",
    ),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://exampleXcom/de/": ("examplexcom", "/de/", None, "allow"),
    "http://a.com/x.net/": ("a.com", "/x.net/", None, "allow"),
    "http://É\n.org/fr/\n": ("É\n.org", "/fr/\n", "org/fr/", "allow"),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://casino.example.org/en/": ("casino.example.org", "/en/", None, "block"),
    "http://occasino.example.org/": ("occasino.example.org", "/", None, "allow"),
    "http://a.net/" + "b/" * 50_000: ("a.net", "/" + "b/" * 50_000, "net/", "block"),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_site_policy_handles_edge_case_and_duplicate_pages(spark, tmp_path, capsys):
    pages = [
        *enumerate(URL_CASES),
        *enumerate(URL_CASES),
        *((None, url) for url in URL_CASES),
    ]
    result = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert Counter(row[:5] for row in result.collect()) == Counter(
        (page_id, *URL_CASES[url]) for page_id, url in pages
    )
    assert_native_query_plan(result, capsys)


def test_indexed_pattern_lookup_matches_brute_force(spark):
    rng = random.Random(4)

    def make_random_string(parts: list[str], count: int) -> str:
        return "".join(rng.choices(parts, k=count))

    words = ["ad", "ads", "Cdn", "x1", "-", "."]
    urls = [
        f"http://{make_random_string(words, 4).lower()}/{make_random_string([*words, '/', '+'], 5)}?{make_random_string(words, 2)}"
        for _ in range(400)
    ]
    patterns = {
        rng.choice(["", "||"])
        + make_random_string([*words, "/", "^", "*", "+"], rng.randint(3, 6))
        for _ in range(150)
    }

    def matches_url(pattern: str, url: str) -> bool:
        regex = "".join(
            {"*": ".*", "^": r"([^a-z0-9]|^|$)"}.get(char, re.escape(char))
            for char in pattern.lstrip("|")
        )
        return bool(
            re.search(
                r"^([^/]*\.)?" * pattern.startswith("|") + regex,
                url.removeprefix("http://"),
                re.I,
            )
        )

    def find_longest_matching_pattern(url: str) -> str | None:
        matching_patterns = [
            pattern for pattern in patterns if matches_url(pattern, url)
        ]
        return max(
            matching_patterns, key=lambda pattern: (len(pattern), pattern), default=None
        )

    rule_rows = [
        *(("block", pattern) for pattern in patterns),
        ("block", None),
        (None, "*"),
    ]
    rules = compile_pattern_rules(
        create_small_dataframe(spark, rule_rows, "verdict string, pattern string")
    )
    result = apply_url_rules(
        make_dataframe(
            spark, enumerate(urls), "pages", clashing="host token rule verdict"
        ),
        rules,
    ).collect()
    assert {row.url: row.pattern for row in result} == {
        url: find_longest_matching_pattern(url) for url in urls
    }
    assert len({row.pattern for row in result}) > 10


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    pages = make_dataframe(
        spark,
        enumerate(
            ["http://shop.com/a", "http://news.com/shop", "http://news.org/shop"]
        ),
        "pages",
    )
    sites = [
        ("block", "shop.news.org", "/sale"),
        ("block", "shop.com", None),
        ("block", "日本", "/"),
    ]
    index = index_rules(
        compile_site_rules(
            create_small_dataframe(
                spark, sites, "verdict string, host string, path string"
            )
        ),
        pages,
    )
    assert dict(index.select("rule", "token").collect()) == {
        "shop.news.org/sale": "org",
        "shop.com": "com",
        "日本/": "",
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.url_verdicts(spark, write_corpus(tmp_path)).collect() == []
