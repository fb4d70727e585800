"""Test URL classification. All URLs are synthetic."""

import random

import duckdb

from peerlens.llm.definitions import URL_VERDICTS_SQL
from peerlens.llm.queries import SITE_RULES, url_verdicts
from peerlens.llm.urls import (
    candidate_rules,
    classify_urls,
    keyword_rules,
    pattern_rules,
    site_rules,
)
from tests.compare import assert_same_rows, assert_same_table
from tests.llm.corpus import assert_no_python_operators, make_df

SITES_SCHEMA = "host string, path string, verdict string"
URLS_SCHEMA = "row_key long, host string, path string"
PATTERNS_SCHEMA = "pattern string, verdict string"
LONG_PATH = "/es/" + "x/" * 50_000

CASES = [
    (
        "https://WWW.Example.ORG/es/Page?x=/en/1#y",
        "www.example.org",
        "/es/Page",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
    (
        "http://example.org/en/1234.html",
        "example.org",
        "/en/1234.html",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example-org/es/", "example-org", "/es/", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://a.net/example.org/es/", "a.net", "/example.org/es/", None, "allow"),
    ("x://É\n.com/de/?u=http://b.com/fr/", "É\n.com", "/de/", "com/de/", "block"),
    ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
    ("http://big-casino.com/fr/", "big-casino.com", "/fr/", "com/fr/", "allow"),
    ("http://big-casino.net", "big-casino.net", "", "keyword:casino", "block"),
    ("http://casinos.net/casino", "casinos.net", "/casino", None, "allow"),
    ("http://a.net/(x)+y", "a.net", "/(x)+y", "/(", "block"),
    ("http://tie.net/", "tie.net", "/", "tie.net", "block"),
    (
        f"http://example.org{LONG_PATH}",
        "example.org",
        LONG_PATH,
        "example.org/es/",
        "block",
    ),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_edge_case_urls(spark):
    extra_rules = [
        (None, "/(", "block"),
        ("TIE.net", None, "allow"),
        ("tie.net", "", "block"),
        ("net", "/", None),
    ]
    keywords = make_df(
        spark, [("Casino", "block"), (None, "block")], "keyword string, verdict string"
    )
    rules = site_rules(
        make_df(spark, [*SITE_RULES, *SITE_RULES, *extra_rules], SITES_SCHEMA)
    ).union(keyword_rules(keywords))
    expected = [(i % 3 or None, *case) for i, case in enumerate(CASES)] * 2
    pages = make_df(
        spark,
        [(*row[:2], "x") for row in expected],
        "page_id long, url string, Verdict string",
    )
    result = classify_urls(pages, rules)
    assert_no_python_operators(result)
    assert_same_rows(result.collect(), expected)


def test_candidates_include_only_rules_indexed_by_url_tokens(spark):
    rules = site_rules(
        make_df(
            spark,
            [(f"site{n}.example.org", "/", "block") for n in range(500)],
            SITES_SCHEMA,
        )
    )
    urls = [(n, f"site{n}.example.org", "/") for n in range(400, 600)]
    candidates = candidate_rules(make_df(spark, urls, URLS_SCHEMA), rules)
    assert_same_rows(
        candidates.select("row_key", "token").collect(),
        [(n, f"site{n}") for n in range(400, 500)],
    )


def test_handles_empty_pages_and_rules(spark):
    rules = site_rules(make_df(spark, [], SITES_SCHEMA))
    schema = "page_id long, url string"
    assert classify_urls(make_df(spark, [], schema), rules).collect() == []
    assert (
        classify_urls(make_df(spark, [(1, "a://b")], schema), rules, default="block")
        .first()
        .verdict
        == "block"
    )


def fits(pattern, url):
    """Return whether the pattern matches the URL, tracking the reachable positions after each pattern character."""
    host = url.partition("/")[0]
    if pattern.startswith("||"):
        positions, pattern = {
            0,
            *(i + 1 for i, char in enumerate(host) if char == "."),
        }, pattern[2:]
    elif pattern.startswith("|"):
        positions, pattern = {0}, pattern[1:]
    else:
        positions = set(range(len(url) + 1))
    for char in pattern.removesuffix("|"):
        if char == "*":
            positions = set(range(min(positions), len(url) + 1))
        elif char == "^":
            positions = {
                min(i + 1, len(url))
                for i in positions
                if not url[i : i + 1].encode().isalnum()
            }
        else:
            positions = {i + 1 for i in positions if url.startswith(char, i)}
        if not positions:
            return False
    return len(url) in positions or not pattern.endswith("|")


def test_token_index_has_no_false_negatives_on_random_patterns(spark):
    rng = random.Random(1)
    words = ["ad", "ads", "bad", "a", "x1", "Ad", "é"]

    def join_random_words(separators, count):
        return "".join(rng.choice(words) + rng.choice(separators) for _ in range(count))

    hosts = (join_random_words(".-", 2).lower() + "a" for _ in range(150))
    urls = {
        (host, rng.choice(["", "/" + join_random_words([*"/.+|\n", ""], 3)]))
        for host in hosts
    }
    bodies = (
        rng.choice(["", *"*^/."])
        + join_random_words([*"**^^/.-+|\\", ""], rng.randint(1, 3))
        for _ in range(4000)
    )
    patterns = {
        rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "", "|"])
        for body in bodies
    }
    patterns |= {"|", "||", "*"}
    rules = pattern_rules(
        make_df(
            spark,
            [(pattern, "block") for pattern in [*patterns, "", None]],
            PATTERNS_SCHEMA,
        )
    )
    pages = make_df(
        spark, [(n, *url_parts) for n, url_parts in enumerate(urls)], URLS_SCHEMA
    )
    candidates = (
        candidate_rules(pages, rules)
        .selectExpr("address", "rule", "regexp_like(address, pattern)")
        .collect()
    )
    expected = [
        (url, f"pattern:{pattern}")
        for url in map("".join, urls)
        for pattern in patterns
        if fits(pattern, url)
    ]
    assert_same_rows([row[:2] for row in candidates if row[2]], expected)
    assert 2000 < len(patterns) < len(expected) and len(candidates) < 0.7 * len(
        urls
    ) * len(patterns)


def test_site_and_keyword_rules_take_precedence_over_production_patterns(
    spark, tmp_path
):
    expected = {
        "http://x.ads.net/": "||ads.",
        "http://roads.net/login.php": "/login^",
        "http://a.net/logins/feed/": None,
        "http://a.net/tag/x/page/2": "/tag/*/page/",
        "http://a.net/sitemap-1.xml?x": "/sitemap*.xml|",
        "http://a.zip": None,
        "http://a.org/cart": None,
        "http://poker.net/cart": None,
    }
    pages = make_df(spark, list(enumerate(expected)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = url_verdicts(spark, str(tmp_path)).orderBy("page_id").toArrow()
    assert verdicts["pattern"].to_pylist() == list(expected.values())
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(tmp_path / "pages.parquet" / "*.parquet")
        ).create_view("pages")
        assert_same_table(verdicts, connection.sql(URL_VERDICTS_SQL).to_arrow_table())
