"""Tests for URL rule matching, including a comparison with a brute-force reference."""

import re
from random import Random

from pyspark.sql.functions import col, explode, format_string, lit, when

from tests.llm.support import make_df
from tests.support import largest_partition_share, collect_sorted_rows
from tidewell.llm import urls
from tidewell.llm.jobs import SITE_RULES


def pages(spark, page_urls):
    return make_df(spark, enumerate(page_urls), "page_id BIGINT, url STRING")


def brute_force(url: str | None, rules: dict[str, str]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")

    def matches_url(rule: str) -> bool:
        domain, slash, path_prefix = rule.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    matching_rules = filter(matches_url, rules)
    rule = max(
        matching_rules, key=lambda r: (len(r), rules[r] == "block", r), default=None
    )
    return host, path, rule, rules.get(rule, "allow")


def test_longest_matching_site_rule_takes_precedence(wide_spark):
    rng = Random(1)
    rules = SITE_RULES | {"a-b.net/x.y": "block", "é.org/": "block"}
    hosts = "org example.org a.EXAMPLE.org notexample.org com x.com a-b.net org.net"
    hosts += " É.org é.org org:80"
    paths = [
        "",
        "/",
        "/es/",
        "/ES/",
        "/en/1",
        "/en/12",
        "/en/2",
        "/fr/a",
        "/de/",
        "/x.y",
        "/xzy",
    ]
    page_urls = [
        f"{rng.choice(['http://', '://', ''])}{host}{path}{rng.choice(['', '?/es/', '#\n'])}"
        for host in hosts.split()
        for path in paths * 3
    ]
    page_urls += [None, "", "http://example.org/es/" + "a/" * 100_000, page_urls[0]]
    classified_df = urls.classify_urls(
        pages(wide_spark, page_urls), urls.build_rule_table(wide_spark, rules, {})
    )
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == [(page_id, *brute_force(url, rules)) for page_id, url in enumerate(page_urls)]


def test_falls_back_to_patterns_when_no_site_rule_matches(spark):
    expected = {
        "http://m.Casino-win.example.com/en/": ("^casino^", "block"),
        "http://casinos.example.com/en/": (None, "allow"),
        "http://casino.example.org/": ("^casino^", "allow"),
        "https://www.adult-x.example.net": ("||adult^", "block"),
        "https://adult-education.example.net": ("||adult-education^", "allow"),
        "https://example.net/adult/": (None, "allow"),
        "https://example.net/tag/a/b/page/2": ("/tag/*/page/", "block"),
        "https://example.net/a.exe.html/a.exe": (".exe|", "block"),
        "https://example.net/a.exe.html": (None, "allow"),
        "ftp://example.net/": ("|ftp:", "block"),
        "https://example.net/mytrackers": ("tracker", "block"),
        "https://example.net" + "/tag" * 50_000 + "/page": (None, "allow"),
    }
    patterns = urls.UNWANTED_PATTERNS | {"|ftp:": "block", "tracker": "block"}
    classified_df = urls.classify_urls(
        pages(spark, expected), urls.build_rule_table(spark, SITE_RULES, patterns)
    )
    assert {
        row.url: (row.pattern, row.verdict) for row in classified_df.collect()
    } == expected


def test_indexes_rules_by_rarest_complete_token(spark):
    tokens_df = spark.range(1).select(
        explode(lit(["org"] * 3 + ["example"] * 2 + ["en"]))
    )
    rules_df = urls.build_rule_table(
        spark, {"example.org/en/1": "block", "example.org/e": "block"}, {}
    )
    assert collect_sorted_rows(
        urls.index_rules(rules_df, tokens_df.toDF("token")), "rule", "token"
    ) == [
        ("example.org/e", "example"),
        ("example.org/en/1", "en"),
    ]


def test_handles_edge_case_rules_and_column_name_collisions(spark):
    rows = [
        ("site", "net/", "allow"),
        *[("site", "net/", "block")] * 2,
        ("site", None, "block"),
    ]
    rows += [
        ("pattern", "", "block"),
        ("site", "a.net/", None),
        (None, "a.net/", "allow"),
    ]
    rules_df = make_df(spark, rows, "k STRING, rule STRING, verdict STRING")
    rules_df = rules_df.withColumn("kind", col("k"))
    pages_df = pages(spark, ["http://a.net/"]).withColumns(
        {"host": lit(1), "a.b": lit(2)}
    )
    classified_df = urls.classify_urls(pages_df.union(pages_df), rules_df)
    actual = collect_sorted_rows(classified_df, "host", "verdict", "token", "`a.b`")
    assert actual == [("a.net", "block", "extra", 2)] * 2


def test_handles_empty_pages_and_empty_rules(spark):
    empty_rules_df = urls.build_rule_table(spark, {}, {})
    assert (
        urls.classify_urls(
            pages(spark, []), urls.build_rule_table(spark, SITE_RULES)
        ).count()
        == 0
    )
    classified_df = urls.classify_urls(
        pages(spark, ["http://a.net/"]), empty_rules_df, "block"
    )
    assert classified_df.first().verdict == "block"


def test_duplicate_and_null_urls_do_not_skew_partitions(wide_spark):
    bucket = col("id") % 3
    unique_url = format_string("http://a.com/de/%d", "id")
    url = when(bucket == 0, "http://example.org/es/").when(bucket == 1, unique_url)
    pages_df = wide_spark.range(0, 9000, numPartitions=64).withColumn("url", url)
    classified_df = urls.classify_urls(
        pages_df, urls.build_rule_table(wide_spark, SITE_RULES)
    )
    assert collect_sorted_rows(classified_df.groupBy("verdict").count()) == [
        ("allow", 3000),
        ("block", 6000),
    ]
    assert largest_partition_share(classified_df) < 0.25
