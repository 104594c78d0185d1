import random

import pytest
from pyspark.sql.functions import col

from hourcast.llm.cascade import BloomFilterCascade
from hourcast.llm.queries import URL_RULES
from hourcast.llm.url_rules import apply_url_rules
from hourcast.workspace import create_small_dataframe
from tests.llm.corpora import get_executed_plan

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    ("https://a.net/", "a.net", "/", "net/", "block"),
    ("https://a.net", "a.net", "", None, "allow"),
    ("https://net/x", "net", "/x", "net/", "block"),
    ("https://planet/x", "planet", "/x", None, "allow"),
    (
        "HTTP://W.Example.NET/en/1?q=/#f",
        "w.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/\nx", "example.com", "/de/\nx", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://Ä.org/fr/é#/", "Ä.org", "/fr/é", "org/fr/", "allow"),
    ("http://a.org?/fr/", "a.org", "", None, "allow"),
    ("x?u=://a.net/b://c.org/fr/", "a.net", "/b://c.org/fr/", "net/", "block"),
    ("://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
    ("a.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = create_small_dataframe(
        spark, [(url, 1, 2) for url in urls], "url string, Host int, rule int"
    )
    verdicts_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    return [
        tuple(row)
        for row in verdicts_df.select(
            "url", "host", "path", "rule", "verdict"
        ).collect()
    ]


def test_longest_matching_rule_takes_precedence(spark):
    assert collect_url_verdicts(spark, [case[0] for case in CASES], URL_RULES) == CASES


def test_handles_ties_conflicts_and_invalid_rules(spark):
    rules = [("a.b", "/", "allow"), ("b", "/xy", "block"), ("C", None, "allow")]
    rules += [("c", "/", "block"), (None, "/", "block"), ("d", "/", "maybe")]
    actual = collect_url_verdicts(
        spark, ["://a.b/xy", "://c/", "://d/"], rules, default="block"
    )
    assert [row[3:] for row in actual] == [
        ("a.b/", "allow"),
        ("c/", "block"),
        (None, "block"),
    ]


def test_handles_empty_pages_or_rules(spark):
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    assert collect_url_verdicts(spark, ["://a.net/"], []) == [
        ("://a.net/", "a.net", "/", None, "allow")
    ]


def test_multilevel_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(200_000).withColumn("key", col("id").cast("string"))
    members_df = universe_df.where("id % 40 = 0")
    cascade = BloomFilterCascade.build(members_df, universe_df)
    assert len(cascade.levels) > 2 and cascade.n_bytes < 3 * 5000
    assert (
        universe_df.where(cascade.holds(col("key")) != (col("id") % 40 == 0)).count()
        == 0
    )
    with pytest.raises(ValueError, match="bytes"):
        BloomFilterCascade.build(members_df, universe_df, max_bytes=100)


def test_rules_are_applied_in_scan_stage(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = get_executed_plan(
        apply_url_rules(
            pages_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
        ).select("verdict")
    )
    assert not any(
        keyword in plan for keyword in ("Join", "Exchange", "Python", "Arrow", "html")
    )


def test_random_rules_and_urls_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [generate_host_and_path() for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((f"http://{host}{path}?q", host, path, rule, verdict))
    assert collect_url_verdicts(spark, [row[0] for row in expected], rules) == expected
    assert len({row[3] for row in expected}) > 15
