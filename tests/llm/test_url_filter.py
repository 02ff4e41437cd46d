"""Test that the Bloom filter cascade is exact over its key universe and URL rules use longest match."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hopweave.errors import ConfigurationError
from hopweave.llm import jobs, jobs_sql
from hopweave.llm.bloom_cascade import BloomCascade
from hopweave.llm.url_filter import classify_urls
from hopweave.session import create_small_df
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support.compare import assert_rows_equal, assert_tables_equal, run_sql


def run_url_filter(spark, pages, rules, default="allow"):
    pages = create_small_df(spark, pages, "page_id bigint, url string").withColumn(
        "host", F.lit("x")
    )
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    return classify_urls(
        with_conflicting_columns(pages), with_conflicting_columns(rules), default
    )


def test_report_matches_sql_without_join(spark, sample_dir):
    result = jobs.filter_page_urls(spark, sample_dir)
    assert not re.search("Join|Exchange|Python|Arrow", get_executed_plan(result))
    assert_tables_equal(result.toArrow(), run_sql(jobs_sql.URL_VERDICTS, sample_dir))


def test_later_cascade_levels_correct_all_false_positives(spark):
    universe = spark.range(30_000).withColumn("key", F.concat(F.lit("site"), "id"))
    is_member = F.col("id") % 10 == 0
    cascade = BloomCascade.build(universe.filter(is_member), universe.union(universe))
    assert len(cascade.levels) >= 3
    assert not universe.filter(
        cascade.levels[0].might_contain(F.col("key")) & ~is_member
    ).isEmpty()
    assert universe.filter(cascade.contains(F.col("key")) != is_member).isEmpty()


def test_url_and_rule_edge_cases(spark):
    rules = [
        *jobs.URL_RULES * 2,
        ("Tie.net", None, "allow"),
        ("tie.net", "", "block"),
        (None, "/", "allow"),
    ]
    cases = [
        (None, "", "", None, "block"),
        ("example.org/en/", "", "", None, "block"),
        ("http://org", "org", "", None, "block"),
        ("http://org?x=/", "org", "", None, "block"),
        ("http://ORG/#/es/", "org", "/", "org/", "allow"),
        (
            "ftp://É.Example.ORG/en/19?://",
            "É.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "block"),
        ("://a.com/fr", "a.com", "/fr", None, "block"),
        (
            "x://a.com/fr/\n" + "y" * 9000,
            "a.com",
            "/fr/\n" + "y" * 9000,
            "com/fr/",
            "allow",
        ),
        ("http://www.tie.net", "www.tie.net", "", "tie.net", "block"),
    ]
    rows = [*enumerate(cases), (4, cases[4]), (None, cases[4])]
    result = run_url_filter(
        spark, [(id, case[0]) for id, case in rows], rules, default="block"
    )
    assert_rows_equal(result, [(id, *case[1:]) for id, case in rows])


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "ba", "c"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/x", "/y", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [random_host_and_path() for _ in range(2000)]
    expected = []
    for id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(domain + prefix), verdict == "block", domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (id, host, path, *max(matching_rules, default=(None, "allow"))[-2:])
        )
    pages = [
        (id, f"https://{host.upper()}{path}?q=/x")
        for id, (host, path) in enumerate(url_parts)
    ]
    assert_rows_equal(run_url_filter(spark, pages, rules), expected)


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, [], jobs.URL_RULES).isEmpty()
    assert_rows_equal(
        run_url_filter(spark, [(1, "http://a.org/")], []),
        [(1, "a.org", "/", None, "allow")],
    )


@pytest.mark.parametrize(
    "rule", [("org", "/", None), ("org", "es", "block"), ("a/b", "", "allow")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ConfigurationError):
        run_url_filter(spark, [], [rule])
