import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import PAGES_SCHEMA, create_df, collect_sorted, read_sorted_rows
from wickwork.llm.bloom_cascade import (
    build_cascade,
    estimate_cascade_bytes,
    cascade_contains,
)
from wickwork.llm.queries import URL_RULES, url_verdicts
from wickwork.llm.tables import workspace
from wickwork.llm.url_filter import filter_urls

RULES_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(df) -> list[tuple]:
    return [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in collect_sorted(df, "page_id")
    ]


def test_cascade_is_exact_for_known_keys_and_within_size_estimate(spark):
    keys_df = spark.range(100_000).select(
        F.xxhash64("id").alias("high"), F.col("id").alias("low")
    )
    with workspace(spark) as store:
        levels = build_cascade(
            keys_df.filter("low % 20 = 0"), keys_df.filter("low % 20 != 0"), store
        )
    high, low = (column.to_numpy() for column in keys_df.toArrow().columns)
    assert (cascade_contains(levels, high, low) == (low % 20 == 0)).all()
    assert (cascade_contains(levels[:1], high, low) != (low % 20 == 0)).any()
    assert (
        sum(blocks.nbytes for blocks, _ in levels)
        <= estimate_cascade_bytes(5_000, 95_000)
        < 3 * 5_000
    )


def test_edge_case_urls_match_brute_force_without_a_join(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "x://COM/#/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.www.example.com/en/",
        "http://awww.example.com/en/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://example.com/en",
        "http://example.com:80/en/",
        "http://É.net/es/",
    ]
    urls += [
        "http://planet/es/",
        "a?b://net/fr/http://com/",
        "http://" + "a." * 9_000 + "net/es" + "/x" * 9_000,
    ]
    result_df = filter_urls(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )
    assert collect_verdicts(result_df) == [
        brute_force.url_verdict(url, URL_RULES) for url in urls
    ]
    assert "Join" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("limit", [{}, {"max_cascade_bytes": 200}])
def test_overlapping_rules_match_brute_force_with_one_or_more_cascades(spark, limit):
    rng = random.Random(0)

    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, max_length)))

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path(4)) for _ in range(2_000)]
    result_df = filter_urls(
        create_df(spark, PAGES_SCHEMA, enumerate(urls)),
        spark.createDataFrame(rules, RULES_SCHEMA),
        **limit,
    )
    assert collect_verdicts(result_df) == [
        brute_force.url_verdict(url, rules) for url in urls
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ([], (None, "block")),
        (
            [(None, "/", "allow"), ("org", "/", None), ("org", "/", "maybe")],
            (None, "block"),
        ),
        ([("A.org", None, "allow")] * 2, ("a.org", "allow")),
    ],
)
def test_handles_empty_invalid_and_duplicate_rules(spark, rules, expected):
    result_df = filter_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a.org/x")]),
        spark.createDataFrame(rules, RULES_SCHEMA),
        "block",
    )
    assert collect_verdicts(result_df) == [("a.org", "/x", *expected)]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    expected = [
        brute_force.url_verdict(page["url"], URL_RULES)
        for page in read_sorted_rows(sample_folder, "pages")
    ]
    assert collect_verdicts(url_verdicts(spark, sample_folder)) == expected
