"""Tests for URL rule matching, compared against a brute-force reference."""

import random

import pytest

from orderloom.llm.queries import url_verdicts
from orderloom.llm.urls import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    table,
    with_colliding_columns,
    write_table,
)
from tests.llm.sql import assert_matches_statement

PAGE = "page_id long, url string"
RULE = "verdict string, host string, path string"

# Synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "http://x.org?a=/b",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://notexample.org/es/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/",
        "http://example.org/en/123#/x",
    ),
    *(
        "http://example.org:80/es/",
        "http://user@example.org/es/",
        "http://example.org./es/",
    ),
    *(
        "a/b?u=http://x.com/de/",
        "http://x.com/r?u=http://y.com/de/",
        "http://É.com/fr/\né",
    ),
    *("http://..com/de/", "http://" + "a." * 5_000 + "com/de/" + "b/" * 5_000),
]


@pytest.mark.parametrize(("prefix_bytes", "max_broadcast"), [(1, 1_000), (4, 0)])
def test_longest_matching_rule_applies_despite_prefix_collisions(
    spark, prefix_bytes, max_broadcast
):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=4)][: rng.randint(0, 5)])

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_and_path()) for _ in range(60)]
    url_parts = [random_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "review", None))
        expected.append((page_id, host, path, rule, verdict))

    pages_df = table(
        spark,
        list(enumerate(f"https://{host}{path}" for host, path in url_parts)),
        PAGE,
    )
    invalid_rules = [
        (None, "a", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "", ""),
        (BLOCK, "a", "b/x"),
    ]
    rows = apply_url_rules(
        with_colliding_columns(pages_df, "host", "Verdict"),
        table(spark, rules * 2 + invalid_rules, RULE),
        "review",
        prefix_bytes,
        max_broadcast,
    ).collect()
    assert_same_rows(
        [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in rows], expected
    )
    assert_colliding_columns_preserved(rows)


def test_default_verdict_applies_without_rules(spark):
    verdicts_df = apply_url_rules(
        table(spark, [(1, "http://a/b")], PAGE), create_rule_table(spark, []), BLOCK
    )
    assert verdicts_df.collect() == [(1, "http://a/b", "a", "/b", None, BLOCK)]


@pytest.mark.parametrize(
    "pages", [[*enumerate(EDGE_CASE_URLS), (None, EDGE_CASE_URLS[7])] * 2, []], ids=len
)
def test_url_verdicts_handles_edge_cases_duplicates_and_empty_input(
    spark, tmp_path, pages
):
    data_dir = write_table(tmp_path, "pages", pages, PAGE)
    assert len(assert_matches_statement(spark, url_verdicts, data_dir)) == len(pages)


def test_url_verdicts_matches_reference_sql_on_large_dataset(spark, large_dir):
    assert (
        len(
            {
                row.rule
                for row in assert_matches_statement(spark, url_verdicts, large_dir)
            }
        )
        == 6
    )
