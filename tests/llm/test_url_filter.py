"""Test that the Bloom filter cascade is exact and the longest matching rule sets a URL's verdict."""

import pyarrow as pa
import pytest

from creditloom.errors import InputError
from creditloom.llm.bloom_cascade import build_cascade
from creditloom.llm.queries import url_verdicts
from creditloom.llm.queries_sql import URL_VERDICTS_SQL
from creditloom.llm.url_filter import apply_url_rules
from creditloom.operators.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    index_by_key,
    physical_plan,
    run_sql,
    write_tables,
)

RULE_SCHEMA = "verdict string, host string, path string"

# Synthetic test cases: (URL, expected matching rule, expected verdict).
CASES = [
    ("https://www.example.com/en/a", "www.example.com/en/", "allow"),
    ("https://m.WWW.Example.COM/en/?q", "www.example.com/en/", "allow"),
    ("https://wwww.example.com/en/a", "example.com/en/", "block"),
    ("https://notexample.com/en/a", "com/", "allow"),
    ("https://example.com/EN/a", "com/", "allow"),
    ("https://example.com/en", "com/", "allow"),
    ("https://example.com?x=/en/", None, "allow"),
    ("https://example.com:80/en/", None, "allow"),
    ("x://net/es/#http://example.com/en/", "net/es/", "block"),
    ("http://casino.example.com/de/", "com/", "allow"),
    ("http://m.casino.example.org/de/", None, "block"),
    ("http://" + "a." * 20_000 + "net/fr/" + "é" * 20_000, "net/fr/", "block"),
    ("example.com/en/", None, "allow"),
    ("://", None, "allow"),
    ("", None, "allow"),
    (None, None, "allow"),
]


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    members = spark.range(0, 60_000, 20).selectExpr("concat('k', id) AS key")
    universe = spark.range(50_000).selectExpr("array(concat('k', id), 'k1') AS keys")
    cascade = build_cascade(members, universe)
    is_member = cascade.contains(pa.array([f"k{i}" for i in range(50_000)]))
    assert is_member.nonzero()[0].tolist() == list(range(0, 50_000, 20))
    assert len(cascade.levels) >= 3
    assert sum(level.words.nbytes for level in cascade.levels) < 3 * 3000


def test_applies_longest_matching_rule_with_blocklist_fallback(spark, tmp_path):
    pages = pa.table({"page_id": range(len(CASES)), "url": [case[0] for case in CASES]})
    input_dir = write_tables(tmp_path, pages=pages)
    result = url_verdicts(spark, input_dir).toArrow()
    verdicts = {
        n: (row["rule"], row["verdict"])
        for n, row in index_by_key(result, "page_id").items()
    }
    assert verdicts == {page_id: case[1:] for page_id, case in enumerate(CASES)}
    assert_same_rows(result, run_sql(input_dir, URL_VERDICTS_SQL))


def test_sample_page_verdicts_match_sql_without_join_or_shuffle(
    spark, medium_dir, capsys
):
    result = url_verdicts(spark, medium_dir)
    plan = physical_plan(result, capsys)
    assert "Join" not in plan and "Exchange" not in plan and "html" not in plan
    assert_same_rows(result, run_sql(medium_dir, URL_VERDICTS_SQL))


def test_applies_rules_in_multiple_passes_and_blocks_on_ties(spark):
    urls = [(f"http://{host}/p",) for host in ("a.x", "a.x", "b.x", "m.c.x", "d.x")]
    pages = with_conflicting_columns(
        create_local_df(spark, urls, "url string"), "host verdict keys _hits"
    )
    rules = [("allow", "A.x", "/p"), ("block", "a.x", "/p"), ("allow", "b.x", None)]
    blocklist = create_local_df(spark, [("b.x",), ("c.x",), (None,)], "host string")
    result = apply_url_rules(
        pages, create_local_df(spark, rules, RULE_SCHEMA), blocklist, keys_per_cascade=3
    )
    assert sorted(result.select("host", "verdict", "_hits").collect()) == [
        ("a.x", "block", "mine"),
        ("a.x", "block", "mine"),
        ("b.x", "allow", "mine"),
        ("d.x", "allow", "mine"),
        ("m.c.x", "block", "mine"),
    ]


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    page = create_local_df(spark, [("http://a.x/",)], "url string")
    rule = create_local_df(spark, [("block", "x", "/")], RULE_SCHEMA)
    assert apply_url_rules(page.limit(0), rule).count() == 0
    assert apply_url_rules(page, rule.limit(0)).first().verdict == "allow"
    with pytest.raises(InputError, match="deny"):
        apply_url_rules(page, create_local_df(spark, [("deny", "x", "/")], RULE_SCHEMA))
