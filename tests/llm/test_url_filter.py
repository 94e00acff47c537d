import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from auditmarts.definitions import load_sql_definition
from auditmarts.llm.cascade import build_cascade
from auditmarts.llm.queries import URL_RULES, url_verdicts
from auditmarts.llm.url_filter import apply_url_rules
from auditmarts.sources.inputs import literal_rows
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, explain_plan, rows_of

RULES = [
    *URL_RULES,
    *[
        ("block", "TIE.org", "/ab"),
        ("allow", "tie.org", "/ab"),
        ("block", "bare.org", None),
    ]
    * 2,
    *[("block", None, "/"), (None, "com", "/"), ("block", "c", "om/")],
]
# Synthetic URLs, each with its expected host, path, matching rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/x?q#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://É.com/x://example.net/", "É.com", "/x://example.net/", None, "allow"),
    ("://net/\n" + "x" * 100_000, "net", "/\n" + "x" * 100_000, "net/", "block"),
    ("http://bare.org", "bare.org", "", "bare.org", "block"),
    *[("http://tie.org/abc", "tie.org", "/abc", "tie.org/ab", "block")] * 2,
]


def run_url_filter(spark, urls, rules, **options):
    pages = with_conflicting_columns(
        literal_rows(spark, [(url, "old") for url in urls], "url string, rule string")
    )
    return apply_url_rules(
        pages,
        literal_rows(spark, rules, "verdict string, host string, path string"),
        **options,
    )


@pytest.mark.parametrize("limit, joins", [(100, False), (1, True)])
def test_longest_matching_rule_takes_precedence(spark, limit, joins):
    result = run_url_filter(
        spark, [case[0] for case in CASES], RULES, max_cascade_rules=limit
    )
    assert rows_of(result, "url", "host", "path", "rule", "verdict") == sort_rows(CASES)
    assert set(rows_of(result, "key", "fitting")) == {("key", "fitting")}
    assert ("Join" in explain_plan(result)) == joins


def test_handles_empty_rules_or_pages(spark):
    assert rows_of(
        run_url_filter(spark, ["http://a.net/"], [], default="block"), "rule", "verdict"
    ) == [(None, "block")]
    assert run_url_filter(spark, [], RULES).isEmpty()


def test_filter_cascade_is_compact_and_exact_for_known_keys(spark):
    keys = spark.range(200_000, numPartitions=2).select(
        "id", F.concat(F.lit("host"), "id").alias("key")
    )
    cascade = build_cascade(keys.where("id % 100 = 0"), keys.where("id >= 1000"))
    is_member = cascade.lists(pa.array(f"host{i}" for i in range(1000, 200_000)))
    assert is_member.tolist() == [i % 100 == 0 for i in range(1000, 200_000)]
    assert len(cascade.levels) >= 4
    assert sum(len(level.bits) for level in cascade.levels) < 5 * 2000


def test_query_matches_sql_definition(spark, sample_dir):
    assert_matches_sql(
        url_verdicts(spark, sample_dir), load_sql_definition("url_verdicts"), sample_dir
    )
