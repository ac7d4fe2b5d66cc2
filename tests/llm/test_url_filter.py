"""The sweep against trying every rule on every URL. All addresses are made up for the tests."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from kerbline.llm.queries import url_verdicts
from kerbline.llm.queries_sql import URL_VERDICTS
from kerbline.llm.url_filter import apply_url_rules
from kerbline.session import overriding
from tests.comparing import assert_same_result, to_multiset, connect_duckdb
from tests.llm.texts import with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
EDGE_CASE_URLS = [
    None,
    "",
    "a.test/x",
    "://",
    "http://A.Test",
    "http://É.test?q=http://b.test/x",
    "http://a.test:80/x#y",
    "http://a.test./x",
    "http://..test/x\ny",
    "http://a.test/" + "x" * 200_000,
]


def compute_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule), len(domain), verdict, rule)
        for domain, prefix, verdict in rules
        if domain and verdict and f".{host}".endswith(f".{domain.lower()}")
        if path.startswith(prefix or "") and (rule := domain.lower() + (prefix or ""))
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_nested_rules_apply_across_range_partitions(spark, frame):
    rng = random.Random(3)

    def random_host_and_path(max_depth: int) -> tuple[str, str]:
        labels = rng.choices(["a", "aa", "a-b", "B", "é"], k=rng.randint(0, max_depth))
        path = "".join(rng.choices("x/😀", k=rng.randint(0, max_depth + 1)))
        return ".".join([*labels, rng.choice(["test", "invalid"])]), f"/{path}"

    rules = [
        (*random_host_and_path(2), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    rules += [
        ("a.test", None, "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("b", "/", None),
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(random_host_and_path(3)) for _ in range(600)
    ]
    pages = [*enumerate(urls), (None, urls[-1]), *[(7, urls[-2])] * 300]
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with overriding(spark, multi_partition_conf):
        result = to_multiset(
            apply_url_rules(
                with_conflicting_columns(frame(PAGES_SCHEMA, *pages)),
                frame(RULES_SCHEMA, *rules),
            )
        )
    assert result == to_multiset(
        (page_id, *compute_expected_verdict(url, rules)) for page_id, url in pages
    )


def test_query_matches_reference_sql(spark, medium_data):
    expected = connect_duckdb(medium_data).sql(URL_VERDICTS).to_arrow_table()
    assert_same_result(url_verdicts(spark, medium_data).toArrow(), expected)


def test_empty_rules_use_default_verdict_and_empty_pages_return_no_rows(frame):
    (row,) = apply_url_rules(
        frame(PAGES_SCHEMA, (1, "http://a.test/")), frame(RULES_SCHEMA), "block"
    ).collect()
    assert (row.rule, row.verdict) == (None, "block")
    assert apply_url_rules(
        frame(PAGES_SCHEMA), frame(RULES_SCHEMA, ("test", "/", "block"))
    ).isEmpty()


def test_rejects_unknown_verdict(frame):
    with pytest.raises(PySparkException, match="not deny"):
        apply_url_rules(frame(PAGES_SCHEMA), frame(RULES_SCHEMA, ("test", "/", "deny")))
