"""Match URLs against allow and block rules with a sort-merge range join.

Reversing its host turns a rule into a key prefix, and all keys with that prefix form one interval
in sort order. Rules and URLs are sorted together and scanned with a stack of the rules whose
interval is open. Neither side is broadcast or held in memory, so there can be as many rules as
URLs, and a skewed host on either side is spread across as many tasks as needed.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.ordering import RANGE_ID, sort_with_range_id
from kerbline.llm.words import lower_ascii, null_to_empty
from kerbline.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MATCH_COLUMNS = ("host", "path", "rule_host", "rule_path", "verdict")


class Entry(NamedTuple):
    """A rule or, if ``verdict`` is None, a URL with one of its join keys."""

    key: str
    host: str
    path: str
    verdict: str | None


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each page.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path continues to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which
    matches no rule. The longest matching rule applies. Ties go to the longer host, and block takes
    precedence over allow. With no match, ``rule`` is null and the verdict is ``default``. Rows
    with a null id and duplicate rows are processed normally, and other columns are ignored.

    Args:
        rules: ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain
            whose path starts with the rule's path. A null path is treated as empty and matches all
            paths; a rule without a host or a verdict is ignored.
    """
    url = null_to_empty("url")
    parsed_urls = pages.select(
        "page_id",
        "url",
        lower_ascii(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    matches = _longest_prefix_matches(
        _entries(parsed_urls.select("host", "path").distinct(), _normalize_rules(rules))
    )
    rule = F.concat("rule_host", "rule_path")
    priority = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return lookup_join(parsed_urls, best_matches, ["host", "path"]).select(
        *parsed_urls.columns,
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    complete_rules = rules.filter((F.col("host") != "") & F.isnotnull("verdict"))
    verdict_error = F.raise_error(
        F.concat(F.lit("A verdict is allow or block, not "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    grouped = complete_rules.groupBy(
        lower_ascii(F.col("host")).alias("host"), null_to_empty("path").alias("path")
    )
    return grouped.agg(
        F.when(F.bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )


def _entries(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Union the rules with the URLs, keying each URL once per domain depth used by any rule."""
    labels = F.reverse(F.split("host", r"\."))

    def add_join_key(df: DataFrame, domain: Column) -> DataFrame:
        key = F.concat(F.array_join(domain, "."), F.lit("/"), "path")
        return df.withColumn("key", key).select(*Entry._fields)

    depths = [depth for (depth,) in rules.select(F.size(labels)).distinct().collect()]
    probes = urls.withColumn("depth", F.explode(F.lit(depths).cast("ARRAY<INT>")))
    probes = probes.filter(F.col("depth") <= F.size(labels)).withColumn(
        "verdict", F.lit(None)
    )
    return add_join_key(rules, labels).union(
        add_join_key(probes, F.slice(labels, 1, F.col("depth")))
    )


def _update_rule_stack(stack: list[Entry], entry: Entry) -> None:
    """Pop the rules whose interval ends before ``entry``, then push ``entry`` if it is a rule."""
    while stack and not entry.key.startswith(stack[-1].key):
        stack.pop()
    if entry.verdict:
        stack.append(entry)


def _read(batch: pa.RecordBatch) -> Iterator[Entry]:
    return map(Entry, *(batch[name].to_pylist() for name in Entry._fields))


def _to_string_batch(rows: Iterable[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    row_type = pa.struct([(name, pa.string()) for name in names])
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _string_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in names)


def _initial_rule_stacks(sorted_entries: DataFrame) -> dict[int, list[Entry]]:
    """Return the open rules at the start of each range. They are nested prefixes, so are few."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stack, last_row = [], None
        for batch in filter(len, batches):
            for rule in _read(batch.filter(batch["verdict"].is_valid())):
                _update_rule_stack(stack, rule)
            last_row = batch[-1:]
        if last_row:
            end_marker = next(_read(last_row))._replace(verdict=None)
            summary = _to_string_batch([*stack, end_marker], Entry._fields)
            yield summary.append_column(
                RANGE_ID, pa.repeat(last_row[RANGE_ID][0], len(summary))
            )

    summaries = sorted_entries.mapInArrow(
        summarize_partition, f"{_string_schema(Entry._fields)}, {RANGE_ID} INT"
    ).collect()
    stacks, stack = {}, []
    for range_id, rows in itertools.groupby(summaries, key=lambda row: row[RANGE_ID]):
        stacks[range_id] = list(stack)
        for row in rows:
            _update_rule_stack(stack, Entry(*row[:-1]))
    return stacks


def _longest_prefix_matches(entries: DataFrame) -> DataFrame:
    """Return the rule with the longest matching prefix for each URL key that has a match."""
    sorted_entries = sort_with_range_id(entries, ["key", F.asc_nulls_last("verdict")])
    initial_stacks = _initial_rule_stacks(sorted_entries)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = None
        for batch in filter(len, batches):
            if stack is None:
                stack = list(initial_stacks[batch[RANGE_ID][0].as_py()])
            matches = []
            for entry in _read(batch):
                _update_rule_stack(stack, entry)
                if stack and not entry.verdict:
                    matches.append((entry.host, entry.path, *stack[-1][1:]))
            yield _to_string_batch(matches, MATCH_COLUMNS)

    return sorted_entries.mapInArrow(match_partition, _string_schema(MATCH_COLUMNS))
