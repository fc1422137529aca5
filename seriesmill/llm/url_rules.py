"""Allow or block URLs by host and path rules, using a sort-merge range join.

A reversed host is a prefix of all its reversed subdomains, so a rule covers one interval of reversed hosts, and any
two intervals are nested or disjoint. URLs are range-partitioned by that key, salted to spread skewed hosts over several
ranges, and each rule is replicated to the ranges it overlaps. A single pass over each sorted range maintains a stack
of the active rules. Rules are never broadcast; a task holds only those of the current host and its parent domains.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.frames import quoted_col, text_or_empty
from seriesmill.llm.ranges import KeyRanges

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
    ranges: int | None = None,
) -> DataFrame:
    """Return the id, ``host``, ``path``, matched ``rule`` and ``verdict`` for each row of ``pages``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased; the path extends
    to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``, and neither has a length limit.

    ``rules`` has the columns ``host``, ``path`` and ``action``. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path; a null path matches all paths. Precedence is longest rule, then longest host,
    then block over allow. Unmatched URLs get a null rule and the ``default`` verdict. Rules without a host, or with an
    action other than allow or block, are ignored. Null ids and duplicate rows are evaluated normally, empty input
    returns no rows, and other columns are ignored. ``ranges`` defaults to the number of shuffle partitions.
    """
    url = F.make_valid_utf8(text_or_empty(url_column))
    urls = pages.select(
        quoted_col(id_column).alias("id"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("key", _reversed_host("."))
    salted_key = F.concat("key", F.lit(" "), F.hex(F.xxhash64("id", "path")))
    key_ranges = KeyRanges.sampled(urls, salted_key, ranges)

    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("action").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        text_or_empty("path").alias("path"),
        "action",
    )
    # "/" sorts immediately after ".", so it gives an upper bound for all keys prefixed by the rule's key.
    overlapping_ranges = F.sequence(
        key_ranges.number_of(_reversed_host(".")),
        key_ranges.number_of(_reversed_host("/")),
    )
    urls_and_rules = urls.withColumn(
        "range", key_ranges.number_of(salted_key)
    ).unionByName(
        valid_rules.select(
            "*",
            _reversed_host(".").alias("key"),
            F.explode(overlapping_ranges).alias("range"),
        ),
        allowMissingColumns=True,
    )
    sorted_rows = key_ranges.partition(urls_and_rules, "range").sortWithinPartitions(
        "key", F.asc_nulls_last("action")
    )
    schema = urls.selectExpr(
        "id", "host", "path", "string(NULL) AS rule", "string(NULL) AS verdict"
    ).schema
    return (
        sorted_rows.mapInArrow(_match_sorted_urls, schema)
        .fillna(default, "verdict")
        .withColumnRenamed("id", id_column)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host(suffix: str) -> Column:
    return F.concat(F.reverse("host"), F.lit(suffix))


@dataclass
class _HostRules:
    """The rules for one host. One lookup per distinct path length avoids a linear scan of the rules."""

    key: str
    host: str
    actions: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, action: str) -> None:
        self.actions[path] = action
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield (rule length, host length, rule text, action) for each rule that matches ``path``."""
        for length in self.path_lengths:
            if (prefix := path[:length]) in self.actions:
                yield len(self.host) + len(prefix), len(
                    self.host
                ), self.host + prefix, self.actions[prefix]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Rows must be sorted by key, and within a host as allow rules, block rules, then URLs."""
    rule_stack: list[_HostRules] = []
    for batch in batches:
        matched_rules, verdicts = [], []
        for key, host, path, action in zip(
            *batch.select(["key", "host", "path", "action"]).to_pydict().values()
        ):
            while rule_stack and not key.startswith(rule_stack[-1].key):
                rule_stack.pop()
            if action is None:
                *_, rule, verdict = max(
                    (
                        match
                        for host_rules in rule_stack
                        for match in host_rules.fitting(path)
                    ),
                    default=(None, None),
                )
                matched_rules.append(rule)
                verdicts.append(verdict)
            else:
                if not rule_stack or rule_stack[-1].key != key:
                    rule_stack.append(_HostRules(key, host))
                rule_stack[-1].add(path, action)
        urls = batch.select(["id", "host", "path"]).filter(batch["action"].is_null())
        urls_with_rule = urls.append_column(
            "rule", pa.array(matched_rules, pa.string())
        )
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))
