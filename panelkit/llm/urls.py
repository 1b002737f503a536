"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the labels of ``www.example.org`` gives the key ``org.example.www.``, so a host and all its
subdomains form the interval of keys with that prefix. URLs and rules are range-partitioned on the same
boundaries and sorted together; one scan per partition keeps a stack of the rules that cover the current key.
The rules stay distributed like the URLs, and are neither collected nor broadcast.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from panelkit.llm.frames import (
    search_sorted,
    record,
    get_shuffle_partitions,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Approximate number of URLs sampled per partition to choose range boundaries. Affects balance, never a verdict.
_SAMPLES_PER_RANGE = 20


def url_host(url: str) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if absent."""
    return _lower_ascii(regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1))


def url_path(url: str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    page_id: str = "page_id",
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Append each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` follows :data:`RULE_SCHEMA`. A rule matches its host and all subdomains when its path is a prefix
    of the URL's. The longest host plus path takes precedence, with ties broken by the longer host. If no rule
    matches, ``rule`` is null and the verdict is ``default``. With ``bare_hosts``, the user info, port and
    trailing dots are stripped from the URL's host.

    A URL that is null or has no ``://`` has an empty host and path. A rule without a host matches nothing, one
    without a path matches every path, and one listed with any verdict other than ``allow`` blocks. Duplicate rows
    are preserved, either input may be empty, and existing columns with the output names are overwritten. URLs are
    never truncated. Keys are salted with ``page_id`` to spread a host with many pages over several partitions.
    """
    host = (
        regexp_replace(url_host(url), r"(?s)^.*@|\.*(:\d*)?\z", "")
        if bare_hosts
        else url_host(url)
    )
    urls_df = pages.select(
        struct("*").alias("page"), host.alias("host"), url_path(url).alias("path")
    ).withColumn(
        "key",
        concat(
            _reversed_host_key("host"),
            lit("#"),
            F.hex(xxhash64(col("page")[page_id], "path")),
        ),
    )
    boundaries = _compute_range_boundaries(
        urls_df.select("key"), get_shuffle_partitions(pages)
    )

    def get_partition_id(key: Column) -> Column:
        return search_sorted(key, boundaries, "string")

    # Replicate each rule to every partition its interval overlaps. "/" sorts right after the key's trailing ".".
    interval_end = concat(left("key", F.length("key") - 1), lit("/"))
    intervals_df = _build_rule_intervals(rules).withColumn(
        "range",
        explode(sequence(get_partition_id(col("key")), get_partition_id(interval_end))),
    )
    sorted_df = (
        urls_df.withColumn("range", get_partition_id(col("key")))
        .unionByName(intervals_df, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
        .select("key", "page", "host", "path", "rule", "verdict")
    )
    matched_df = sorted_df.mapInArrow(_match_sorted_urls, sorted_df.drop("key").schema)

    temp_col = unique_column_name(pages, "outcome")
    fields = struct(
        "host", "path", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )
    return with_struct_fields(
        matched_df.select("page.*", fields.alias(temp_col)), col(temp_col)
    ).drop(temp_col)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reversed_host_key(host: str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Normalize the rules and add the ``key`` at which each rule's interval starts."""
    normalized = record(
        host=_lower_ascii(col("host")),
        path=text_or_empty("path"),
        verdict=when(col("verdict") == ALLOW, ALLOW).otherwise(BLOCK),
    )
    return (
        rules.select(inline(array(normalized)))
        .filter(col("host").rlike(r"\A[^/?#]+\z"))
        .withColumns(
            {"key": _reversed_host_key("host"), "rule": concat("host", "path")}
        )
    )


def _compute_range_boundaries(keys_df: DataFrame, n_partitions: int) -> list[str]:
    """Return fewer than ``n_partitions`` boundary keys that split the URLs into roughly equal ranges."""
    sample_modulus = keys_df.count() // (n_partitions * _SAMPLES_PER_RANGE) + 1
    sample = sorted(
        row.key
        for row in keys_df.filter(xxhash64("key") % sample_modulus == 0)
        .distinct()
        .collect()
    )
    step = len(sample) // n_partitions + 1
    return sample[step::step]


class _HostRules:
    """The rules of one host, held as one stack entry during the sorted scan."""

    def __init__(self, key: str) -> None:
        self.key = key
        self._by_path: dict[str, tuple[str, str]] = {}
        self._lengths: list[int] = []

    def add(self, path: str, rule: str, verdict: str) -> None:
        if verdict == BLOCK or path not in self._by_path:
            self._by_path[path] = (rule, verdict)
        if len(path) not in self._lengths:
            self._lengths = sorted([*self._lengths, len(path)], reverse=True)

    def longest_fit(self, path: str) -> tuple[str, str] | None:
        return next(
            filter(
                None, (self._by_path.get(path[:length]) for length in self._lengths)
            ),
            None,
        )


def _match_sorted_urls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan rules and URLs in key order, and yield the URLs with their best matching rule and its verdict."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "path", "rule", "verdict")
        )
        for key, path, rule, verdict in zip(*columns):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if rule is None:
                matches = filter(
                    None,
                    (host_rules.longest_fit(path) for host_rules in reversed(stack)),
                )
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
            else:
                if not stack or stack[-1].key != key:
                    stack.append(_HostRules(key))
                stack[-1].add(path, rule, verdict)
        result = batch.filter(batch["rule"].is_null()).select(["page", "host", "path"])
        for index, name in enumerate(("rule", "verdict")):
            result = result.append_column(
                name,
                pa.array([match[index] for match in best_matches], batch[name].type),
            )
        yield result
