"""Allow and block rules for URLs, by a sort-merge range join.

A host is written with its labels reversed ("www.example.org" becomes
"org.example.www."), so that a rule for a host covers one interval of keys:
the host itself and all its subdomains. URLs and rules are dealt into ranges
of keys, a rule into every range that its interval meets, and each range is
swept once in key order. The sweep keeps a stack of the rules that enclose
the current key, from the top-level domain down.

Range limits come from a bounded sample of the keys. A host with very many
URLs fills several limits, and its URLs are then spread over all of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys sampled for each range; their number is bounded by that of the ranges.
SAMPLED_KEYS = 50


def url_host(url: Column) -> Column:
    """The host of ``url`` with A-Z in lower case: from the first :// to the next /, ? or #; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of ``url``: from the end of the host to the next ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of ``host`` in reverse order, each followed by a dot; empty for an empty host."""
    return F.when(host == "", host).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _dealt(limits: list[str]):
    """The range of each URL (among those of its key, by its hash) and the ranges of each rule."""

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = []
            for key, is_url, salt in zip(frame["key"], frame["is_url"], frame["salt"]):
                first = bisect_left(limits, key)
                last = bisect_right(limits, key if is_url else key + "\U0010ffff")
                spans.append([first + salt % (last - first + 1)] if is_url else list(range(first, last + 1)))
            yield frame.drop(columns="salt").assign(range=spans).explode("range").astype({"range": "int64"})

    return deal


def _swept(default: str):
    """The verdict on each URL of a partition that is sorted by range, key and rules first."""

    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, stack = None, []  # of the enclosing hosts: key, rules by path
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                if row.range != current:
                    current, stack = row.range, []
                while stack and not row.key.startswith(stack[-1][0]):
                    stack.pop()
                if not row.is_url:
                    if not stack or stack[-1][0] != row.key:
                        stack.append((row.key, {}))
                    rules = stack[-1][1]
                    rules[row.path] = max(rules.get(row.path, ""), row.verdict)
                    continue
                best = (-1, -1, None, default)
                for key, rules in stack:
                    for size in {len(path) for path in rules}:
                        path = row.path[:size]
                        if path in rules and (len(key) + size, len(key)) > best[:2]:
                            best = (len(key) + size, len(key), path, rules[path])
                host = None if best[2] is None else ".".join(row.key[: best[1] - 1].split(".")[::-1])
                out.append((row.id, row.host, row.path, None if host is None else host + best[2], best[3]))
            yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])

    return sweep


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = "allow") -> DataFrame:
    """The verdict on each row of ``urls`` (the id column, url) under ``rules`` (host, path, verdict).

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. The longest rule wins (host and path together; of equals, the
    one with the longer host); of the same rule given twice, "block". Without
    a rule the verdict is ``default`` and rule is null. A missing URL, or one
    without "://", has an empty host and path, which no rule fits. A rule
    without a host fits nothing. Returns the id column, host, path, rule
    (host and path) and verdict, one row per row; ids may be null or repeat.
    """
    url = F.col("url").cast("string")
    # Ids pass through pandas as text: long integers would lose digits beside missing ones.
    parsed = urls.select(F.col(id_column).cast("string").alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    rows = parsed.select(
        "id", "host", "path", host_key(F.col("host")).alias("key"), F.lit(None).cast("string").alias("verdict"),
        F.lit(True).alias("is_url"), F.pmod(F.xxhash64("path", "id"), F.lit(1 << 20)).alias("salt"),
    )
    ranges = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, urls.count() // (SAMPLED_KEYS * ranges))
    sample = sorted(r["key"] for r in rows.where(F.pmod(F.xxhash64("path", "id", "key"), F.lit(every)) == 0).select("key").collect())
    limits = sample[SAMPLED_KEYS :: SAMPLED_KEYS]
    rule_host = F.translate(F.col("host"), _UPPER, _LOWER)
    rule_rows = rules.where("host <> '' and verdict is not null").select(
        F.lit(None).cast("string").alias("id"), rule_host.alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), host_key(rule_host).alias("key"), "verdict",
        F.lit(False).alias("is_url"), F.lit(0).cast("long").alias("salt"),
    )
    return (
        rows.unionByName(rule_rows)
        .mapInPandas(
            _dealt(limits),
            "id string, host string, path string, key string, verdict string, is_url boolean, range long",
        )
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "key", "is_url")
        .mapInPandas(_swept(default), "id string, host string, path string, rule string, verdict string")
        .select(F.col("id").cast(urls.schema[id_column].dataType).alias(id_column), "host", "path", "rule", "verdict")
    )
