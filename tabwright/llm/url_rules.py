"""Match URLs against allow and block lists of any size."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    length,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    translate,
)

from tabwright.llm.columns import null_to_empty, row_digest
from tabwright.llm.joins import adaptive_left_join
from tabwright.workspace import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(url, _URL_PARTS_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_query(url: Column) -> Column:
    """Extract the query string, from the ``?`` after the path up to ``#``."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 3)


def with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, and its ``ruling``; null if none matches.

    ``rules`` has three columns: a host, a path prefix, and ``allow`` or ``block``. A rule matches its host and all
    subdomains. ``block`` wins ties between rules of equal length. A null prefix matches every path, and rules with
    a null host or ruling are ignored.

    Each path is truncated to every prefix length in its domains' rules, and those prefixes are equi-joined to the
    rules. The cost per URL is therefore bounded by its length, regardless of how many rules and URLs a domain has.
    """
    rules = rules.toDF("domain", "prefix", "ruling").dropna(subset=["domain", "ruling"])
    rules = rules.withColumns(
        {"domain": _lower_ascii(col("domain")), "prefix": null_to_empty("prefix")}
    )
    max_depth, invalid_count = rules.select(
        F.max(size(split("domain", r"\."))), count_if(~col("ruling").isin(ALLOW, BLOCK))
    ).first()
    if invalid_count:
        raise ValueError(f"{invalid_count} rules neither {ALLOW} nor {BLOCK}")
    rules = materialize(
        rules.groupBy("domain", "prefix").agg(F.max("ruling").alias("ruling")),
        "url-rules",
    )
    lengths = materialize(
        rules.groupBy("domain").agg(collect_set(length("prefix")).alias("lengths")),
        "domains",
    )

    suffixes = [
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    ]
    host_paths = urls.select("host", "path").distinct()
    salt_key = struct("host", "path")
    domains = host_paths.withColumn("domain", explode(array_distinct(array(*suffixes))))
    prefix_expr = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS prefix"
    prefixes = adaptive_left_join(
        domains, lengths, "domain", spread=salt_key
    ).selectExpr("host", "path", "domain", prefix_expr)
    matches = adaptive_left_join(
        prefixes, rules, "domain", "prefix", spread=salt_key
    ).filter("ruling IS NOT NULL")
    longest = expr(
        "max(struct(length(domain || prefix), ruling, domain || prefix AS rule)) AS longest"
    )
    best_matches = (
        matches.groupBy("host", "path")
        .agg(longest)
        .select("host", "path", "longest.rule", "longest.ruling")
    )
    return adaptive_left_join(
        urls,
        materialize(best_matches, "ruled-urls"),
        "host",
        "path",
        spread=row_digest(urls),
    )
