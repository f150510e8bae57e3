"""Allow or block pages by URL, without joining them to the rules or the blocklist.

Each URL is expanded into the few candidate keys that a matching rule or blocklist entry could
have. The candidate keys of the whole corpus form the universe of a Bloom filter cascade, which
then provides an exact membership test for each URL's keys.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InputError
from creditloom.llm.bloom_cascade import build_cascade
from creditloom.llm.rows import column, materialise_to_parquet, get_unused_column_name
from creditloom.llm.tasks import clean_text_column
from creditloom.sources.scratch import cut_lineage

ALLOW, BLOCK = "allow", "block"
_BLOCKLIST_KIND = "listed"

# Each cascade is broadcast; this limit keeps it under 100 MB.
KEYS_PER_CASCADE = 10_000_000


def extract_host(url: str) -> Column:
    """Extract the ASCII-lowercased host from the first ``://`` to ``/``, ``?`` or ``#``.

    The result is an empty string if the URL has no ``://``.
    """
    return _ascii_lower(F.regexp_extract(clean_text_column(url), "://([^/?#]*)", 1))


def extract_path(url: str) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(clean_text_column(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    url: str = "url",
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocklisted`` and ``verdict`` to every page.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match takes
    precedence, and block wins ties. If no rule matches, a page is blocked when its host or a parent
    domain is in the ``host`` column of ``blocklist``. Lists with more than ``keys_per_cascade``
    entries are processed in multiple passes.

    A null URL, or one without ``://``, has an empty host and path and is allowed. List entries
    without a host are ignored, and a null rule path matches any path. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with the same names are replaced.
    """
    entries = _build_rule_keys(rules, blocklist)
    n_entries, max_labels, path_lengths = entries.selectExpr(
        "count(*)", "coalesce(max(n_labels), 1)", "collect_set(path_length)"
    ).first()
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    candidate_keys = _build_candidate_keys(max_labels, sorted(path_lengths) or [0])

    keys_col = get_unused_column_name(parsed, "keys")
    hits_col = get_unused_column_name(parsed, "hits")
    result = parsed.withColumn(hits_col, F.array().cast("array<string>"))
    n_buckets = math.ceil(n_entries / keys_per_cascade)
    for bucket in range(n_buckets):
        bucket_keys = F.filter(
            candidate_keys, lambda key: F.pmod(F.hash(key), n_buckets) == bucket
        )
        # A single-row generator keeps the lambdas out of the probe, where Spark can't run them.
        bucket_keys = F.explode_outer(F.array(bucket_keys))
        bucket_entries = entries.filter(F.pmod(F.hash("key"), n_buckets) == bucket)
        cascade = build_cascade(
            bucket_entries, parsed.select(bucket_keys.alias("keys"))
        )
        hits = F.concat(hits_col, cascade.members(pages.sparkSession)(F.col(keys_col)))
        result = cut_lineage(result) if bucket else result
        result = (
            result.withColumn(keys_col, bucket_keys)
            .withColumn(hits_col, hits)
            .drop(keys_col)
        )
    return result.withColumns(_build_verdict_columns(column(hits_col))).drop(hits_col)


def _build_rule_keys(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Build one ``key`` per rule and blocklisted host, formatted as ``<kind> <host><path>``."""
    entries = rules.selectExpr("verdict AS kind", "host", "coalesce(path, '') AS path")
    is_valid = (
        f"coalesce(kind, '') IN ('{ALLOW}', '{BLOCK}') AND left(path, 1) IN ('', '/')"
    )
    if invalid_rule := entries.filter(f"NOT ({is_valid})").first():
        raise InputError(
            f"A rule must allow or block, and its path start with a slash: {invalid_rule}"
        )
    if blocklist is not None:
        entries = entries.union(
            blocklist.select(F.lit(_BLOCKLIST_KIND), "host", F.lit(""))
        )
    rule_keys = entries.filter("host <> ''").select(
        F.concat("kind", F.lit(" "), _ascii_lower(F.col("host")), "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("n_labels"),
        F.length("path").alias("path_length"),
    )
    return materialise_to_parquet(rule_keys, "url-lists")


def _build_candidate_keys(max_labels: int, path_lengths: list[int]) -> Column:
    """Build a URL's lookup keys, limited to domain depths and path lengths that could match."""
    domains = F.array_distinct(
        F.array(*(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    prefixes = F.array_distinct(
        F.array(*(F.substring("path", 1, n) for n in path_lengths))
    )
    url_prefixes = F.flatten(
        F.transform(
            domains, lambda domain: F.transform(prefixes, lambda p: F.concat(domain, p))
        )
    )

    def to_keys(kind: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{kind} "), value))

    return F.concat(
        to_keys(ALLOW, url_prefixes),
        to_keys(BLOCK, url_prefixes),
        to_keys(_BLOCKLIST_KIND, domains),
    )


def _build_verdict_columns(hits: Column) -> dict[str, Column]:
    rules = F.filter(hits, lambda key: ~key.startswith(_BLOCKLIST_KIND))
    longest = F.array_max(
        F.transform(rules, lambda key: F.struct(F.length(key), key.alias("key")))
    )
    key_parts = F.split(longest["key"], " ", 2)
    is_blocklisted = F.size(rules) < F.size(hits)
    return {
        "rule": key_parts[1],
        "blocklisted": is_blocklisted,
        "verdict": F.coalesce(
            key_parts[0], F.when(is_blocklisted, BLOCK).otherwise(ALLOW)
        ),
    }


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
