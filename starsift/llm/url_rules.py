"""URL allowlists and blocklists, matched by an equi-join on short hash prefixes.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix.
These are joined to the rules on the first four bytes of their SHA-256 digests, a join key compact
enough to broadcast even for long lists. The few candidate matches are then verified against the
full digest, and the longest matching rule takes precedence.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from starsift.llm import frames
from starsift.operators.skew import join_lookup
from starsift.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule`` and the ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path
    starts with the rule's path, which must be empty, null or begin with ``/``. The longest rule
    takes precedence; ties go to block rules, then to the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``. Rules without a host or a verdict are ignored.

    A URL that is null or has no ``://`` gets an empty host and path. All rows, including
    duplicates, are preserved with their other columns. The four output columns overwrite existing
    columns of the same name.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default is allow or block, and a hash prefix has 1 to 7 bytes."
        )
    rules = checkpoint(_normalise_rules(rules))
    host_depths, path_lengths = _collect_rule_lengths(rules)
    url = col("url").cast("string")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})

    # Truncate URLs to the deepest rule host and longest rule path, and match each distinct key once.
    key_col = frames.unique_column_name(pages, "stem")
    match_col = frames.unique_column_name(pages, "winner")
    url_key = struct(
        substring_index("host", ".", -max(host_depths, default=0)).alias("host"),
        substring("path", 1, max(path_lengths, default=0)).alias("path"),
    )
    parsed = parsed.withColumn(key_col, url_key)
    expressions = (
        parsed.select(key_col)
        .distinct()
        .select(
            key_col,
            explode(
                _build_lookup_expressions(col(key_col), host_depths, path_lengths)
            ).alias("text"),
        )
        .select(key_col, _sha256_digest(col("text")).alias("digest"))
    )
    hash_prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    candidates = frames.join_numeric_table(
        expressions.withColumn("prefix", hash_prefix),
        rules.select(hash_prefix.alias("prefix")),
        "prefix",
        "semi",
    )
    precedence = struct(F.length("rule"), "verdict", F.length("host"), "rule")
    matches = join_lookup(candidates, rules, ["digest"], "inner")
    return (
        join_lookup(
            parsed,
            matches.groupBy(key_col).agg(F.max(precedence).alias(match_col)),
            [key_col],
        )
        .withColumn("rule", col(match_col).rule)
        .withColumn("verdict", coalesce(col(match_col).verdict, lit(default)))
        .drop(key_col, match_col)
    )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host, path, verdict = (
        col(name).cast("string") for name in ("host", "path", "verdict")
    )
    return (
        rules.filter((host != "") & verdict.isNotNull())
        .select(_ascii_lower(host), coalesce(path, lit("")), verdict)
        .toDF("host", "path", "verdict")
        .distinct()
        .withColumn("rule", concat("host", "path"))
        .withColumn("digest", _sha256_digest(col("rule")))
    )


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and collect their distinct host label counts and path lengths.

    Lookup expressions with any other label count or length can't match, so they aren't generated.
    """
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & substring("path", 1, 1).isin("", "/")
    )
    host_depths, path_lengths, invalid_rule = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        F.min(when(~is_valid, concat_ws(" ", "verdict", "host", "path"))),
    ).first()
    if invalid_rule is not None:
        raise ValueError(
            f"Not a rule: {invalid_rule!r}. Expected allow or block, a host and a /path."
        )
    return sorted(host_depths), sorted(path_lengths)


def _build_lookup_expressions(
    url_key: Column, host_depths: list[int], path_lengths: list[int]
) -> Column:
    depths, lengths = (
        lit(values).cast("array<int>") for values in (host_depths, path_lengths)
    )
    hosts = transform(
        depths,
        lambda depth: call_function("substring_index", url_key.host, lit("."), -depth),
    )
    paths = array_distinct(
        transform(lengths, lambda length: left(url_key.path, length))
    )
    return flatten(
        transform(
            array_distinct(hosts),
            lambda host: transform(paths, lambda path: concat(host, path)),
        )
    )


def _sha256_digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
