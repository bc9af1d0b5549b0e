"""Allow or block URLs against large rule lists, evaluating only the regular expressions that could match.

A token is a maximal run of ASCII letters and digits. Each rule is indexed by one token that every matching URL must
contain, choosing the least frequent among the URLs. Joining on a URL's tokens then yields its candidate rules. Rules
without such a token are indexed by the empty token, which every URL has. Only built-in Spark functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringwatch.llm.documents import salted_join, materialize_lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_WHOLE_TOKEN_PATTERN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
_SUBDOMAIN_PATTERN = r"(?:[^/?]*?\.)??"
_SEPARATOR_PATTERN = r"(?:\A|[^A-Za-z0-9]|\z)"


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``(verdict, host, path)``.

    A rule matches its host and all subdomains if the URL's path starts with the rule's. A null path is treated as
    empty, and a rule without a host or verdict is ignored. Site rules take precedence over all pattern rules.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    regex = F.concat(
        F.lit(rf"\A{_SUBDOMAIN_PATTERN}"),
        _escape_regex(host),
        F.lit("(?![^/?])"),
        _escape_regex(path),
    )
    token_source = F.concat(F.lit("||"), host, F.lit("/"), path)
    return _compile_rules(
        rules, F.concat(host, path), regex, token_source, is_site=True
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile pattern rules from rows of ``(verdict, pattern)``, to match against a URL's host, path and query.

    ``*`` matches any text, and ``^`` matches either end of the URL or a non-alphanumeric character. A leading ``||``
    anchors the pattern to the start of a host label, and a trailing ``|`` to the end of the URL. Matching is
    case-sensitive. A rule without a pattern or verdict is ignored.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\||\|\z", ""))
    # Atomic groups commit each literal segment to its first match, which prevents catastrophic backtracking.
    body = F.replace(
        F.replace(body, F.lit(r"\^"), F.lit(_SEPARATOR_PATTERN)),
        F.lit(r"\*"),
        F.lit(")(?>.*?"),
    )
    prefix = F.when(pattern.startswith("||"), _SUBDOMAIN_PATTERN).otherwise(".*?")
    regex = F.concat(
        F.lit(r"(?s)\A(?>"),
        prefix,
        body,
        F.when(pattern.endswith("|"), r"\z)").otherwise(")"),
    )
    return _compile_rules(rules, pattern, regex, pattern, is_site=False)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, is_site, verdict)`` for each page, given a union of compiled rules.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased, and the path from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Among rules of the same type, the
    longest takes precedence, then a block rule, then the last in sort order. If no rule matches, the rule is null
    and the verdict is ``default``.

    Every row is classified, including duplicates and null ids. Other columns are ignored. Either table may be empty.
    """
    host, path, query = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    urls_df = pages.select(
        "page_id",
        "url",
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        F.concat(_lower_ascii(host), path, query).alias("subject"),
        F.xxhash64("page_id").alias("salt"),
    )
    tokens_df = urls_df.select(
        "salt",
        "subject",
        F.explode(_extract_tokens(F.col("subject"), "[A-Za-z0-9]+")).alias("token"),
    )
    precedence = F.struct(
        "is_site", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches_df = (
        _candidates(tokens_df, rules)
        .filter(F.regexp_like("subject", "regex"))
        .groupBy("salt", "subject")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified_df = urls_df.join(best_matches_df, ["salt", "subject"], "left")
    return classified_df.select(
        "page_id", "url", "host", "path", "winner.rule", "winner.is_site", verdict
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_tokens(text: Column, token_pattern: str) -> Column:
    return F.array_union(
        F.regexp_extract_all(text, F.lit(token_pattern), 0), F.lit([""])
    )


def _compile_rules(
    rules: DataFrame, rule: Column, regex: Column, token_source: Column, is_site: bool
) -> DataFrame:
    """Build compiled rules, skipping tokens at either end of ``token_source`` or next to a ``*``: they may be partial."""
    return rules.select(
        rule.alias("rule"),
        F.lit(is_site).alias("is_site"),
        "verdict",
        regex.alias("regex"),
        _extract_tokens(token_source, _WHOLE_TOKEN_PATTERN).alias("tokens"),
    ).dropna()


def _candidates(tokens_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL token to the candidate rules indexed by that token."""
    rule_tokens_df = rules.withColumn("token", F.explode("tokens"))
    token_lookup = materialize_lookup(
        rule_tokens_df.select("token").distinct(), F.octet_length("token")
    )
    url_tokens_df = (
        tokens_df.join(token_lookup.rows, "token", "left_semi")
        if token_lookup.is_small
        else tokens_df
    )
    rule_tokens_df = rule_tokens_df.join(
        url_tokens_df.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(
        F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    )["token"]
    indexed_rules_df = rule_tokens_df.groupBy(
        "rule", "is_site", "verdict", "regex"
    ).agg(rarest_token.alias("token"))
    rule_index = materialize_lookup(
        indexed_rules_df, F.octet_length(F.concat("token", "rule", "verdict", "regex"))
    )
    return salted_join(tokens_df, rule_index, "token", F.col("salt"))
