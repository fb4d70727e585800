"""Allow or block URLs against large lists of pattern rules, using only Spark SQL.

Each rule is indexed by its literal token that appears in the fewest URLs. Joining a URL's tokens to this index
yields a small set of candidate rules, and only their regular expressions are evaluated.

A rule table has the columns `rule` (a name), `pattern` (searched for in host + path), `tokens` (complete ASCII
alphanumeric runs that every matching address contains; may be empty), `verdict` and `priority`. `site_rules`,
`keyword_rules` and `pattern_rules` build tables with this schema, which can be unioned.
"""

from pyspark.sql import DataFrame

from peerlens.functions.expressions import literal, aliased_columns
from peerlens.llm.frames import (
    ascii_lower,
    join_results,
    quoted,
    row_key,
    store,
    materialize_lookup,
)
from peerlens.operators.salting import SALT_MASK_AGG, replicate_per_salt, salt_expr

TOKEN_PATTERN = literal("[A-Za-z0-9]+")
# Paths match by prefix, so a trailing token may be only part of a URL token and cannot be used as a join key.
TERMINATED_TOKEN_PATTERN = literal("[A-Za-z0-9]++(?=[^A-Za-z0-9])")
DELIMITED_TOKEN_PATTERN = literal("(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])")
PATTERN_PARTS = literal(r"(?s)^(\|{0,2})(.*?)(\|?)\z")
HOST_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `host`, `path` and `verdict` rows. The longest host + path has the highest priority.

    A rule matches its host and all subdomains when the URL's path starts with the rule's path. A null or empty host
    matches any host, and a null path matches any path.
    """
    normalized = sites.select(
        *aliased_columns(
            host=ascii_lower("coalesce(host, '')"), path="coalesce(path, '')"
        ),
        "verdict",
    )
    host_regex = f"if(host = '', '[^/]*+', {literal(r'(?:[^/]*\.)?')} || {_escape_regex('host')} || '(?![^/])')"
    return normalized.select(
        *aliased_columns(
            rule="host || path",
            pattern=f"'^' || {host_regex} || {_escape_regex('path')}",
            tokens=f"regexp_extract_all(host || '/' || path, {TERMINATED_TOKEN_PATTERN}, 0)",
            verdict="verdict",
            priority="length(host || path)",
        )
    )


def keyword_rules(keywords: DataFrame) -> DataFrame:
    """Build rules that match a whole word in the host from `keyword` and `verdict` rows. Site rules take precedence."""
    normalized = keywords.where("keyword != ''").select(
        *aliased_columns(keyword=ascii_lower("keyword")), "verdict"
    )
    return normalized.select(
        *aliased_columns(
            rule="'keyword:' || keyword",
            pattern=f"'^[^/]*(?<![a-z0-9])' || {_escape_regex('keyword')} || '(?![A-Za-z0-9])'",
            tokens=f"regexp_extract_all(keyword, {TOKEN_PATTERN}, 0)",
            verdict="verdict",
            priority="-1",
        )
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from `pattern` and `verdict` rows in filter-list syntax. Site and keyword rules take precedence.

    Patterns are searched for in host + path, case-sensitively. `*` is a wildcard, and `^` matches any character other
    than an ASCII letter or digit, or the end of the address. A leading `||` anchors the pattern to the start of the
    host or one of its labels, a leading `|` to the start of the host, and a trailing `|` to the end of the address.
    Null and empty patterns are ignored.
    """
    groups = enumerate(("lead", "body", "end"), 1)
    part_exprs = {
        name: f"regexp_extract(pattern, {PATTERN_PARTS}, {group})"
        for group, name in groups
    }
    parsed = patterns.where("pattern != ''").select(
        "pattern", "verdict", *aliased_columns(**part_exprs)
    )
    start_anchor = f"CASE lead WHEN '||' THEN {literal(r'^(?:[^/]*\.)?')} WHEN '|' THEN '^' ELSE '' END"
    separator = literal(r"(?:[^A-Za-z0-9]|\z)")
    end_anchor = literal(r"\z")
    char_regex = f"CASE character WHEN '*' THEN '.*?' WHEN '^' THEN {separator} ELSE {_escape_regex('character')} END"
    body_regex = (
        f"array_join(transform(split(body, ''), character -> {char_regex}), '')"
    )
    # Treat an unanchored end as a wildcard. A token next to a wildcard may be only part of a URL token.
    delimited_body = "if(lead = '', '*', '|') || body || if(`end` = '', '*', '|')"
    return parsed.select(
        *aliased_columns(
            rule="'pattern:' || pattern",
            pattern=f"'(?s)' || {start_anchor} || {body_regex} || if(`end` = '', '', {end_anchor})",
            tokens=f"regexp_extract_all({delimited_body}, {DELIMITED_TOKEN_PATTERN}, 0)",
            verdict="verdict",
            priority="-2",
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the highest-priority matching `rule` and its `verdict` to every row.

    The host follows the first `://` and is ASCII-lowercased; the path excludes the query and fragment. Both are empty
    if the URL is null or has no `://`. If no rule matches, `rule` is null and the verdict is `default`. Priority ties
    go to a block verdict, then to the rule name that sorts last. Rules without a pattern or verdict are ignored.

    Long URLs are not truncated. IDs may be null or duplicated, and duplicate rows are preserved. Empty input produces
    empty output. Added columns replace input columns of the same name.
    """
    join_key = row_key(id_col, url_col)
    url_expr = f"coalesce({quoted(url_col)}, '')"
    addresses = store(
        pages.select(
            *aliased_columns(
                row_key=join_key,
                host=ascii_lower(f"regexp_extract({url_expr}, {HOST_PATH_PATTERN}, 1)"),
                path=f"regexp_extract({url_expr}, {HOST_PATH_PATTERN}, 2)",
            )
        ).dropDuplicates()
    )
    best_matches = (
        candidate_rules(addresses, rules)
        .where("regexp_like(address, pattern)")
        .groupBy("row_key")
        .agg(
            *aliased_columns(
                best="max(struct(priority, verdict = 'block' AS blocks, rule, verdict))"
            )
        )
    )
    verdicts = addresses.join(best_matches, "row_key", "left").select(
        "row_key",
        "host",
        "path",
        *aliased_columns(
            rule="best.rule", verdict=f"coalesce(best.verdict, {literal(default)})"
        ),
    )
    return join_results(pages, store(verdicts), join_key)


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join `row_key`, `host` and `path` rows to the rules indexed by one of their tokens.

    Every address also gets the empty token, which is the index key for rules without tokens.
    """
    tokens = addresses.select(
        "row_key", *aliased_columns(address="host || path", salt=salt_expr("row_key"))
    ).selectExpr(
        "*",
        f"explode(array_union(regexp_extract_all(address, {TOKEN_PATTERN}, 0), array(''))) AS token",
    )
    frequencies = tokens.groupBy("token").agg(
        *aliased_columns(n_urls="count(*)", salts=SALT_MASK_AGG)
    )
    # A rule with a token that appears in no URL is indexed by that token, gets no salts, and is therefore dropped.
    rule_index = (
        rules.where("pattern IS NOT NULL AND verdict IS NOT NULL")
        .selectExpr(
            "rule",
            "pattern",
            "verdict",
            "priority",
            "explode(if(size(tokens) > 0, tokens, array(''))) token",
        )
        .join(frequencies, "token", "left")
        .groupBy("rule", "pattern", "verdict", "priority")
        .agg(
            *aliased_columns(
                rarest="min(struct(coalesce(n_urls, 0) AS n_urls, token, salts))"
            )
        )
        .select(
            "rule", "pattern", "verdict", "priority", "rarest.token", "rarest.salts"
        )
    )
    return tokens.join(
        materialize_lookup(replicate_per_salt(rule_index)), ["token", "salt"]
    ).drop("salt")


def _escape_regex(text_expr: str) -> str:
    """Return SQL that escapes `text_expr` so it matches literally in a regular expression."""
    return f"regexp_replace({text_expr}, {literal(r'\p{Punct}')}, {literal(r'\\$0')})"
