"""Filter URLs against allowlists and blocklists using only Spark SQL.

Each rule is compiled to a regular expression and indexed by the rarest literal token that a
matching URL must contain. URLs are joined to this index on their tokens, and only the candidate
rules are evaluated. The cost therefore scales with the number of URLs, not with URLs times rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterworks.llm.documents import ascii_lower, columns_except, sanitize_text
from meterworks.llm.rarity import with_term_counts
from meterworks.llm.steps import stored
from meterworks.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

# Added to every URL, so it serves as the join key for rules that have no literal token.
_WILDCARD_TOKEN = ""
_AT_HOST_OR_SUBDOMAIN = r"(?>.*?://)(?:[^/?#]*?\.)??"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "pattern")


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile rows of ``verdict``, ``host`` and ``path`` into site rules.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path.
    Only the path is case-sensitive, and a null path is treated as empty. Rows with a null verdict
    or host are dropped.
    """
    host = ascii_lower(F.col("host"))
    path = sanitize_text("path")
    regex_template = rf"(?s)\A{_AT_HOST_OR_SUBDOMAIN}(?i:%s)(?![^/?#])%s"
    return sites.dropna(subset=["verdict", "host"]).select(
        F.concat(host, path).alias("name"),
        "verdict",
        F.lit(True).alias("is_site"),
        F.format_string(regex_template, _escape_regex(host), _escape_regex(path)).alias(
            "regex"
        ),
        _extract_complete_tokens(F.concat(F.lit("."), host, F.lit("/"), path)).alias(
            "tokens"
        ),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern`` into case-insensitive pattern rules.

    ``*`` matches any text, and ``^`` matches the end of the URL or one character other than an
    ASCII letter or digit. A leading ``||`` anchors the pattern to the start of the host or one of
    its labels, and ``|`` at either end anchors it to that end of the URL. Unanchored patterns may
    match anywhere. Rows with a null verdict or pattern are dropped.
    """
    pattern = F.col("pattern")
    prefix = (
        F.when(pattern.startswith("||"), _AT_HOST_OR_SUBDOMAIN)
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    body = F.replace(body, F.lit(r"\^"), F.lit(r"(?:[^a-z0-9]|\z)"))
    # Wrap each segment between wildcards in an atomic group to prevent catastrophic backtracking.
    body = F.replace(body, F.lit(r"\*"), F.lit(")(?>.*?"))
    suffix = F.when(pattern.endswith("|"), r"\z").otherwise("")
    return patterns.dropna(subset=["verdict", "pattern"]).select(
        pattern.alias("name"),
        "verdict",
        F.lit(False).alias("is_site"),
        F.format_string(r"(?is)\A(?>%s%s%s)", prefix, body, suffix).alias("regex"),
        _extract_complete_tokens(pattern).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict``, and the site ``rule`` or ``pattern`` that was applied.

    Site rules take precedence over patterns, then longer rules over shorter ones, then block over
    allow. URLs that match no rule get the default verdict. A URL that is null or has no ``://``
    has an empty host and path, and can only match patterns.
    """
    url = sanitize_text("url")
    keyed_pages = pages.select(
        F.struct(*columns_except(pages, _RESULT_COLUMNS)).alias("_row"),
        url.alias("url"),
        F.unhex(F.sha2(url, 256)).alias("url_key"),
    )
    matches = _match_rules(keyed_pages.select("url_key", "url"), rules)
    salt_col = "_row.page_id" if "page_id" in pages.columns else "url"
    host_path_regex = r"://([^/?#]*)([^?#]*)"
    return join_lookup(
        keyed_pages, matches, ["url_key"], "left", salt_by=[salt_col]
    ).select(
        "_row.*",
        ascii_lower(F.regexp_extract("url", host_path_regex, 1)).alias("host"),
        F.regexp_extract("url", host_path_regex, 2).alias("path"),
        F.when(F.col("is_site"), F.col("name")).alias("rule"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("is_site"), F.col("name")).alias("pattern"),
    )


@stored
def index_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Index each distinct rule by its rarest ``token``, the one found in the fewest URLs."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        _WILDCARD_TOKEN, "token"
    )
    sort_key = F.struct("count", -F.length("token"), "token")
    return (
        with_term_counts(
            rule_tokens.drop("tokens"), urls.select(_explode_url_tokens()), "token"
        )
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


@stored
def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence matching rule for each URL, omitting unmatched URLs."""
    index = index_rules(rules, urls)
    candidates = join_lookup(
        urls.select("*", _explode_url_tokens()), index, ["token"], salt_by=["url_key"]
    )
    precedence = F.struct(
        "is_site", F.length("name"), F.col("verdict") == BLOCK, "name", "verdict"
    )
    return (
        candidates.filter(F.regexp_like("url", F.col("regex")))
        .groupBy("url_key")
        .agg(F.max(precedence).alias("winner"))
        .select("url_key", "winner.name", "winner.verdict", "winner.is_site")
    )


def _explode_url_tokens() -> Column:
    tokens = F.regexp_extract_all(ascii_lower(F.col("url")), F.lit("[a-z0-9]+"), 0)
    return F.explode(F.array_union(tokens, F.array(F.lit(_WILDCARD_TOKEN)))).alias(
        "token"
    )


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract alphanumeric tokens delimited by literals on both sides, so no match extends them."""
    token_regex = r"(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"
    return F.regexp_extract_all(ascii_lower(pattern), F.lit(token_regex), 0)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")
