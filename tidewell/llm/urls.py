"""URL filtering with allow and block rules indexed by their rarest literal token.

URLs are joined to candidate rules by token, and only those rules' regexes are evaluated. The rules
are a DataFrame, so millions of them can be joined like any other table. Skewed join keys, such as
the token `com` and frequently repeated URLs, are salted.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from tidewell.functions.columns import ColumnOrName
from tidewell.operators.frames import from_rows
from tidewell.operators.lookups import lookup_join
from tidewell.session import configure_session
from tidewell.storage.scratch import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"
SITE, PATTERN = "site", "pattern"

# Gambling, adult, pharmacy, spam and advertising URLs, and pages without prose.
UNWANTED_PATTERNS = {
    "^casino^": BLOCK,
    "^bets^": BLOCK,
    "^betting^": BLOCK,
    "^porn^": BLOCK,
    "^xxx^": BLOCK,
    "||adult^": BLOCK,
    "||adult-education^": ALLOW,
    "^cheap^*pills^": BLOCK,
    "||spam^": BLOCK,
    "||ads^": BLOCK,
    "/wp-login.php^": BLOCK,
    "/tag/*/page/": BLOCK,
    "^add-to-cart=": BLOCK,
    ".exe|": BLOCK,
}

# Catch-all token added to every URL. It is the join key for rules with no complete literal token.
_ANY = ""


def build_rule_table(
    spark: SparkSession,
    sites: Mapping[str, str],
    patterns: Mapping[str, str] = UNWANTED_PATTERNS,
) -> DataFrame:
    """Build the rule table for `classify_urls` from site and pattern mappings to verdicts."""
    rows = [(SITE, *rule) for rule in sites.items()]
    rows += [(PATTERN, *rule) for rule in patterns.items()]
    return from_rows(spark, rows, "kind STRING, rule STRING, verdict STRING")


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule`, `pattern` and `verdict` columns based on each row's `url`.

    `rules` has `kind`, `rule` and `verdict`. There are two kinds:

    - A `site` rule such as `example.org/en/` matches that host and its subdomains by path prefix.
      Hosts are case-insensitive and paths are case-sensitive.
    - A `pattern` matches anywhere in the URL, case-insensitively. `*` matches any text, and `^` the
      end or one character other than an ASCII letter or digit. `|` anchors to the URL's start or
      end, and a leading `||` to the start of a host label. A pattern should contain a complete
      alphanumeric token (`^casino^`, not `casino`); otherwise it is evaluated against every URL.

    `rule` and `pattern` hold the longest matching rule of each kind, or null; block rules win ties.
    The verdict comes from the site rule, then the pattern, then `default`. A URL that is null or
    lacks `://` has an empty host and path. URLs are never truncated. Rules that are empty or have a
    null field are ignored, rules are deduplicated, duplicate pages are preserved, and input columns
    named like one of the five output columns are replaced.
    """
    configure_session(pages.sparkSession)
    best_rules = materialize_result(_match_best_rules, pages.select("url"), rules)
    packed = pages.select(struct("*").alias("page"), "url")
    joined = lookup_join(
        packed, best_rules, ["url"], "left", spread=spark_partition_id()
    )
    new_cols = {
        "host": extract_host("url"),
        "path": extract_path("url"),
        "rule": col("best.site.rule"),
        "pattern": col("best.pattern.rule"),
        "verdict": coalesce("best.site.verdict", "best.pattern.verdict", lit(default)),
    }
    page_cols = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in new_cols
    }
    return joined.select(
        *(column.alias(name) for name, column in (page_cols | new_cols).items())
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and its least frequent token in `url_tokens`."""
    is_valid = (
        col("kind").isin(SITE, PATTERN) & (col("rule") != "") & isnotnull("verdict")
    )
    rule_tokens = rules.filter(is_valid).select(
        "kind", "rule", "verdict", explode(_extract_literal_tokens())
    )
    rule_tokens = rule_tokens.withColumnRenamed("col", "token")
    vocab = materialize(rule_tokens.select("token").distinct())
    counts = materialize(
        url_tokens.groupBy("token").count().join(vocab, "token", "left_semi")
    )
    rarest_token = min_by("token", struct(zeroifnull("count"), "token"))
    regex = when(col("kind") == SITE, _site_regex()).otherwise(_pattern_regex())
    return (
        lookup_join(rule_tokens, counts, ["token"], "left")
        .groupBy("kind", "rule", "verdict")
        .agg(rarest_token.alias("token"))
        .withColumn("regex", regex)
    )


def extract_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct `url` that matches a rule, with its `best` rule of each kind."""
    urls = materialize(urls.filter(isnotnull("url")).distinct())
    tokens = array_union(split(_ascii_lower("url"), "[^a-z0-9]+"), array(lit(_ANY)))
    url_tokens = urls.withColumn("token", explode(tokens))
    candidates = lookup_join(
        url_tokens, materialize(index_rules(rules, url_tokens)), ["token"]
    )

    is_site = col("kind") == SITE
    subject = when(is_site, concat(extract_host("url"), extract_path("url"))).otherwise(
        _ascii_lower("url")
    )
    rank = struct(length("rule"), col("verdict") == BLOCK, "rule", "verdict")
    best = struct(
        *(F.max(when(col("kind") == k, rank)).alias(k) for k in (SITE, PATTERN))
    )
    matches = candidates.filter(regexp_like(subject, col("regex")))
    return matches.groupBy("url").agg(best.alias("best"))


def _extract_literal_tokens() -> Column:
    """Extract the alphanumeric runs in `rule` that a matching URL must contain as whole tokens."""
    prefix = when(col("kind") == SITE, "").otherwise("*")
    padded = concat(prefix, _ascii_lower("rule"), lit("*"))
    tokens = regexp_extract_all(padded, lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0)
    return when(size(tokens) > 0, tokens).otherwise(array(lit(_ANY)))


def _site_regex() -> Column:
    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    escaped = (regexp_replace(part, r"\p{Punct}", r"\\$0") for part in (host, path))
    return format_string(r"\A(?:[^/]*\.)?%s(?![^/])%s", *escaped)


def _pattern_regex() -> Column:
    """Build a regex with atomic groups between wildcards to prevent catastrophic backtracking."""
    rule = _ascii_lower("rule")
    start = (
        when(rule.startswith("||"), r"[^/]*://(?:[^/?#]*?\.)??")
        .when(rule.startswith("|"), "")
        .otherwise(".*?")
    )
    body = regexp_replace(rule, r"\A\|{1,2}|\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:[^a-z0-9]|\z)"))
    body = replace(body, lit("*"), lit(")(?>.*?"))
    end = when(rule.endswith("|"), r"\z").otherwise("")
    return format_string(r"(?s)\A(?>%s%s%s)", start, body, end)


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
