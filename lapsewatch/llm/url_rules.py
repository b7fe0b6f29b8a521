"""URL filtering with allow and block lists of any size.

Evaluating every rule's regex on every URL would require a cross join. Instead, each rule is
indexed by its rarest literal token, the one that the fewest URLs contain. URLs are joined to rules
on that token, and only those candidates are evaluated. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.columns import ascii_lower, create_literal_df
from lapsewatch.llm.lookup import lookup_join
from lapsewatch.sources.scratch import materialize

# Patterns for URLs that rarely have useful training text, in the syntax of `compile_pattern_rules`.
UNWANTED_PATTERNS = {
    "gambling": ("^casino^", "^poker^", "^roulette^", "-bets.", "||betting."),
    "adult": ("^porn^", "^xxx^", "||adult-", "||adult.", "^escorts^"),
    "spam": ("||spam-", "-pills.", "^payday-loan", "^replica-*-sale^"),
    "advertising": ("||ads.", "||ads-", "^adserver^", "/banners/*.gif"),
    "malware": ("^warez^", "^keygen^", "/crack/*.exe"),
}

# Rules are matched against "host/path?query". This prefix matches any leading subdomains.
_SUBDOMAINS = r"\A(?:[^/?]*\.)?"

# Fallback join key for rules with no complete literal token. Every URL has this token.
_ANY_URL = ""


def compile_site_rules(sites: DataFrame) -> DataFrame:
    """Compile (verdict, host, path) rows. Each rule matches a path prefix on its host and all subdomains."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return sites.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.lit(True).alias("is_site"),
        F.concat(
            F.lit(_SUBDOMAINS),
            _escape_regex(host),
            F.lit("(?=[/?])"),
            _escape_regex(path),
        ).alias("regex"),
        _whole_tokens(F.concat(F.lit("."), host, F.lit("/"), path)).alias("tokens"),
    )


def compile_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Compile (verdict, pattern) rows. A pattern matches anywhere in the host, path or query, ignoring ASCII case.

    `*` matches any text, `^` matches the start, the end or any character other than A-Z and digits, and a
    leading `||` anchors the pattern to the start of the host or of one of its parent domains.
    """
    is_anchored = F.col("pattern").startswith("||")
    body = _escape_regex(F.regexp_replace("pattern", r"\A\|\|", ""), keep="*^")
    body = F.replace(
        F.replace(body, F.lit("*"), F.lit(".*")),
        F.lit("^"),
        F.lit(r"(?:[^a-z0-9]|\A|\z)"),
    )
    return patterns.select(
        F.col("pattern").alias("rule"),
        "verdict",
        F.lit(False).alias("is_site"),
        F.concat(
            F.lit("(?is)"), F.when(is_anchored, _SUBDOMAINS).otherwise(""), body
        ).alias("regex"),
        _whole_tokens(F.col("pattern")).alias("tokens"),
    )


def unwanted_content_rules(spark: SparkSession) -> DataFrame:
    """Return compiled rules that block UNWANTED_PATTERNS."""
    rows = [
        ("block", pattern)
        for patterns in UNWANTED_PATTERNS.values()
        for pattern in patterns
    ]
    return compile_pattern_rules(
        create_literal_df(spark, rows, "verdict string, pattern string")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return (page_id, url, host, path, rule, pattern, verdict) for every row of `pages`, including duplicates.

    `rules` is any union of compiled rules. If several match, precedence goes to site rules over patterns, then
    to the longer rule, then to blocking rules. The selected rule is reported in `rule` or `pattern`; if none
    matches, the verdict is `default`. A null URL, or one without "://", has an empty host and path. Rules with a
    null host, pattern or verdict are ignored.
    """
    parsed_df = _parse_urls(pages)
    matches_df = lookup_join(
        _tokens(parsed_df), index_rules(rules, pages), ["token"], "inner"
    ).filter(F.regexp_like("address", F.col("regex")))
    precedence = F.struct(
        "is_site", F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    page_keys = ["page_id", "url"]
    best_match_df = matches_df.groupBy(*page_keys).agg(
        F.max(precedence).alias("winner")
    )
    best_match_df = materialize(
        best_match_df.select(
            *page_keys, "winner.is_site", "winner.rule", "winner.verdict"
        )
    )
    return lookup_join(parsed_df.drop("address"), best_match_df, page_keys).select(
        *page_keys,
        "host",
        "path",
        F.when(F.col("is_site"), F.col("rule")).alias("rule"),
        F.when(~F.col("is_site"), F.col("rule")).alias("pattern"),
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Give each compiled rule a `token` join key: its rarest token across `pages`, preferring the longest on ties."""
    rule_tokens_df = (
        rules.dropna(subset=["rule", "verdict"])
        .withColumn("token", F.explode_outer("tokens"))
        .fillna(_ANY_URL, "token")
    )
    distinct_tokens_df = materialize(rule_tokens_df.select("token").distinct())
    page_tokens_df = lookup_join(
        _tokens(_parse_urls(pages)).select("token"),
        distinct_tokens_df,
        ["token"],
        "inner",
    )
    counts_df = materialize(
        page_tokens_df.groupBy("token").agg(F.count("*").alias("pages"))
    )
    sort_key = F.struct(F.coalesce("pages", F.lit(0)), -F.length("token"), "token")
    return materialize(
        lookup_join(rule_tokens_df, counts_df, ["token"])
        .groupBy("rule", "verdict", "is_site", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed_df = pages.select(
        "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
    )
    return parsed_df.withColumn("address", F.concat("host", "path", F.lit("?"), query))


def _tokens(parsed_df: DataFrame) -> DataFrame:
    tokens = F.regexp_extract_all(ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0)
    return parsed_df.withColumn(
        "token", F.explode_outer(F.array_union(tokens, F.array(F.lit(_ANY_URL))))
    )


def _whole_tokens(pattern: Column) -> Column:
    """Extract the alphanumeric tokens that cannot be extended by a wildcard or an unanchored end of the pattern."""
    return F.regexp_extract_all(
        ascii_lower(pattern), F.lit("(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])"), 0
    )


def _escape_regex(text: Column, keep: str = "") -> Column:
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{keep}]]", r"\\$0")
