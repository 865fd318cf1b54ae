"""Allow or block pages using host and path rules. Scales to rule lists of any size.

Hosts are keyed by their reversed labels (`com.example.www.`), which makes a domain a prefix of its subdomains.
One range join finds the rule domains that match each page, and a second finds the longest path prefix per domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.llm.columns import lower_ascii, record, unique_column_name, sanitize_text
from tillecho.llm.prefix_join import with_matching_prefixes

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the best matching `rule`, and its `verdict`.

    A rule matches its host and all subdomains by path prefix. Host matching is ASCII case-insensitive.
    The longest rule wins, with ties broken by the longer host, then `block` over `allow`. If no rule matches,
    `rule` is null and the verdict is `default`. The same applies to URLs that are null or lack `://`, whose host
    and path are empty. Rules without a host or verdict are ignored, and a null rule path matches every path.

    All rows are kept, including duplicates. Rows are materialized and shuffled once, so drop unused columns first.
    """
    row_id_col = unique_column_name(pages, "row")
    match_col = unique_column_name(pages, "winner")
    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = materialize(
        pages.withColumns(
            {
                "host": lower_ascii(host),
                "path": path,
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    best_matches = _longest_matching_rules(
        parsed.select(F.col(row_id_col).alias("row"), "host", "path"), rules
    ).toDF(row_id_col, match_col)
    return (
        parsed.join(best_matches, row_id_col, "left")
        .withColumns(
            {
                "rule": F.col(match_col)["rule"],
                "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
            }
        )
        .drop(row_id_col, match_col)
    )


def _longest_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rules = materialize(
        rules.select(
            lower_ascii(sanitize_text("host")).alias("host"),
            sanitize_text("path").alias("path"),
            "verdict",
        )
        .filter((F.col("host") != "") & F.col("verdict").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    domains = rules.select(
        _host_key().alias("key"), F.col("host").alias("entry")
    ).distinct()
    domain_matches = materialize(
        with_matching_prefixes(
            urls.select("row", "path", _host_key().alias("key")), domains
        ).select("row", "path", F.explode("stack").alias("host"))
    )
    rule_name = F.concat("host", "path")
    entry = record(
        length=F.length(rule_name),
        host_length=F.length("host"),
        rule=rule_name,
        verdict=F.col("verdict"),
    )
    path_matches = with_matching_prefixes(
        domain_matches.select("row", _path_key().alias("key")),
        rules.select(_path_key().alias("key"), entry.alias("entry")),
    )
    return path_matches.groupBy("row").agg(F.max(F.try_element_at("stack", F.lit(-1))))


def _host_key() -> Column:
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))


def _path_key() -> Column:
    """Concatenate the host key and path with a delimiter that cannot occur in either."""
    return F.concat(_host_key(), F.lit("?"), "path")
