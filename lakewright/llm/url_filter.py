"""Alias-aware URL allowlist and blocklist filtering, using only built-in Spark functions.

Redirects and canonical links group URLs into connected components. If a rule blocks any URL in a component, all its
aliases are blocked too, except those explicitly allowed by a rule.

The HTML is scanned once and never shuffled. Rules are matched with equi-joins on host suffixes and path prefixes,
which scales to millions of rules.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    left,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from lakewright.functions.names import unique_column_name
from lakewright.functions.numbers import nested_literal
from lakewright.llm.columns import let
from lakewright.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
)
from lakewright.operators.graphs import connected_components
from lakewright.operators.joins import lookup_join
from lakewright.workspace import Stored, store

ALLOW, BLOCK = "allow", "block"


def create_rules_df(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """A short list of (verdict, rule), such as ("block", "example.com/en/"), as a table."""
    rows = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(rows, "array<struct<verdict: string, rule: string>>"))
    )


def _place(url: Column) -> Column:
    return struct(extract_host(url).alias("host"), extract_path(url).alias("path"))


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host and its parent domains, limited to those with at most `max_labels` labels."""

    def build_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    return let(split(substring_index(host, ".", -max_labels), r"\."), build_suffixes)


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> Stored:
    """Find the longest matching rule (`ruling`) for each URL's host and path (`place`). Allow rules win ties."""
    rule_url = concat(lit("://"), "rule")
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict"))
    allows = (
        coalesce(
            verdict, raise_error("the verdict of a URL rule must be allow or block")
        )
        == ALLOW
    )
    parsed = rules.select(
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
        allows.alias("allows"),
    )
    deduplicated = (
        parsed.filter("domain <> ''")
        .groupBy("domain", "prefix")
        .agg(F.max("allows").alias("allows"))
    )
    stored_rules = store(deduplicated, labels=F.max(size(split("domain", r"\."))))
    lengths = stored_rules.rows.groupBy("domain").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )

    domains = explode(
        _domain_suffixes(col("place.host"), stored_rules.measures["labels"] or 0)
    ).alias("domain")
    candidates = lookup_join(
        urls.select(_place(col("url")).alias("place")).select("*", domains),
        lengths,
        ["domain"],
    )
    prefixes = explode(
        transform("lengths", lambda length: left("place.path", length))
    ).alias("prefix")
    matches = lookup_join(
        candidates.select("place", "domain", prefixes),
        stored_rules,
        ["domain", "prefix"],
    )
    rule = concat("domain", "prefix")
    best_rule = F.max(
        struct(F.length(rule).alias("length"), "allows", rule.alias("rule"))
    )
    return store(matches.groupBy("place").agg(best_rule.alias("ruling")))


def _propagate_blocks(links: DataFrame, blocked: DataFrame) -> Stored:
    """Return each `address` that `links` (url, target) connect to a `blocked` one, with the smallest such as `cause`."""
    edges = links.select(
        normalize_url(col("url")).alias("source"),
        normalize_url(col("target")).alias("target"),
    )
    components = connected_components(edges).toDF("address", "component")
    members = components.union(
        components.selectExpr("component AS address", "component").distinct()
    )
    causes = (
        members.join(blocked.distinct(), "address")
        .groupBy("component")
        .agg(F.min("address").alias("cause"))
    )
    return store(lookup_join(members, causes, ["component"]).select("address", "cause"))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_alias` to pages with a `url` and an optional `html` column.

    `rules` has columns (verdict, rule). A rule matches by path prefix on its host and all subdomains, and the longest
    match wins. A page with no matching rule is blocked if it has a `blocked_alias` and allowed otherwise.
    Aliases come from the page HTML and from the crawl's `redirects` (url, target); they need not appear in `pages`.
    A URL that is null or lacks `://` has an empty host and path, no rule and no aliases. Every row is evaluated,
    including duplicates.
    Long pages are not truncated, empty input yields empty output, and existing output columns are overwritten.
    """
    url = col("url")
    html = col("html") if "html" in map(str.lower, pages.columns) else lit("")
    links = pages.select(
        url, explode_outer(extract_aliases(url, html)).alias("target")
    ).dropna()
    links = store(
        links if redirects is None else links.union(redirects.select("url", "target"))
    ).rows

    urls = pages.select(url).union(links.select(explode(array("url", "target"))))
    best_rules = _find_best_rules(urls, rules)
    matched = lookup_join(urls.withColumn("place", _place(url)), best_rules, ["place"])
    alias_blocks = _propagate_blocks(
        links,
        matched.filter("NOT ruling.allows").select(normalize_url(url).alias("address")),
    )

    key_col, rule_col, address_col, cause_col = (
        unique_column_name(pages, c)
        for c in ("_place", "_ruling", "_address", "_cause")
    )
    enriched = pages.withColumns(
        {key_col: _place(url), address_col: coalesce(normalize_url(url), lit(""))}
    )
    enriched = lookup_join(
        enriched, best_rules.renamed(key_col, rule_col), [key_col], "left"
    )
    enriched = lookup_join(
        enriched, alias_blocks.renamed(address_col, cause_col), [address_col], "left"
    )
    output_columns = {
        "host": col(key_col)["host"],
        "path": col(key_col)["path"],
        "rule": col(rule_col)["rule"],
        "verdict": when(
            coalesce(col(rule_col)["allows"], col(cause_col).isNull()), ALLOW
        ).otherwise(BLOCK),
        "blocked_alias": when(col(rule_col).isNull(), col(cause_col)),
    }
    return enriched.withColumns(output_columns).drop(
        key_col, rule_col, address_col, cause_col
    )
