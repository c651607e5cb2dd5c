"""Test URL rule matching and the propagation of blocks to aliases. All URLs are synthetic test data."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from lakewright.llm import queries
from lakewright.llm.queries import URL_RULES
from lakewright.llm.tables import PAGES
from lakewright.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from lakewright.llm.urls import extract_aliases, resolve_url
from lakewright.sources.tables import create_local_df
from tests.compare import assert_same_rows


def match_rules_brute_force(url):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [(0, None, ALLOW)]
    for verdict, rule in URL_RULES:
        domain, slash, prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + prefix):
            matching_rules.append((len(rule), rule, verdict))
    return host, path, *max(matching_rules)[1:]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_longest_matching_rule_takes_precedence(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    hosts = [
        "com",
        "WWW.Example.COM",
        "a.www.example.com",
        "xwww.example.com",
        "notexample.com",
        "É.net",
        ".net",
        "",
    ]
    hosts += ["example.com:80", "example.com.", "me@example.com", "internet"]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/en/1?x=/fr/#y",
        "?/en/",
        "#/es/",
        "/fr/x://b.com/",
        "/es/\n",
    ]
    urls = [
        None,
        "",
        "example.com/en/",
        "://net/es/",
        f"http://{'a.' * 100_000}net/fr/",
    ] * 2
    urls += [f"https://{host}{suffix}" for host in hosts for suffix in suffixes] * 2
    verdicts_df = apply_url_rules(
        create_local_df(spark, list(zip(urls)), "url string"),
        create_rules_df(spark, URL_RULES),
    )
    assert_same_rows(
        verdicts_df.drop("blocked_alias"),
        [(url, *match_rules_brute_force(url)) for url in urls],
    )


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "../g",
        "../../../g",
        "/g/./h/../i",
        "//h.org/g",
        "?y",
        "g?y/../x#z",
    ]
    links += ["..", ".", "ftp://h.org"]
    pairs = [
        (base, link)
        for base in ("http://a.org/b/c/d?q", "https://a.org")
        for link in links
    ]
    resolved_df = create_local_df(spark, pairs, "base string, link string").select(
        "*", resolve_url(col("base"), col("link"))
    )
    assert_same_rows(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_extract_aliases_handles_tag_syntax_variants(spark):
    aliases_by_html = {
        '<LINK href="/a?x=1&amp;y=2" REL=Canonical>': ["http://h.org/a?x=1&y=2"],
        "<link rel='canonical' href=b><meta content='0; URL=/c' http-equiv=refresh>": [
            "http://h.org/b",
            "http://h.org/c",
        ],
        """<meta http-equiv="Refresh" content="5;url='//i.org/d'" />""": [
            "http://i.org/d"
        ],
        '<!-- <link rel="canonical" href="/a"> --><script>"<link rel=canonical href=/a>"</script>': [],
        '<link rel="stylesheet" href="/a"><meta http-equiv="refresh" content="30">': [],
        '<link rel="canonical" href="javascript:void(0)">': [],
        None: [],
    }
    html_df = create_local_df(spark, list(zip(aliases_by_html)), "html string")
    assert (
        dict(
            html_df.select(
                "html", extract_aliases(lit("http://h.org/p"), col("html"))
            ).collect()
        )
        == aliases_by_html
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_block_propagates_to_aliases_unless_explicitly_allowed(
    spark, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rules = [
        (BLOCK, "bad.org/"),
        (ALLOW, "good.org/"),
        (ALLOW, "tie.org/"),
        (BLOCK, "tie.org/"),
    ]
    redirects = [
        (f"http://hop.org/{hop}", f"https://hop.org/{hop + 1}") for hop in range(40)
    ]
    redirects += [
        ("http://hop.org/40", "http://BAD.org/x#top"),
        (None, "http://bad.org/y"),
        ("no url", None),
    ]
    pages = [
        ("http://hop.org/0", None, BLOCK, "bad.org/x"),
        (
            "http://mirror.org/",
            '<link rel="canonical" href="//hop.org/7">',
            BLOCK,
            "bad.org/x",
        ),
        (
            "http://good.org/",
            '<meta http-equiv="refresh" content="0;url=http://bad.org/x">',
            ALLOW,
            None,
        ),
        (
            "http://bad.org/z",
            '<link rel="canonical" href="http://front.org/">',
            BLOCK,
            None,
        ),
        ("http://front.org", None, BLOCK, "bad.org/z"),
        ("http://hop.org/0?other", None, ALLOW, None),
        ("http://loop.org/a", '<link rel="canonical" href="b">', ALLOW, None),
        ("http://loop.org/b", '<link rel="canonical" href="a">', ALLOW, None),
        ("http://tie.org/", None, ALLOW, None),
        (None, '<link rel="canonical" href="http://bad.org/x">', ALLOW, None),
    ]
    pages_df = create_local_df(
        spark, [page[:2] for page in pages], "url string, html string"
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_rules_df(spark, rules),
        create_local_df(spark, redirects, "url string, target string"),
    )
    assert_same_rows(
        verdicts_df.select("url", "html", "verdict", "blocked_alias"), pages
    )


def test_query_returns_verdict_for_every_page(spark, sample_dir):
    expected = [
        (page.page_id, *match_rules_brute_force(page.url), None)
        for page in PAGES.read(spark, sample_dir).collect()
    ]
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
