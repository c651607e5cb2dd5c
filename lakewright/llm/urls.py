"""URLs and the aliases that pages declare, as built-in expressions."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

from lakewright.llm.columns import let

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
HIDDEN_MARKUP_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"


def extract_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased. Empty without `://` and for null."""
    host = regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """What identifies the page behind a URL: host, path and query, whatever the scheme. Null without a host."""
    path = when(extract_path(url) == "", "/").otherwise(extract_path(url))
    return when(
        extract_host(url) != "",
        concat(extract_host(url), path, regexp_extract(url, URL_PARTS_PATTERN, 3)),
    )


def _remove_dot_segments(path: Column) -> Column:
    def step(done: Column, segment: Column) -> Column:
        parent = regexp_replace(done, r"/[^/]*\z", "")
        return (
            when(segment == "..", parent)
            .when(segment == ".", done)
            .otherwise(concat(done, lit("/"), segment))
        )

    closed = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    walked = aggregate(split(substr(closed, lit(2)), "/"), lit(""), step)
    return when(path.contains("/."), walked).otherwise(path)


def resolve_url(base: Column, reference: Column) -> Column:
    """The URL to which a link on the page at `base` leads; null for schemes without a host, such as `mailto:`."""
    path, rest = regexp_extract(reference, r"^[^?#]*", 0), regexp_replace(
        reference, r"^[^?#]*", ""
    )
    folder = regexp_replace(extract_path(base), r"/[^/]*\z", "")
    full_path = (
        when(path == "", extract_path(base))
        .when(path.startswith("/"), path)
        .otherwise(concat(folder, lit("/"), path))
    )
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    return (
        when(
            reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(reference.rlike("^[^:]*://"), reference),
        )
        .when(reference.startswith("//"), concat(scheme, reference))
        .when((reference == "") | reference.startswith("#"), base)
        .otherwise(
            concat(
                scheme,
                lit("//"),
                extract_host(base),
                _remove_dot_segments(full_path),
                rest,
            )
        )
    )


def _extract_attribute(
    html: Column, tag: str, marker: str, value: str, wanted: str
) -> Column:
    """The attribute `wanted` of the first `tag` whose attribute `marker` is `value`; empty if there is none."""
    element = regexp_extract(
        html, rf"""(?i)<{tag}(?=\s)[^<>]*?\s{marker}\s*=\s*["']?{value}\b[^<>]*>""", 0
    )
    text = regexp_extract(
        element, rf"""(?i)\s{wanted}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
    )
    return replace(btrim(text, lit("\"' \t\r\n")), lit("&amp;"), lit("&"))


def extract_aliases(url: Column, html: Column) -> Column:
    """The URLs in a page's canonical link and its refresh redirect. Comments and scripts declare nothing."""

    def references(markup: Column) -> Column:
        refresh = _extract_attribute(markup, "meta", "http-equiv", "refresh", "content")
        target = regexp_extract(
            refresh, r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""", 1
        )
        return array_remove(
            array(
                _extract_attribute(markup, "link", "rel", "canonical", "href"), target
            ),
            "",
        )

    found = let(
        regexp_replace(coalesce(html, lit("")), HIDDEN_MARKUP_PATTERN, ""), references
    )
    return array_compact(
        transform(found, lambda reference: resolve_url(url, reference))
    )
