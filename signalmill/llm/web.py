"""Column expressions for parsing URLs and HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches a single label, or a two-label country-code public suffix such as co.uk.
_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def normalise_host(host: Column) -> Column:
    """Canonicalise a host by ASCII-lowercasing it and stripping user info, port, trailing dot and leading ``www.``."""
    return regexp_replace(
        _ascii_lower(host), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::[0-9]*)?\z", ""
    )


def extract_domain(site: Column) -> Column:
    """Extract a site's registered domain. A hostname without a dot is returned unchanged."""
    return coalesce(
        nullif(
            regexp_extract(site, rf"(?:\A|\.)([^.]+\.{_SUFFIX_PATTERN})\z", 1), lit("")
        ),
        site,
    )


def extract_tld(site: Column) -> Column:
    """Extract the top-level domain, such as ``de`` or ``com``. Empty for a hostname without a dot."""
    return regexp_extract(site, r"\.([^.]+)\z", 1)


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts from a page's anchor tags, ignoring relative links."""
    anchor_pattern = (
        r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
    )
    return array_distinct(regexp_extract_all(html, lit(anchor_pattern), 1))


def extract_declared_language(html: Column) -> Column:
    """Extract the lowercased primary subtag from the ``lang`` attribute of ``<html>``. Null if absent."""
    subtag = regexp_extract(
        html,
        r"""(?i)<html\s(?:[^<>]*?[\s:])?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
        1,
    )
    return nullif(lower(subtag), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract a page's text, replacing scripts, styles, comments, tags and character references with spaces."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
    )
    return regexp_replace(html, markup_pattern, " ")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
