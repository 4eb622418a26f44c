"""URL filtering: allow or block pages by matching rule, falling back to the site's trust scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    split,
    struct,
    when,
)

from signalmill.llm.link_graph import RandomWalkConfig, propagate_trust, site_links
from signalmill.llm.web import extract_host, extract_path, normalise_host, extract_tld
from signalmill.operators.skew import look_up

# A blocked seed retains a distrust of 0.15 on its own. If only six sites link to it, each receives about this much.
DISTRUST_THRESHOLD = 0.02


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    seeds: DataFrame,
    threshold: float = DISTRUST_THRESHOLD,
    walk_config: RandomWalkConfig = RandomWalkConfig(),
    links: DataFrame | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` per page with an id.

    ``rules`` maps a host and path prefix such as ``example.org/es/`` to ``allow`` or ``block``. A rule matches its
    host and all subdomains. The longest match takes precedence, with ties broken by the longer host.

    A page with no matching rule is blocked if its site's distrust is at least ``threshold`` and exceeds its trust;
    see :func:`~signalmill.llm.link_graph.propagate_trust` for ``seeds``. A URL that is null or has no ``://`` gets
    an empty host and path and is allowed. A null ``html`` has no links. Duplicate rows are preserved.

    The random walk uses the pages' own links unless deduplicated ``links`` are given, e.g. from a full crawl.
    """
    if not set(rules.values()) <= {"allow", "block"}:
        raise ValueError("a rule's verdict must be 'allow' or 'block'")
    pages = pages.filter("page_id IS NOT NULL")
    parsed_urls = pages.select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    trust_scores = propagate_trust(
        site_links(pages) if links is None else links, seeds, walk_config
    )
    scored = look_up(
        parsed_urls.withColumn("site", normalise_host(col("host"))),
        trust_scores,
        "site",
        "page_id",
        "left",
    )

    is_distrusted = (col("distrust") >= threshold) & (col("distrust") > col("trust"))
    verdict = coalesce(
        "fitting.verdict", when(is_distrusted, "block").otherwise("allow")
    )
    return (
        scored.fillna(0.0, ["trust", "distrust"])
        .withColumn("fitting", _longest_prefix_match(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            verdict.alias("verdict"),
            "trust",
            "distrust",
        )
    )


def seeds_by_name(
    pages: DataFrame,
    trusted_suffixes: Sequence[str],
    blocked_words: Sequence[str],
    links: DataFrame | None = None,
) -> DataFrame:
    """Derive seeds from the hostnames of all crawled and linked sites, for crawls without curated lists.

    A site is blocked if a word in its hostname is in ``blocked_words``, and otherwise trusted if its TLD is listed.
    If ``links`` is given, the pages' HTML is not read.
    """
    crawled_sites = pages.select(normalise_host(extract_host(col("url"))).alias("site"))
    sites = crawled_sites.union(
        (site_links(pages) if links is None else links).select("target")
    ).distinct()
    is_blocked = arrays_overlap(
        split("site", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    return sites.filter(
        is_blocked | extract_tld(col("site")).isin(*trusted_suffixes)
    ).withColumn("trusted", ~is_blocked)


def _longest_prefix_match(rules: Mapping[str, str]) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), len(rule.partition("/")[0])), reverse=True
    ):
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        outcome = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        cases.append(when(host_matches & col("path").startswith(slash + path), outcome))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))
