"""URL filtering that propagates verdicts across page aliases, using only built-in Spark operators.

Rules match URLs by host and path. Redirects and canonical links form a graph in which each connected component holds
the aliases of one page. If any alias is blocked, the block propagates to the aliases that match no rule, unless a rule
explicitly allows a URL in the component.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import large_literal, let, text_or_empty
from playmart.operators.graphs import find_connected_components
from playmart.operators.joins import lookup_join
from playmart.session import materialize, scratch_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)(\?[^#]*+)?"

# Captures link and meta tags. Comments and scripts match without capturing, so tags inside them are skipped.
_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET = r"""(?is)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
_DOT_SEGMENTS = r"/\.\.?(?:/|\z)"


class Rule(NamedTuple):
    """An allow or block rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each input row (page_id, url, html), returning page_id, host, path, rule, verdict and `inherited_from`.

    The longest matching rule applies, with ties going to allow rules. An unmatched page is blocked if an alias is
    blocked and none is explicitly allowed; `inherited_from` records the deciding rule. Aliases come from canonical
    links, meta refresh tags and `redirects` (url, location), and do not have to appear in `pages`.

    A URL that is null or lacks `://` has an empty host and path, and no aliases. Null HTML has no links. Duplicate
    rows and null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url = text_or_empty("url")
    alias_links = pages.select(
        url.alias("url"),
        F.explode(extract_alias_targets(text_or_empty("html"))).alias("location"),
    )
    if redirects is not None:
        alias_links = alias_links.union(
            redirects.select(url, text_or_empty("location"))
        )

    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _normalize_url(url).alias("node"),
    )
    classified = lookup_join(
        parsed, _inherited_rules(alias_links, rules), ["node"], "left"
    )
    classified = classified.withColumn(
        "own", _best_rule(F.col("host"), F.col("path"), rules)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "own.rule",
        F.coalesce("own.verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("own").isNull(), F.col("inherited.rule")).alias("inherited_from"),
    )


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` and up to `/`, `?` or `#`, lowercasing ASCII letters only."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved target URLs of a page's canonical links and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        def get_attribute(name: str) -> Column:
            value = F.regexp_extract(
                tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+|'[^']*+|\S++)""", 1
            )
            return F.regexp_replace(value, r"""^["']""", "")

        is_canonical = tag.rlike("(?i)^link") & get_attribute("rel").rlike(
            r"(?i)(?<!\S)canonical(?!\S)"
        )
        is_refresh = tag.rlike("(?i)^meta") & (
            F.lower(get_attribute("http-equiv")) == "refresh"
        )
        refresh_target = F.regexp_extract(get_attribute("content"), _REFRESH_TARGET, 1)
        raw_target = F.when(is_canonical, get_attribute("href")).when(
            is_refresh, refresh_target
        )
        return F.replace(F.trim(raw_target), F.lit("&amp;"), F.lit("&"))

    tags = F.filter(
        F.regexp_extract_all(html, F.lit(_TAGS), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    return F.filter(F.transform(tags, extract_target), lambda target: target != "")


def resolve(base_url: Column, reference: Column) -> Column:
    """Resolve a URL reference against `base_url`, without removing dot segments from the path."""
    scheme = F.concat(F.substring_index(base_url, "://", 1), F.lit(":"))
    origin = F.concat(scheme, F.lit("//"), extract_host(base_url))
    path = extract_path(base_url)
    directory = F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*+:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(reference.startswith("?"), F.concat(origin, path, reference))
        .when(reference.startswith("#") | (reference == ""), base_url)
        .otherwise(F.concat(origin, directory, F.lit("/"), reference))
    )


def _normalize_url(url: Column) -> Column:
    """Build a page key by removing the URL's scheme, fragment and dot segments. Return null if it has no host."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(F.array_append(stack, segment))
        )

    def normalize_path(path: Column) -> Column:
        segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
        normalized = F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        )
        return (
            F.when(path.rlike(_DOT_SEGMENTS), normalized)
            .when(path == "", "/")
            .otherwise(path)
        )

    query = F.regexp_extract(url, _HOST_AND_PATH, 3)
    return F.concat(
        F.lit("://"),
        F.nullif(extract_host(url), F.lit("")),
        let(extract_path(url), normalize_path),
        query,
    )


def _best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the highest-priority matching rule as a (verdict, rule) struct, or null if none matches."""
    ranked = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule))
    rules_array = large_literal(
        [rule._asdict() for rule in ranked],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    def to_verdict_struct(rule: Column) -> Column:
        return F.struct(
            rule["verdict"].alias("verdict"),
            F.concat(rule["host"], rule["path"]).alias("rule"),
        )

    return F.get(F.transform(F.filter(rules_array, matches_url), to_verdict_struct), 0)


def _inherited_rules(alias_links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the `inherited` rule for each aliased `node` whose component contains a URL that matches a rule."""
    resolved = alias_links.select(
        "url", resolve(F.col("url"), F.col("location")).alias("target")
    )
    normalized = resolved.select(
        _normalize_url(F.col("url")).alias("source"),
        _normalize_url(F.col("target")).alias("target"),
    )
    edges = normalized.filter("source != target").select(
        F.greatest(*normalized.columns), F.least(*normalized.columns)
    )
    roots = find_connected_components(edges.toDF("node", "root").distinct())
    members = roots.union(roots.select("root", "root").distinct())
    matched_rule = _best_rule(
        extract_host(F.col("node")), extract_path(F.col("node")), rules
    )
    with scratch_folder(alias_links.sparkSession, "aliases") as scratch_dir:
        # `allow` sorts before `block`, so taking the minimum gives explicit allow rules precedence.
        component_rules = (
            members.groupBy("root")
            .agg(F.min(matched_rule).alias("inherited"))
            .filter("inherited IS NOT NULL")
        )
        return materialize(
            lookup_join(
                members, materialize(component_rules, scratch_dir), ["root"]
            ).select("node", "inherited")
        )
