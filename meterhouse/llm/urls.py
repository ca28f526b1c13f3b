"""URL filtering that propagates allow and block decisions to a page's aliases.

URLs connected by redirects or canonical links serve the same page. They form a connected component, computed with
distributed joins, and URLs without a matching rule of their own inherit a rule from their component.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.columns import let, unique_column_name, with_struct_fields
from meterhouse.operators.graphs import lowest_connected
from meterhouse.operators.relational import join_totals, join_lookup
from meterhouse.storage import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the scheme, host, path and query of a URL.
URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)([^#]*)"
# Captures link and meta tags in group 1. Comments and scripts are skipped because they may contain tag-like text.
HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> Column:
    """Parse a URL into a struct of ``scheme``, ``host``, ``path`` and ``query``.

    ASCII letters in the scheme and host are lowercased. All fields are empty if the URL has no ``://``.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    scheme, host = (
        F.translate(part, ascii_uppercase, ascii_lowercase) for part in (scheme, host)
    )
    return F.struct(
        scheme.alias("scheme"),
        host.alias("host"),
        path.alias("path"),
        query.alias("query"),
    )


def _normalize_url(url: Column) -> Column:
    """Build a normalized URL from a :func:`url_parts` struct, or return null if the host is empty."""
    path = F.when(url.path == "", "/").otherwise(url.path)
    return F.when(
        url.host != "", F.concat(url.scheme, F.lit("://"), url.host, path, url.query)
    )


def _longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``verdict`` and ``rule`` of the longest match for a :func:`url_parts` struct. Allow rules win ties."""
    case_expr = F.when(
        F.lit(False), F.struct(F.lit("").alias("verdict"), F.lit("").alias("rule"))
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict, str(rule))
    ):
        is_match = (
            (url.host == rule.host) | url.host.endswith(f".{rule.host}")
        ) & url.path.startswith(rule.path)
        case_expr = case_expr.when(
            is_match,
            F.struct(
                F.lit(rule.verdict).alias("verdict"), F.lit(str(rule)).alias("rule")
            ),
        )
    return case_expr


def _resolve_link(base: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL against ``base``, the page's :func:`url_parts` struct."""
    origin = F.concat(base.scheme, F.lit("://"), base.host)

    def get_parent(segments: Column) -> Column:
        return F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(1)))

    def apply_segment(segments: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", get_parent(segments))
            .when(segment == ".", segments)
            .otherwise(F.array_append(segments, segment))
        )

    base_segments = get_parent(F.split(base.path, "/")).cast("array<string>")
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(base.scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, base.path, link))
        .when(link.startswith("#"), F.concat(origin, base.path, base.query))
        .otherwise(
            F.concat(
                origin,
                F.array_join(
                    F.aggregate(F.split(link, "/"), base_segments, apply_segment), "/"
                ),
            )
        )
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as rows of ``url`` and absolute ``target``."""
    tag = F.explode(
        F.array_remove(F.regexp_extract_all("html", F.lit(HEAD_TAGS_PATTERN), 1), "")
    )
    link = F.concat(
        F.regexp_extract("tag", CANONICAL_LINK_PATTERN, 1),
        F.regexp_extract("tag", META_REFRESH_PATTERN, 1),
    )
    links = pages.select("url", tag.alias("tag")).select(
        "url", F.regexp_replace(link, "&amp;", "&").alias("link")
    )
    target = let(
        url_parts(F.col("url")), lambda base: _resolve_link(base, F.col("link"))
    )
    return links.where(F.col("link") != "").select("url", target.alias("target"))


def alias_decisions(links: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the inherited ``decision`` for each ``address`` in ``links`` whose component has a URL matching a rule."""

    def build_endpoint(url_col: str) -> Column:
        return let(
            url_parts(F.col(url_col)),
            lambda parts: F.struct(
                _normalize_url(parts).alias("node"),
                _longest_matching_rule(parts, rules).alias("decision"),
            ),
        ).alias(url_col)

    edges = materialize(
        links.select(build_endpoint("url"), build_endpoint("target")).where(
            F.col("url.node") != F.col("target.node")
        )
    )
    node_cols = ("url.node", "target.node")
    components = lowest_connected(
        edges.select(
            F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
        )
    )
    # "allow" sorts before "block", so the minimum is the decision that takes precedence.
    min_decision = F.min("decision").alias("decision")
    node_decisions = (
        edges.select(F.inline(F.array("url", "target")))
        .groupBy("node")
        .agg(min_decision)
    )
    members = join_lookup(node_decisions, components, ["node"], "left").withColumn(
        "lowest", F.coalesce("lowest", "node")
    )
    component_decisions = (
        members.where(F.col("decision").isNotNull()).groupBy("lowest").agg(min_decision)
    )
    return join_totals(members.drop("decision"), component_decisions, "lowest").select(
        F.col("node").alias("address"), "decision"
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``alias_rule`` and ``verdict`` to pages with ``url`` and ``html`` columns.

    The longest rule matching a page's own URL determines its verdict. If none matches, the page inherits from its
    aliases: the URLs transitively connected to it, in either direction, by :func:`page_links` or by a crawler's
    ``redirects`` (``url`` and ``target`` columns). It is blocked if a rule blocks one alias and no rule allows any;
    ``alias_rule`` names the inherited rule. All other pages are allowed.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Cycles and duplicate links are
    safe, and every input row is returned, including duplicates.
    """
    links = (
        page_links(pages)
        if redirects is None
        else page_links(pages).union(redirects.select("url", "target"))
    )
    parts_col, address_col, inherited_col = (
        unique_column_name(pages, name) for name in ("parts", "address", "inherited")
    )
    parsed = with_struct_fields(
        pages, F.struct(url_parts(F.col("url")).alias(parts_col))
    )
    decisions = materialize(alias_decisions(links, rules)).toDF(
        address_col, inherited_col
    )
    direct_match = _longest_matching_rule(F.col(parts_col), rules)
    output_cols = {
        "host": F.col(parts_col).host,
        "path": F.col(parts_col).path,
        "rule": direct_match.rule,
        "verdict": F.coalesce(
            direct_match.verdict, F.col(inherited_col).verdict, F.lit(ALLOW)
        ),
        "alias_rule": F.when(direct_match.isNull(), F.col(inherited_col).rule),
    }
    joined = parsed.join(
        decisions, _normalize_url(F.col(parts_col)) == F.col(address_col), "left"
    )
    return joined.withColumns(output_cols).drop(parts_col, address_col, inherited_col)
