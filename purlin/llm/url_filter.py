"""Apply allow and block rules to URLs, and propagate blocks to other URLs of the same page.

A blocklist is easily bypassed with a short link, a mirror or a redirect. Redirects and canonical
links form a graph whose connected components are *aliases* of one page, and a URL that matches no
rule inherits its verdict from its aliases. Everything here runs in the JVM.
"""

from __future__ import annotations

from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from purlin.llm import corpus
from purlin.operators.frames import compute_once
from purlin.operators.keyed import broadcast_if_small, lookup_join
from purlin.sources import datasets
from purlin.workspace import checkpoint, checkpoint_iteration

ALLOW, BLOCK = "allow", "block"
# The (verdict, host, path) rules applied by ``url_verdicts``.
STANDARD_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Query parameters that only identify the traffic source.
TRACKING_PARAMETER = r"(?<=[?&])(?:utm_[a-z]+|fbclid|gclid)=[^&]*(?:&|\z)"
# Canonical link and meta refresh tag patterns, mapped to the attribute that holds the alias URL.
ALIAS_TAGS = {
    r"""(?i)<link\s[^<>]*?\brel\s*=\s*["']?canonical\b[^<>]*""": r"""\shref\s*=\s*["']?""",
    r"""(?i)<meta\s[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*""": r"""\burl\s*=\s*["']?""",
}


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return _lower_ascii(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``, or an empty string if the URL is null or has no host."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches a ``url`` on its host
    or a subdomain by path prefix. The longest match wins, with ties going to allow rules.
    ``links`` connects ``source`` and ``target`` URLs, which need not appear in ``pages``.

    An unmatched URL is blocked if a rule blocks one of its aliases and no rule explicitly allows
    any of them; ``blocked_alias`` holds the first blocked one. This prevents a blocked site from
    getting an allowed page blocked by linking to it. All other URLs are allowed, including null,
    empty and malformed ones.

    All pages and their other columns are preserved, including duplicates and very long URLs. Rules
    and links containing nulls are ignored, and any of the three inputs may be empty.
    """
    rules = checkpoint(
        rules.select(
            "verdict", _lower_ascii(F.col("host")).alias("domain"), "path"
        ).dropna()
    )
    aliases = _url_components(links.selectExpr("source AS a", "target AS b"))
    matched = checkpoint(
        _match_best_rules(pages.select("url").union(aliases.select("url")), rules)
    )

    first_blocked = F.min(F.when(F.col("verdict") == BLOCK, F.col("url")))
    blocked_components = (
        aliases.join(matched, "url")
        .groupBy("component")
        .agg(
            F.when(F.every(F.col("verdict") != ALLOW), first_blocked).alias(
                "blocked_alias"
            )
        )
        .dropna()
    )
    inherited = lookup_join(aliases, blocked_components, ["component"], "inner").drop(
        "component"
    )
    inherited = inherited.join(matched, "url", "left_anti").withColumn(
        "verdict", F.lit(BLOCK)
    )
    verdicts = matched.unionByName(inherited, allowMissingColumns=True)

    output_cols = ("host", "path", "rule", "verdict", "blocked_alias")
    joined = lookup_join(
        pages.drop(*output_cols).select(corpus.row_struct(), "url"), verdicts, ["url"]
    )
    url = F.col("url")
    verdict = F.coalesce("verdict", F.lit(ALLOW))
    joined = joined.withColumns(
        {"host": extract_host(url), "path": extract_path(url), "verdict": verdict}
    )
    return joined.select("row.*", *output_cols)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract alias links from ``url`` and ``html``. Callers should add the crawl's HTTP redirects.

    Each page links to its canonical URL, its meta refresh target, and its own URL without the
    fragment and tracking parameters. Targets are normalized the same way so that variants match.
    """
    tag_urls = [
        F.regexp_extract(
            F.regexp_extract("html", tag, 0), rf"""(?i){attribute}([^\s"']+)""", 1
        )
        for tag, attribute in ALIAS_TAGS.items()
    ]
    parsed = compute_once(
        pages.select("url", "html"), named=F.array_compact(F.array(*tag_urls))
    )
    references = parsed.select(
        "url", F.explode(F.array_union("named", F.array(F.lit("")))).alias("reference")
    )
    reference = F.replace("reference", F.lit("&amp;"), F.lit("&"))
    target = _clean_url(_resolve_url(F.col("url"), reference))
    links = compute_once(references, target=target).selectExpr(
        "url AS source", "target"
    )
    return links.filter("source <> target")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base`` to an absolute URL. Dot segments are not normalized."""

    def prepend_base(prefix_pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, prefix_pattern, 0), reference)

    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), prepend_base("^[^:]*:"))
        .when(reference.startswith("/"), prepend_base("^[^:]*://[^/?#]*"))
        .when(reference.startswith("?"), prepend_base("^[^?#]*"))
        .when(reference.rlike("^[^#]"), prepend_base("^[^?#]*/"))
        .otherwise(base)
    )


def _clean_url(url: Column) -> Column:
    stripped = F.regexp_replace(F.substring_index(url, "#", 1), TRACKING_PARAMETER, "")
    return F.regexp_replace(stripped, r"[?&]\z", "")


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each distinct ``url`` that has a match.

    Each URL is joined on its domain suffixes, then on its path prefixes at that domain's rule
    lengths. The join therefore yields only matching rules, however many rules the host has.
    """
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    path_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("path")).alias("lengths")
    )
    parsed_urls = urls.distinct().select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("whole_path"),
    )
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    prefixes = F.transform("lengths", lambda length: F.left("whole_path", length))
    matches = (
        parsed_urls.withColumn("domain", F.explode(F.array_distinct(domains)))
        .join(broadcast_if_small(checkpoint(path_lengths)), "domain")
        .select("url", "domain", F.explode(F.array_distinct(prefixes)).alias("path"))
        .join(broadcast_if_small(rules), ["domain", "path"])
    )
    rule = F.concat("domain", "path")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("best"))
    return best_matches.select("url", "best.rule", "best.verdict")


def _url_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``url`` with its connected ``component`` using randomized contraction.

    Each iteration draws a new random ranking, maps every node to its lowest-ranked neighbour, and
    drops self-loops. This takes a logarithmic number of iterations on any graph. The mappings are
    aggregations, so a high-degree node's edges are never collected in one task.
    """

    def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        joined = lookup_join(df, mapping.toDF(column, "moved"), [column])
        return joined.withColumn(column, F.coalesce("moved", column)).drop("moved")

    mappings = []
    edges = checkpoint(edges.filter("a <> b"))
    for seed in count():
        a, b = (
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("url"))
            for endpoint in "ab"
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("url"), F.least(a, b).alias("low")
        )
        mappings.append(
            checkpoint(
                endpoints.groupBy("url").agg(F.min("low")["url"].alias("component"))
            )
        )
        edges = relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
        edges = checkpoint_iteration(edges.filter("a <> b").distinct(), seed)
        if edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        labels = relabel(mappings.pop(), "component", labels)
    return checkpoint(labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from applying the standard rules to its URL and aliases."""
    pages = datasets.table(spark, data_dir, "pages")
    rule_literals = F.array(*(F.struct(*map(F.lit, rule)) for rule in STANDARD_RULES))
    rules = (
        spark.range(0, 1, 1, 1)
        .select(F.inline(rule_literals))
        .toDF("verdict", "host", "path")
    )
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    ).drop("url")
